"""Byte-level BPE encoding and decoding using forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so that position is
a guaranteed token boundary, as is the start of a word. Fragments between boundaries are encoded
independently and their ids concatenated. Fragments are short and highly repetitive, so each task
deduplicates them per batch and encodes equal-length fragments as one matrix. No shuffle is needed.
"""

import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from patronage.llm.arrays import (
    to_binary_array,
    iter_text_chunks,
    sizes_to_offsets,
    chunk_slices,
    ragged_bytes,
    concat_ranges,
)
from patronage.llm.columns import to_utf8
from patronage.llm.word_starts import word_starts

ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 2 * 2**20
# Longer fragments are merged one at a time with a heap, which keeps the runtime near linear.
MAX_MATRIX_WORD_LENGTH = 48

# Text can be split here without changing the words on either side.
_SAFE_WORD_BOUNDARY = re.compile(rb"[!-~](?=[ \n])")


def encode(
    docs: DataFrame,
    vocabulary: "Vocabulary",
    output: str = "ids",
    as_bytes: bool = False,
) -> DataFrame:
    """Add a column of token ids for each text, matching the tokenizers library.

    Ids are returned as an array or, with ``as_bytes``, packed into a binary value as little-endian
    unsigned 32-bit integers. Special tokens are not inserted, but any that appear literally in the
    text map to their ids. Null text is treated as empty and yields no ids. Text is never truncated.
    Rows are encoded independently: duplicate rows and null document ids are preserved, empty input
    produces empty output, and an existing ``output`` column is overwritten.
    """

    @arrow_udf("binary" if as_bytes else "array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, BATCH_BYTES):
            ids, offsets = vocabulary.encode(texts)
            if as_bytes:
                yield to_binary_array(ids.astype(ID_TYPE), offsets)
            else:
                yield pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    return docs.withColumn(output, encode_batches(to_utf8()))


def decode(
    rows: DataFrame, vocabulary: "Vocabulary", ids: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Add a column of text decoded from either ``encode`` format, including special tokens.

    Null and unknown ids are skipped, invalid UTF-8 is replaced with U+FFFD, and a null ``ids``
    value decodes to an empty string. All rows are preserved.
    """

    @arrow_udf("string")
    def decode_binary(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in iter_text_chunks(batches, BATCH_BYTES):
            data, offsets = ragged_bytes(values)
            if (offsets % ID_TYPE.itemsize).any():
                raise ValueError(f"{ids} does not hold whole 32-bit ids")
            yield vocabulary.decode(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)

    @arrow_udf("string")
    def decode_arrays(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            sizes = id_lists.value_lengths().fill_null(0).to_numpy()
            for chunk in chunk_slices(
                sizes_to_offsets(sizes), BATCH_BYTES // ID_TYPE.itemsize
            ):
                values = id_lists[chunk].flatten().fill_null(-1).to_numpy()
                yield vocabulary.decode(values, sizes_to_offsets(sizes[chunk]))

    if rows.select(ids).dtypes[0][1] == "binary":
        return rows.withColumn(output, decode_binary(coalesce(ids, lit(b""))))
    return rows.withColumn(output, decode_arrays(col(ids).cast("array<long>")))


class Vocabulary:
    """Byte-level BPE tokens and ranked merges, stored as arrays for cheap serialization."""

    def __init__(
        self,
        tokens: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        special: dict[bytes, int],
    ):
        by_id = {
            token_id: token for token, token_id in (*tokens.items(), *special.items())
        }
        self.size = max(by_id) + 1
        # Unknown ids map to an empty sentinel entry after the last id.
        self.tokens = pa.array(
            [by_id.get(i, b"") for i in range(self.size + 1)], pa.binary()
        )
        self._special = special
        self._byte_ids = np.array(
            [tokens[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = pd.Index(
            [tokens[a] * self.size + tokens[b] for a, b in merges], np.int64
        )
        self._merged = np.array([tokens[a + b] for a, b in merges], np.int32)
        self._no_merge = len(merges)

        # Indexed by 256 * first byte + second byte; True if no token contains the byte pair.
        self.forced_cuts = np.ones(2**16, bool)
        self.forced_cuts[
            [256 * a + b for token in tokens for a, b in pairwise(token)]
        ] = False

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> "Vocabulary":
        """Load a tokenizers JSON file, rejecting settings that would produce different ids."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _require_plain_byte_level(config)
        byte_decoder = _byte_alphabet()

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        model = config["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {
                to_bytes(token): i
                for token, i in model["vocab"].items()
                if token not in special
            },
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            {token.encode(): i for token, i in special.items()},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts as a ragged array of ids, chunking even within a single long text."""
        data, offsets = ragged_bytes(texts)
        id_chunks = [np.empty(0, np.int32)]
        id_offsets = np.zeros_like(offsets)
        start = 0
        while start < len(data):
            word_end = _SAFE_WORD_BOUNDARY.search(data, start + BATCH_BYTES)
            stop = word_end.end() if word_end else len(data)
            ids, chunk_offsets = self._encode(
                data[start:stop], offsets.clip(start, stop) - start
            )
            id_chunks.append(ids)
            id_offsets += chunk_offsets
            start = stop
        return np.concatenate(id_chunks), id_offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode a ragged array of ids into strings."""
        safe_ids = np.where((ids >= 0) & (ids < self.size), ids, self.size)
        data, token_offsets = ragged_bytes(self.tokens.take(safe_ids))
        bounds = pairwise(token_offsets[offsets].tolist())
        return pa.array(
            [str(data[a:b], "utf-8", "replace") for a, b in bounds], pa.string()
        )

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return offsets of forced token boundaries in concatenated texts, including both ends."""
        special_spans = self._find_special(data, offsets)
        segment_bounds = np.append(offsets, np.array(special_spans, np.int64))
        is_boundary = np.append(word_starts(data, segment_bounds), True)
        is_boundary[1:-1] |= self.forced_cuts[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    def _encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bounds = self.cuts(data, offsets)
        fragments = to_binary_array(data, bounds).dictionary_encode()
        ids, starts, sizes = self._encode_fragments(fragments.dictionary)
        indices = fragments.indices.to_numpy()
        sizes = sizes[indices]
        return (
            ids[concat_ranges(starts[indices], sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(bounds, offsets)],
        )

    def _find_special(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        text = data.tobytes()
        present = sorted(
            (token for token in self._special if token in text), key=len, reverse=True
        )
        if not present:
            return []
        find = re.compile(b"|".join(map(re.escape, present))).finditer
        return [
            match.span()
            for a, b in pairwise(offsets.tolist())
            for match in find(text, a, b)
        ]

    def _encode_fragments(
        self, fragments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge byte ids in place and return them with each fragment's offset and token count."""
        data, offsets = ragged_bytes(fragments)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        is_special = pc.is_in(fragments, pa.array(list(self._special), pa.binary()))
        for row in np.flatnonzero(is_special.to_numpy(zero_copy_only=False)):
            ids[starts[row]], sizes[row] = self._special[fragments[row].as_py()], 1

        long_rows = np.flatnonzero(sizes > MAX_MATRIX_WORD_LENGTH)
        for rows, merged in self._merge_in_matrix(ids, starts, sizes.copy()):
            sizes[rows] = merged.shape[1]
            ids[starts[rows, None] + np.arange(merged.shape[1])] = merged
        pair_ranks = dict(zip(self._pairs.tolist(), count())) if len(long_rows) else {}
        for row in long_rows:
            merged = self._merge_with_heap(
                ids[starts[row] : offsets[row + 1]].tolist(), pair_ranks
            )
            sizes[row] = len(merged)
            ids[starts[row] : starts[row] + len(merged)] = merged
        return ids, starts, sizes

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(
            (left.astype(np.int64) * self.size + right).ravel()
        )
        return (
            np.where(ranks < 0, self._no_merge, ranks)
            .astype(np.int32)
            .reshape(left.shape)
        )

    def _merge_in_matrix(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and final ids of short fragments, grouped by final length.

        The matrix has one row per fragment of current length ``width``. Each step applies every
        row's lowest-ranked merge, shrinking the width by one, then adds fragments of the new width.
        """
        rows = np.empty(0, int)
        symbols = np.empty(0, np.int32)
        ranks = np.empty(0, np.int32)
        for width in range(min(sizes.max(initial=0), MAX_MATRIX_WORD_LENGTH), 0, -1):
            new_rows = np.flatnonzero(sizes == width)
            new_symbols = ids[starts[new_rows, None] + np.arange(width)]
            new_ranks = np.full_like(new_symbols, self._no_merge)
            new_ranks[:, :-1] = self._ranks(new_symbols[:, :-1], new_symbols[:, 1:])
            rows = np.append(rows, new_rows)
            symbols = np.append(symbols, new_symbols)
            ranks = np.append(ranks, new_ranks)

            column = ranks.reshape(-1, width).argmin(axis=1)
            merge_pos = np.arange(len(rows)) * width + column
            can_merge = ranks[merge_pos] != self._no_merge
            yield rows[~can_merge], symbols.reshape(-1, width)[~can_merge]

            rows = rows[can_merge]
            column = column[can_merge]
            merge_pos = merge_pos[can_merge]
            symbols[merge_pos] = self._merged[ranks[merge_pos]]
            keep_mask = np.repeat(can_merge, width)
            keep_mask[merge_pos + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            merge_pos = np.arange(len(rows)) * (width - 1) + column
            ranks[merge_pos] = self._no_merge
            changed_pos = np.append(
                merge_pos[column > 0] - 1, merge_pos[column < width - 2]
            )
            ranks[changed_pos] = self._ranks(
                symbols[changed_pos], symbols[changed_pos + 1]
            )

    def _merge_with_heap(
        self, symbols: list[int | None], pair_ranks: dict[int, int]
    ) -> list[int]:
        """Merge a linked list of symbols in rank order, breaking ties by leftmost position."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_rank(pos: int) -> int | None:
            if pos < 0 or symbols[pos] is None or next_pos[pos] == end:
                return None
            return pair_ranks.get(symbols[pos] * self.size + symbols[next_pos[pos]])

        heap = [
            (rank, pos) for pos in range(end) if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != get_rank(pos):
                continue
            symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return [symbol for symbol in symbols if symbol is not None]


def _byte_alphabet() -> dict[int, int]:
    """Map code points from U+0100 to space and non-printable bytes; other bytes are unescaped."""
    escaped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return dict(zip(count(256), escaped))


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
        or any(
            _SAFE_WORD_BOUNDARY.search(t["content"].encode())
            for t in config["added_tokens"]
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")

"""Pack documents into training sequences in order, using minimum-cost split points.

The tokens of consecutive documents form a stream, and dynamic programming splits it into windows
that minimise padding plus split penalties. The penalty is zero between documents, low between
sentences and high inside a sentence. The best start for a window ending at a given split is a
sliding-window minimum, which a monotonic queue finds in amortised constant time.

The corpus is shuffled once, into id ranges with a few megabytes of text, and each range is solved
exactly. This adds at most one sequence per range, or about one in a thousand.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from patronage.llm.arrays import to_binary_array, find_row_indices
from patronage.llm.bpe import ID_TYPE, Vocabulary
from patronage.llm.columns import doc_id, to_utf8
from patronage.llm.ordering import RANGE_BYTES, ROW_BYTES, IdRanges, document_order

# sequence_id = range id * SEQUENCES_PER_RANGE + index of the sequence within the range.
SEQUENCES_PER_RANGE = 2**32

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id, and split penalties in padding tokens."""

    window: int = 1024
    end_id: int = 0
    between_sentences: int = 16
    inside_sentence: int = 96


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Pack documents and return one row per *piece*, the part of a document in one sequence.

    Each piece has a ``doc_id``, a ``start`` within the document's ``doc_tokens`` tokens, a
    ``length``, a ``sequence_id``, an ``offset`` within that sequence, and its token ``ids`` as
    little-endian unsigned 32-bit integers. Sorted by sequence and offset, the pieces reconstruct
    the documents in id order, each followed by ``config.end_id``. Sequence ids are increasing but
    not consecutive. The result does not depend on how the input is partitioned.

    Null text is treated as empty and produces only the end token. Every row is packed: null ids
    come first, and rows with the same id are ordered by the CRC-32 of their text. Other columns are
    ignored, and empty input gives empty output.
    """
    if config.window < 1:
        raise ValueError("A sequence must hold at least one token")
    id_ranges = IdRanges.of(docs, range_bytes)
    with_range = docs.select(id_ranges.locate()["range"], doc_id(), to_utf8())
    partitioned = id_ranges.deal(with_range.toDF("range", "doc_id", "text"), "range")
    sorted_docs = partitioned.sortWithinPartitions("range", *document_order())

    def pack_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sentences = _SentenceBoundaries(vocabulary)
        rows = (
            row
            for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns))
        )
        for range_id, range_rows in groupby(rows, key=itemgetter(0)):
            next_sequence_id = range_id * SEQUENCES_PER_RANGE
            for doc_ids, texts in _iter_document_chunks(range_rows, 2 * range_bytes):
                ids, offsets = _token_stream(texts, vocabulary, config.end_id)
                positions, penalties = find_candidate_splits(
                    offsets, sentences.starts(ids), config
                )
                splits = find_optimal_splits(
                    positions.tolist(), penalties.tolist(), config.window
                )
                yield _pieces(doc_ids, ids, offsets, np.array(splits), next_sequence_id)
                next_sequence_id += len(splits) - 1

    return sorted_docs.mapInArrow(pack_ranges, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Aggregate pieces into rows of ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``ids``.

    Sequences are padded to the window size with the end token, unless their length is a power of
    two.
    """
    parts = sort_array(collect_list(struct("offset", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n"), parts.alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n") == 1, col("n")).otherwise(config.window)
    padding = lit(np.array(config.end_id, ID_TYPE).tobytes())
    return grouped.select(
        "sequence_id",
        col("n").alias("n_tokens"),
        col("parts.offset").alias("piece_offsets"),
        rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias("ids"),
    )


def find_candidate_splits(
    doc_offsets: np.ndarray, sentence_starts: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate split positions in a token stream and their penalties.

    Mid-sentence splits are allowed only in sentences longer than an eighth of the window, at
    positions on a fine grid.
    """
    bounds = np.sort(np.append(doc_offsets, sentence_starts))
    grid = np.arange(0, bounds[-1], max(1, config.window // 64))
    in_long_sentence = (
        np.diff(bounds)[find_row_indices(bounds, grid)] > config.window // 8
    )

    penalties = np.full(bounds[-1] + 1, -1, np.int32)
    penalties[grid[in_long_sentence]] = config.inside_sentence
    penalties[sentence_starts] = config.between_sentences
    penalties[doc_offsets] = 0
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]


def find_optimal_splits(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the splits, from the first position to the last, that minimise padding plus penalties.

    ``cost[j] = penalty[j] + min(cost[i] + window - (position[j] - position[i]))`` over the earlier
    positions within one window. The queue holds these in increasing order of
    ``cost[i] + position[i]``, the term that depends on ``i``. Ties are broken in favour of the
    later start, so earlier windows are filled first.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - window:
            queue.popleft()
        min_value, _, predecessors[index] = queue[0]
        value = min_value + window + penalties[index]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, index))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


class _SentenceBoundaries:
    """Token lookup tables for detecting sentence boundaries without reading the text."""

    def __init__(self, vocabulary: Vocabulary):
        def match_tokens(pattern: str) -> np.ndarray:
            matches = pc.match_substring_regex(vocabulary.tokens, pattern)
            return matches.to_numpy(zero_copy_only=False)

        self._always_ends = match_tokens("(\n|。|！|？)$")
        self._may_end = match_tokens(r"""[.!?]["')\]]*$""")
        self._is_spaced = match_tokens("^ ")

    def starts(self, ids: np.ndarray) -> np.ndarray:
        """Return the token positions where sentences start.

        A sentence starts after a line break or CJK sentence terminator, or between ASCII
        sentence-ending punctuation and a space.
        """
        prev_ids, next_ids = ids[:-1], ids[1:]
        is_end = self._always_ends[prev_ids] | (
            self._may_end[prev_ids] & self._is_spaced[next_ids]
        )
        return np.flatnonzero(is_end) + 1


def _iter_document_chunks(
    rows: Iterable[tuple], limit: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield a range's ids and texts, in chunks of about ``limit`` bytes if it is oversized."""
    doc_ids, texts, size = [], [], 0
    for _, document_id, text in rows:
        if size >= limit:
            yield pa.array(doc_ids, pa.int64()), pa.array(texts, pa.binary())
            doc_ids, texts, size = [], [], 0
        doc_ids.append(document_id)
        texts.append(text)
        size += len(text) + ROW_BYTES
    yield pa.array(doc_ids, pa.int64()), pa.array(texts, pa.binary())


def _token_stream(
    texts: pa.Array, vocabulary: Vocabulary, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as a ragged array of token ids, appending ``end_id`` to each."""
    ids, offsets = vocabulary.encode(texts)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    splits: np.ndarray,
    first_id: int,
) -> pa.RecordBatch:
    bounds = np.union1d(offsets, splits)
    starts = bounds[:-1]
    doc_index = find_row_indices(offsets, starts)
    sequence_index = find_row_indices(splits, starts)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "start": starts - offsets[doc_index],
            "length": np.diff(bounds),
            "doc_tokens": np.diff(offsets)[doc_index],
            "sequence_id": first_id + sequence_index,
            "offset": starts - splits[sequence_index],
            "ids": to_binary_array(ids.astype(ID_TYPE), bounds),
        }
    )

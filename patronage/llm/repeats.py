"""Exact substring deduplication of a corpus using blockwise suffix sorting.

A *window* is a fixed-length byte string. In a suffix array, suffixes that begin with the same
window are adjacent, and all but the earliest occurrence are repeats. The suffix array of a whole
corpus would be many times its size, so it is built in independent blocks:

1. Every suffix is keyed by the anchor of its window. An anchor that occurs once has no repeats,
   and finding the shared anchors shuffles only anchors and ids.
2. Suffixes with shared anchors are shuffled to their anchor's block as *pieces*, the bytes covered
   by one run of windows. Identical pieces are deduplicated.
3. Each block is sorted bucket by bucket with a difference cover, then scanned for repeats.
4. The repeated spans are joined back to their documents.

Boilerplate causes skew by giving a few anchors a large share of all suffixes. The pieces of these
*hot* anchors are first sorted and deduplicated map-side, so only the locally new windows have their
text shuffled, each keyed by its content hash. Hot anchors are detected by sampling, and the result
does not depend on the sample.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType
from xxhash import xxh64_intdigest

from patronage.llm.anchors import Runs, find_runs
from patronage.llm.arrays import (
    change_mask,
    sizes_to_offsets,
    chunk_slices,
    ragged_bytes,
    concat_ranges,
    find_row_indices,
    substrings,
    rebatch_by_key,
)
from patronage.llm.columns import (
    with_positional_names,
    checksum,
    doc_id,
    temp_column_name,
    to_utf8,
    with_struct_fields,
)
from patronage.llm.suffix_sort import BUCKET_PREFIX, SuffixSorter
from patronage.operators.skew import KeySample

BLOCK_BYTES = 2 * 2**20
SAMPLE_FRACTION = 0.01
# An anchor with more runs than this is hot. MAX_HOT_ANCHORS caps the hot anchor list at 2 MB.
CROWDED_RUNS = 1_500
MAX_HOT_ANCHORS = 2**18

# The position of a piece or span. ``version`` distinguishes different texts with the same id.
_POSITION_COLUMNS = ("doc_id", "version", "start")
_ANCHOR_SCHEMA = "anchor long, home long"
_PIECE_SCHEMA = (
    "anchor long, doc_id long, version long, start long, size long, text binary"
)
_SPAN_SCHEMA = "doc_id long, version long, start long, size long"
_RESULT_TYPE = pa.struct(
    {
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept_bytes": pa.binary(),
        "kept_text": pa.string(),
    }
)


def mark_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Mark every byte covered by a substring of ``length`` bytes that also occurs earlier.

    An earlier occurrence is in a document with a smaller id, or at a smaller offset in the same
    document. Substrings are matched against the original input, may overlap and never cross
    document boundaries. Adds these columns:

    - ``n_bytes``: the size of the text in UTF-8.
    - ``removed``: the maximal spans of marked bytes, as ``start`` and exclusive ``end``, in order.
    - ``kept_bytes``: all other bytes, concatenated.
    - ``kept_text``: those bytes as text, dropping partial characters at span boundaries.

    All rows are preserved. Null text is treated as empty, but its ``kept_text`` is null. Rows with
    a null id cannot be ordered, so they are neither deduplicated nor matched against. Rows with the
    same id and text count as one document and get the same result; different texts with the same id
    are ordered by checksum. Texts may be of any length, empty input gives empty output, and
    existing columns with the same names as the output columns are replaced.
    """
    if length < BUCKET_PREFIX:
        raise ValueError(f"Repeats must be at least {BUCKET_PREFIX} bytes long")
    join_key = _document_join_key(docs)
    versioned = docs.select(
        doc_id(), checksum().alias("version"), to_utf8().alias("text")
    )
    texts = versioned.where(col("doc_id").isNotNull()).select(
        "doc_id", join_key, "text"
    )
    hot_anchors = docs.sparkSession.sparkContext.broadcast(
        _find_hot_anchors(texts, length)
    )
    shared_anchors = (
        texts.mapInArrow(partial(_list_anchors, length, hot_anchors), _ANCHOR_SCHEMA)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_filter_shared_anchors, _ANCHOR_SCHEMA)
        .groupBy("home")
        # Sets keep anchors and spans bounded by document length, even with many duplicate rows.
        .agg(collect_set("anchor").alias("shared"))
    )

    # Both joins read all columns of this one shuffle, so Spark writes the texts only once.
    rows, columns = with_positional_names(docs, doc_id=doc_id(), version=checksum())
    text_col = columns[[name.lower() for name in docs.columns].index("text")]
    rows = rows.withColumn("home", join_key).repartition("home")

    spans = (
        rows.join(shared_anchors, "home", "left")
        # Sort so that map-side deduplication of hot pieces is deterministic across task retries.
        .sortWithinPartitions("home", "doc_id", "version")
        .withColumn(text_col, to_utf8(text_col))
        .withColumnRenamed(text_col, "text")
        .mapInArrow(partial(_cut_pieces, length, hot_anchors), _PIECE_SCHEMA)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_find_spans, length), _SPAN_SCHEMA)
        .groupBy(join_key)
        .agg(collect_set(struct("version", "start", "size")).alias("spans"))
    )
    result_col = temp_column_name()
    fields = [
        *rows.select(columns).schema,
        StructField(result_col, from_arrow_type(_RESULT_TYPE)),
    ]
    marked = (
        rows.join(spans, "home", "left")
        .withColumns(
            {
                "text": to_utf8(text_col),
                "spans": when(isnotnull("doc_id"), col("spans")),
            }
        )
        .mapInArrow(
            partial(_apply_spans, columns, text_col, result_col), StructType(fields)
        )
        .toDF(*docs.columns, result_col)
    )
    return with_struct_fields(marked, col(result_col)).drop(result_col)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Replace each text with its ``kept_text`` from ``mark_repeats``, preserving all rows."""
    input_cols = ("doc_id", "text")
    aliases = [
        name if name.lower() in input_cols else temp_column_name()
        for name in docs.columns
    ]
    marked = mark_repeats(docs.toDF(*aliases), length)
    return (
        marked.withColumn("text", col("kept_text")).select(aliases).toDF(*docs.columns)
    )


def flag_repeated_windows(texts: pa.Array, length: int) -> np.ndarray:
    """Return a mask of the windows that duplicate an earlier one, ordered by piece and offset."""
    pieces = texts.dictionary_encode()
    data, offsets = ragged_bytes(pieces.dictionary)
    window_counts = np.diff(offsets) - length + 1
    suffixes = concat_ranges(offsets[:-1], window_counts)

    sorter = SuffixSorter(data)
    is_repeat = np.ones(len(data), bool)
    for bucket in sorter.buckets(suffixes):
        is_group_start = np.append(
            True, ~sorter.share_prefix(bucket[:-1], bucket[1:], length)
        )
        is_repeat[np.minimum.reduceat(bucket, np.flatnonzero(is_group_start))] = False

    # The dictionary is ordered by first occurrence; every window of a duplicate piece is a repeat.
    codes = pieces.indices.to_numpy()
    is_original = np.repeat(
        change_mask(np.maximum.accumulate(codes)), window_counts[codes]
    )
    repeated = np.ones(len(is_original), bool)
    repeated[is_original] = is_repeat[suffixes]
    return repeated


def _document_join_key(docs: DataFrame) -> Column:
    """Build the key that joins anchors and spans back to their document.

    The key is ``doc_id``, salted with ``version`` for hot ids such as a placeholder or null.
    If two documents collide on the key, their versions differ or one of them has a null id.
    """
    hot_keys = KeySample(docs.select(doc_id()), "doc_id").hot(["doc_id"])
    salt = when(xxhash64("doc_id").isin(list(hot_keys)), col("version")).otherwise(0)
    return coalesce("doc_id", lit(0)).bitwiseXOR(salt).alias("home")


def _find_hot_anchors(texts: DataFrame, length: int) -> np.ndarray:
    sample = texts.sample(fraction=SAMPLE_FRACTION, seed=0)
    hot_anchors = (
        sample.mapInArrow(partial(_list_anchors, length, None), _ANCHOR_SCHEMA)
        .groupBy("anchor")
        .count()
        .where(col("count") > CROWDED_RUNS * SAMPLE_FRACTION)
        .orderBy(desc("count"))
        .limit(MAX_HOT_ANCHORS)
    )
    return hot_anchors.toArrow()["anchor"].to_numpy()


def _with_runs(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[tuple[pa.RecordBatch, Runs]]:
    """Yield chunks of documents with their runs, skipping null ids.

    The runs of a long document are split across several chunks.
    """
    for batch in batches:
        if batch["doc_id"].null_count:
            batch = batch.filter(batch["doc_id"].is_valid())
        for row_slice in chunk_slices(ragged_bytes(batch["text"])[1], BLOCK_BYTES):
            docs = batch[row_slice]
            runs = find_runs(*ragged_bytes(docs["text"]), length)
            for run_slice in chunk_slices(sizes_to_offsets(runs.windows), BLOCK_BYTES):
                yield docs, runs.where(run_slice)


def _isin(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    return pd.Index(values).isin(test_values)


def _list_anchors(
    length: int, crowded: Broadcast | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each run's anchor, twice if it recurs within the run, skipping hot anchors."""
    for docs, runs in _with_runs(batches, length):
        if crowded is not None:
            runs = runs.where(~_isin(runs.anchor, crowded.value))
        runs = runs.where(np.repeat(np.arange(len(runs.row)), 1 + runs.recurs))
        yield pa.record_batch(
            {"anchor": runs.anchor, "home": docs["home"].take(runs.row)}
        )


def _filter_shared_anchors(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_key(batches, ["anchor"], BLOCK_BYTES):
        is_first = change_mask(block["anchor"].to_numpy())
        yield block.filter(~(is_first & np.append(is_first[1:], True)))


def _cut_pieces(
    length: int, crowded: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the pieces of shared anchors, and those of hot anchors after map-side deduplication."""
    hot_buffer = []
    for docs, runs in _with_runs(batches, length):
        is_shared = _isin(runs.anchor, docs["shared"].flatten().to_numpy())
        yield _pieces(docs, runs.where(is_shared), length)
        if (is_hot := _isin(runs.anchor, crowded.value)).any():
            hot_buffer.append(_pieces(docs, runs.where(is_hot), length))
        if sum(pieces.nbytes for pieces in hot_buffer) >= BLOCK_BYTES:
            yield from _deduplicate_hot_pieces(pa.concat_batches(hot_buffer), length)
            hot_buffer = []
    if hot_buffer:
        yield from _deduplicate_hot_pieces(pa.concat_batches(hot_buffer), length)


def _pieces(docs: pa.RecordBatch, runs: Runs, length: int) -> pa.RecordBatch:
    sizes = runs.windows + length - 1
    return pa.record_batch(
        {
            "anchor": runs.anchor,
            "doc_id": docs["doc_id"].take(runs.row),
            "version": docs["version"].take(runs.row),
            "start": runs.start,
            "size": sizes,
            "text": substrings(docs["text"], runs.row, runs.start, sizes),
        }
    )


def _deduplicate_hot_pieces(
    pieces: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Reduce hot pieces to their repeated spans, which need no text, and first-seen windows."""
    for row_slice in chunk_slices(ragged_bytes(pieces["text"])[1], 2 * BLOCK_BYTES):
        block = _WindowBlock(pieces[row_slice], length)
        spans = block.repeated_spans()
        shuffle_keys = spans["version"].to_numpy() + spans["doc_id"].to_numpy()
        null_text = pa.nulls(len(spans), pa.binary())
        yield spans.add_column(0, "anchor", pa.array(shuffle_keys)).append_column(
            "text", null_text
        )
        yield from block.new_windows()


def _find_spans(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_key(batches, ["anchor"], BLOCK_BYTES):
        yield rows.filter(rows["text"].is_null()).select([*_POSITION_COLUMNS, "size"])
        yield _WindowBlock(
            rows.filter(rows["text"].is_valid()), length
        ).repeated_spans()


class _WindowBlock:
    """Pieces in corpus order, with a mask of the windows that duplicate an earlier one."""

    def __init__(self, pieces: pa.RecordBatch, length: int):
        sort_keys = [pieces[name].to_numpy() for name in _POSITION_COLUMNS]
        order = np.lexsort(sort_keys[::-1])
        self._pieces = pieces.take(
            order[change_mask(*(column[order] for column in sort_keys))]
        )
        self._length = length
        self._offsets = sizes_to_offsets(self._pieces["size"].to_numpy() - length + 1)
        self._repeated = flag_repeated_windows(self._pieces["text"], length)

    def repeated_spans(self) -> pa.RecordBatch:
        """Return the byte span of each group of consecutive repeated windows within a piece."""
        is_boundary = np.append(change_mask(self._repeated), True)
        is_boundary[self._offsets] = True
        bounds = np.flatnonzero(is_boundary)
        repeated = self._repeated[bounds[:-1]]
        sizes = np.diff(bounds)[repeated] + self._length - 1
        positions = self._places(*self._locate(bounds[:-1][repeated]))
        return pa.record_batch({**positions, "size": sizes})

    def new_windows(self) -> Iterator[pa.RecordBatch]:
        """Yield each first-seen window as its own piece, using its content hash as the anchor."""
        first_seen = np.flatnonzero(~self._repeated)
        for windows in np.array_split(
            first_seen, len(first_seen) * self._length // BLOCK_BYTES + 1
        ):
            piece_index, offsets = self._locate(windows)
            sizes = np.full(len(windows), self._length)
            texts = substrings(self._pieces["text"], piece_index, offsets, sizes)
            hashes = np.fromiter(map(xxh64_intdigest, texts.to_pylist()), np.uint64)
            fields = {
                **self._places(piece_index, offsets),
                "size": sizes,
                "text": texts,
            }
            yield pa.record_batch({"anchor": hashes.view(np.int64), **fields})

    def _locate(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        piece_index = find_row_indices(self._offsets, windows)
        return piece_index, windows - self._offsets[piece_index]

    def _places(
        self, piece_index: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        positions = {
            name: self._pieces[name].to_numpy()[piece_index]
            for name in _POSITION_COLUMNS
        }
        return positions | {"start": positions["start"] + offsets}


def _apply_spans(
    columns: list[str], text: str, output: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunk_slices(ragged_bytes(batch["text"])[1], BLOCK_BYTES):
            docs = batch[row_slice]
            is_null = docs[text].is_null().to_pylist()
            results = map(
                _build_result, docs["text"].to_pylist(), is_null, _merge_spans(docs)
            )
            yield docs.select(columns).append_column(
                output, pa.array(results, _RESULT_TYPE)
            )


def _merge_spans(docs: pa.RecordBatch) -> Iterator[list[tuple[int, int]]]:
    """Merge each document's overlapping or adjacent spans into maximal byte ranges."""
    version, start, size = (
        field.to_numpy() for field in docs["spans"].flatten().flatten()
    )
    row = np.repeat(
        np.arange(len(docs)), docs["spans"].value_lengths().fill_null(0).to_numpy()
    )
    matches_version = version == docs["version"].to_numpy()[row]
    # Use batch-wide offsets with a one-byte gap between documents to merge all spans in one pass.
    offsets = sizes_to_offsets(np.diff(ragged_bytes(docs["text"])[1]) + 1)
    starts = np.sort((offsets[row] + start)[matches_version])
    ends = np.sort((offsets[row] + start + size)[matches_version])
    is_span_start = starts > np.append(-1, ends)[:-1]
    starts, ends = starts[is_span_start], ends[np.roll(is_span_start, -1)]
    doc_starts = offsets[find_row_indices(offsets, starts)]
    merged = list(zip((starts - doc_starts).tolist(), (ends - doc_starts).tolist()))
    return (
        merged[first:last] for first, last in pairwise(np.searchsorted(starts, offsets))
    )


def _build_result(text: bytes, is_null: bool, removed: list[tuple[int, int]]) -> tuple:
    bounds = [0, *(bound for span in removed for bound in span), len(text)]
    kept_parts = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
    kept_text = (
        None
        if is_null
        else "".join(part.decode(errors="ignore") for part in kept_parts)
    )
    return len(text), removed, b"".join(kept_parts), kept_text

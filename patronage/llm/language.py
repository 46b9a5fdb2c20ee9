"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled texts within each partition, then aggregates by language and
hash bucket. The model is a buckets-by-languages matrix of log-probabilities, so its size is
independent of corpus size. It is broadcast, and tasks multiply it with sparse batches of counts.
"""

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, struct

from patronage.llm.arrays import (
    change_mask,
    code_points,
    map_characters,
    sizes_to_offsets,
)
from patronage.llm.columns import to_utf8, with_struct_fields
from patronage.sources.tables import write_table

UNDETERMINED = "und"
MAX_MODEL_CELLS = 2**25
# Characters per n-gram counting batch. A batch may hold many short texts or part of a long one.
TEXT_CHUNK_SIZE = 2**15

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Model holding ``log_probabilities[bucket, language]`` for n-grams up to length ``order``."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    order: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table with one row per language."""
        if not self.languages:
            raise ValueError("The model has learned no language")
        columns = {
            "lang": self.languages,
            "log_prior": self.log_priors,
            "log_probabilities": list(self.log_probabilities.T),
            "order": [self.order] * len(self.languages),
        }
        write_table(spark.createDataFrame(pa.table(columns)), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        table = spark.read.parquet(path).toArrow().sort_by("lang")
        matrix = np.column_stack(list(table["log_probabilities"].to_numpy()))
        log_priors = table["log_prior"].to_numpy()
        return cls(
            table["lang"].to_pylist(), log_priors, matrix, table["order"][0].as_py()
        )


def train(
    docs: DataFrame, order: int = 3, bucket_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Train on the full ``text`` and ``lang`` label of every document; no other column is read.

    Rows with a null or ``und`` label and texts without letters are ignored. Duplicate rows are
    counted each time. If there is no usable training data, the model has no languages.
    """
    labelled_df = docs.select(col("lang").cast("string"), to_utf8().alias("text"))
    labelled_df = labelled_df.where(col("lang") != UNDETERMINED)
    num_buckets = 2**bucket_bits
    max_labels = MAX_MODEL_CELLS // num_buckets
    labels = sorted(
        row.lang for row in labelled_df.select("lang").distinct().take(max_labels + 1)
    )
    if len(labels) > max_labels:
        raise ValueError(
            f"More than {max_labels} languages do not fit a model; lower bucket_bits"
        )
    # Each language has one cell per bucket, plus a final cell for its document count.
    shape = (len(labels), num_buckets + 1)
    label_offsets = {label: i * shape[1] for i, label in enumerate(labels)}

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_counts = np.zeros(shape, np.int64).ravel()
        for batch in batches:
            base = np.array(
                [label_offsets[label] for label in batch["lang"].to_pylist()], np.int64
            )
            has_ngrams = np.zeros(len(batch), bool)
            for rows, columns, counts in _sparse_counts(
                batch["text"], order, bucket_bits
            ):
                np.add.at(cell_counts, base[rows] + columns, counts)
                has_ngrams[rows] = True
            np.add.at(cell_counts, base[has_ngrams] + num_buckets, 1)
        nonzero_cells = np.flatnonzero(cell_counts)
        yield pa.record_batch({"cell": nonzero_cells, "n": cell_counts[nonzero_cells]})

    partial_counts_df = labelled_df.mapInArrow(count_ngrams, "cell long, n long")
    totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    count_matrix = np.zeros(shape)
    count_matrix.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    seen_labels = np.flatnonzero(count_matrix[:, -1])
    ngram_counts = count_matrix[seen_labels, :-1]
    doc_counts = count_matrix[seen_labels, -1]

    # Give zero weight to buckets unseen in training so they do not favour the rarest language.
    seen_buckets = ngram_counts.any(axis=0)
    smoothed = ngram_counts[:, seen_buckets] + smoothing
    log_probabilities = np.zeros((num_buckets, len(seen_labels)), np.float32)
    log_probabilities[seen_buckets] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    ).T
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(
        [labels[i] for i in seen_labels], log_priors, log_probabilities, order
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and a ``score`` from 0 to 1.

    Overlapping n-grams are highly correlated, so raw posteriors are nearly always 1. The score is
    the posterior after dividing log-likelihoods by the square root of the n-gram count, which gives
    noticeably lower confidence for short, mixed-language and unknown-language texts.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties go to the first language in sort order. Rows are classified independently, with
    no shuffle: duplicate rows and null ids are preserved, empty input produces empty output, and
    existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    return with_struct_fields(docs, _prediction_column(docs.sparkSession, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows that ``identify_language`` assigns to ``languages`` with at least ``min_score``.

    By default, all of the model's languages are allowed. Null texts and texts without letters are
    always dropped. If the model has no languages, all other rows are kept. Columns are unchanged.
    """
    if not model.languages:
        return docs.where(col("text").cast("string").rlike(r"\p{L}"))
    prediction = _prediction_column(docs.sparkSession, model)
    allowlist = model.languages if languages is None else list(languages)
    return docs.where(
        prediction["lang_pred"].isin(allowlist) & (prediction["score"] >= min_score)
    )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    broadcast_log_probs = spark.sparkContext.broadcast(model.log_probabilities)
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    order = model.order
    bucket_bits = len(model.log_probabilities).bit_length() - 1

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        log_likelihoods = np.tile(log_priors, (len(texts), 1))
        num_ngrams = np.zeros(len(texts))
        for rows, columns, counts in _sparse_counts(texts, order, bucket_bits):
            starts = np.flatnonzero(change_mask(rows))
            terms = broadcast_log_probs.value.take(columns, axis=0).T * counts
            log_likelihoods[rows[starts]] += np.add.reduceat(terms, starts, axis=1).T
            num_ngrams[rows[starts]] += np.add.reduceat(counts, starts)
        margins = log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        scores = 1 / np.exp(margins / np.sqrt(np.maximum(num_ngrams, 1))[:, None]).sum(
            axis=1
        )
        label_indices = np.where(
            num_ngrams > 0, log_likelihoods.argmax(axis=1), len(labels) - 1
        )
        fields = [
            pa.array(labels).take(label_indices),
            np.where(num_ngrams > 0, scores, 0.0),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    return predict(to_utf8())


def _sparse_counts(
    texts: pa.Array, order: int, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of the texts-by-buckets n-gram count matrix in COO format, sorted by row."""
    for row_indices, chunks in _iter_overlapping_chunks(texts, order):
        symbols = map_characters(
            code_points("".join(chunks)), _normalize_character, np.uint32
        )
        sizes = np.array([len(chunk) for chunk in chunks])
        # A chunk's trailing overlap only completes earlier n-grams and never starts new ones.
        is_start = np.ones(len(symbols), bool)
        is_start[(sizes_to_offsets(sizes)[1:, None] - np.arange(1, order)).ravel()] = (
            False
        )
        cell_dtype = np.min_scalar_type(len(chunks) << bucket_bits)
        row_offsets = np.repeat(
            np.arange(len(chunks), dtype=cell_dtype) << bucket_bits, sizes
        )

        hashes = np.zeros_like(symbols)
        has_letter = np.zeros(len(symbols), bool)
        cells = []
        for shift in range(order):
            shifted_symbols = np.roll(symbols, -shift)
            hashes = ((hashes ^ (hashes >> 15)) + shifted_symbols) * _HASH_MULTIPLIER
            has_letter |= shifted_symbols != _SPACE
            cells.append(
                (row_offsets | (hashes >> (32 - bucket_bits)))[is_start & has_letter]
            )
        cells = np.sort(np.concatenate(cells))
        if len(cells):
            starts = np.flatnonzero(change_mask(cells))
            unique_cells = cells[starts].astype(np.int64)
            rows = np.array(row_indices)[unique_cells >> bucket_bits]
            yield rows, unique_cells & (2**bucket_bits - 1), np.diff(
                starts, append=len(cells)
            )


def _iter_overlapping_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[list[int], list[str]]]:
    """Yield batches of row indices and overlapping text chunks, skipping texts without letters.

    Each row appears at most once per batch.
    """
    row_indices, chunks, batch_chars = [], [], 0
    for row_index, value in enumerate(texts):
        text = value.as_py().decode()
        if not any(map(str.isalpha, text)):
            continue
        padded = " " + text + " " * (order - 1)
        for start in range(0, len(text) + 1, TEXT_CHUNK_SIZE):
            row_indices.append(row_index)
            chunks.append(padded[start : start + TEXT_CHUNK_SIZE + order - 1])
            batch_chars += len(chunks[-1])
            if batch_chars >= TEXT_CHUNK_SIZE:
                yield row_indices, chunks
                row_indices, chunks, batch_chars = [], [], 0
    if chunks:
        yield row_indices, chunks


def _normalize_character(character: str) -> int:
    """Return the lowercase code point for letters and combining marks, or a space otherwise."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )

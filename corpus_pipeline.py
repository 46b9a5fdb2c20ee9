"""Four-stage pipeline that converts raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir)`` that processes the previous stage's full output.
Every stage except the last returns documents with the same columns as its input. ``run``
materializes each result as Parquet in the shared scratch directory, so losing an executor never
triggers recomputation of a completed stage.

All stages accept empty input. See the operator docstrings for how null and duplicate ids are
handled. Columns that a stage does not reference pass through unchanged, including nulls.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from patronage.llm import language, packing, repeats, simhash
from patronage.llm.queries import piece_manifest, read_documents, read_vocabulary
from patronage.session import get_session
from patronage.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the document labels and drop unrecognized texts.

    A text is dropped if it is null, contains no letters, or has no confident language match.
    A null or incorrect ``lang`` alone does not cause a document to be dropped.
    """
    return language.filter_by_language(docs, language.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest id per near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 100+ bytes that duplicate earlier text and recompute ``n_chars``.

    Documents whose text is null or empty, before or after removal, are dropped.
    """
    cleaned = repeats.remove_repeats(docs, length=100).where(col("text") != "")
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 1,024-token sequences; return one row of ids per piece."""
    return piece_manifest(packing.pack_documents(docs, read_vocabulary()), "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in the folder ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(get_session(), args.input).write.parquet(args.output)

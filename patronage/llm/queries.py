"""Queries that run the operators with production settings, each taking ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang) and ``embeddings.parquet`` (vec_id,
embedding). Every query processes its whole table. Large outputs, such as token ids and cleaned
texts, are reported as a size and a digest, which is enough to audit or compare two runs.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    expr,
    flatten,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from patronage.llm import (
    bpe,
    language,
    licenses,
    packing,
    repeats,
    search,
    sharding,
    simhash,
)
from patronage.llm.columns import checksum
from patronage.sources.scratch import output_folder

VOCABULARY_FILE = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise ValueError(
            f"Pass the folder of {VOCABULARY_FILE}, or name it in TOKENIZER_DIR"
        )
    return bpe.Vocabulary.from_file(os.path.join(vocabulary_dir, VOCABULARY_FILE))


def assign_balanced_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 40
) -> DataFrame:
    """Assign each document a shard and a ``slot``, its zero-based position in that shard.

    Shards are balanced by bytes. The shard map is stored in ``output_dir`` and updated by later
    runs. Documents are hashed by id and checksum, so null or duplicate ids do not cause skew.
    """
    records = read_documents(spark, data_dir).select(
        "doc_id", sharding.record_size().alias("size"), checksum().alias("text_crc32")
    )
    loads = sharding.measure_slot_loads(
        records, col("size"), key=["doc_id", "text_crc32"]
    )
    shard_map_dir = f"{output_folder(spark, output_dir)}/shard_map"
    shard_map = sharding.update_shard_map(spark, shard_map_dir, loads, shards)
    return sharding.assign(records, shard_map, loads, ties=["size"]).select(
        *records.columns,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(shard_map.version).alias("map_version"),
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by quantised inner product for each id divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", search.quantize(col("embedding"), scale=256).alias("embedding")
    )
    return search.top_k(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` of training as a test set."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", coalesce(held_out, lit(False)).alias("held_out")
    )
    model = language.train(docs.where(~col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = read_vocabulary(tokenizer_dir)
    encoded = bpe.encode(read_documents(spark, data_dir), vocabulary, as_bytes=True)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        expr(f"octet_length(ids) DIV {bpe.ID_TYPE.itemsize}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


COMMON_LICENSE_NAMES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), labelled AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER ahead = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER ahead = 'public'
            AND lead(word, 2) OVER ahead = 'license' THEN 'gpl' END AS label
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN labelled USING (doc_id)
GROUP BY ALL
"""


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences and terms. The *base* columns cover only ``COMMON_NAMES``."""
    scanned = licenses.scan_licenses(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    base = F.filter(
        "findings", lambda finding: finding["matched"].isin(*licenses.COMMON_NAMES)
    )
    base_labels = sort_array(array_distinct(flatten(base["labels"])))
    tags = F.filter("findings", lambda finding: finding["kind"] == "tag")
    return scanned.select(
        "doc_id",
        "n_words",
        size(base).cast("long").alias("n_base"),
        array_min(base["word"]).alias("first_word"),
        array_max(base["word"]).alias("last_word"),
        array_join(base_labels, ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        "terms",
        array_join(array_distinct(tags["matched"]), "; ").alias("expressions"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    pieces = packing.pack_documents(
        read_documents(spark, data_dir), read_vocabulary(tokenizer_dir)
    )
    return piece_manifest(pieces)


def piece_manifest(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each piece's metadata and token id checksum, followed by ``extra_cols``."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    docs = read_documents(spark, data_dir)
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's removed repeats of 100+ bytes, with a digest of the retained bytes."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return repeats.mark_repeats(docs, length=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )

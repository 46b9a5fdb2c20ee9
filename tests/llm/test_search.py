import math
import random

import pytest
from pyspark.sql.functions import col

from patronage.llm import queries, search
from tests.compare import assert_same_rows
from tests.llm.corpora import run_sql, add_conflicting_columns


def create_embeddings_df(spark, rows, element_type="long"):
    return spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>"
    ).coalesce(2)


def brute_force_knn(vectors: dict[int, list], k: int) -> list[tuple]:
    neighbors = []
    for query_id, query_vector in vectors.items():
        neg_scores = [
            (-sum(x * y for x, y in zip(query_vector, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return neighbors


def test_nearest_vectors_match_sql_on_sample_embeddings(spark, sample_dir):
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert result_df.schema.toDDL().replace(" NOT NULL", "") == (
        "query_id BIGINT,rank INT,vec_id BIGINT,score BIGINT"
    )
    assert_same_rows(result_df, run_sql(queries.NEAREST_VECTORS_SQL, sample_dir))


def test_tie_breaking_is_consistent_across_tiles_and_merge_levels(spark):
    rng = random.Random(0)
    vectors = {vec_id: rng.choices([-1, 0, 1], k=3) for vec_id in range(-20, 100)}
    embeddings_df = create_embeddings_df(spark, list(vectors.items()))
    result_df = search.top_k(
        embeddings_df, embeddings_df, 4, block_size=50, shard_size=25, fan_in=2
    )
    assert_same_rows(result_df, brute_force_knn(vectors, 4))


def test_tile_shape_depends_on_vector_dimension_and_core_count():
    assert search.tile_shape(10**8, 10**10, 64, cores=8_000) == (65_536, 65_536)
    assert search.tile_shape(10**8, 10**10, 4_096, cores=8_000) == (1_024, 1_024)
    assert search.tile_shape(1_000, 160_000, 64, cores=8)[1] == 20_000
    assert (
        search.tile_shape(1_000, 160_000, 64, cores=8_000)[1] == search.SMALL_SHARD_SIZE
    )


def test_memory_limited_tiles_do_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(search, "VALUES_PER_SIDE", 300)
    rng = random.Random(1)
    vectors = {
        vec_id: rng.choices(range(-3, 4), k=rng.randint(0, 9)) for vec_id in range(60)
    }
    embeddings_df = create_embeddings_df(spark, list(vectors.items()))
    assert_same_rows(
        search.top_k(embeddings_df, embeddings_df, 3), brute_force_knn(vectors, 3)
    )


def test_shard_is_not_padded_to_oversized_candidate(spark):
    """Padding these candidates to the longest vector would require 64 GB."""
    tail_expr = "concat(array_repeat(1L, 1000000), array(IF(id = 7999, NULL, 1L)))"
    embedding_expr = (
        f"concat(array(id, 1L), IF(id < 7998, array(), {tail_expr})) AS embedding"
    )
    candidates_df = spark.range(8_000).selectExpr("id AS vec_id", embedding_expr)
    result_df = search.top_k(
        create_embeddings_df(spark, [(-1, [2, 1, 5])]), candidates_df, 2
    )
    assert_same_rows(
        result_df, [(-1, 1, 7_998, 2 * 7_998 + 6), (-1, 2, 7_997, 2 * 7_997 + 1)]
    )


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    valid_vectors = {1: [1.0, 2.0], 2: [0.5], 3: [], 4: [-1.0, 0.25, 9.0]}
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf, 1.0]),
    ]
    duplicate_id_rows = [(1, [1.0, 2.0]), (2, [7.0])]
    embeddings_df = create_embeddings_df(
        spark, [*valid_vectors.items(), *invalid_rows, *duplicate_id_rows], "float"
    )
    embeddings_df = add_conflicting_columns(
        embeddings_df, "block shard score rank query_id best"
    )
    assert_same_rows(
        search.top_k(embeddings_df, embeddings_df), brute_force_knn(valid_vectors, 5)
    )

    quantized_df = embeddings_df.withColumn(
        "embedding", search.quantize(col("embedding"), 3)
    )
    quantized_vectors = {
        vec_id: [math.floor(3 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    assert_same_rows(
        search.top_k(quantized_df, quantized_df), brute_force_knn(quantized_vectors, 5)
    )


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    query_df = create_embeddings_df(spark, [(0, [2**30 + 1, 1])])
    candidates_df = create_embeddings_df(
        spark, [(0, [2**30, 0]), (1, [2**30, 1]), (2, [2**62, 0])]
    )
    base_score = (2**30 + 1) * 2**30
    assert_same_rows(
        search.top_k(query_df, candidates_df, exclude_own_id=False),
        [(0, 1, 2, 2**63 - 1), (0, 2, 1, base_score + 1), (0, 3, 0, base_score)],
    )


@pytest.mark.parametrize(
    "left, right", [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])],) * 2]
)
def test_empty_input_or_self_match_returns_no_rows(spark, left, right):
    assert (
        search.top_k(
            create_embeddings_df(spark, left), create_embeddings_df(spark, right)
        ).collect()
        == []
    )

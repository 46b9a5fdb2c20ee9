"""Test the distributed operators against brute-force reference implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    sort_array,
    spark_partition_id,
)

from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from patronage.operators import components, cooccurrence, quantiles, ranking, skew
from patronage.operators.frames import literal_dataframe
from patronage.operators.ranking import add_running_totals, top_per_group
from patronage.operators.sets import find_similar_sets
from patronage.plans import estimates
from patronage.plans.purchases import find_purchases
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def shuffling(spark):
    """A session with auto-broadcast and AQE disabled, to mimic the shuffles of large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def eager_to_split(monkeypatch):
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 0.5)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 10)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(shuffling, eager_to_split, how):
    left_keys = (
        ["hot"] * 200 + [None] * 100 + ["hot and unmatched"] * 100 + list("abcde")
    )
    left_df = literal_dataframe(shuffling, enumerate(left_keys), "n int, key string")
    right_keys = ["hot", "hot", None, "a", "z"]
    right_df = literal_dataframe(shuffling, enumerate(right_keys), "m int, key string")
    joined_df = skew.skew_join(left_df, right_df, "key", how, spread_by="n")
    assert "_piece" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))


def test_skew_join_balances_hot_key_across_partitions(shuffling):
    left_df = shuffling.range(2_000_000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS key"
    )
    right_df = shuffling.range(2_000_000).toDF("key")
    joined_df = skew.skew_join(left_df, right_df, "key", spread_by="id")
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_000_000
    assert max(partition_sizes) < 2 * np.mean(partition_sizes)


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew.skew_join(spark.range(1), spark.range(1), "id", "full", spread_by="id")


def test_key_sample_is_reusable_across_join_keys(shuffling, eager_to_split):
    df = shuffling.range(400).selectExpr(
        "least(id, 200) AS a", "greatest(id, 300) AS b"
    )
    sample = skew.KeySample(df, "a", "b")
    (salt_buckets_a,), (salt_buckets_b,) = (sample.hot([key]).values() for key in "ab")
    assert 1 < salt_buckets_a < salt_buckets_b


def test_exact_quantiles_match_numpy(shuffling):
    rng = random.Random(0)
    groups = {
        "example": [1, 2, 3, 10],
        "single": [7],
        "hot": [5] * 400 + [rng.randrange(1000) for _ in range(300)],
        "wide": [rng.randrange(-(10**11), 10**11) / 100 for _ in range(501)],
        "dense": [10**6 + cents / 100 for cents in range(302)],
    }
    rows = [
        (name, *pair)
        for name, values in groups.items()
        for pair in Counter(values).items()
    ]
    rows += [("single", None, 3), ("single", 9, 0), ("only nulls", None, 1)]
    counts_df = literal_dataframe(
        shuffling, rows, "name string, x decimal(20,2), copies bigint"
    )
    percentiles = {f"p{percent}": percent for percent in (0, 25, 50, 75, 90, 100)}
    result_df = quantiles.exact_quantiles(
        counts_df, "x", "copies", ["name"], percentiles
    )
    assert_same_rows(
        [(name, n, *map(float, actual)) for name, n, *actual in result_df.collect()],
        [
            (name, len(values), *np.percentile(values, list(percentiles.values())))
            for name, values in groups.items()
        ],
    )


def test_running_totals_continue_across_range_partitions(shuffling):
    rng = random.Random(0)
    rows = [
        (rng.choice("aab"), rng.choice([5, 5, rng.randrange(-9, 99)]), n)
        for n in range(600)
    ]
    result_df = add_running_totals(
        literal_dataframe(shuffling, rows, "name string, x int, n int"),
        by=["name"],
        order=[desc("x"), "n"],
        sums={"rank": lit(1), "so_far": col("x")},
    )
    expected = []
    for name in "ab":
        group = sorted(
            (row for row in rows if row[0] == name), key=lambda row: (-row[1], row[2])
        )
        sums = list(accumulate(x for _, x, _ in group))
        expected += [
            (*row, i + 1, sums[i], len(group), sums[-1]) for i, row in enumerate(group)
        ]
    assert_same_rows(result_df, expected)


def test_running_sums_split_only_skewed_group_across_partitions(shuffling, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 100)
    df = shuffling.range(9_000).selectExpr(
        "id", "IF(id < 3000, -1, id div 10) AS name", "IF(id < 3000, 3000, 10) AS size"
    )
    ranked_df = ranking.add_skew_aware_running_sums(
        df, ["name"], ["id"], {"rank": lit(1)}, size="size", largest=3_000
    )
    rows = ranked_df.withColumn("task", spark_partition_id()).collect()
    assert sorted((row.id, row.rank) for row in rows) == [
        (n, n + 1 if n < 3_000 else n % 10 + 1) for n in range(9_000)
    ]
    partitions_per_group = Counter(
        name for name, _ in {(row.name, row.task) for row in rows}
    )
    assert partitions_per_group.pop(-1) > 2 and set(partitions_per_group.values()) == {
        1
    }


def test_top_per_group_applies_limit_before_shuffle(shuffling):
    df = shuffling.range(1000).selectExpr("id % 2 AS parity", "id")
    top_df = top_per_group(df, ["parity"], [desc("id")], 2, "rank")
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert collect_sorted_rows(top_df) == [
        (0, 996, 2),
        (0, 998, 1),
        (1, 997, 2),
        (1, 999, 1),
    ]


def test_connected_components_of_chain_star_and_isolated_pair(shuffling, monkeypatch):
    iterations = []
    least_neighbours = components._least_neighbours
    monkeypatch.setattr(
        components,
        "_least_neighbours",
        lambda edges, seed: iterations.append(seed) or least_neighbours(edges, seed),
    )
    chain = [f"c{n:04}" for n in range(1000)]
    leaves = [f"leaf{n}" for n in range(500)]
    edges = [*zip(chain, chain[1:]), *(("hub", leaf) for leaf in leaves)]
    edges += [("x", "y"), ("y", "x"), ("alone", "alone")]
    result_df = components.connected_components(
        literal_dataframe(shuffling, edges, "a string, b string")
    )
    members = (
        result_df.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in members) == [
        chain,
        sorted(["hub", *leaves]),
        ["x", "y"],
    ]
    assert len(iterations) <= 15


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_with_many_large_baskets(shuffling, monkeypatch, min_baskets):
    monkeypatch.setattr(cooccurrence, "BLOCK_SIZE", 3)
    rng = random.Random(min_baskets)
    baskets = [
        rng.sample(range(60), rng.choice([1, 2, 3, 4, 9, 40])) for _ in range(40)
    ]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    support = Counter(item for _, item in rows)
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    basket_items_df = literal_dataframe(shuffling, rows, "basket int, item int")
    assert_same_rows(
        cooccurrence.frequent_pairs(basket_items_df, min_baskets),
        [
            (a, b, count, support[a], support[b], len(baskets))
            for (a, b), count in pair_counts.items()
            if count >= min_baskets
        ],
    )


def test_frequent_pairs_avoids_expanding_two_oversized_baskets(spark):
    """Expanding both baskets would yield ten billion pairs. Each item is also in one two-item basket."""
    basket_expr = "explode(array(-1, -2, id div 2)) AS basket"
    pairs_df = cooccurrence.frequent_pairs(
        spark.range(100_000).selectExpr(basket_expr, "id AS item"), 3
    )
    assert collect_sorted_rows(pairs_df.groupBy(expr("b - a"), "baskets").count()) == [
        (1, 3, 50_000)
    ]


def test_most_frequent_counts_low_frequency_values(spark):
    account_expr = (
        "IF(id % 10000 < 9, 'rare' || id % 10000, IF(id % 4 = 0, 'guest', string(id)))"
    )
    top_df = estimates.most_frequent(
        {"account": spark.range(3_000_000).selectExpr(account_expr)}
    )
    expected = [("guest", 749_100), *((f"rare{i}", 300) for i in range(9))]
    assert collect_sorted_rows(top_df) == [
        ("account", n, *row, 3_000_000) for n, row in enumerate(expected, 1)
    ]


@pytest.mark.parametrize(
    "threshold, min_shared", [(Fraction(1, 2), 2), (Fraction(2, 7), 1)]
)
@pytest.mark.parametrize("rows_per_task", [5, ranking.ROWS_PER_TASK])
def test_similar_sets_match_brute_force_jaccard(
    spark, monkeypatch, rows_per_task, threshold, min_shared
):
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", rows_per_task)
    rng = random.Random(0)
    sets = [
        {int(rng.expovariate(0.2)) for _ in range(rng.randint(1, 14))}
        for _ in range(120)
    ]
    rows = [
        (n, len(members), n < 70, element)
        for n, members in enumerate(sets)
        for element in members
    ]
    elements_df = literal_dataframe(
        spark, rows, "set int, size int, is_left boolean, element int"
    )
    pairs = [
        (a, b, sets[a] & sets[b], sets[a] | sets[b])
        for a in range(70)
        for b in range(70, 120)
    ]
    assert_same_rows(
        find_similar_sets(elements_df, threshold, min_shared),
        [
            (a, b, len(intersection), len(union))
            for a, b, intersection, union in pairs
            if len(intersection) >= max(min_shared, threshold * len(union))
        ],
    )


def test_multiple_large_shared_orders_avoid_join_fan_out(spark):
    """Twenty orders have 1,000 customers and 1,000 products each; adjacent orders share half their products."""
    df = spark.range(20_000).selectExpr("string(id div 1000) AS order_id", "id")
    products_df = df.selectExpr(
        "order_id", "string(id - id div 1000 * 500) AS product_id"
    )
    purchases = find_purchases(
        df.selectExpr("order_id", f"string(id) AS {CUSTOMER_UNIQUE_ID}"), products_df
    )
    assert (purchases.own.count(), purchases.shared.count()) == (0, 20_000)
    assert collect_sorted_rows(purchases.buyers().groupBy("buyers").count()) == [
        (1_000, 1_000),
        (2_000, 9_500),
    ]


def test_large_shared_order_avoids_join_fan_out(spark):
    """100,000 customers share one order of 100,000 products, and each also has an individual order."""
    order_id_expr = "explode(array('placeholder', string(id))) AS order_id"
    df = spark.range(100_000).selectExpr(order_id_expr, "string(id) AS name")
    fact = df.selectExpr(
        "order_id",
        f"name AS {CUSTOMER_UNIQUE_ID}",
        f"localtimestamp() AS {PURCHASED_AT}",
    )
    extra_df = literal_dataframe(
        spark, [("7", "extra")], "order_id string, product_id string"
    )
    products_df = df.toDF("order_id", "product_id").union(extra_df)
    buyers_df = find_purchases(fact, products_df).buyers()
    assert collect_sorted_rows(buyers_df.groupBy("buyers").count()) == [
        (1, 1),
        (100_000, 100_000),
    ]

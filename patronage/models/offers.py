"""Recommend the bestselling products in each customer's preference cluster.

Clusters (the ``taste`` column) are mixture model components, fitted by hard EM: count each product's
buyers per cluster, then assign each customer to the cluster that maximizes the likelihood of their
products. All purchases are used and no pairs are generated, so the cost is linear even for shared
accounts. Log-likelihood ratios are summed as integers, so results do not depend on partitioning.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from patronage.columns import CUSTOMER_UNIQUE_ID
from patronage.functions.money import total
from patronage.operators.keys import ShortKeys
from patronage.operators.ranking import (
    add_skew_aware_running_sums,
    add_running_totals,
    top_per_group,
)
from patronage.operators.skew import skew_join
from patronage.plans.purchases import NO_BUYER_GROUP, Purchases
from patronage.sources.scratch import materialize, materialize_with_metrics

NUM_OFFERS = 10
# The overall population, used as the fallback when no cluster fits a customer better.
DEFAULT_PREFERENCE = 0

# Fixed-point scale for log-likelihoods.
_UNIT = 10**6
# Long rank sequences are generated in chunks of this size to bound array length.
_STEP = 1_000
# Number of top ranks broadcast per cluster. Customers who need more fall back to a join on rank.
TOP_RANKS = 1_000


@dataclass(frozen=True)
class OfferModel:
    """Product scores (``evidence``) for each non-default cluster, and rankings for every cluster.

    ``rankings`` has ``taste``, ``place`` and ``product_id``, and lists all products per cluster.
    """

    evidence: DataFrame
    rankings: DataFrame

    @classmethod
    def fit(
        cls,
        purchases: Purchases,
        tastes: int = 32,
        passes: int = 3,
        prior: float = 100.0,
        products: ShortKeys | None = None,
    ) -> "OfferModel":
        """Fit ``tastes`` clusters, each seeded with the buyers of one bestseller.

        Each cluster is smoothed with ``prior`` pseudo-counts from the overall distribution, so
        small clusters do not give unseen products zero probability. If ``purchases`` uses the
        short keys of ``products``, the model still outputs, and breaks ties by, the original ids.
        """

        def restore_ids(df: DataFrame) -> DataFrame:
            return products.restore(df) if products else df

        cluster_ids = range(1, tastes + 1)
        overall_df = materialize(
            purchases.buyers().withColumn("taste", lit(DEFAULT_PREFERENCE))
        )
        keyed_df = restore_ids(overall_df.withColumn("key", col("product_id")))
        seeds = [
            row.key
            for row in keyed_df.orderBy(desc("buyers"), "product_id").take(tastes)
        ]
        # Buyers of several seed products start in the cluster of the least popular one.
        seed_rank = array_position(lit(seeds), col("product_id")) if seeds else lit(0)
        evidence_df = overall_df.where(seed_rank > 0).select(
            "product_id",
            *(when(seed_rank == n, n).alias(f"evidence_{n}") for n in cluster_ids),
        )
        for _ in range(passes):
            customers_df = _with_preference(purchases, evidence_df).select(
                CUSTOMER_UNIQUE_ID, "taste"
            )
            shares_df = _compute_purchase_shares(
                overall_df.unionByName(purchases.buyers(customers_df)), tastes, prior
            )
            evidence_df = shares_df.selectExpr(
                "product_id",
                *(
                    f"bigint(ln(share[{n}] / share[0]) * {_UNIT}) AS evidence_{n}"
                    for n in cluster_ids
                ),
            )
        return cls(restore_ids(evidence_df), _rank_products(restore_ids(shares_df)))

    def shortened(self, products: ShortKeys) -> "OfferModel":
        """Return a copy of the model with product ids replaced by the short keys of ``products``."""
        return OfferModel(
            products.shorten(self.evidence), products.shorten(self.rankings)
        )

    def without_tastes(self) -> "OfferModel":
        """Return a popularity baseline that recommends the overall bestsellers to everyone."""
        return OfferModel(self.evidence.select("product_id"), self.rankings)

    def recommend(
        self, purchases: Purchases, num_offers: int = NUM_OFFERS
    ) -> DataFrame:
        """Return the top unpurchased products for each customer with a purchase, ranked from 1.

        After excluding their buyer group's products, a customer with n products of their own has
        at least ``num_offers`` candidates in the top n + ``num_offers``, so only those are read.
        """
        can_broadcast = (col("crowd") == NO_BUYER_GROUP) & (
            col("own") + num_offers <= TOP_RANKS
        )
        customers_df, metrics = materialize_with_metrics(
            _with_preference(purchases, self.evidence),
            most=F.max(when(~can_broadcast, col("own"))),
        )
        offers_df = self._from_top(
            customers_df.where(can_broadcast), purchases.own, num_offers
        )
        if metrics["most"] is None:
            return offers_df
        fallback_df = self._by_place(
            customers_df.where(~can_broadcast), purchases, num_offers, metrics["most"]
        )
        return offers_df.unionByName(fallback_df)

    def _from_top(
        self, customers_df: DataFrame, owned_df: DataFrame, num_offers: int
    ) -> DataFrame:
        """Recommend from broadcast rankings for customers with few products, using one row each."""
        sorted_products = sort_array(collect_list(struct("place", "product_id")))[
            "product_id"
        ]
        top_by_cluster = self.rankings.where(col("place") <= TOP_RANKS).groupBy("taste")
        unpurchased = expr(
            f"array_except(slice(top, 1, size(owned) + {num_offers}), owned)"
        )
        return (
            skew_join(
                owned_df,
                customers_df.select(CUSTOMER_UNIQUE_ID, "taste"),
                CUSTOMER_UNIQUE_ID,
                spread_by="product_id",
            )
            .groupBy(CUSTOMER_UNIQUE_ID, "taste")
            .agg(collect_list("product_id").alias("owned"))
            .join(broadcast(top_by_cluster.agg(sorted_products.alias("top"))), "taste")
            .select(CUSTOMER_UNIQUE_ID, posexplode(F.slice(unpurchased, 1, num_offers)))
            .selectExpr(
                CUSTOMER_UNIQUE_ID, "pos + 1 AS offer_rank", "col AS product_id"
            )
        )

    def _by_place(
        self,
        customers_df: DataFrame,
        purchases: Purchases,
        num_offers: int,
        max_owned: int,
    ) -> DataFrame:
        """Recommend for customers with any number of products, using one row per rank."""
        top_df = self.rankings.where(col("place") <= max_owned + num_offers)
        rankings_df = top_df.withColumn("crowd", lit(NO_BUYER_GROUP))
        if purchases.shared is not None:
            rankings_df = rankings_df.unionByName(
                self._unbought(customers_df, purchases.shared, num_offers)
            )
        exploded_df = _explode_ranks(customers_df, col("own") + num_offers)
        candidates_df = skew_join(
            exploded_df,
            rankings_df,
            ["crowd", "taste", "place"],
            spread_by=CUSTOMER_UNIQUE_ID,
        )
        unpurchased_df = candidates_df.join(
            purchases.own, [CUSTOMER_UNIQUE_ID, "product_id"], "left_anti"
        )
        ranked_df = top_per_group(
            unpurchased_df, [CUSTOMER_UNIQUE_ID], ["place"], num_offers, "offer_rank"
        )
        return ranked_df.select(CUSTOMER_UNIQUE_ID, "offer_rank", "product_id")

    def _unbought(
        self, customers_df: DataFrame, shared_df: DataFrame, num_offers: int
    ) -> DataFrame:
        """Re-rank the top products per buyer group and cluster, excluding the group's purchases."""
        group_cols = ["crowd", "taste"]
        max_owned_df = customers_df.groupBy(*group_cols).agg(F.max("own").alias("own"))
        counts_df = max_owned_df.join(shared_df.groupBy("crowd").count(), "crowd")
        depths_df, metrics = materialize_with_metrics(
            counts_df.select(
                *group_cols, (col("count") + col("own") + num_offers).alias("depth")
            ),
            deepest=F.max("depth"),
        )
        exploded_df = _explode_ranks(depths_df, col("depth"))
        candidates_df = skew_join(
            exploded_df, self.rankings, ["taste", "place"], spread_by="crowd"
        )
        unpurchased_df = candidates_df.join(
            shared_df, ["crowd", "product_id"], "left_anti"
        )
        reranked_df = add_skew_aware_running_sums(
            unpurchased_df,
            group_cols,
            ["place"],
            {"rank": lit(1)},
            size="depth",
            largest=metrics["deepest"],
        )
        return reranked_df.select(*group_cols, col("rank").alias("place"), "product_id")


def _with_preference(purchases: Purchases, evidence_df: DataFrame) -> DataFrame:
    """Return each customer's ``crowd``, ``own`` product count and highest-scoring ``taste``."""
    evidence_cols = evidence_df.drop("product_id").columns
    scores = array(lit(0).cast("bigint"), *evidence_cols)
    best_cluster = (array_position(scores, array_max(scores)) - 1).cast("int")
    customers_df = purchases.sum_per_person(evidence_df, evidence_cols)
    return customers_df.select(
        CUSTOMER_UNIQUE_ID, "crowd", "own", best_cluster.alias("taste")
    )


def _compute_purchase_shares(
    buyers_df: DataFrame, tastes: int, prior: float
) -> DataFrame:
    """Compute each product's smoothed ``share`` of purchases, as an array indexed by cluster."""
    count_cols = [f"buyers_{cluster_id}" for cluster_id in range(tastes + 1)]
    cluster_aggs = [
        total(when(col("taste") == cluster_id, col("buyers"))).alias(name)
        for cluster_id, name in enumerate(count_cols)
    ]
    counts_df, totals = materialize_with_metrics(
        buyers_df.groupBy("product_id").agg(*cluster_aggs),
        **{name: total(name) for name in count_cols},
    )
    overall_share = f"double({count_cols[DEFAULT_PREFERENCE]}) / {max(1, totals[count_cols[DEFAULT_PREFERENCE]])}"
    shares = [
        f"({name} + {prior} * {overall_share}) / {totals[name] + prior}"
        for name in count_cols
    ]
    return counts_df.selectExpr("product_id", f"array({', '.join(shares)}) AS share")


def _rank_products(shares_df: DataFrame) -> DataFrame:
    """Rank products within each cluster as ``place``. Ids are indexed once and sorted as integers."""
    indexed_df = materialize(
        add_running_totals(shares_df, [], ["product_id"], {"number": lit(1)})
    )
    exploded_df = indexed_df.select(
        "number", posexplode("share").alias("taste", "share")
    )
    ranked_df = add_running_totals(
        exploded_df, ["taste"], [desc("share"), "number"], {"place": lit(1)}
    )
    return ranked_df.join(indexed_df, "number").select("taste", "place", "product_id")


def _explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Explode each row into one row per ``place`` from 1 to ``max_rank``."""
    chunks_df = df.withColumn("start", explode(sequence(lit(1), max_rank, lit(_STEP))))
    ranks = sequence("start", least(max_rank, col("start") + _STEP - 1))
    return chunks_df.select(*df.columns, explode(ranks).alias("place"))

"""Identity resolution: link unique customer ids that share records and are likely one person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from patronage.columns import CUSTOMER_UNIQUE_ID, RFM_COLUMNS
from patronage.operators.components import connected_components
from patronage.operators.skew import skew_join
from patronage.plans import rfm
from patronage.plans.cleaning import select_customer_columns
from patronage.plans.fact import filter_identified
from patronage.sources.scratch import materialize


def identity_groups(customers: DataFrame) -> DataFrame:
    """Label each customer with the minimum id and the size of their connected component.

    Customers sharing a record get an edge only to that record's minimum unique id, which gives the
    same components as linking all pairs. Most customers share no record and skip the graph steps.
    """
    id_pairs = filter_identified(select_customer_columns(customers)).select(
        "customer_id", CUSTOMER_UNIQUE_ID
    )
    distinct_pairs = materialize(id_pairs.distinct())
    shared_records = (
        distinct_pairs.where(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(CUSTOMER_UNIQUE_ID).alias("a"), count("*").alias("people"))
        .where("people > 1")
    )
    edges = skew_join(
        distinct_pairs, shared_records, "customer_id", spread_by=CUSTOMER_UNIQUE_ID
    )
    components = materialize(
        connected_components(edges.select("a", col(CUSTOMER_UNIQUE_ID).alias("b")))
    )

    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    members = skew_join(components, groups, "component", spread_by="node")
    return (
        distinct_pairs.select(CUSTOMER_UNIQUE_ID)
        .distinct()
        .join(
            members.withColumnRenamed("node", CUSTOMER_UNIQUE_ID),
            CUSTOMER_UNIQUE_ID,
            "left",
        )
        .select(
            CUSTOMER_UNIQUE_ID,
            coalesce("group_id", CUSTOMER_UNIQUE_ID).alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def score_merged(fact: DataFrame, groups: DataFrame) -> DataFrame:
    """Score each group from ``identity_groups`` as a single customer, keyed by ``group_id``.

    ``merged_people`` counts the members that have orders.
    """
    totals, snapshot = rfm.with_snapshot(rfm.person_totals(fact))
    group_totals = materialize(
        totals.join(groups, CUSTOMER_UNIQUE_ID)
        .groupBy(col("group_id").alias(CUSTOMER_UNIQUE_ID))
        .agg(*rfm.combined_totals(), count("*").alias("merged_people"))
    )
    scored = rfm.score(rfm.rfm_values_at(group_totals, snapshot))
    return scored.select(*RFM_COLUMNS, "merged_people").withColumnRenamed(
        CUSTOMER_UNIQUE_ID, "group_id"
    )

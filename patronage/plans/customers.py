"""Customer-level tables: profiles, rankings, campaign audiences, samples and outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    least,
    lit,
    min_by,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from patronage.columns import METRICS, CUSTOMER_UNIQUE_ID, PURCHASED_AT, STATE
from patronage.functions.labels import first_matching_label
from patronage.functions.money import safe_divide
from patronage.functions.scoring import AT_RISK, VIP
from patronage.operators.ranking import add_running_totals, top_per_group
from patronage.plans import rfm, segments
from patronage.plans.fact import ITEM_TOTALS
from patronage.sources.scratch import materialize

# Target segment per campaign. One in CONTROL_GROUP_DIVISOR customers is held out as a control.
CAMPAIGNS = {"vip_reward": VIP, "win_back": AT_RISK}
CONTROL_GROUP_DIVISOR = 10

SAMPLE_PER_SEGMENT = 200

OUTLIER_DEVIATIONS = 4
OUTLIER_PASSES = 10


def build_customer_profile(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Build one row per customer: segment, order history, records, states and main payment type."""
    fact = materialize(fact)
    item_sums = [F.sum(name).alias(name) for name in ITEM_TOTALS]
    # Each customer_id has one state, so its distinct counts are additive across states.
    per_state = rfm.person_totals(
        fact,
        STATE,
        extra=[
            *item_sums,
            F.min(PURCHASED_AT).alias("first_purchase"),
            count_distinct("customer_id").alias("customer_records"),
        ],
    )
    recency_key = lit("1970-01-01").cast("timestamp_ntz") - col("last_purchase")
    state_by_recency = when(
        recency_key.isNotNull() & col(STATE).isNotNull(), struct(recency_key, STATE)
    )
    totals = per_state.groupBy(CUSTOMER_UNIQUE_ID).agg(
        *rfm.combined_totals(),
        *item_sums,
        F.min("first_purchase").alias("first_purchase"),
        F.sum("customer_records").alias("customer_records"),
        count(STATE).alias("state_count"),
        F.min(state_by_recency)[STATE].alias("latest_state"),
    )
    most_used_type = min_by(
        "payment_type", struct(-col("payment_rows"), "payment_type")
    )
    main_payment_types = (
        segments.payments_by_person(fact, payments)
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(most_used_type.alias("main_payment_type"))
    )
    return (
        rfm.score(rfm.rfm_values_at(*rfm.with_snapshot(totals)))
        .join(main_payment_types, CUSTOMER_UNIQUE_ID, "left")
        .select(
            CUSTOMER_UNIQUE_ID,
            "segment",
            col("frequency").alias("orders"),
            safe_divide("spend", "frequency").alias("avg_order_value"),
            *ITEM_TOTALS,
            "first_purchase",
            "last_purchase",
            "customer_records",
            "state_count",
            "latest_state",
            "main_payment_type",
        )
    )


def revenue_concentration(rfm_values: DataFrame) -> DataFrame:
    """Rank customers by spend and add their cumulative revenue share and decile."""
    ranked = add_running_totals(
        rfm_values.select(CUSTOMER_UNIQUE_ID, "monetary"),
        by=[],
        order=[desc("monetary"), CUSTOMER_UNIQUE_ID],
        sums={"spend_rank": lit(1), "cumulative_revenue": col("monetary")},
    )
    return ranked.select(
        CUSTOMER_UNIQUE_ID,
        "monetary",
        "spend_rank",
        "cumulative_revenue",
        safe_divide("cumulative_revenue", "cumulative_revenue_total").alias(
            "cumulative_share"
        ),
        expr("int((spend_rank - 1) * 10 div spend_rank_total + 1)").alias("decile"),
    )


def _seeded_sort_keys(seed: str) -> list[Column | str]:
    """Return sort keys for a pseudorandom customer order that is deterministic per ``seed``."""
    return [xxhash64(lit(seed), CUSTOMER_UNIQUE_ID), CUSTOMER_UNIQUE_ID]


def campaign_audiences(scored: DataFrame, seed: str = "control") -> DataFrame:
    """Rank each campaign's audience by spend and flag 10%, rounded down, as the control group.

    The same ``seed`` always selects the same control group; change it for a new experiment.
    """
    campaign = first_matching_label(
        {name: col("segment") == target for name, target in CAMPAIGNS.items()}
    )
    members = scored.where(col("segment").isin(*CAMPAIGNS.values())).select(
        campaign.alias("campaign"), CUSTOMER_UNIQUE_ID, *METRICS
    )
    assignments = add_running_totals(
        members, ["campaign"], _seeded_sort_keys(seed), {"ticket": lit(1)}
    ).select(
        *members.columns,
        (col("ticket") * CONTROL_GROUP_DIVISOR <= col("ticket_total")).alias(
            "is_control"
        ),
    )
    by_spend = [desc("monetary"), CUSTOMER_UNIQUE_ID]
    ranked = add_running_totals(
        assignments, ["campaign"], by_spend, {"priority": lit(1)}
    )
    return ranked.select(*members.columns, "priority", "is_control")


def scatter_sample(
    scored: DataFrame, per_segment: int = SAMPLE_PER_SEGMENT
) -> DataFrame:
    """Sample customers with non-null recency uniformly per segment and add sampling weights."""
    with_recency = scored.where(col("recency").isNotNull())
    segment_size = col("segment_size")
    return (
        top_per_group(
            with_recency,
            ["segment"],
            _seeded_sort_keys("scatter"),
            per_segment,
            "sample_no",
        )
        .join(segments.sizes(with_recency), "segment")
        .withColumn("weight", segment_size / least(segment_size, lit(per_segment)))
        .select("segment", "sample_no", CUSTOMER_UNIQUE_ID, *METRICS, "weight")
    )


def outlier_accounts(rfm_values: DataFrame) -> DataFrame:
    """Find customers with unusually high spend using iterative sigma clipping.

    Each pass removes only the upper tail, so one threshold defines the remaining customers. A pass
    is therefore a single aggregation over one column, and no rows are rewritten between passes.
    """
    spend = col("monetary").cast("double")
    inliers, outlier_cases = rfm_values, []
    for round_no in range(1, OUTLIER_PASSES + 1):
        customer_count, exact_sum, stddev, max_spend = inliers.agg(
            count("*"), F.sum("monetary"), stddev_pop(spend), F.max(spend)
        ).first()
        if not stddev:
            break
        threshold = float(exact_sum / customer_count) + OUTLIER_DEVIATIONS * stddev
        if max_spend <= threshold:
            break
        round_info = struct(
            lit(round_no).alias("round_no"), lit(threshold).alias("threshold")
        )
        outlier_cases.append(when(spend > threshold, round_info))
        inliers = rfm_values.where(spend <= threshold)

    null_round_info = lit(None).cast("struct<round_no: int, threshold: double>")
    return (
        rfm_values.withColumn("removal", coalesce(*outlier_cases, null_round_info))
        .where(col("removal").isNotNull())
        .select(CUSTOMER_UNIQUE_ID, "frequency", "monetary", "removal.*")
    )

"""Brute-force checks for queries that return estimates, samples or model output.

Each check is named after its query and takes the result (a pandas DataFrame) and the data directory.
"""

from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from patronage.columns import METRICS, CUSTOMER_UNIQUE_ID, PURCHASED_AT, STATE
from patronage.functions.parsing import MISSING_TOKENS
from patronage.functions.scoring import AT_RISK, VIP
from tests.compare import run_sql_as_pandas

HALF_YEAR = pd.Timedelta(days=180)
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _load_rfm_segments(data_dir: Path) -> pd.DataFrame:
    return run_sql_as_pandas("rfm_segments", data_dir)


def _load_order_fact(data_dir: Path) -> pd.DataFrame:
    return run_sql_as_pandas("order_fact", data_dir).fillna({STATE: "nan"})


def _split_orders_at_cutoff(
    data_dir: Path,
) -> tuple[pd.DataFrame, pd.DataFrame, pd.Timestamp]:
    order_fact = _load_order_fact(data_dir)
    cutoff = order_fact[PURCHASED_AT].max() + pd.Timedelta(days=1) - HALF_YEAR
    orders = order_fact.dropna(subset=[CUSTOMER_UNIQUE_ID])
    return (
        orders[orders[PURCHASED_AT] < cutoff],
        orders[orders[PURCHASED_AT] >= cutoff],
        cutoff,
    )


def _assert_frames_match(
    result: pd.DataFrame, expected: pd.DataFrame, sort_key=CUSTOMER_UNIQUE_ID
) -> None:
    """Assert that ``result`` equals ``expected`` on the expected columns, ignoring row order."""
    actual_sorted = result[expected.columns].sort_values(sort_key, ignore_index=True)
    expected_sorted = expected.sort_values(sort_key, ignore_index=True)
    pd.testing.assert_frame_equal(
        actual_sorted, expected_sorted, check_dtype=False, rtol=1e-9
    )


def _assert_within_rank_error(estimate: float, values: pd.Series, p: float) -> None:
    assert (values < estimate).sum() <= (p + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (p - 0.001) * len(values) - 1


def _assert_numbered_from_one(numbers: pd.Series) -> None:
    assert list(numbers) == list(range(1, len(numbers) + 1))


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def check_approx_cut_points(result, data_dir):
    assert sorted(result.metric) == sorted(METRICS)
    for _, row in result.iterrows():
        values = _load_rfm_segments(data_dir)[row.metric].dropna()
        assert row.people == len(values)
        for name, p in QUARTILES.items():
            assert pd.isna(row[name]) == values.empty
            _assert_within_rank_error(row[name], values, p)


def check_approx_rfm_segments(result, data_dir):
    _assert_frames_match(
        result, _load_rfm_segments(data_dir)[[CUSTOMER_UNIQUE_ID, *METRICS]]
    )
    assert (result.r_score[result.recency.isna()] == 1).all()
    quartiles_by_metric = dict(
        zip(METRICS, (5 - result.r_score, result.f_score, result.m_score))
    )
    for metric, quartiles in quartiles_by_metric.items():
        values = result[metric].dropna()
        for quartile, p in enumerate(QUARTILES.values(), 1):
            cut_point = result[metric][quartiles <= quartile].max()
            _assert_within_rank_error(cut_point, values, p)
            assert not (result[metric][quartiles > quartile] <= cut_point).any()


def check_approx_active_customers(result, data_dir):
    order_fact = _load_order_fact(data_dir).dropna(
        subset=[CUSTOMER_UNIQUE_ID, PURCHASED_AT]
    )
    expected = {(None, None): []}
    for purchased_at, state, customer_id in zip(
        order_fact[PURCHASED_AT], order_fact[STATE], order_fact[CUSTOMER_UNIQUE_ID]
    ):
        for month in (purchased_at.normalize().replace(day=1), None):
            for state_key in (state, None):
                expected.setdefault((month, state_key), []).append(customer_id)
    assert len(result) == len(expected)
    for month, state, order_count, estimate in result.itertuples(index=False):
        customer_ids = expected[None if pd.isna(month) else month, state]
        assert order_count == len(customer_ids)
        assert estimate == pytest.approx(len(set(customer_ids)), rel=0.05, abs=2)


def check_approx_order_value_percentiles(result, data_dir):
    values_by_state = dict(
        list(_load_order_fact(data_dir).groupby(STATE).payment_value)
    )
    assert sorted(result[STATE]) == sorted(values_by_state)
    for _, row in result.iterrows():
        assert row.orders == len(values_by_state[row[STATE]])
        for name, p in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            _assert_within_rank_error(row[name], values_by_state[row[STATE]], p)


def check_approx_dominant_keys(result, data_dir):
    customer_ids = (
        run_sql_as_pandas("scan_customers", data_dir)[CUSTOMER_UNIQUE_ID]
        .dropna()
        .map(str.strip)
    )
    items = run_sql_as_pandas("scan_items", data_dir)
    key_columns = {
        "customer_id": run_sql_as_pandas("scan_orders", data_dir).customer_id,
        CUSTOMER_UNIQUE_ID: customer_ids[~customer_ids.isin(MISSING_TOKENS)],
        "product_id": items.product_id,
        "seller_id": items.seller_id,
    }
    for name, values in key_columns.items():
        counts = values.value_counts()
        error_bound = 0.001 * values.count() + 1
        top_keys = result[result.source_column == name].sort_values("key_rank")
        assert top_keys.key_value.nunique() == len(top_keys) == min(10, len(counts))
        _assert_numbered_from_one(top_keys.key_rank)
        assert top_keys.approx_rows.is_monotonic_decreasing
        assert (top_keys.total_rows == values.count()).all()
        true_counts = counts[top_keys.key_value]
        assert (abs(top_keys.approx_rows - true_counts.values) <= error_bound).all()
        assert not (
            counts.drop(top_keys.key_value) > true_counts.min() + 2 * error_bound
        ).any()


def check_approx_audience_overlap(result, data_dir):
    customers = run_sql_as_pandas("customer_slice", data_dir)
    filter_ids = sorted(run_sql_as_pandas("report_kpis", data_dir).filter_id)
    assert sorted(zip(result.filter_a, result.filter_b)) == list(
        combinations(filter_ids, 2)
    )
    for filter_a, filter_b, union_size, intersection_size in result.itertuples(
        index=False
    ):
        a, b = (
            set(customers[CUSTOMER_UNIQUE_ID][customers.filter_id == filter_id])
            for filter_id in (filter_a, filter_b)
        )
        assert union_size == pytest.approx(len(a | b), rel=0.05)
        assert intersection_size == pytest.approx(
            len(a & b), abs=0.05 * len(a | b) * bool(a and b)
        )


def check_scatter_sample(result, data_dir):
    customers = _load_rfm_segments(data_dir).dropna(subset=["recency"])
    _assert_frames_match(
        result,
        customers[customers[CUSTOMER_UNIQUE_ID].isin(result[CUSTOMER_UNIQUE_ID])][
            [CUSTOMER_UNIQUE_ID, "segment", *METRICS]
        ],
    )
    for segment, population in customers.groupby("segment"):
        sample = result[result.segment == segment]
        assert len(sample) == min(len(population), 200)
        _assert_numbered_from_one(sample.sample_no.sort_values())
        assert sample.weight.sum() == pytest.approx(len(population))
        for metric in METRICS:
            median = population[metric].median()
            assert (
                abs(
                    (sample[metric] <= median).mean()
                    - (population[metric] <= median).mean()
                )
                < 0.2
            )


def check_campaign_audiences(result, data_dir):
    customers = _load_rfm_segments(data_dir)
    assert len(result) == customers.segment.isin([VIP, AT_RISK]).sum()
    for campaign, segment in {"vip_reward": VIP, "win_back": AT_RISK}.items():
        expected = customers[customers.segment == segment][
            [CUSTOMER_UNIQUE_ID, *METRICS]
        ]
        audience = result[result.campaign == campaign]
        _assert_frames_match(audience, expected)
        sorted_by_spend = audience.sort_values(
            ["monetary", CUSTOMER_UNIQUE_ID], ascending=[False, True]
        )
        _assert_numbered_from_one(sorted_by_spend.priority)
        assert audience.is_control.sum() == len(expected) // 10


def check_outlier_accounts(result, data_dir):
    remaining, outliers = (
        _load_rfm_segments(data_dir)[[CUSTOMER_UNIQUE_ID, "frequency", "monetary"]],
        [],
    )
    for iteration in range(1, 11):
        threshold = remaining.monetary.mean() + 4 * remaining.monetary.std(ddof=0)
        is_outlier = remaining.monetary > threshold
        outliers += [
            (*row, iteration, threshold)
            for row in remaining[is_outlier].itertuples(index=False)
        ]
        remaining = remaining[~is_outlier]
    _assert_frames_match(result, pd.DataFrame(outliers, columns=result.columns))


def check_rfm_clusters(result, data_dir):
    customers = _load_rfm_segments(data_dir).dropna(subset=["recency"])
    _assert_frames_match(result, customers[[CUSTOMER_UNIQUE_ID, *METRICS, "segment"]])
    log_metrics = np.log1p(result[list(METRICS)].astype(float).clip(lower=0))
    if len(log_metrics.drop_duplicates()) < 100:
        assert result.cluster_id.between(0, 5).all()
        return
    features = (log_metrics - log_metrics.mean()) / log_metrics.std(ddof=0)
    centroids = features.groupby(result.cluster_id).mean()
    assert list(centroids.index) == list(range(6))
    nearest_centroid = (
        np.square(features.values[:, None] - centroids.values)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest_centroid == result.cluster_id).mean() >= 0.95

    def compute_inertia(labels: pd.Series) -> float:
        return np.square(
            features - features.groupby(labels).transform("mean")
        ).values.sum()

    assert compute_inertia(result.cluster_id) < compute_inertia(result.segment)


def check_cluster_count_search(result, data_dir):
    if _load_rfm_segments(data_dir).recency.count() < 2:
        assert result.empty
        return
    assert sorted(result.clusters) == list(range(2, 9))
    assert result.recommended.sum() == 1
    assert (
        result.silhouette.between(-1, 1).all() and result.stability.between(-1, 1).all()
    )


def check_churn_risk(result, data_dir):
    past_orders, holdout_orders, cutoff = _split_orders_at_cutoff(data_dir)
    expected = (
        past_orders.groupby(CUSTOMER_UNIQUE_ID)[PURCHASED_AT]
        .agg(past_orders="size", last="max")
        .reset_index()
    )
    expected["past_recency"] = [
        (cutoff - last_purchase).days for last_purchase in expected.pop("last")
    ]
    _assert_frames_match(
        result,
        expected.assign(
            churned=~expected[CUSTOMER_UNIQUE_ID].isin(
                holdout_orders[CUSTOMER_UNIQUE_ID]
            )
        ),
    )
    assert result.churn_probability.between(0, 1).all()
    if len(result) >= 900:
        assert_churn_prediction_quality(result)


def assert_churn_prediction_quality(result: pd.DataFrame) -> None:
    baseline_auc = area_under_roc(result.past_recency, result.churned)
    assert (
        area_under_roc(result.churn_probability, result.churned) >= baseline_auc - 0.03
    )
    assert result.churn_probability.mean() == pytest.approx(
        result.churned.mean(), abs=0.1
    )


def check_future_spend(result, data_dir):
    past_orders, holdout_orders, _ = _split_orders_at_cutoff(data_dir)
    expected = past_orders.groupby(CUSTOMER_UNIQUE_ID).payment_value.agg(
        past_orders="size", past_spend="sum"
    )
    holdout_spend = holdout_orders.groupby(CUSTOMER_UNIQUE_ID).payment_value.sum()
    expected["actual_spend"] = holdout_spend.reindex(expected.index, fill_value=0)
    _assert_frames_match(result, expected.reset_index())
    assert result.predicted_spend.between(0, np.inf, inclusive="left").all()
    if len(result) >= 900:
        assert_spend_prediction_quality(result)


def assert_spend_prediction_quality(result: pd.DataFrame) -> None:
    ranks = result[["past_spend", "predicted_spend"]].rank()
    rank_correlations = ranks.corrwith(result.actual_spend.rank())
    assert rank_correlations.predicted_spend >= rank_correlations.past_spend
    inliers = result[result.past_orders <= 100]
    assert inliers.predicted_spend.sum() == pytest.approx(
        inliers.actual_spend.sum(), rel=0.35
    )


def check_customer_lifetime_value(result, data_dir):
    order_fact = _load_order_fact(data_dir).dropna(
        subset=[CUSTOMER_UNIQUE_ID, PURCHASED_AT]
    )
    purchase_days = (
        order_fact[PURCHASED_AT]
        .dt.normalize()
        .groupby(order_fact[CUSTOMER_UNIQUE_ID])
        .nunique()
    )
    _assert_frames_match(result, purchase_days.reset_index(name="purchase_days"))
    assert result.alive_probability.between(0, 1).all()
    assert result.lifetime_value.between(0, np.inf, inclusive="left").all()
    one_time_buyers = result[result.purchase_days == 1].sort_values("silent_days")
    assert one_time_buyers.alive_probability.is_monotonic_decreasing


def check_revenue_forecast(result, data_dir):
    order_fact = _load_order_fact(data_dir).dropna(subset=[PURCHASED_AT])
    order_date = order_fact[PURCHASED_AT].dt.normalize()
    daily_revenue = (
        order_fact.groupby([STATE, order_date]).payment_value.sum().to_dict()
    )
    forecast_origin = order_date.max() - pd.Timedelta(days=90)

    def get_revenue(state: str, days_ahead: int) -> float:
        return daily_revenue.get(
            (state, forecast_origin + pd.Timedelta(days=days_ahead)), 0.0
        )

    expected = pd.DataFrame(
        [
            (
                state,
                forecast_origin + pd.Timedelta(days=horizon),
                get_revenue(state, horizon),
                get_revenue(state, -(-horizon % 7)),
            )
            for state in set(order_fact[STATE][order_date <= forecast_origin])
            for horizon in range(1, 29)
        ],
        columns=[STATE, "order_date", "actual_revenue", "last_week"],
    )
    _assert_frames_match(
        result, expected.drop(columns="last_week"), [STATE, "order_date"]
    )
    assert result.forecast_revenue.between(0, np.inf, inclusive="left").all()
    if (order_date <= forecast_origin).sum() >= 1000:
        seasonal_naive_error = abs(expected.last_week - expected.actual_revenue).sum()
        assert (
            abs(result.forecast_revenue - result.actual_revenue).sum()
            <= seasonal_naive_error
        )


def check_product_recommendations(result, data_dir):
    items = run_sql_as_pandas("scan_items", data_dir).dropna(
        subset=["order_id", "product_id"]
    )
    past_purchases, holdout_purchases = (
        orders.merge(items, on="order_id")
        .groupby(CUSTOMER_UNIQUE_ID)
        .product_id.agg(set)
        .to_dict()
        for orders in _split_orders_at_cutoff(data_dir)[:2]
    )
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    offers_by_customer = dict(
        list(result.sort_values("offer_rank").groupby(CUSTOMER_UNIQUE_ID))
    )
    assert set(offers_by_customer) <= set(past_purchases)
    bestseller_hits = 0
    for customer_id, products in past_purchases.items():
        candidates = [product for product in bestsellers if product not in products]
        offers, holdout_products = offers_by_customer.get(
            customer_id, result[:0]
        ), holdout_purchases.get(customer_id, set())
        assert offers.product_id.is_unique and offers.product_id.isin(candidates).all()
        assert len(offers) == min(10, len(candidates))
        _assert_numbered_from_one(offers.offer_rank)
        assert list(offers.bought_later) == [
            product in holdout_products for product in offers.product_id
        ]
        bestseller_hits += len(holdout_products.intersection(candidates[:10]))
    if len(past_purchases) >= 900:
        assert result.bought_later.sum() >= bestseller_hits

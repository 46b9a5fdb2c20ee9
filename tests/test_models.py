"""Model tests: ground-truth recovery on simulated customers and no leakage from the holdout period."""

from math import log

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from patronage.columns import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from patronage.functions.dates import days, timestamp_literal
from patronage.jobs import training
from patronage.models import forecast, lifetime, offers
from patronage.operators.frames import literal_dataframe
from patronage.plans.purchases import Purchases
from patronage.queries.inputs import load_fact
from patronage.sources.feeds import ITEMS, read_feed
from patronage.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.expectations import (
    area_under_roc,
    assert_churn_prediction_quality,
    assert_spend_prediction_quality,
)

TRUE_POPULATION = lifetime.PopulationParams(r=0.8, alpha=25.0, a=0.9, b=5.0)


@pytest.fixture(scope="module")
def fact(spark, rough_dir):
    return materialize(load_fact(spark, str(rough_dir)))


@pytest.fixture(scope="module")
def busier_lately(fact):
    """The fact table with every order from the last 80 days duplicated under one customer."""
    latest = timestamp_literal(fact.agg(F.max(PURCHASED_AT)).first()[0])
    recent_df = fact.where(col(PURCHASED_AT) > latest - days(80))
    return fact.unionByName(recent_df.withColumn(CUSTOMER_UNIQUE_ID, lit("p1")))


@pytest.mark.parametrize(
    "train, prediction",
    [
        (training.train_churn, "churn_probability"),
        (training.train_spend, "predicted_spend"),
        (training.forecast_revenue, "forecast_revenue"),
    ],
)
def test_predictions_ignore_holdout_period(
    fact, busier_lately, tmp_path, train, prediction
):
    baseline, augmented = (
        sorted(row[prediction] for row in train(df, str(tmp_path / name)).collect())
        for name, df in {"plain": fact, "busier": busier_lately}.items()
    )
    assert len(set(baseline)) > 20
    assert baseline == pytest.approx(augmented)


def test_offers_ignore_holdout_period(spark, rough_dir, fact, busier_lately, tmp_path):
    items_df = read_feed(spark, str(rough_dir), ITEMS)
    baseline_df = training.train_offers(fact, items_df, str(tmp_path / "plain"))
    augmented_df = training.train_offers(
        busier_lately, items_df, str(tmp_path / "busier")
    )
    assert_same_rows(
        baseline_df.drop("bought_later"), augmented_df.drop("bought_later")
    )
    metrics = pd.read_parquet(tmp_path / "plain" / "test_figures").set_index("method")
    assert metrics.bought_later["tastes"] == baseline_df.where("bought_later").count()


def test_current_offers_exclude_products_purchased_since_training(
    spark, rough_dir, fact, tmp_path
):
    items_df = read_feed(spark, str(rough_dir), ITEMS)
    training.train_offers(fact, items_df, str(tmp_path))
    recommendations = training.recommend_current_offers(
        fact, items_df, str(tmp_path / "model")
    ).toPandas()
    line_items_df = ITEMS.typed(items_df, "order_id", "product_id")
    purchases = (
        fact.join(line_items_df, "order_id")
        .select(CUSTOMER_UNIQUE_ID, "product_id")
        .dropna()
        .toPandas()
    )
    assert set(recommendations[CUSTOMER_UNIQUE_ID]) == set(
        purchases[CUSTOMER_UNIQUE_ID]
    )
    assert recommendations.merge(purchases).empty


def test_offers_match_preferences_regardless_of_partitioning(spark):
    """Each customer buys from one of three product categories; a reseller buys 5,000 other products."""
    rng = np.random.default_rng(0)
    rows = [
        (f"p{n}", f"{n % 3}-{item}")
        for n in range(300)
        for item in rng.choice(20, 5, False)
    ]
    rows += [("reseller", f"other-{item}") for item in range(5_000)]
    df = materialize(
        literal_dataframe(
            spark, rows, f"{CUSTOMER_UNIQUE_ID} string, product_id string"
        )
    )
    coalesced, repartitioned = (
        offers.OfferModel.fit(purchases, tastes=9, passes=2)
        .recommend(purchases, 3)
        .collect()
        for purchases in (Purchases(df.coalesce(1)), Purchases(df.repartition(7)))
    )
    assert_same_rows(coalesced, repartitioned)
    retail_offers = [row for row in coalesced if row[CUSTOMER_UNIQUE_ID] != "reseller"]
    assert len(coalesced) == 3 * 301
    assert all(
        row.product_id.startswith(f"{int(row[CUSTOMER_UNIQUE_ID][1:]) % 3}-")
        for row in retail_offers
    )


@pytest.fixture(scope="module")
def larger_fact(spark, data_root):
    return materialize(load_fact(spark, str(data_root / "sf0.1")))


@pytest.mark.parametrize("history_days", [10_000, 356, 270])
def test_prediction_quality_with_full_and_short_histories(
    larger_fact, tmp_path, history_days
):
    latest = timestamp_literal(larger_fact.agg(F.max(PURCHASED_AT)).first()[0])
    recent_df = larger_fact.where(col(PURCHASED_AT) > latest - days(history_days))
    training.train_churn(recent_df, str(tmp_path))
    predictions = pd.read_parquet(tmp_path / "test")
    assert_churn_prediction_quality(predictions)
    assert_spend_prediction_quality(
        predictions.astype({"past_spend": float, "actual_spend": float})
    )


def test_all_current_customers_are_scored_with_saved_model(fact, tmp_path):
    training.train_churn(fact, str(tmp_path))
    scores = pd.read_parquet(tmp_path / "current")
    assert (
        len(scores)
        == fact.dropna(subset=[CUSTOMER_UNIQUE_ID, PURCHASED_AT])
        .select(CUSTOMER_UNIQUE_ID)
        .distinct()
        .count()
    )
    assert 0 < pd.read_parquet(tmp_path / "test_figures").area_under_roc[0] < 1


@pytest.fixture(scope="module")
def four_kinds(spark):
    """Simulated customers in four well-separated RFM clusters."""
    rng = np.random.default_rng(0)
    centroids = np.array(
        [(5, 5, 5), (500, 500, 5), (500, 5, 500), (5, 500, 500)]
    ).repeat(100, axis=0)
    rfm_values = (centroids * rng.lognormal(0, 0.2, centroids.shape)).tolist()
    rows = [(f"p{i}", *features, "any") for i, features in enumerate(rfm_values)]
    schema = f"{CUSTOMER_UNIQUE_ID} string, recency double, frequency double, monetary double, segment string"
    return materialize(literal_dataframe(spark, rows, schema))


def test_saved_cluster_model_reproduces_assignments(four_kinds, tmp_path):
    assigned_df = training.train_clusters(four_kinds, str(tmp_path))
    reassigned_df = PipelineModel.load(str(tmp_path / "model")).transform(four_kinds)
    assert_same_rows(reassigned_df.select(assigned_df.columns), assigned_df)
    assert pd.read_parquet(tmp_path / "clusters").people.sum() == 400


def test_fewer_customers_than_clusters(four_kinds, tmp_path):
    subset_df = four_kinds.where(col(CUSTOMER_UNIQUE_ID).isin("p0", "p100", "p200"))
    assert (
        training.train_clusters(subset_df, str(tmp_path))
        .select("cluster_id")
        .distinct()
        .count()
        == 3
    )


def simulate_customers(num_customers: int) -> pd.DataFrame:
    """Sample purchase histories from ``TRUE_POPULATION``, with latent alive state and discounted future purchases."""
    rng = np.random.default_rng(0)
    r, alpha, a, b = TRUE_POPULATION
    daily_discount = log(1 + lifetime.YEARLY_DISCOUNT_RATE) / 365
    rows = []
    for customer_id in range(num_customers):
        rate = rng.gamma(r, 1 / alpha)
        dropout_prob = rng.beta(a, b)
        age = rng.uniform(30, 700)
        repeats, last_time = 0, 0.0
        while (alive := rng.random() > dropout_prob) and (
            next_time := last_time + rng.exponential(1 / rate)
        ) < age:
            repeats, last_time = repeats + 1, next_time
        future_purchases = alive * rate / (rate * dropout_prob + daily_discount)
        rows.append(
            (
                str(customer_id),
                repeats,
                last_time,
                age,
                10.0 * (repeats + 1),
                alive,
                future_purchases,
            )
        )
    columns = [CUSTOMER_UNIQUE_ID, "repeats", "last", "age", "spend", "alive", "future"]
    return pd.DataFrame(rows, columns=columns)


def test_lifetime_model_recovers_simulated_population(spark, tmp_path):
    ground_truth = simulate_customers(20_000)
    ground_truth.to_parquet(tmp_path / "patterns.parquet")
    patterns_df = spark.read.parquet(str(tmp_path / "patterns.parquet"))
    params = lifetime.fit_population(patterns_df)
    assert params == pytest.approx(TRUE_POPULATION, rel=0.15)

    results = (
        lifetime.lifetime_values(patterns_df, params)
        .toPandas()
        .merge(ground_truth, on=CUSTOMER_UNIQUE_ID)
    )
    quintile = pd.qcut(results.alive_probability, 5, labels=False)
    quintile_means = results.groupby(quintile).mean(numeric_only=True)
    assert list(quintile_means.alive_probability) == pytest.approx(
        list(quintile_means.alive), abs=0.03
    )
    assert results.lifetime_value.sum() == pytest.approx(
        10 * results.future.sum(), rel=0.15
    )


def test_lifetime_model_predicts_six_month_holdout(spark, data_root, tmp_path):
    fact = materialize(load_fact(spark, str(data_root / "sf0.01")))
    is_train = col(PURCHASED_AT) < timestamp_literal(
        fact.agg(F.max(PURCHASED_AT)).first()[0]
    ) - days(180)
    predictions_df = training.train_lifetime_value(fact.where(is_train), str(tmp_path))
    spend_df = fact.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.sum(when(is_train, col("payment_value"))).cast("double").alias("before"),
        F.sum(when(~is_train, col("payment_value"))).cast("double").alias("after"),
    )
    customers = predictions_df.join(spend_df, CUSTOMER_UNIQUE_ID).toPandas()
    assert area_under_roc(customers.alive_probability, customers.after.notna()) > 0.7
    rank_correlation = (
        customers[["lifetime_value", "before"]]
        .rank()
        .corrwith(customers.after.fillna(0).rank())
    )
    assert rank_correlation.lifetime_value > rank_correlation.before


def test_forecast_follows_trend_and_weekly_seasonality_but_ignores_outlier():
    seasonality = np.array([3, 3, 3, 3, 4, 2, 2]) / 20
    series = np.concatenate([(1000 + 50 * week) * seasonality for week in range(24)])
    observed = series[3:-28].copy()
    observed[-5] *= 10
    assert forecast.forecast_daily_series(observed, 28) == pytest.approx(series[-28:])


def test_half_life_controls_weight_of_older_weeks():
    series = np.array([10.0] * 7 * 90 + [30.0] * 7 * 10)
    assert forecast.forecast_daily_series(series, 7, half_life=14) == pytest.approx(
        [30] * 7
    )
    assert forecast.forecast_daily_series(series, 7, half_life=1_000) == pytest.approx(
        [10] * 7
    )


@pytest.mark.parametrize(
    "seen", [[0.0], [-5.0, 1.0], [7.0] * 3, list(range(70, 0, -1))]
)
def test_forecast_is_never_negative(seen):
    assert (forecast.forecast_daily_series(np.array(seen, float), 28) >= 0).all()

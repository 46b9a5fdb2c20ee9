"""Train models, evaluate them on the latest period, and save models, metrics and predictions."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from patronage.columns import METRICS, CUSTOMER_UNIQUE_ID, PURCHASED_AT
from patronage.functions.dates import days
from patronage.models import clusters, forecast, lifetime, offers, outlook
from patronage.operators.frames import literal_dataframe, union_all
from patronage.operators.keys import ShortKeys
from patronage.plans import rfm
from patronage.plans.purchases import (
    find_purchases,
    order_products,
    purchases_by_period,
)
from patronage.session import run_concurrently
from patronage.sources.scratch import materialize, scratch_scope
from patronage.sources.tables import store, store_all


def train_clusters(scores: DataFrame, output_dir: str) -> DataFrame:
    """Fit and save a k-means ``model`` and its ``clusters`` summary; return the assignments."""
    customers = scores.where(col("recency").isNotNull()).select(
        CUSTOMER_UNIQUE_ID, *METRICS, "segment"
    )
    if customers.isEmpty():
        return customers.withColumn("cluster_id", lit(None).cast("int"))
    model = clusters.fit_clusters(customers)
    assignments = model.transform(customers).select(*customers.columns, "cluster_id")
    writes = {
        "model": lambda: model.write().overwrite().save(f"{output_dir}/model"),
        "clusters": lambda: store(
            clusters.describe_clusters(assignments), f"{output_dir}/clusters"
        ),
    }
    run_concurrently(scores.sparkSession, writes)
    return assignments


def train_churn(fact: DataFrame, output_dir: str) -> DataFrame:
    """Save the churn ``model``, ``test_figures`` and ``current`` risks; return test results."""
    test_df = _train_outlook(
        fact, outlook.churn_figures, "churn_probability", output_dir
    )
    return test_df.select(
        CUSTOMER_UNIQUE_ID,
        "past_orders",
        "past_recency",
        "churned",
        "churn_probability",
    )


def train_spend(fact: DataFrame, output_dir: str) -> DataFrame:
    """Save the spend ``model``, ``test_figures`` and ``current`` forecast; return test results."""
    test_df = _train_outlook(fact, outlook.spend_figures, "predicted_spend", output_dir)
    return test_df.select(
        CUSTOMER_UNIQUE_ID,
        "past_orders",
        "past_spend",
        "actual_spend",
        "predicted_spend",
    )


@scratch_scope()
def _train_outlook(
    fact: DataFrame,
    figures: Callable[[DataFrame], DataFrame],
    prediction: str,
    output_dir: str,
) -> DataFrame:
    spark = fact.sparkSession
    histories = outlook.build_customer_histories(fact)
    test_histories = histories["test"]
    params = (
        *lifetime.fit_population(test_histories),
        lifetime.mean_purchase_value(test_histories),
    )
    model = literal_dataframe(
        spark, [params], f"{lifetime.POPULATION_SCHEMA}, usual_value double"
    )
    *population, mean_value = store(model, f"{output_dir}/model").first()

    def predict(df: DataFrame) -> DataFrame:
        return outlook.with_predictions(
            df, lifetime.PopulationParams(*population), mean_value
        )

    current_df = predict(histories["current"]).select(CUSTOMER_UNIQUE_ID, prediction)
    test_df = store_all(
        {"test": predict(test_histories), "current": current_df}, output_dir
    )["test"]
    store(figures(test_df), f"{output_dir}/test_figures")
    return test_df


@scratch_scope()
def train_lifetime_value(fact: DataFrame, output_dir: str) -> DataFrame:
    """Fit and save the ``population`` parameters; save and return customer ``lifetime_values``."""
    summary = lifetime.summarize_purchases(fact)
    population = lifetime.fit_population(summary)
    tables = {
        "population": literal_dataframe(
            fact.sparkSession, [population], lifetime.POPULATION_SCHEMA
        ),
        "lifetime_values": lifetime.lifetime_values(summary, population),
    }
    return store_all(tables, output_dir)["lifetime_values"]


def forecast_revenue(
    fact: DataFrame, output_dir: str, half_life_days: float = forecast.HALF_LIFE_DAYS
) -> DataFrame:
    """Save a four-week ``forecast`` and the backtest's ``test_errors``; return the backtest."""
    series = forecast.RevenueSeries(fact, half_life_days)
    backtest_df = series.backtest()
    tables = {
        "test_errors": forecast.errors_by_state(backtest_df),
        "forecast": series.outlook(),
    }
    store_all(tables, output_dir)
    return backtest_df.drop("repeated_revenue")


@scratch_scope()
def train_offers(fact: DataFrame, items: DataFrame, output_dir: str) -> DataFrame:
    """Train with the last 180 days held out; save ``model``, ``offers`` and ``test_figures``."""
    orders, snapshot = rfm.with_snapshot(
        fact.select(CUSTOMER_UNIQUE_ID, "order_id", PURCHASED_AT), PURCHASED_AT
    )
    lines = order_products(items)
    customer_keys = ShortKeys.of(orders, CUSTOMER_UNIQUE_ID)
    product_keys = ShortKeys.of(lines, "product_id")
    is_train = col(PURCHASED_AT) < snapshot - days(outlook.HORIZON_DAYS)
    train, holdout = purchases_by_period(
        customer_keys.shorten(orders),
        product_keys.shorten(lines),
        [is_train, ~is_train],
    )

    fitted = offers.OfferModel.fit(train, products=product_keys)
    model = offers.OfferModel(
        **store_all(vars(fitted), f"{output_dir}/model")
    ).shortened(product_keys)
    labeled_df = materialize(holdout.mark(model.recommend(train), "bought_later"))
    decoded_df = customer_keys.restore(
        product_keys.restore(labeled_df, spread_by=CUSTOMER_UNIQUE_ID)
    )
    offers_df = store(decoded_df, f"{output_dir}/offers")
    offers_by_method = {
        "tastes": labeled_df,
        "bestsellers": holdout.mark(
            model.without_tastes().recommend(train), "bought_later"
        ),
    }
    metrics_df = union_all(
        test_df.agg(
            lit(method).alias("method"),
            count("*").alias("offers"),
            count_if("bought_later").alias("bought_later"),
        )
        for method, test_df in offers_by_method.items()
    )
    store(metrics_df, f"{output_dir}/test_figures")
    return offers_df


def recommend_current_offers(
    fact: DataFrame, items: DataFrame, model_dir: str
) -> DataFrame:
    """Recommend offers from a saved model, excluding products each customer has already bought."""
    reader = fact.sparkSession.read
    model = offers.OfferModel(
        reader.parquet(f"{model_dir}/evidence"), reader.parquet(f"{model_dir}/rankings")
    )
    return model.recommend(find_purchases(fact, order_products(items)))

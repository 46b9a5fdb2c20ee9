"""Forecast daily revenue per state for the next four weeks.

Most states have too few daily sales to estimate a trend or weekly seasonality, so the forecast is
top-down. Total revenue is forecast from a linear trend on weekly totals and day-of-week factors,
then allocated to states by revenue share. Both fits use the full history with exponentially
decaying weights and are robust to promotional spikes.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    when,
)

from patronage.columns import PURCHASED_AT, STATE
from patronage.functions.dates import truncate_to_date
from patronage.functions.labels import state_label
from patronage.functions.money import safe_divide
from patronage.plans.fact import filter_dated
from patronage.sources.scratch import materialize_with_metrics

HORIZON_DAYS = 28
HALF_LIFE_DAYS = 60

# Recent orders are often not delivered yet, so the fact table understates the latest days. Forecasts
# exclude the last SETTLING_DAYS, and the backtest starts early enough to have complete actuals.
SETTLING_DAYS = 28
TEST_DAYS_BACK = 90


class RevenueSeries:
    """Daily revenue per state from the fact table, with forecasting and backtesting."""

    def __init__(self, fact_df: DataFrame, half_life_days: float = HALF_LIFE_DAYS):
        self._half_life = half_life_days
        self._daily, date_range = materialize_with_metrics(
            filter_dated(fact_df)
            .groupBy(
                state_label().alias(STATE),
                truncate_to_date(PURCHASED_AT).alias("order_date"),
            )
            .agg(F.sum("payment_value").alias("revenue")),
            first=F.min("order_date"),
            last=F.max("order_date"),
        )
        self.first_day, self.last_day = (
            date_range[key] or date(1970, 1, 1) for key in ("first", "last")
        )

    def outlook(self) -> DataFrame:
        """Forecast the four weeks after the last purchase."""
        origin = max(self.first_day, self.last_day - timedelta(SETTLING_DAYS))
        return self.forecast(origin, skip_days=(self.last_day - origin).days)

    def backtest(self) -> DataFrame:
        """Return a past forecast with ``actual_revenue`` and seasonal naive ``repeated_revenue``."""
        origin = self.last_day - timedelta(TEST_DAYS_BACK)
        same_weekday = date_sub(
            lit(origin), pmod(datediff(lit(origin), "order_date"), 7)
        )
        actual_df = self._daily.toDF(STATE, "order_date", "actual_revenue")
        baseline_df = self._daily.toDF(STATE, "model_day", "repeated_revenue")
        return (
            self.forecast(origin)
            .join(actual_df, [STATE, "order_date"], "left")
            .withColumn("model_day", same_weekday)
            .join(baseline_df, [STATE, "model_day"], "left")
            .select(
                STATE,
                "order_date",
                "actual_revenue",
                "forecast_revenue",
                "repeated_revenue",
            )
            .fillna(0)
        )

    def forecast(self, origin: date, skip_days: int = 0) -> DataFrame:
        """Fit on purchases up to ``origin`` and forecast four weeks after a gap of ``skip_days``."""
        history_df = self._daily.withColumn("age", datediff(lit(origin), "order_date"))
        history_df = history_df.where("age >= 0")
        totals = np.zeros(max(1, (origin - self.first_day).days + 1))
        for days_ago, revenue in history_df.groupBy("age").sum("revenue").collect():
            totals[-1 - days_ago] = revenue
        predictions = forecast_daily_series(
            totals, skip_days + HORIZON_DAYS, self._half_life
        )[skip_days:]
        return (
            _state_shares(history_df, len(totals), self._half_life)
            .select(
                "*", posexplode(lit(predictions.tolist())).alias("day", "shop_revenue")
            )
            .select(
                STATE,
                date_add(lit(origin), col("day") + skip_days + 1).alias("order_date"),
                (col("share") * col("shop_revenue")).alias("forecast_revenue"),
            )
        )


def _state_shares(daily_df: DataFrame, num_days: int, half_life: float) -> DataFrame:
    """Average each state's weighted mean and median revenue ``share`` over all ``num_days``.

    The two agree for high-volume states. For low-volume states, a few large orders dominate the
    mean so it overestimates most days, while the median alone would predict zero revenue.
    """
    weight = F.pow(0.5, col("age") / half_life)
    half_total_weight = float((0.5 ** (np.arange(num_days) / half_life)).sum() / 2)
    share_window = Window.partitionBy(STATE).orderBy(desc("share"), "age")
    states_df = (
        daily_df.withColumn("shop", F.sum("revenue").over(Window.partitionBy("age")))
        .withColumn("share", safe_divide("revenue", "shop"))
        .withColumn(
            "is_below_median", F.sum(weight).over(share_window) > half_total_weight
        )
        .groupBy(STATE)
        .agg(
            F.sum(weight * col("revenue")).alias("weighted"),
            F.max(when(col("is_below_median"), col("share"))).alias("median"),
        )
    )
    states_df, metrics = materialize_with_metrics(states_df, shop=F.sum("weighted"))
    mean = safe_divide("weighted", lit(metrics["shop"]))
    share = (greatest(mean, lit(0.0)) + greatest("median", lit(0.0))) / 2
    return states_df.select(STATE, share.alias("share"))


def forecast_daily_series(
    daily: np.ndarray, horizon: int, half_life: float = HALF_LIFE_DAYS
) -> np.ndarray:
    """Forecast ``horizon`` days using a weighted median weekly trend and day-of-week seasonality."""
    weeks = np.append([np.nan] * (-len(daily) % 7), daily.clip(0)).reshape(-1, 7)
    totals = 7 * np.nanmean(weeks, axis=1)
    weeks_ago = np.arange(len(weeks), 0, -1)
    coverage = np.isfinite(weeks).mean(axis=1)
    weights = coverage * 0.5 ** (7 * weeks_ago / half_life)

    # Compute pairwise slopes at lags of 1, 2, 4, ... weeks. An extra zero slope acts as a prior
    # that dominates when the history is short.
    lags = 2 ** np.arange((len(weeks) - 1).bit_length())
    slopes = [[0.0], *((totals[lag:] - totals[:-lag]) / lag for lag in lags)]
    slope_weights = [[4.0], *(lag * weights[lag:] * weights[:-lag] for lag in lags)]
    slope = _weighted_quantile(
        np.concatenate(slopes), np.concatenate(slope_weights), 0.5
    )
    projected_totals = totals + slope * weeks_ago
    next_week = _weighted_quantile(projected_totals, weights, 0.5)

    # Exclude the weeks furthest above trend, since promotions would distort the weekday shares.
    outlier_threshold = _weighted_quantile(projected_totals, weights, 0.75)
    is_typical = (coverage == 1) & (projected_totals <= outlier_threshold)
    seasonality = weights[is_typical] @ weeks[is_typical] + np.finfo(float).tiny
    week, weekday = np.divmod(np.arange(horizon), 7)
    return (next_week + slope * week).clip(0) * (seasonality / seasonality.sum())[
        weekday
    ]


def _weighted_quantile(
    values: np.ndarray, weights: np.ndarray, quantile: float
) -> float:
    return np.quantile(values, quantile, weights=weights, method="inverted_cdf")


def errors_by_state(backtest_df: DataFrame) -> DataFrame:
    """Sum absolute errors per state for the forecast and the seasonal naive baseline."""
    return backtest_df.groupBy(STATE).agg(
        F.sum("actual_revenue").alias("actual_revenue"),
        F.sum(expr("abs(forecast_revenue - actual_revenue)")).alias("forecast_error"),
        F.sum(expr("abs(repeated_revenue - actual_revenue)")).alias(
            "repeated_week_error"
        ),
    )

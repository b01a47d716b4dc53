"""Daily revenue forecasts per country, backtested at a past cutoff against actuals.

Per-country daily series are noisy, so they only determine each country's share of revenue. The level and
the weekly and yearly seasonality come from shop-wide order counts, which bulk orders do not distort.
Seasonality is estimated from the full history, using exponential decay with a one-year half-life.
That series stays small because it has at most one entry per day.
"""

from collections.abc import Mapping
from datetime import date, timedelta
from statistics import median_low

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
)

from tillbook.functions.dates import days_since
from tillbook.functions.money import coalesce_zero, total, sum_if
from tillbook.operators.parents import join_customers
from tillbook.plans.staging import stage

_LEVEL_DAYS = 28
_SHARE_DAYS = 182
_YEAR_DAYS = 365
_SPIKE_FACTOR = 4
# Pseudo-count that shrinks the weekday and seasonal factors towards 1 when there are few orders.
_PRIOR_ORDERS = 10


def forecast_revenue(
    orders: DataFrame, customers: DataFrame, cutoff: date, days: int = 28
) -> DataFrame:
    """Return forecast and actual revenue for the `days` after `cutoff`, for each country with orders by the cutoff."""
    daily_totals = stage(
        join_customers(
            orders.filter(col("order_date") <= cutoff + timedelta(days=days)),
            customers,
            "country",
        )
        .groupBy("country", (-days_since("order_date", cutoff)).alias("day"))
        .agg(count("*").alias("orders"), total("total_amount").alias("revenue"))
    )
    day = col("day")
    history = dict(daily_totals.filter(day <= 0).groupBy("day").sum("orders").collect())
    recent_order_count = max(
        _count_orders_in_window(history, last_day=0, days=_SHARE_DAYS), 1
    )
    cleaned_history = remove_spikes(history)
    forecast_ratios = [
        forecast_order_count(cleaned_history, days_ahead) / recent_order_count
        for days_ahead in range(1, days + 1)
    ]

    country_stats = daily_totals.groupBy("country").agg(
        F.min(day).alias("first_day"),
        sum_if(day.between(1 - _SHARE_DAYS, 0), "revenue").alias("recent_revenue"),
        map_from_entries(collect_list(when(day > 0, struct(day, "revenue")))).alias(
            "actuals"
        ),
    )
    days_ahead = col("index") + 1
    return (
        country_stats.filter("first_day <= 0")
        .select("*", posexplode(lit(forecast_ratios)).alias("index", "part"))
        .select(
            "country",
            date_add(lit(cutoff), days_ahead).alias("forecast_date"),
            (col("recent_revenue") * col("part")).alias("forecast_revenue"),
            coalesce_zero(try_element_at("actuals", days_ahead)).alias(
                "actual_revenue"
            ),
        )
    )


def remove_spikes(history: Mapping[int, int]) -> dict[int, int]:
    """Replace spikes in daily order counts, such as flash sales or backfills, with the rolling median."""
    cleaned_history = {}
    for day, orders in history.items():
        baseline = median_low(
            history.get(window_day, 0)
            for window_day in range(day - 7, min(day + 7, 0) + 1)
        )
        cleaned_history[day] = (
            baseline
            if baseline and orders > _SPIKE_FACTOR * baseline + _PRIOR_ORDERS
            else orders
        )
    return cleaned_history


def forecast_order_count(history: Mapping[int, int], days_ahead: int) -> float:
    """Forecast the order count `days_ahead` days after the cutoff. `history` maps days (cutoff = 0) to counts."""
    level = _count_orders_in_window(history, last_day=0, days=_LEVEL_DAYS) / _LEVEL_DAYS

    weighted_counts = {
        day: orders * _decay_weight(day) for day, orders in sorted(history.items())
    }
    weekday_orders = sum(
        orders for day, orders in weighted_counts.items() if (days_ahead - day) % 7 == 0
    )
    weekday_factor = _smoothed_ratio(weekday_orders, sum(weighted_counts.values()) / 7)

    # Compare the week around the same date in prior years with the preceding level, where that level is non-zero.
    prior_year_cutoffs = range(-_YEAR_DAYS, min(history, default=0) - 1, -_YEAR_DAYS)
    past_levels = {
        day: past_level
        for day in prior_year_cutoffs
        if (
            past_level := _count_orders_in_window(history, day, _LEVEL_DAYS)
            / _LEVEL_DAYS
        )
    }
    same_week_orders = sum(
        _decay_weight(day + _YEAR_DAYS)
        * _count_orders_in_window(history, day + days_ahead + 3, days=7)
        for day in past_levels
    )
    seasonal_factor = _smoothed_ratio(
        same_week_orders,
        7
        * sum(
            _decay_weight(day + _YEAR_DAYS) * past_levels[day] for day in past_levels
        ),
    )
    return level * weekday_factor * seasonal_factor


def _decay_weight(day: int) -> float:
    return 0.5 ** (-day / _YEAR_DAYS)


def _count_orders_in_window(
    history: Mapping[int, int], last_day: int, days: int
) -> int:
    return sum(history.get(last_day - lag, 0) for lag in range(days))


def _smoothed_ratio(observed: float, expected: float) -> float:
    return (observed + _PRIOR_ORDERS) / (expected + _PRIOR_ORDERS)

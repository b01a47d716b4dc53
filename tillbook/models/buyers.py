"""Churn and spend predictions per buyer, backtested at a past cutoff against actual outcomes.

The model trains on buyer snapshots taken one horizon before the cutoff, so their labels are known by
the cutoff. Newer buyers are snapshotted halfway through their history instead, so the same procedure
works for a shop of any age. Orders after the cutoff never leak into a prediction.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from statistics import median

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    when,
    zeroifnull,
)

from tillbook.functions.dates import days_since
from tillbook.functions.money import sum_if
from tillbook.plans.staging import stage, stage_and_count

_RECENT_DAYS = (30, 90, 365)
# L2 regularisation strength, expressed as an equivalent number of training examples.
_SHRINKAGE_EXAMPLES = 20
# A customer's own order rate and order value outweigh the priors after this many days and orders.
_PRIOR_DAYS = 90
_PRIOR_ORDERS = 3


@dataclass(frozen=True)
class _Backtest:
    training: DataFrame
    scoring: DataFrame
    churn_probability: Column


def predict_churn(
    orders: DataFrame, customers: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Return each buyer's probability of placing no order in the horizon after `cutoff`, and the actual outcome."""
    backtest = _run_backtest(orders, customers, cutoff, horizon_days)
    return backtest.scoring.select(
        "customer_id", backtest.churn_probability.alias("churn_probability"), "churned"
    )


def predict_value(
    orders: DataFrame, customers: DataFrame, cutoff: date, horizon_days: int = 180
) -> DataFrame:
    """Return each buyer's predicted spend in the horizon after `cutoff`, alongside past and actual spend.

    The forecast total is allocated to buyers in proportion to retention probability times order rate
    times average order value.
    """
    backtest = _run_backtest(orders, customers, cutoff, horizon_days)
    total_spend, total_orders = (
        backtest.scoring.groupBy().sum("past_spend", "orders").first()
    )
    prior_order_value = (
        max(float(total_spend) / total_orders, 0.0) if total_orders else 0.0
    )
    buyer_spend = greatest(col("past_spend").cast("double"), lit(0.0))
    order_value = (buyer_spend + _PRIOR_ORDERS * prior_order_value) / (
        col("orders") + _PRIOR_ORDERS
    )
    expected_spend = (
        (1 - backtest.churn_probability)
        * _daily_order_rate()
        * horizon_days
        * order_value
    )

    # Sum as decimals so the total does not depend on summation order.
    unscaled_total = backtest.scoring.agg(
        F.sum(expected_spend.cast("decimal(28,2)"))
    ).first()[0]
    expected_total = _forecast_total_revenue(
        orders, backtest.training, cutoff, horizon_days
    )
    scale = (
        expected_total / float(unscaled_total)
        if unscaled_total and expected_total > 0
        else 1.0
    )
    return backtest.scoring.select(
        "customer_id",
        "past_spend",
        (scale * expected_spend).alias("predicted_spend"),
        "actual_spend",
    )


def _forecast_total_revenue(
    orders: DataFrame, training: DataFrame, cutoff: date, horizon_days: int
) -> float:
    """Forecast revenue as the recent run rate times existing buyers' share of the last horizon's revenue.

    The run rate is a weekly median, so flash sales and backfills are not extrapolated.
    """
    age = days_since("order_date", cutoff)
    recent_orders = orders.filter(
        col("order_date").between(cutoff - timedelta(days=horizon_days - 1), cutoff)
    )
    weekly_revenue = dict(
        recent_orders.groupBy(floor(age / 7)).sum("total_amount").collect()
    )
    if (revenue := sum(weekly_revenue.values())) <= 0:
        return 0.0
    weekly_median = median(
        weekly_revenue.get(week, 0) for week in range(max(horizon_days // 14, 1))
    )
    existing_buyer_revenue = training.agg(F.sum("actual_spend")).first()[0] or 0
    return (
        float(weekly_median)
        / 7
        * horizon_days
        * float(existing_buyer_revenue / revenue)
    )


def _run_backtest(
    orders: DataFrame, customers: DataFrame, cutoff: date, horizon_days: int
) -> _Backtest:
    histories = stage(_build_buyer_histories(orders, customers, cutoff, horizon_days))
    training, scoring = (
        histories.filter(col("days_back") == days) for days in (horizon_days, 0)
    )
    return _Backtest(training, scoring, _fit_churn(histories.filter("days_back > 0")))


def _build_buyer_histories(
    orders: DataFrame, customers: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Snapshot each known buyer at the cutoff and `days_back` before it, with outcomes over the next `watched_days`.

    Orders are pre-aggregated by day, so each customer's window partition has at most one row per day.
    """
    daily_totals = orders.groupBy(
        "customer_id", days_since("order_date", cutoff).alias("age")
    ).agg(F.count("*").alias("placed"), F.sum("total_amount").alias("spent"))
    tenure = F.max("age").over(Window.partitionBy("customer_id"))
    snapshot_offset = (
        when(tenure >= horizon_days, horizon_days)
        .when(tenure > 0, ceil(tenure / 2))
        .otherwise(0)
    )
    age = col("age") - col("days_back")
    days_back = col("days_back")
    in_history = age >= 0
    in_label_window = age.between(-col("watched_days"), -1)

    def count_orders_if(condition: Column) -> Column:
        return F.sum(when(condition, col("placed")).otherwise(0))

    return (
        daily_totals.withColumn("earlier", snapshot_offset)
        .withColumn("days_back", explode(array_distinct(array(lit(0), "earlier"))))
        .withColumn(
            "watched_days", when(days_back > 0, days_back).otherwise(horizon_days)
        )
        .groupBy("customer_id", "days_back", "watched_days")
        .agg(
            count_orders_if(in_history).alias("orders"),
            *(
                count_orders_if(in_history & (age < days)).alias(f"orders_{days}d")
                for days in _RECENT_DAYS
            ),
            F.min(when(in_history, age)).alias("idle_days"),
            F.max(age).alias("tenure_days"),
            sum_if(in_history, "spent").alias("past_spend"),
            sum_if(in_label_window, "spent").alias("actual_spend"),
            (count_orders_if(in_label_window) == 0).alias("churned"),
        )
        .filter("orders > 0")
        .join(customers, "customer_id", "left_semi")
    )


def _daily_order_rate() -> Column:
    return (col("orders_365d") + 1) / (least("tenure_days", lit(365)) + _PRIOR_DAYS)


def _build_features() -> list[Column]:
    recency = col("idle_days")
    tenure = col("tenure_days")
    # Inactivity is a stronger signal for frequent buyers, so estimate the orders missed at their usual rate.
    missed_orders = recency * col("orders") / (tenure - recency + _PRIOR_DAYS)
    count_columns = ["orders", *(f"orders_{days}d" for days in _RECENT_DAYS)]
    return [
        *map(log1p, [recency, tenure, missed_orders, *count_columns]),
        sqrt(recency),
        log(_daily_order_rate()),
    ]


def _fit_churn(training: DataFrame) -> Column:
    """Fit a logistic regression and return the churn probability as a column expression.

    The offset term sets the baseline odds of another order to the buyer's order rate times the days observed.
    It also lets a model trained on short label windows extrapolate to a full horizon.
    """
    features = _build_features()
    offset = -log(_daily_order_rate() * col("watched_days"))
    observed_rows = training.select(
        array(*features).alias("values"), offset.alias("offset"), "churned"
    )
    # Add one synthetic average buyer per class so the fit is defined even when a class has no examples.
    feature_means = array(*(zeroifnull(avg(feature)) for feature in features))
    synthetic_rows = training.agg(feature_means, lit(0.0)).withColumn(
        "churned", explode(lit([True, False]))
    )
    examples, count = stage_and_count(observed_rows.union(synthetic_rows))
    # With so few features, iteratively reweighted least squares takes far fewer passes than `LogisticRegression`.
    # The regularisation floor keeps the weights of collinear features from diverging on longer histories.
    reg_param = max(_SHRINKAGE_EXAMPLES / count, 0.05)
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=reg_param, offsetCol="offset"
    )
    label = col("churned").cast("double").alias("label")
    model = regression.fit(
        examples.select(
            array_to_vector(col("values")).alias("features"), "offset", label
        )
    )
    # Round for reproducibility: the last digits depend on task completion order.
    intercept, *weights = (
        round(float(value), 5) for value in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (weight * feature for weight, feature in zip(weights, features)),
        offset + intercept,
    )
    return 1 / (1 + exp(-log_odds))

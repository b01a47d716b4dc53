"""Machine learning queries. Predictions use a historical cutoff so they can be backtested against actuals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillbook.models.anomalies import score_orders
from tillbook.models.buyers import predict_churn, predict_value
from tillbook.models.categories import predict_categories
from tillbook.models.forecast import forecast_revenue
from tillbook.models.recommendations import recommend_products
from tillbook.models.segments import segment_buyers
from tillbook.queries.defaults import AS_OF
from tillbook.sources.inputs import Inputs


def churn_prediction(
    spark: SparkSession, folder: str, as_of: date = AS_OF, horizon_days: int = 90
) -> DataFrame:
    """Return each buyer's churn probability and actual label (no orders in the last `horizon_days` days)."""
    inputs = Inputs(spark, folder)
    return predict_churn(
        inputs.orders,
        inputs.customers,
        as_of - timedelta(days=horizon_days),
        horizon_days,
    )


def customer_value_prediction(
    spark: SparkSession, folder: str, as_of: date = AS_OF, horizon_days: int = 180
) -> DataFrame:
    """Return each buyer's predicted and actual spend over the last `horizon_days` days."""
    inputs = Inputs(spark, folder)
    return predict_value(
        inputs.orders,
        inputs.customers,
        as_of - timedelta(days=horizon_days),
        horizon_days,
    )


def revenue_forecast(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return forecast and actual daily revenue by country for the first four weeks of the `as_of` month."""
    inputs = Inputs(spark, folder)
    return forecast_revenue(
        inputs.orders, inputs.customers, as_of.replace(day=1) - timedelta(days=1)
    )


def product_recommendations(
    spark: SparkSession, folder: str, as_of: date = AS_OF, horizon_days: int = 180
) -> DataFrame:
    """Recommend ten new products per buyer, holding out the last `horizon_days` days of orders from training."""
    inputs = Inputs(spark, folder)
    cutoff = as_of - timedelta(days=horizon_days)
    return recommend_products(inputs.orders, inputs.customers, inputs.products, cutoff)


def customer_segments(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster buyers into five segments by recency, order count and spend."""
    inputs = Inputs(spark, folder)
    return segment_buyers(inputs.orders, inputs.customers, as_of)


def product_category_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each product's category, to help impute missing values and detect misclassified products."""
    return predict_categories(Inputs(spark, folder).products)


def order_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each order for anomalies in quantity, amount and timing, to prioritise orders for review."""
    inputs = Inputs(spark, folder)
    return score_orders(inputs.orders, inputs.customers, inputs.products)

"""Approximate queries based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import sketches
from tillbook.queries.defaults import open_warehouse
from tillbook.sources.inputs import Inputs

BUYER_SKETCHES = "buyer_sketches"


def approx_distinct_buyers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store a sketch per country and month, then use them to estimate monthly, yearly and all-time buyers."""
    inputs = Inputs(spark, folder)
    warehouse = open_warehouse(spark, output)
    with warehouse.publishing() as draft:
        draft.replace(
            BUYER_SKETCHES,
            sketches.build_buyer_sketches(inputs.orders, inputs.customers),
        )
    return sketches.estimate_distinct_buyers(warehouse.read(BUYER_SKETCHES))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and upper-tail quantiles of order value by category."""
    inputs = Inputs(spark, folder)
    return sketches.estimate_order_value_quantiles(inputs.orders, inputs.products)


def approx_top_spender_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the spend threshold for the top 5% of buyers in each country, without a full ranking."""
    inputs = Inputs(spark, folder)
    return sketches.estimate_top_spender_cutoff(inputs.customers, inputs.orders)


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers and products that account for at least 1% of all orders, with estimated counts."""
    return sketches.find_heavy_hitters(Inputs(spark, folder).orders)


def approx_category_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of shared buyers for each pair of categories."""
    inputs = Inputs(spark, folder)
    return sketches.estimate_category_overlap(inputs.orders, inputs.products)

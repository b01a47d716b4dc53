"""Default settings for the named queries."""

from datetime import date

from pyspark.sql import SparkSession

from tillbook.plans.staging import create_scratch_folder
from tillbook.sources.warehouse import Warehouse

# Date of the end-of-day snapshot of the stored tables.
AS_OF = date(2025, 12, 31)
# Date by which all feeds and delete requests had arrived.
FEEDS_AS_OF = date(2026, 1, 28)


def open_warehouse(
    spark: SparkSession, output: str | None, origin: str | None = None
) -> Warehouse:
    """Open the warehouse at `output`, defaulting to a temporary one that lasts until the application exits."""
    return Warehouse(spark, output or create_scratch_folder(spark), origin)

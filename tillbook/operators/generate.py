"""Generate synthetic customers, products and orders. Output is deterministic for a given seed and row counts."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count, lit

from tillbook.functions.draws import RandomSampler
from tillbook.functions.money import from_cents, list_total
from tillbook.plans.ordering import add_row_number
from tillbook.plans.staging import stage
from tillbook.schema import AMOUNT_TYPE

DEFAULT_SEED = 42

# Sales regions and inclusive value ranges for generated rows.
COUNTRIES = ("USA", "UK", "Spain", "Canada", "Australia")
REGISTRATION_DAYS = (date(2022, 1, 1), date(2025, 12, 31))
PRICE_CENTS = (1_499, 179_999)
STOCK_UNITS = (25, 499)
ORDER_UNITS = (1, 5)

# Word lists for synthetic customer and product names.
GIVEN_NAMES = (
    "Ada",
    "Bruno",
    "Chiara",
    "Dev",
    "Elif",
    "Femi",
    "Greta",
    "Hugo",
    "Ines",
    "Jun",
    "Kai",
    "Lena",
)
FAMILY_NAMES = (
    "Alder",
    "Birchall",
    "Corvin",
    "Dunmore",
    "Eastlake",
    "Fairlie",
    "Galloway",
    "Hartwell",
)
PRODUCT_STYLES = (
    "Basic",
    "Classic",
    "Compact",
    "Deluxe",
    "Heavy-Duty",
    "Lightweight",
    "Recycled",
)
PRODUCT_KINDS = {
    "Bath": ("Mirror", "Shower Head", "Towel Rail"),
    "Fitness": ("Kettlebell", "Rowing Machine", "Yoga Mat"),
    "Kitchen": ("Blender", "Kettle", "Knife Set"),
    "Luggage": ("Backpack", "Duffel Bag", "Suitcase"),
    "Music": ("Drum Kit", "Guitar", "Metronome"),
    "Outdoor": ("Hammock", "Lantern", "Tent"),
}

_ROWS_PER_TASK = 4_000_000


def generate_customers(
    spark: SparkSession, num_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate customers with IDs from 1, ID-based emails, and uniformly sampled countries and registration dates."""
    sampler = RandomSampler(seed, "customer_id")
    name = concat_ws(
        " ",
        sampler.choice("given name", GIVEN_NAMES),
        sampler.choice("family name", FAMILY_NAMES),
    )
    return _generate_keys(spark, num_rows, "customer_id").withColumns(
        {
            "customer_name": name,
            "email": concat(lit("customer_"), "customer_id", lit("@example.com")),
            "country": sampler.choice("country", COUNTRIES),
            "registration_date": sampler.day(
                "registration", *map(lit, REGISTRATION_DAYS)
            ),
        }
    )


def generate_products(
    spark: SparkSession,
    num_rows: int,
    seed: int = DEFAULT_SEED,
    catalogue: Mapping[str, Sequence[str]] = PRODUCT_KINDS,
) -> DataFrame:
    """Generate products with IDs from 1 and uniformly sampled prices and stock levels.

    `catalogue` maps each category to the product kinds to sample from.
    """
    sampler = RandomSampler(seed, "product_id")
    category_by_kind = {
        kind: category for category, kinds in catalogue.items() for kind in kinds
    }
    style = sampler.choice("style", PRODUCT_STYLES)
    kind = sampler.choice("kind", list(category_by_kind))
    return _generate_keys(spark, num_rows, "product_id").withColumns(
        {
            "product_name": concat_ws(
                " ", style, kind, col("product_id").cast("string")
            ),
            "category": sampler.choice("kind", list(category_by_kind.values())),
            "price": from_cents(sampler.between("price", *PRICE_CENTS)).cast(
                AMOUNT_TYPE
            ),
            "stock_quantity": sampler.between("stock", *STOCK_UNITS).cast("int"),
        }
    )


def generate_orders(
    customers: DataFrame,
    products: DataFrame,
    num_rows: int,
    as_of: date,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate valid orders with IDs from 1 for uniformly sampled customers and products.

    Order dates range from the customer's registration date to `as_of`, and totals are quantity times
    price. The result is empty if either input is empty.
    """
    customer_dim, num_customers = _add_dense_index(
        customers.select("customer_id", "registration_date"), "customer_seat"
    )
    product_dim, num_products = _add_dense_index(
        products.select("product_id", "price"), "product_seat"
    )
    sampler = RandomSampler(seed, "order_id")
    orders = _generate_keys(
        customers.sparkSession,
        num_rows if num_customers and num_products else 0,
        "order_id",
    )
    # Uniform sampling produces no hot keys, so the joins need no salting.
    # Sampling each index inside its join condition keeps it out of the shuffled data.
    return (
        orders.join(
            customer_dim,
            sampler.between("customer", 1, max(num_customers, 1))
            == col("customer_seat"),
        )
        .join(
            product_dim,
            sampler.between("product", 1, max(num_products, 1)) == col("product_seat"),
        )
        .withColumn(
            "order_date", sampler.day("order day", col("registration_date"), lit(as_of))
        )
        .withColumn("quantity", sampler.between("quantity", *ORDER_UNITS).cast("int"))
        .withColumn("total_amount", list_total())
        .select(
            "order_id",
            "customer_id",
            "product_id",
            "order_date",
            "quantity",
            "total_amount",
        )
    )


def _generate_keys(spark: SparkSession, num_rows: int, key_column: str) -> DataFrame:
    num_partitions = max(
        min(num_rows, spark.sparkContext.defaultParallelism),
        num_rows // _ROWS_PER_TASK,
        1,
    )
    return spark.range(1, num_rows + 1, numPartitions=num_partitions).toDF(key_column)


def _add_dense_index(df: DataFrame, index_column: str) -> tuple[DataFrame, int]:
    """Return `df` with a contiguous 1-based index, along with its row count.

    Rows are indexed by their key (the first column), so that gaps in the key don't bias sampling.
    """
    key_column = df.columns[0]
    num_rows, min_key, max_key = df.agg(
        count("*"), F.min(key_column), F.max(key_column)
    ).first()
    if num_rows == 0 or (min_key, max_key) == (1, num_rows):
        return df.withColumn(index_column, col(key_column)), num_rows
    return stage(add_row_number(df, index_column, [key_column])), num_rows

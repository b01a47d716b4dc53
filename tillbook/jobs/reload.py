"""Full refresh of the three shop tables. New tables are written and validated before replacing the old ones."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from tillbook.functions.dates import load_time
from tillbook.jobs.tables import start_over, verify_load
from tillbook.operators.generate import (
    DEFAULT_SEED,
    generate_customers,
    generate_orders,
    generate_products,
)
from tillbook.operators.maintenance import apply_defaults, assign_keys
from tillbook.operators.parents import join_dimensions
from tillbook.operators.quality import order_faults
from tillbook.operators.sales import count_table_rows
from tillbook.plans.probing import is_broadcastable
from tillbook.plans.staging import stage
from tillbook.schema import CUSTOMERS, ORDERS, PRODUCTS, TABLES, Shop, TableSpec
from tillbook.sources.warehouse import Warehouse

REFUSED_ORDERS = "refused_orders"


def reload_shop(warehouse: Warehouse, extract: Shop) -> None:
    """Overwrite the tables from a full extract, assigning surrogate keys from 1 in source key order.

    Each table keeps its original key as `source_<key>`. Orders with an unmatched foreign key, a date before
    registration or an incorrect total are quarantined in `refused_orders` with a `reason`.
    """
    with warehouse.publishing() as draft:
        start_over(
            draft,
            {
                spec: _reassign_keys(extract.by_spec()[spec], spec)
                for spec in ORDERS.parents
            },
        )
        joined_df = join_dimensions(
            extract.orders,
            _index_by_source_key(draft.read(CUSTOMERS.name), CUSTOMERS),
            _index_by_source_key(draft.read(PRODUCTS.name), PRODUCTS),
            ["new_customer_id", "registration_date"],
            ["new_product_id", "price"],
        )
        reason = coalesce(
            *(when(violation, name) for name, violation in order_faults().items())
        ).alias("reason")
        checked_df = stage(
            joined_df.select(
                *ORDERS.columns, "new_customer_id", "new_product_id", reason
            )
        )
        valid_df = checked_df.filter("reason IS NULL").withColumns(
            {parent.key: col(f"new_{parent.key}") for parent in ORDERS.parents}
        )
        rejected_df = checked_df.filter("reason IS NOT NULL").select(
            *ORDERS.columns, "reason"
        )
        start_over(draft, {ORDERS: _reassign_keys(valid_df, ORDERS)})
        draft.replace(REFUSED_ORDERS, rejected_df)

        source_counts = dict(count_table_rows(extract).collect())
        expected_counts = {spec: source_counts[spec.label] for spec in TABLES}
        expected_counts[ORDERS] -= draft.read(REFUSED_ORDERS).count()
        verify_load(draft, expected_counts)


def load_synthetic_shop(
    warehouse: Warehouse,
    as_of: date,
    customers: int = 1_000,
    products: int = 50,
    orders: int = 5_000,
    seed: int = DEFAULT_SEED,
) -> None:
    """Overwrite the tables with synthetic data of the given sizes. Orders are empty if either parent table is."""
    spark, loaded_at = warehouse.spark, load_time()
    with warehouse.publishing() as draft:
        dimensions = {
            CUSTOMERS: generate_customers(spark, customers, seed),
            PRODUCTS: generate_products(spark, products, seed),
        }
        start_over(
            draft,
            {
                spec: _conform_to_schema(df, spec, loaded_at)
                for spec, df in dimensions.items()
            },
        )
        orders_df = generate_orders(
            draft.read(CUSTOMERS.name), draft.read(PRODUCTS.name), orders, as_of, seed
        )
        start_over(
            draft,
            {ORDERS: _conform_to_schema(orders_df, ORDERS, loaded_at)},
            one_folder=is_broadcastable(spark.range(orders)),
        )
        expected_counts = {
            CUSTOMERS: customers,
            PRODUCTS: products,
            ORDERS: orders if customers and products else 0,
        }
        verify_load(draft, expected_counts)


def _reassign_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    source_key = f"source_{spec.key}"
    source_df = df.select(*spec.columns).withColumnRenamed(spec.key, source_key)
    return assign_keys(source_df, spec.key, [source_key]).select(
        *spec.columns, source_key
    )


def _index_by_source_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.withColumnsRenamed(
        {spec.key: f"new_{spec.key}", f"source_{spec.key}": spec.key}
    )


def _conform_to_schema(df: DataFrame, spec: TableSpec, loaded_at: Column) -> DataFrame:
    filled_df = apply_defaults(df, spec, loaded_at)
    return filled_df.select(
        *(col(field.name).cast(field.type) for field in spec.fields)
    )

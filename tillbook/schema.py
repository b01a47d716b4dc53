"""Schemas and constraints for the shop's tables and feeds.

Parquet does not enforce key, length or NOT NULL constraints, so they are declared once here.
Validation checks, loads and table definitions are all derived from these declarations.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY_TYPE = LongType()
TEXT_TYPE = StringType()
DATE_TYPE = DateType()
INTEGER_TYPE = IntegerType()
AMOUNT_TYPE = DecimalType(10, 2)
TIMESTAMP_TYPE = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column definition. `default` applies when a load omits the value, never to an explicit null."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    default: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition with a surrogate key, business columns and a `created_at` timestamp."""

    name: str
    key: str
    values: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    parents: tuple["TableSpec", ...] = ()

    @property
    def label(self) -> str:
        """The table's display name in reports and load manifests."""
        return self.name.capitalize()

    @property
    def delete_decisions(self) -> str:
        """Name of the audit table that records the outcome of each delete request for this table."""
        return f"{self.name.removesuffix('s')}_delete_decisions"

    @property
    def fields(self) -> tuple[Field, ...]:
        return (
            Field(self.key, KEY_TYPE, required=True),
            *self.values,
            Field("created_at", TIMESTAMP_TYPE),
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [field.name for field in self.values]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


@dataclass(frozen=True)
class FeedSpec:
    """A feed of unvalidated records to load into `table`. All non-key payload columns arrive as strings."""

    name: str
    table: TableSpec
    sends_key: bool = False

    @property
    def ledger(self) -> str:
        """Name of the table that maps each appended feed record to its target row."""
        return f"{self.name}_ledger"

    @property
    def quarantine(self) -> str:
        """Name of the table of all raw records rejected by appends, with their outcome."""
        return f"{self.name}_quarantine"

    @property
    def unmerged(self) -> str:
        """Name of the table of raw records that the latest merge could not apply, with their outcome."""
        return f"{self.name}_unmerged"

    @property
    def changes(self) -> str:
        """Name of the table of keys inserted or updated by the latest merge, with their `change_type`."""
        return f"{self.name}_changes"

    @property
    def fields(self) -> tuple[Field, ...]:
        """The target columns included in each feed record."""
        return self.table.fields[:-1] if self.sends_key else self.table.values

    @property
    def schema(self) -> StructType:
        envelope = [
            ("line_id", KEY_TYPE),
            ("batch_id", KEY_TYPE),
            ("received_at", TIMESTAMP_TYPE),
        ]
        payload = [
            (field.name, KEY_TYPE if field.type == KEY_TYPE else TEXT_TYPE)
            for field in self.fields
        ]
        return StructType(
            [StructField(name, data_type) for name, data_type in envelope + payload]
        )


CUSTOMERS = TableSpec(
    name="customers",
    key="customer_id",
    values=(
        Field("customer_name", TEXT_TYPE, required=True, max_length=100),
        Field("email", TEXT_TYPE, required=True, max_length=100),
        Field("country", TEXT_TYPE, max_length=50),
        Field("registration_date", DATE_TYPE, required=True),
    ),
    unique=("email",),
)

PRODUCTS = TableSpec(
    name="products",
    key="product_id",
    values=(
        Field("product_name", TEXT_TYPE, required=True, max_length=150),
        Field("category", TEXT_TYPE, max_length=100),
        Field("price", AMOUNT_TYPE, required=True),
        Field("stock_quantity", INTEGER_TYPE, default=0),
    ),
)

ORDERS = TableSpec(
    name="orders",
    key="order_id",
    values=(
        Field("customer_id", KEY_TYPE, required=True),
        Field("product_id", KEY_TYPE, required=True),
        Field("order_date", DATE_TYPE, required=True),
        Field("quantity", INTEGER_TYPE, required=True),
        Field("total_amount", AMOUNT_TYPE, required=True),
    ),
    parents=(CUSTOMERS, PRODUCTS),
)

TABLES = (CUSTOMERS, PRODUCTS, ORDERS)

CUSTOMER_FEED = FeedSpec("customer_feed", CUSTOMERS)
PRODUCT_FEED = FeedSpec("product_feed", PRODUCTS)
ORDER_FEED = FeedSpec("order_feed", ORDERS, sends_key=True)

FEEDS = (CUSTOMER_FEED, PRODUCT_FEED, ORDER_FEED)


class Shop(NamedTuple):
    """A snapshot of the three shop tables, with parent tables first."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame

    def by_spec(self) -> dict[TableSpec, DataFrame]:
        return dict(zip(TABLES, self))

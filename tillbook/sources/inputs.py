"""Read input tables with explicit schemas, from one `<name>.parquet` file or directory per table.

A warehouse can also be used as the input folder, so every report can run on the output of the load jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.schema import (
    CUSTOMERS,
    FEEDS,
    ORDERS,
    PRODUCTS,
    TABLES,
    FeedSpec,
    Shop,
    TableSpec,
)
from tillbook.sources.folders import Folder, escape_glob
from tillbook.sources.warehouse import ORIGIN_METADATA_KEY, Release, Warehouse

LOAD_MANIFESTS_SCHEMA = "batch_id bigint, table_name string, expected_rows bigint"
CUSTOMER_DELETES_SCHEMA = (
    "request_id bigint, customer_id bigint, requested_at timestamp_ntz"
)
PRODUCT_DELETES_SCHEMA = (
    "request_id bigint, product_id bigint, requested_at timestamp_ntz"
)
DASHBOARD_FILTERS_SCHEMA = (
    "filter_id bigint, countries array<string>, statuses array<string>, "
    "product_id bigint, date_from date, date_to date"
)


class Inputs:
    """Reader for an input folder. Each access reads the table's current state; unused tables need not exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self.warehouse = (
            Warehouse(spark, folder) if "releases" in Folder(spark, folder) else None
        )

    @property
    def customers(self) -> DataFrame:
        return self.read(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    @property
    def shop(self) -> Shop:
        if self.warehouse:
            release = self.warehouse.current()
            return Shop(*(self._stored(release, spec) for spec in TABLES))
        return Shop(self.customers, self.products, self.orders)

    @property
    def feeds(self) -> dict[FeedSpec, DataFrame]:
        return {feed: self.read(feed) for feed in FEEDS}

    @property
    def load_manifests(self) -> DataFrame:
        return self._read("load_manifests", LOAD_MANIFESTS_SCHEMA)

    @property
    def customer_deletes(self) -> DataFrame:
        return self._read("customer_deletes", CUSTOMER_DELETES_SCHEMA)

    @property
    def product_deletes(self) -> DataFrame:
        return self._read("product_deletes", PRODUCT_DELETES_SCHEMA)

    @property
    def dashboard_filters(self) -> DataFrame:
        return self._read("dashboard_filters", DASHBOARD_FILTERS_SCHEMA)

    def path(self, spec: TableSpec | FeedSpec) -> str:
        return f"{self._folder}/{_file_name(spec)}.parquet"

    def read(self, spec: TableSpec | FeedSpec) -> DataFrame:
        if self.warehouse and isinstance(spec, TableSpec):
            return self._stored(self.warehouse.current(), spec)
        return self._read(_file_name(spec), spec.schema)

    def stream(
        self, spec: TableSpec | FeedSpec, max_files_per_trigger: int = 1_000
    ) -> DataFrame:
        """Read the table as a file stream, processing any backlog in bounded micro-batches."""
        # The streaming file source rejects a path to a single file, but accepts a glob that matches only that file.
        folder = escape_glob(self._folder)
        reader = self._spark.readStream.schema(spec.schema).option(
            "maxFilesPerTrigger", max_files_per_trigger
        )
        return reader.parquet(f"{folder}/{{{_file_name(spec)}.parquet}}")

    def _stored(self, release: Release, spec: TableSpec) -> DataFrame:
        """Read the table from `release`, falling back to the original input if it is missing."""
        if spec.name in release:
            return release.read(spec.name).select(*spec.columns)
        if ORIGIN_METADATA_KEY in release.notes:
            return Inputs(self._spark, release.notes[ORIGIN_METADATA_KEY]).read(spec)
        return self._read(_file_name(spec), spec.schema)

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{name}.parquet")


def _file_name(spec: TableSpec | FeedSpec) -> str:
    return f"shop_{spec.name}" if isinstance(spec, TableSpec) else spec.name

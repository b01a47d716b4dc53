"""Register tables and views in the Spark catalog for SQL users and dashboards.

Tables are registered as external, so the catalog never manages or deletes their files.
"""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillbook.schema import Field, TableSpec


def qualify_name(database: str, name: str) -> str:
    return f"{_quote_identifier(database)}.{_quote_identifier(name)}"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION :location",
        {"location": location},
    )


def register_table(
    spark: SparkSession, database: str, spec: TableSpec, location: str
) -> None:
    """Create the external Parquet table for `spec` at `location`, or update its location if it exists."""
    create_or_relocate_table(spark, database, spec.name, spec, location)


def create_or_relocate_table(
    spark: SparkSession,
    database: str,
    name: str,
    schema: TableSpec | StructType,
    location: str,
) -> None:
    table = qualify_name(database, name)
    sql_args = {"location": location}
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION :location", sql_args)
    else:
        is_table_spec = isinstance(schema, TableSpec)
        columns_ddl = (
            ", ".join(map(_column_definition, schema.fields))
            if is_table_spec
            else schema.toDDL()
        )
        spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet LOCATION :location",
            sql_args,
        )


def publish_view(spark: SparkSession, database: str, name: str, definition: str) -> str:
    """Create or replace a view and return its qualified name."""
    view = qualify_name(database, name)
    # A view bound to its original schema casts its varchar columns, which prevents predicate pushdown.
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} WITH SCHEMA TYPE EVOLUTION AS {definition}"
    )
    return view


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _column_definition(field: Field) -> str:
    column_type = (
        f"varchar({field.max_length})"
        if field.max_length
        else field.type.simpleString()
    )
    return f"{field.name} {column_type}" + (
        "" if field.default is None else f" DEFAULT {field.default}"
    )

"""Helpers for building small test tables and comparing results."""

import uuid
from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.queries.defaults import AS_OF
from tillbook.schema import CUSTOMERS, FEEDS, ORDERS, PRODUCTS, TABLES, Shop
from tillbook.sources.folders import Folder

_ID = pa.int64()
_MOMENT = pa.timestamp("us")
_TEXTS = pa.list_(pa.string())

SCHEMAS = {
    **{f"shop_{spec.name}": to_arrow_schema(spec.schema) for spec in TABLES},
    **{feed.name: to_arrow_schema(feed.schema) for feed in FEEDS},
    "load_manifests": pa.schema(
        {"batch_id": _ID, "table_name": pa.string(), "expected_rows": _ID}
    ),
    "customer_deletes": pa.schema(
        {"request_id": _ID, "customer_id": _ID, "requested_at": _MOMENT}
    ),
    "product_deletes": pa.schema(
        {"request_id": _ID, "product_id": _ID, "requested_at": _MOMENT}
    ),
    "dashboard_filters": pa.schema(
        {
            "filter_id": _ID,
            "countries": _TEXTS,
            "statuses": _TEXTS,
            "product_id": _ID,
            "date_from": pa.date32(),
            "date_to": pa.date32(),
        }
    ),
}


def days_ago(days):
    return AS_OF - timedelta(days=days)


# These row builders use synthetic names and email addresses.
def customer(
    key, country="Ardovia", registered=date(2022, 1, 1), name=None, email=None
):
    return (
        key,
        f"Person {key}" if name is None else name,
        email or f"p{key}@shop.test",
        country,
        registered,
        None,
    )


def make_product(key, price="10.00", category="Garden", stock=5, name=None):
    return (key, name or f"Item {key}", category, Decimal(price), stock, None)


def make_order(
    key,
    customer_id=1,
    product_id=1,
    day=AS_OF,
    quantity=1,
    amount="10.00",
    recorded=None,
):
    return (key, customer_id, product_id, day, quantity, Decimal(amount), recorded)


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(spark, spec, rows):
    return spark.createDataFrame(
        make_arrow_table(to_arrow_schema(spec.schema), rows), spec.schema
    )


def make_shop(spark, customers=(), products=(), orders=()):
    return Shop(
        make_dataframe(spark, CUSTOMERS, customers),
        make_dataframe(spark, PRODUCTS, products),
        make_dataframe(spark, ORDERS, orders),
    )


def write_tables(input_dir, tables, files=1):
    """Append each table's rows under `input_dir`, split across `files` new Parquet files."""
    for name, rows in tables.items():
        table_dir = Path(input_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for index in range(files):
            # Write to a hidden file and then rename it, so a running stream never reads a partial file.
            temp_path = table_dir / "_unfinished"
            pq.write_table(
                make_arrow_table(SCHEMAS[name], rows[index::files]), temp_path
            )
            temp_path.rename(table_dir / f"{uuid.uuid4()}.parquet")
    return str(input_dir)


def connect_duckdb(input_dir):
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def collect_sorted_rows(df, *columns):
    """Collect the DataFrame's rows as sorted tuples, with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(df, input_dir, sql):
    expected = connect_duckdb(input_dir).sql(sql)
    assert df.columns == expected.columns
    assert collect_sorted_rows(df) == [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in _sort_rows(expected.fetchall())
    ]
    assert {
        field.name: _normalize_type_name(field.dataType.typeName())
        for field in df.schema
    } == {
        name: _normalize_type_name(sql_type.id)
        for name, sql_type in zip(expected.columns, expected.types)
    }


def get_query_plan(df):
    return df.sparkSession.sql(
        "EXPLAIN FORMATTED SELECT * FROM {rows}", rows=df
    ).first()[0]


def measure_rows_read(spark, action):
    """Run `action` and return its result and the number of input rows its tasks scanned."""
    result, stages = capture_stage_metrics(spark, action)
    return result, sum(stage.inputRecords() for stage in stages)


def capture_stage_metrics(spark, action):
    """Run `action` and return its result and the Spark metrics for each of its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    # In a long session, the status store evicts skipped stages first, even the newest. They read no rows, so ignore them.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if sc.statusTracker().getStageInfo(stage_id)
    }
    return result, [
        jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def max_shuffle_tasks(stages):
    """Return the highest task count among stages that read shuffle records."""
    return max(stage.numTasks() for stage in stages if stage.shuffleReadRecords())


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def interrupt_at_next_release(after_publishing):
    """Return a patch that interrupts a job just before or after it publishes its next release."""
    original_create_text = Folder.create_text

    def interrupt(*args):
        if after_publishing:
            original_create_text(*args)
        raise InterruptedError

    return patch.object(Folder, "create_text", interrupt)


def _normalize_type_name(type_name):
    """Map equivalent Spark and DuckDB types to a common name, ignoring width."""
    if type_name in ("integer", "long", "bigint", "hugeint"):
        return "integer"
    return {"varchar": "string", "list": "array", "timestamp_ntz": "timestamp"}.get(
        type_name, type_name
    )


def _sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])

"""Tests that skew-safe plans match their native Spark equivalents and distribute hot keys across partitions."""

import random
import re
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    dense_rank,
    lag,
    sort_array,
    spark_partition_id,
    when,
)

from tests.support import (
    get_query_plan,
    collect_sorted_rows,
    settings,
    measure_rows_read,
)
from tillbook.plans.components import connected_components
from tillbook.plans.joins import SALT, skew_safe_join, prefilter_by_keys, sparse_join
from tillbook.plans.ordering import (
    add_running_sums_and_lags,
    add_dense_rank,
    add_row_number,
)
from tillbook.plans.staging import stage, stage_and_count, temporary_stages
from tillbook.queries.index import QUERIES
from tillbook.queries.reports import revenue_reconciliation
from tillbook.sources.inputs import Inputs


@pytest.fixture(scope="module")
def facts(spark):
    """Build a skewed fact table: about half the rows have key 7, a quarter have a null key, and most share one value."""
    rng = random.Random(1)
    rows = [
        (
            order_id,
            rng.choice((7, 7, None, rng.randrange(400))),
            rng.choice((5, 5, 5, rng.randrange(-300, 300))),
        )
        for order_id in range(6000)
    ]
    return stage(spark.createDataFrame(rows, "order_id long, key long, value long"))


@pytest.fixture
def many_partitions(spark, without_broadcasts):
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_conf):
        yield


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition, collecting all columns so none are pruned."""
    partition_ids = df.withColumn("partition", spark_partition_id()).toPandas()[
        "partition"
    ]
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("without_broadcasts")
def test_skew_safe_join_matches_native_join_with_narrower_key_type(spark, facts, how):
    dim_df = spark.createDataFrame(
        [(7, "a"), (7, "b"), (8, "c"), (None, "d")], "key int, label string"
    )
    salted_df = skew_safe_join(facts, dim_df, "key", how)
    assert SALT in get_query_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        facts.join(dim_df, "key", how)
    )


@pytest.mark.usefixtures("many_partitions")
def test_skew_safe_join_distributes_hot_keys(spark, facts):
    dim_df = spark.range(400).selectExpr("id AS key", "id AS label")
    assert max_partition_fraction(facts.join(dim_df, "key", "left")) > 0.45
    assert max_partition_fraction(skew_safe_join(facts, dim_df, "key", "left")) < 0.15


def test_skew_safe_join_broadcasts_small_dimension(spark, facts):
    plan = get_query_plan(skew_safe_join(facts, spark.range(400).toDF("key"), "key"))
    assert "BroadcastHashJoin" in plan and SALT not in plan


def test_prefilter_applies_only_when_keys_are_broadcastable(spark, facts):
    assert (
        prefilter_by_keys(facts, spark.range(3).toDF("order_id"), "order_id").count()
        == 3
    )
    assert (
        prefilter_by_keys(facts, spark.range(10**9).toDF("order_id"), "order_id")
        is facts
    )


@pytest.mark.usefixtures("many_partitions")
def test_plan_does_not_duplicate_range_boundaries_per_search_step(spark):
    labels_df = spark.range(5000).selectExpr("format_string('label-%04d', id) AS label")
    boundary_counts = Counter(
        re.findall(
            r"label-\d{4}",
            get_query_plan(add_row_number(labels_df, "number", ["label"])),
        )
    )
    # Rows are bucketed by range twice: once for the windows and once for the bucket summaries.
    assert len(boundary_counts) > 32 and max(boundary_counts.values()) <= 2


@pytest.mark.parametrize("groups", [[], ["key"]])
@pytest.mark.usefixtures("many_partitions")
def test_running_sums_and_lags_match_native_window_without_skew(facts, groups):
    window = Window.partitionBy(*groups).orderBy("value", "order_id")
    nullable_col = when(col("order_id") % 2 == 0, col("order_id"))
    expected_df = facts.withColumns(
        {"sum": F.sum("value").over(window), "lag": lag(nullable_col).over(window)}
    )
    actual_df = add_running_sums_and_lags(
        facts,
        ["value", "order_id"],
        partition_by=groups,
        sums={"sum": "value"},
        lags={"lag": nullable_col},
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert max_partition_fraction(actual_df) < 0.2


@pytest.mark.parametrize("groups", [[], ["key"]])
@pytest.mark.usefixtures("many_partitions")
def test_dense_rank_matches_native_window_and_distributes_ties(facts, groups):
    window = Window.partitionBy(*groups)
    expected_df = facts.withColumns(
        {
            "rank": dense_rank().over(window.orderBy("value")),
            "size": count("*").over(window),
        }
    )
    actual_df = add_dense_rank(facts, col("value"), "order_id", partition_by=groups)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert max_partition_fraction(actual_df) < 0.2
    top_ranked_df = add_dense_rank(
        facts, col("value"), "order_id", partition_by=groups, max_share=0.0625
    )
    assert collect_sorted_rows(top_ranked_df) == collect_sorted_rows(
        expected_df.where("16 * rank <= size")
    )


def test_row_numbers_are_independent_of_partitioning(facts):
    numbered_df = add_row_number(facts.repartition(7), "number", [-col("order_id")])
    assert collect_sorted_rows(numbered_df, "order_id", "number") == [
        (order_id, 6000 - order_id) for order_id in range(6000)
    ]


def test_planning_is_fast_with_thousands_of_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2500"}):
        numbered_df = add_row_number(spark.range(150_000), "number", ["id"])
        start_time = time.monotonic()
        get_query_plan(numbered_df)
        assert time.monotonic() - start_time < 30
        assert numbered_df.where("number <> id + 1").count() == 0


@pytest.mark.usefixtures("without_broadcasts")
def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain_nodes = random.Random(2).sample(range(1000), 150)
    star_edges = [(5000, leaf) for leaf in range(2000, 2300)]
    edges_df = spark.createDataFrame(
        [*zip(chain_nodes, chain_nodes[1:]), *star_edges, *star_edges, (-1, -1)],
        "node long, neighbour long",
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(sort_array(collect_list("node")))
    )
    assert sorted(row[1] for row in components_df.collect()) == [
        sorted(chain_nodes),
        [*range(2000, 2300), 5000],
    ]


def test_staging_writes_to_checkpoint_dir(spark):
    staged_df, row_count = stage_and_count(spark.range(5))
    assert row_count == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in staged_df.inputFiles()
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        (
            "revenue_growth",
            "ReadSchema: struct<order_date:date,total_amount:decimal(10,2)>",
        ),
        ("customer_churn", "ReadSchema: struct<customer_id:bigint,order_date:date>"),
        ("stock_cover", "LessThanOrEqual(order_date,2025-12-31)"),
        ("first_orders", "TakeOrderedAndProject"),
        ("top_products_by_country", "row_number(), 10, Partial"),
    ],
)
def test_plan_applies_column_pruning_and_pushdown(spark, small_shop, name, expected):
    assert expected in get_query_plan(QUERIES[name](spark, small_shop))


def test_temporary_stages_are_cleaned_up_on_error(spark):
    with pytest.raises(InterruptedError), temporary_stages(spark) as stage_temporarily:
        temp_df = stage_temporarily(spark.range(3))
        staged_df = stage(temp_df)
        raise InterruptedError
    assert collect_sorted_rows(staged_df) == [(0,), (1,), (2,)]
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in temp_df.inputFiles()
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_both_dimension_joins_share_one_probe_scan_of_orders(spark, small_shop):
    customer_count, product_count, order_count = (
        table.count() for table in Inputs(spark, small_shop).shop
    )
    _, rows_read = measure_rows_read(
        spark, lambda: collect_sorted_rows(revenue_reconciliation(spark, small_shop))
    )
    assert rows_read <= 2 * order_count + customer_count + product_count


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["long", "int"])
def test_sparse_join_matches_native_join_despite_prefilter_false_positives(
    spark, facts, how, key_type
):
    keys = [None, 7, 7, -1, *range(0, 400, 5)]
    dim_df = stage(
        spark.createDataFrame(list(enumerate(keys)), f"label long, key {key_type}")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32"}):
        actual_df = sparse_join(facts, dim_df, "key", how, spread="order_id")
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(
            facts.join(dim_df, "key", how)
        )

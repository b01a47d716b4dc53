"""Check that sketches and samples stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from tests.support import connect_duckdb, collect_sorted_rows
from tillbook.operators.dashboard import sample_orders_by_country
from tillbook.queries import estimates
from tillbook.queries.dashboard import order_preview_sample
from tillbook.queries.sql_parts import ACTIVITY, KNOWN_ORDERS, MONTH
from tillbook.sources.inputs import Inputs


@pytest.fixture(params=["awkward_shop", "large_shop"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_duckdb(input_dir, sql):
    return connect_duckdb(input_dir).sql(sql).fetchall()


def assert_is_quantile(value, sorted_values, quantile):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert lower_rank < upper_rank
    assert (
        lower_rank <= (quantile + 0.005) * len(sorted_values) + 1
        and upper_rank >= (quantile - 0.005) * len(sorted_values) - 1
    )


def test_distinct_buyers(spark, folder):
    periods_sql = f"SELECT *, unnest([{MONTH}, year(order_date)::VARCHAR, 'all']) AS period FROM {KNOWN_ORDERS}"
    counts_sql = f"SELECT country, period, count(*), count(DISTINCT customer_id) FROM ({periods_sql}) GROUP BY ALL"
    expected = {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2)
        for row in query_duckdb(folder, counts_sql)
    }
    assert {
        row[:3]: row[3]
        for row in collect_sorted_rows(estimates.approx_distinct_buyers(spark, folder))
    } == expected


def test_order_value_quantiles(spark, folder):
    sales_sql = "shop_orders LEFT JOIN shop_products USING (product_id)"
    amounts = dict(
        query_duckdb(
            folder,
            f"SELECT category, list_sort(list(total_amount)) FROM {sales_sql} GROUP BY ALL",
        )
    )
    rows = collect_sorted_rows(estimates.approx_order_value_quantiles(spark, folder))
    assert len(rows) == 5 * len(amounts)
    for category, percentile, order_count, amount in rows:
        assert order_count == len(amounts[category])
        assert_is_quantile(amount, amounts[category], percentile / 100)


def test_top_spender_cutoff(spark, folder):
    buyers_sql = f"FROM {ACTIVITY} WHERE total_orders > 0"
    spend_by_country = dict(
        query_duckdb(
            folder,
            f"SELECT country, list_sort(list(total_spent)) {buyers_sql} GROUP BY ALL",
        )
    )
    rows = collect_sorted_rows(estimates.approx_top_spender_cutoff(spark, folder))
    assert {row[:2] for row in rows} == {
        (country, len(values)) for country, values in spend_by_country.items()
    }
    for country, _, cutoff in rows:
        assert_is_quantile(cutoff, spend_by_country[country], 0.95)


def test_heavy_hitters(spark, folder):
    unpivot_sql = "SELECT unnest(['customer', 'product']) AS kind, unnest([customer_id, product_id]) AS id FROM shop_orders"
    exact_counts = {
        row[:2]: row[2]
        for row in query_duckdb(
            folder, f"SELECT kind, id, count(*) FROM ({unpivot_sql}) GROUP BY ALL"
        )
    }
    one_percent = sum(exact_counts.values()) / 200
    estimated_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(estimates.approx_heavy_hitters(spark, folder))
    }
    assert {
        key for key, count in exact_counts.items() if count >= one_percent
    } <= estimated_counts.keys()
    assert all(
        exact_counts[key] >= one_percent / 2 >= abs(estimate - exact_counts[key])
        for key, estimate in estimated_counts.items()
    )


def test_category_overlap(spark, folder):
    sales_sql = (
        "shop_orders JOIN shop_products USING (product_id) WHERE category IS NOT NULL"
    )
    category_rows = query_duckdb(
        folder, f"SELECT category, list(customer_id) FROM {sales_sql} GROUP BY ALL"
    )
    buyers = {category: set(customer_ids) for category, customer_ids in category_rows}
    rows = collect_sorted_rows(estimates.approx_category_overlap(spark, folder))
    assert [row[:2] for row in rows] == list(combinations(sorted(buyers), 2))
    for a, b, intersection_size, union_size in rows:
        expected = len(buyers[a] & buyers[b]), len(buyers[a] | buyers[b])
        assert (intersection_size, union_size) == pytest.approx(
            expected, abs=max(2, 0.05 * expected[1])
        )
        assert 0 <= intersection_size <= union_size


def test_preview_samples_existing_orders_uniformly_and_deterministically(spark, folder):
    order_fields_sql = (
        "(order_id, customer_id, order_date, total_amount) ORDER BY order_id"
    )
    sample = collect_sorted_rows(order_preview_sample(spark, folder))
    for country, orders in query_duckdb(
        folder,
        f"SELECT country, list({order_fields_sql}) FROM {KNOWN_ORDERS} GROUP BY ALL",
    ):
        rows = [row for row in sample if row[0] == country]
        sampled_orders = [row[3:] for row in rows]
        assert [row[1:3] for row in rows] == [
            (slot + 1, len(orders)) for slot in range(min(100, len(orders)))
        ]
        assert sampled_orders == sorted(set(sampled_orders) & set(orders))
        if len(orders) >= 1000:
            assert 25 <= bisect_left(sampled_orders, orders[len(orders) // 2]) <= 75

    inputs = Inputs(spark, folder)
    assert (
        collect_sorted_rows(
            sample_orders_by_country(inputs.orders.repartition(5), inputs.customers)
        )
        == sample
    )

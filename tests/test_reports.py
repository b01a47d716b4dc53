"""Tests for reports against hand-computed results, using an eight-customer shop and edge cases for each business rule."""

from datetime import date
from unittest.mock import patch

import pytest

from tests.support import (
    customer,
    days_ago,
    make_dataframe,
    make_order,
    make_product,
    collect_sorted_rows,
    make_shop,
    max_shuffle_tasks,
    capture_stage_metrics,
)
from tillbook.operators import churn, dashboard, sales, spending
from tillbook.operators.flow import compute_product_pagerank
from tillbook.operators.mart import build_customer_order_mart
from tillbook.operators.products import infer_price_history
from tillbook.operators.revenue import compute_revenue_bridge
from tillbook.plans import probing
from tillbook.schema import ORDERS

TODAY = date(2024, 5, 10)

# Sample data: prices for products 1 to 8, then (customer, product, date, quantity, total) for orders 1 to 15.
PRICES = ["1299.99", "29.99", "12.99", "399.99", "89.99", "59.99", "19.99", "39.99"]
PURCHASES = [
    (1, 1, "2024-01-10", 1, "1299.99"),
    (1, 2, "2024-02-15", 2, "59.98"),
    (2, 4, "2024-01-20", 1, "399.99"),
    (2, 5, "2024-03-05", 1, "89.99"),
    (3, 1, "2024-02-01", 1, "1299.99"),
    (3, 6, "2024-04-10", 2, "119.98"),
    (4, 3, "2024-01-15", 5, "64.95"),
    (4, 5, "2024-02-28", 1, "89.99"),
    (5, 2, "2024-03-12", 3, "89.97"),
    (5, 7, "2024-04-08", 2, "39.98"),
    (6, 1, "2024-01-05", 1, "1299.99"),
    (6, 4, "2024-02-10", 1, "399.99"),
    (6, 6, "2024-03-22", 1, "59.99"),
    (7, 2, "2023-12-20", 1, "29.99"),
    (8, 5, "2023-10-15", 1, "89.99"),
]


@pytest.fixture(scope="module")
def shop(spark):
    countries = ["USA", "UK", "Spain", "Canada", "Australia", "USA", "USA", "UK"]
    return make_shop(
        spark,
        [
            customer(
                customer_id, country, date(2023 if customer_id < 7 else 2024, 1, 15)
            )
            for customer_id, country in enumerate(countries, 1)
        ],
        [make_product(product_id, price) for product_id, price in enumerate(PRICES, 1)],
        [
            make_order(
                order_id,
                customer_id,
                product_id,
                date.fromisoformat(order_date),
                quantity,
                amount,
            )
            for order_id, (
                customer_id,
                product_id,
                order_date,
                quantity,
                amount,
            ) in enumerate(PURCHASES, 1)
        ],
    )


def format_rows(df, *columns):
    """Format each row as a space-separated string, preserving row order."""
    return [
        " ".join(str(row[name]) for name in columns or df.columns)
        for row in df.collect()
    ]


def test_sales_kpis(shop):
    assert format_rows(sales.sales_kpis(shop.orders)) == ["15 5434.76 362.32 362.32"]
    assert format_rows(sales.count_table_rows(shop)) == [
        "Customers 8",
        "Products 8",
        "Orders 15",
    ]


def test_churn_report_sorts_by_days_since_last_order_descending(shop):
    report_df = churn.customer_churn(shop.customers, shop.orders, TODAY)
    assert format_rows(
        report_df, "customer_id", "days_since_last_order", "customer_status"
    ) == [
        "8 208 Churned",
        "7 142 Churned",
        "1 85 At Risk",
        "4 72 At Risk",
        "2 66 At Risk",
        "6 49 At Risk",
        "5 32 At Risk",
        "3 30 Active",
    ]


def test_customer_without_orders_is_active_in_report_and_churned_in_mart(spark):
    customers, _, orders = make_shop(
        spark,
        [customer(1), customer(2)],
        orders=[make_order(1, 2, day=date(2024, 5, 11))],
    )
    report_df = churn.customer_churn(customers, orders, TODAY)
    assert format_rows(
        report_df, "customer_id", "days_since_last_order", "customer_status"
    ) == ["2 -1 Active", "1 None Active"]
    mart_df = build_customer_order_mart(customers, orders, TODAY)
    assert collect_sorted_rows(mart_df, "customer_id", "order_id", "churn_status") == [
        (1, None, "Churned"),
        (2, 1, "Active"),
    ]


def test_spending_rank(shop):
    ranked_df = spending.add_spending_rank(
        spending.compute_customer_spending(shop.customers, shop.orders)
    )
    assert sorted(format_rows(ranked_df.drop("customer_name", "email"))) == [
        "1 2 1359.97 679.99 3 37.50",
        "2 2 489.98 244.99 4 50.00",
        "3 2 1419.97 709.99 2 25.00",
        "4 2 154.94 77.47 5 62.50",
        "5 2 129.95 64.98 6 75.00",
        "6 3 1759.97 586.66 1 12.50",
        "7 1 29.99 29.99 8 100.00",
        "8 1 89.99 89.99 7 87.50",
    ]


def test_top_spenders_sort_by_spend_descending(shop):
    top_spenders_df = spending.get_top_spenders(
        shop.customers, shop.orders, top_percent=25
    )
    assert format_rows(top_spenders_df, "customer_id", "segment") == [
        "6 Top 25%",
        "3 Top 25%",
    ]


@pytest.mark.parametrize(
    "customers, spends, admitted",
    [
        pytest.param(19, range(19), 0, id="too few customers"),
        pytest.param(20, range(20), 1, id="just enough"),
        pytest.param(20, [99, 99, 99, *range(17)], 3, id="a tie gets in together"),
        pytest.param(40, [5], 40, id="non-buyers share rank two"),
        pytest.param(1019, range(1019), 51, id="5.0049 percent counts as 5.00"),
    ],
)
def test_top_five_percent_threshold_uses_dense_rank(spark, customers, spends, admitted):
    order_rows = [
        make_order(customer_id, customer_id, amount=spend)
        for customer_id, spend in enumerate(spends)
    ]
    shop = make_shop(
        spark,
        [customer(customer_id) for customer_id in range(customers)],
        orders=order_rows,
    )
    assert spending.get_top_spenders(shop.customers, shop.orders).count() == admitted


def test_growth_skips_months_without_orders(shop):
    assert format_rows(sales.revenue_growth(shop.orders)) == [
        "2023-10 89.99 None None First Month",
        "2023-12 29.99 89.99 -66.67 Decline",
        "2024-01 3064.92 29.99 10119.81 Growth",
        "2024-02 1849.95 3064.92 -39.64 Decline",
        "2024-03 239.95 1849.95 -87.03 Decline",
        "2024-04 159.96 239.95 -33.34 Decline",
    ]


def test_trend_uses_sign_of_unrounded_growth_rate(spark):
    revenues = ["100", "100", "0", "-100", "50", "1000", "1000.01"]
    order_rows = [
        make_order(month, day=date(2025, month, 1), amount=amount)
        for month, amount in enumerate(revenues, 1)
    ]
    assert format_rows(
        sales.revenue_growth(make_dataframe(spark, ORDERS, order_rows)),
        "mom_growth_percentage",
        "trend",
    ) == [
        "None First Month",
        "0.00 Decline",
        "-100.00 Decline",
        "None Decline",
        "-150.00 Decline",
        "1900.00 Growth",
        "0.00 Growth",
    ]


def test_earliest_orders_sort_by_date_not_id(shop):
    earliest_df = sales.first_orders(shop.orders, shop.customers)
    assert [row.order_id for row in earliest_df.collect()] == [
        15,
        14,
        11,
        1,
        7,
        3,
        5,
        12,
        2,
        8,
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_earliest_orders_skip_any_number_of_orphan_orders(spark):
    order_rows = [
        make_order(order_id, customer_id=1 if order_id == 7 or order_id > 500 else 99)
        for order_id in range(600)
    ]
    shop = make_shop(spark, [customer(1)], orders=order_rows)
    assert format_rows(
        sales.first_orders(shop.orders, shop.customers, count=3), "order_id"
    ) == ["7", "501", "502"]


def test_dashboard_datasets(shop):
    regions_df = dashboard.compute_regional_performance(
        shop.customers, shop.orders
    ).orderBy("revenue")
    assert format_rows(regions_df, "country", "revenue") == [
        "Australia 129.95",
        "Canada 154.94",
        "UK 579.97",
        "Spain 1419.97",
        "USA 3149.93",
    ]
    products_df = dashboard.compute_product_performance(
        shop.products, shop.orders, shop.customers
    ).orderBy("product_id")
    assert (
        format_rows(products_df, "revenue")
        == "3899.97 179.94 64.95 799.98 269.97 179.97 39.98 None".split()
    )
    statuses_df = dashboard.build_dashboard_datasets(
        shop.customers, shop.orders, TODAY
    )["status"]
    assert collect_sorted_rows(statuses_df, "slice_label", "customers") == [
        ("Active", 1),
        ("At Risk", 5),
        ("Churned", 2),
    ]


def test_churn_transitions_end_at_last_complete_month(shop):
    transitions_df = churn.count_churn_transitions(
        shop.customers, shop.orders, TODAY, last_months=1
    )
    assert sorted(format_rows(transitions_df)) == [
        "2024-04-30 Active Active 1",
        "2024-04-30 Active At Risk 2",
        "2024-04-30 At Risk Active 1",
        "2024-04-30 At Risk At Risk 2",
        "2024-04-30 Churned Churned 2",
    ]


def test_revenue_bridge_separates_new_retained_lost_and_reactivated_customers(spark):
    purchases = [(1, 1, 100), (2, 1, 50), (1, 2, 70), (3, 2, 5), (2, 4, 8)]
    order_rows = [
        make_order(order_id, customer_id, 1, date(2025, month, 9), 1, amount)
        for order_id, (customer_id, month, amount) in enumerate(purchases)
    ]
    assert collect_sorted_rows(
        compute_revenue_bridge(make_dataframe(spark, ORDERS, order_rows))
    ) == [
        ("2025-01", 150, 150, 0, 0, 0),
        ("2025-02", 75, 5, 0, -30, 50),
        ("2025-03", 0, 0, 0, 0, 75),
        ("2025-04", 8, 0, 8, 0, 0),
    ]


def test_price_history_uses_daily_mode_and_breaks_ties_by_lowest_price(spark):
    purchases = [
        (1, 2, 20),
        (5, 1, 10),
        (5, 1, 10),
        (5, 1, 7),
        (9, 1, 12),
        (9, 1, 13),
        (15, 1, -3),
        (20, 3, 30),
    ]
    order_rows = [
        make_order(order_id, 1, 1, date(2025, 1, day), *purchase)
        for order_id, (day, *purchase) in enumerate(purchases)
    ]
    assert collect_sorted_rows(
        infer_price_history(make_dataframe(spark, ORDERS, order_rows))
    ) == [
        (1, date(2025, 1, 1), date(2025, 1, 8), 10, 4),
        (1, date(2025, 1, 9), date(2025, 1, 19), 12, 2),
        (1, date(2025, 1, 20), None, 10, 1),
    ]


def test_pagerank_iteration_uses_edge_weights_and_distributes_dangling_mass_uniformly(
    spark,
):
    order_rows = [
        make_order(order_id, 1, product_id)
        for order_id, product_id in enumerate([1, 2, 1, 2, 2, 1, 3])
    ]
    contributions = [1 / 3 + 1 / 9, 2 / 9 + 1 / 9, 1 / 9 + 1 / 9]
    _, scores, weights = zip(
        *collect_sorted_rows(
            compute_product_pagerank(
                make_dataframe(spark, ORDERS, order_rows), iterations=1
            )
        )
    )
    assert scores == pytest.approx(
        [0.05 + 0.85 * contribution for contribution in contributions]
    )
    assert weights == (2, 2, 1)


def test_churn_forecast_applies_observed_transition_rates_each_month(spark):
    # Both customers were active at the end of November, and one of them is at risk a month later.
    order_rows = [
        make_order(1, 1, day=days_ago(40)),
        make_order(2, 2, day=days_ago(40)),
        make_order(3, 2, day=days_ago(5)),
    ]
    customers, _, orders = make_shop(
        spark, [customer(1), customer(2)], orders=order_rows
    )
    forecast_df = churn.forecast_churn(
        customers, orders, days_ago(0), months_ahead=2, months_observed=1
    )
    assert [row[-1] for row in collect_sorted_rows(forecast_df)] == [
        0.5,
        1.5,
        0,
        0.25,
        1.75,
        0,
    ]


def test_revenue_cube_task_count_scales_with_order_count(spark):
    order_rows = [make_order(order_id, order_id % 500) for order_id in range(3000)]
    shop = make_shop(
        spark,
        [customer(customer_id) for customer_id in range(500)],
        [make_product(1)],
        order_rows,
    )
    with patch.object(probing, "ROWS_PER_TASK", 1000):
        cube_df = dashboard.build_revenue_cube(
            shop.customers, shop.orders, shop.products
        )
    totals, stages = capture_stage_metrics(
        spark, lambda: collect_sorted_rows(cube_df, "orders", "buyers", "revenue")
    )
    assert max_shuffle_tasks(stages) >= 4 * len(order_rows) / 1000
    assert totals == [(3000, 500, 30_000)] * 8

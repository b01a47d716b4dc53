import re
from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    customer,
    days_ago,
    make_product,
    collect_sorted_rows,
    settings,
    make_shop,
)
from tillbook.jobs.reload import load_synthetic_shop
from tillbook.operators.generate import (
    COUNTRIES,
    generate_customers,
    generate_orders,
    generate_products,
)
from tillbook.queries import loads
from tillbook.queries.defaults import AS_OF
from tillbook.sources.inputs import Inputs


def assert_uniform(values, expected_values):
    frequencies = values.value_counts(normalize=True)
    assert frequencies.to_dict() == dict.fromkeys(
        expected_values, pytest.approx(1 / len(expected_values), rel=0.15)
    )


def test_generated_customers_and_products_cover_expected_ranges(spark):
    customers = generate_customers(spark, 20_000).toPandas()
    products = generate_products(spark, 20_000).toPandas()
    assert list(customers.email) == [
        f"customer_{key}@example.com" for key in range(1, 20_001)
    ]
    assert_uniform(customers.country, COUNTRIES)
    assert tuple(customers.registration_date.agg(["min", "max"])) == (
        date(2022, 1, 1),
        date(2025, 12, 31),
    )
    assert set(products.stock_quantity) == set(range(25, 500))
    assert Decimal(
        "14.99"
    ) <= products.price.min() < 16 and 1799 < products.price.max() <= Decimal("1799.99")


def test_sparse_keys_do_not_bias_sampling(spark):
    customer_rows = [
        customer(-5, registered=days_ago(2)),
        customer(1, registered=days_ago(-3)),
        customer(10**12),
    ]
    customers, products, _ = make_shop(
        spark,
        customer_rows,
        [make_product(2, "0.10"), make_product(900, "99999999.99")],
    )
    orders = generate_orders(customers, products, 6000, AS_OF).toPandas()

    assert sorted(orders.order_id) == list(range(1, 6001))
    assert_uniform(
        orders[["customer_id", "product_id"]],
        [(c, p) for c in (-5, 1, 10**12) for p in (2, 900)],
    )
    assert_uniform(orders.quantity, range(1, 6))
    assert_uniform(
        orders[orders.customer_id == -5].order_date,
        [days_ago(days) for days in range(3)],
    )
    assert set(orders[orders.customer_id == 1].order_date) == {days_ago(-3)}
    prices = orders.product_id.map({2: Decimal("0.10"), 900: Decimal("99999999.99")})
    assert (orders.total_amount == orders.quantity * prices).all()


def test_generated_orders_depend_on_seed_but_not_partitioning(spark, awkward_shop):
    customers, products, _ = Inputs(spark, awkward_shop).shop
    baseline_rows = collect_sorted_rows(loads.generate_orders(spark, awkward_shop))
    assert len(baseline_rows) == 5 * customers.count()
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert (
            collect_sorted_rows(
                generate_orders(
                    customers.repartition(4),
                    products.coalesce(1),
                    len(baseline_rows),
                    AS_OF,
                )
            )
            == baseline_rows
        )
    assert (
        collect_sorted_rows(loads.generate_orders(spark, awkward_shop, seed=43))
        != baseline_rows
    )


def test_generates_no_orders_without_products(warehouse):
    load_synthetic_shop(warehouse, AS_OF, customers=5, products=0, orders=9)
    assert [table.count() for table in warehouse.current().read_shop()] == [5, 0, 0]

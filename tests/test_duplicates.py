from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    customer,
    make_dataframe,
    make_order,
    collect_sorted_rows,
    make_shop,
)
from tillbook.operators.duplicates import (
    group_duplicate_customers,
    find_duplicate_submissions,
)
from tillbook.schema import ORDERS

NOON = datetime(2025, 12, 31, 12)


def run_duplicate_detection(spark, offsets_seconds):
    orders = [
        make_order(key, recorded=NOON + timedelta(seconds=offset))
        for key, offset in enumerate(offsets_seconds)
    ]
    return collect_sorted_rows(
        find_duplicate_submissions(make_dataframe(spark, ORDERS, orders)),
        "order_id",
        "original_order_id",
    )


def test_duplicates_share_one_original_until_gap_exceeds_one_minute(spark):
    assert run_duplicate_detection(
        spark, [119, 59, 179, 239.000001, 239.000001, 400]
    ) == [(0, 1), (2, 1), (4, 3)]


@pytest.mark.usefixtures("without_broadcasts")
def test_reports_every_duplicate_in_retry_storm(spark):
    assert run_duplicate_detection(spark, [0] * 20_000) == [
        (key, 0) for key in range(1, 20_000)
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_groups_all_customers_sharing_placeholder_email(spark):
    # The email addresses and the shared name are synthetic.
    same_email_customers = [
        customer(key, email=f"NOBODY+{key}@shóp.test") for key in range(10, 20_010)
    ]
    same_name_customers = [
        customer(1, name="Person 10"),
        customer(2, name="Person 10", country=None),
    ]
    shop = make_shop(
        spark,
        same_email_customers + same_name_customers,
        orders=[make_order(1, 1), make_order(2, 20_009)],
    )
    groups_df = (
        group_duplicate_customers(shop.customers, shop.orders)
        .groupBy("group_id", "group_size", "group_spend")
        .count()
    )
    assert collect_sorted_rows(groups_df) == [
        (1, 20_001, Decimal(20), 20_001),
        (2, 1, None, 1),
    ]

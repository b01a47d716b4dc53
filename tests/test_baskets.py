"""Check frequent pairs and itemsets against brute force when some customers buy most of the catalogue."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import make_dataframe, make_order, collect_sorted_rows
from tillbook.operators.baskets import find_frequent_itemsets, find_frequent_pairs
from tillbook.schema import ORDERS


def make_basket_orders(spark, baskets):
    purchases = [
        (buyer, item) for buyer, basket in enumerate(baskets) for item in basket
    ]
    return make_dataframe(
        spark,
        ORDERS,
        [
            make_order(key, *purchase)
            for key, purchase in enumerate(purchases + purchases[:50])
        ],
    )


def generate_baskets(large_sizes):
    rng = random.Random(3)
    small_baskets = [set(rng.sample(range(25), rng.randint(1, 6))) for _ in range(80)]
    # Single-item baskets ensure every product meets the minimum support on its own.
    single_item_baskets = [{item} for item in range(400) for _ in range(5)]
    return [
        *small_baskets,
        *single_item_baskets,
        *(set(rng.sample(range(400), size)) for size in large_sizes),
    ]


@pytest.mark.parametrize(
    "large_sizes", [(), (400,), (400, 390, 300, 130), (400, 300, 140, 135, 130, 129)]
)
def test_frequent_pairs_match_brute_force(spark, large_sizes):
    baskets = generate_baskets(large_sizes)
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 5)
    assert (
        collect_sorted_rows(
            find_frequent_pairs(make_basket_orders(spark, baskets)),
            "product_a",
            "product_b",
            "shared_buyers",
        )
        == expected
    )


def test_frequent_itemsets_count_largest_basket_and_have_no_size_limit(spark):
    baskets = generate_baskets([400]) + [{2, 9, 10, 11, 100, 399}] * 3
    small_baskets = [sorted(basket) for basket in baskets if len(basket) <= 6]
    candidates = {
        items
        for basket in small_baskets
        for size in range(3, 7)
        for items in combinations(basket, size)
    }
    counts = {
        items: sum(basket.issuperset(items) for basket in baskets)
        for items in candidates
    }
    expected = sorted(
        (",".join(map(str, items)), len(items), count)
        for items, count in counts.items()
        if count >= 4
    )
    assert ("2,9,10,11,100,399", 6, 4) in expected
    assert (
        collect_sorted_rows(
            find_frequent_itemsets(
                make_basket_orders(spark, baskets), min_buyers=4, min_share=0
            )
        )
        == expected
    )


def test_does_not_enumerate_all_pairs_of_full_catalogue_baskets(spark):
    catalogue = range(30_000)
    baskets = [set(catalogue)] * 4 + [
        set(catalogue[start : start + 10]) for start in catalogue[::10]
    ]
    pair_counts_df = (
        find_frequent_pairs(make_basket_orders(spark, baskets))
        .groupBy("shared_buyers")
        .count()
    )
    assert collect_sorted_rows(pair_counts_df) == [(5, 3000 * 45)]


def test_min_share_threshold_is_compared_exactly(spark):
    baskets = [{1, 2}] * 7 + [{3, 4}] * 6 + [{5}] * 87
    assert collect_sorted_rows(
        find_frequent_pairs(make_basket_orders(spark, baskets), min_share=0.07),
        "product_a",
        "product_b",
    ) == [(1, 2)]


def test_does_not_enumerate_all_itemsets_of_full_catalogue_baskets(spark):
    catalogue = range(30_000)
    groups = [catalogue[start : start + 4] for start in catalogue[::4]]
    orders_df = make_basket_orders(
        spark, [set(catalogue)] * 4 + [set(group) for group in groups]
    )
    itemset_counts_df = (
        find_frequent_itemsets(orders_df, min_buyers=5, min_share=0)
        .groupBy("set_size", "buyers")
        .count()
    )
    assert collect_sorted_rows(itemset_counts_df) == [
        (3, 5, 4 * len(groups)),
        (4, 5, len(groups)),
    ]

"""Tests that each model outperforms a simple baseline on held-out orders without data leakage."""

from collections import Counter
from datetime import date, datetime, timedelta
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lit, when

from tests.support import (
    customer,
    days_ago,
    connect_duckdb,
    make_order,
    make_product,
    collect_sorted_rows,
    make_shop,
    capture_stage_metrics,
)
from tillbook.models import recommendations
from tillbook.models.anomalies import score_orders
from tillbook.models.buyers import predict_churn, predict_value
from tillbook.models.categories import predict_categories
from tillbook.models.forecast import forecast_order_count, forecast_revenue
from tillbook.models.recommendations import recommend_products
from tillbook.models.segments import segment_buyers
from tillbook.queries import predictions
from tillbook.queries.defaults import AS_OF
from tillbook.queries.sql_parts import KNOWN_ORDERS, KNOWN_PRODUCT
from tillbook.sources.inputs import Inputs


def get_buyers_at_cutoff(input_dir, cutoff):
    sql = f"""
        SELECT customer_id, $cutoff - max(order_date) FILTER (order_date <= $cutoff) AS idle_days,
               sum(total_amount) FILTER (order_date <= $cutoff) AS spent_before,
               coalesce(sum(total_amount) FILTER (order_date > $cutoff), 0) AS spent_after,
               max(order_date) <= $cutoff AS stayed_away
        FROM {KNOWN_ORDERS} WHERE order_date <= $today GROUP BY customer_id HAVING idle_days IS NOT NULL
    """
    return (
        connect_duckdb(input_dir).execute(sql, {"cutoff": cutoff, "today": AS_OF}).df()
    )


def get_purchases_by_buyer(input_dir, start_date, end_date):
    sql = f"""
        SELECT customer_id, list(product_id) FROM {KNOWN_ORDERS}
        WHERE {KNOWN_PRODUCT} AND order_date BETWEEN ? AND ? GROUP BY customer_id
    """
    return {
        customer_id: set(product_ids)
        for customer_id, product_ids in connect_duckdb(input_dir)
        .execute(sql, [start_date, end_date])
        .fetchall()
    }


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_churn_model_outperforms_recency_and_base_rate(spark, medium_shop):
    predictions_pdf = predictions.churn_prediction(spark, medium_shop).toPandas()
    buyers = predictions_pdf.merge(
        get_buyers_at_cutoff(medium_shop, days_ago(90)), how="outer"
    )
    assert buyers.churned.equals(buyers.stayed_away)
    assert compute_roc_auc(buyers.churn_probability, buyers.churned) > compute_roc_auc(
        buyers.idle_days, buyers.churned
    )
    assert (
        (buyers.churn_probability - buyers.churned) ** 2
    ).mean() < 0.7 * buyers.churned.var()


@pytest.mark.parametrize("days_of_history", [30, 90, 150])
def test_churn_model_trains_on_short_history(spark, large_shop, days_of_history):
    customers, _, orders = Inputs(spark, large_shop).shop
    cutoff = days_ago(90)
    orders = orders.where(col("order_date") > days_ago(90 + days_of_history))
    recency_df = (
        orders.where(col("order_date") <= cutoff)
        .groupBy("customer_id")
        .agg(datediff(lit(cutoff), F.max("order_date")).alias("idle_days"))
    )
    buyers = (
        predict_churn(orders, customers, cutoff)
        .join(recency_df, "customer_id")
        .toPandas()
    )
    model_auc = compute_roc_auc(buyers.churn_probability, buyers.churned)
    recency_auc = compute_roc_auc(buyers.idle_days, buyers.churned)
    brier_score = ((buyers.churn_probability - buyers.churned) ** 2).mean()
    assert model_auc > recency_auc - 0.02 and brier_score < buyers.churned.var(ddof=0)


def test_seasonality_uses_all_years_with_decaying_weights():
    def forecast_with_peak_week(years_ago):
        return forecast_order_count(
            {-lag: 100 + 100 * (0 < 365 * years_ago - lag < 8) for lag in range(3000)},
            4,
        )

    assert (
        forecast_with_peak_week(1)
        > forecast_with_peak_week(3)
        > forecast_with_peak_week(6)
        > forecast_with_peak_week(99)
    )


def test_single_co_purchase_affects_recommendations(spark):
    purchases = [
        (1, 1),
        (1, 2),
        (2, 1),
        *((3, product_id) for product_id in range(3, 400)),
    ]
    order_rows = [
        make_order(order_id, *purchase) for order_id, purchase in enumerate(purchases)
    ]
    products = [
        make_product(product_id, category="Toys" if product_id == 2 else "Garden")
        for product_id in range(400)
    ]
    shop = make_shop(spark, map(customer, (1, 2, 3)), products, order_rows)
    recommendations_df = recommend_products(
        shop.orders, shop.customers, shop.products, AS_OF, count=2
    )
    assert collect_sorted_rows(recommendations_df.where("customer_id = 2")) == [
        (2, 1, 2),
        (2, 2, 3),
    ]


def test_value_model_outperforms_past_spend_and_approximates_total(spark, medium_shop):
    predictions_pdf = predictions.customer_value_prediction(
        spark, medium_shop
    ).toPandas()
    buyers = predictions_pdf.merge(
        get_buyers_at_cutoff(medium_shop, days_ago(180)), how="outer"
    ).astype(float)
    assert np.allclose(
        buyers[["past_spend", "actual_spend"]], buyers[["spent_before", "spent_after"]]
    )
    rank_correlation = buyers.rank().corr().actual_spend
    assert rank_correlation.predicted_spend > rank_correlation.past_spend + 0.2
    assert 0.7 < buyers.predicted_spend.sum() / buyers.actual_spend.sum() < 1.4


def test_forecast_outperforms_trailing_four_week_average(spark, large_shop):
    sql = f"SELECT (country, order_date), sum(total_amount) FROM {KNOWN_ORDERS} GROUP BY ALL"
    revenue = Counter(dict(connect_duckdb(large_shop).sql(sql).fetchall()))
    rows = collect_sorted_rows(predictions.revenue_forecast(spark, large_shop))
    baseline = {
        row[0]: sum(revenue[row[0], date(2025, 11, day)] for day in range(3, 31)) / 28
        for row in rows
    }
    assert len(rows) == 28 * len({country for country, _ in revenue})
    assert all(actual == revenue[country, day] for country, day, _, actual in rows)
    model_error = sum(abs(forecast - float(actual)) for *_, forecast, actual in rows)
    assert model_error < 0.9 * sum(
        abs(float(baseline[row[0]]) - float(row[3])) for row in rows
    )


def test_predictions_are_robust_to_single_day_spike(spark, medium_shop):
    customers, _, orders = Inputs(spark, medium_shop).shop
    cutoff = days_ago(180)
    spike_orders = orders.where(col("order_date") <= cutoff).withColumn(
        "order_date", lit(days_ago(190))
    )
    for model, predicted_col, actual_col in [
        (predict_value, "predicted_spend", "actual_spend"),
        (forecast_revenue, "forecast_revenue", "actual_revenue"),
    ]:
        totals = (
            model(orders.union(spike_orders), customers, cutoff)
            .groupBy()
            .sum(predicted_col, actual_col)
            .first()
        )
        assert 0.7 < totals[0] / float(totals[1]) < 1.4


def test_order_count_forecast_captures_weekly_seasonality():
    history = {-lag: 2000 if lag % 7 == 0 else 1000 for lag in range(800)}
    assert [
        forecast_order_count(history, days_ahead) for days_ahead in (6, 7, 8)
    ] == pytest.approx([1000, 2000, 1000], rel=0.01)
    assert forecast_order_count({}, 1) == 0


@pytest.mark.parametrize(
    "model, key, predicted",
    [
        (predict_churn, ["customer_id"], "churn_probability"),
        (predict_value, ["customer_id"], "predicted_spend"),
        (forecast_revenue, ["country", "forecast_date"], "forecast_revenue"),
    ],
)
def test_orders_after_cutoff_do_not_leak_into_predictions(
    spark, small_shop, model, key, predicted
):
    customers, _, orders = Inputs(spark, small_shop).shop
    cutoff = days_ago(180)
    expected_df = model(orders.where(col("order_date") <= cutoff), customers, cutoff)
    assert collect_sorted_rows(
        model(orders, customers, cutoff), *key, predicted
    ) == collect_sorted_rows(expected_df, *key, predicted)


@pytest.mark.parametrize(
    "query, predicted, lowest, highest",
    [
        (predictions.churn_prediction, "churn_probability", 0, 1),
        (predictions.customer_value_prediction, "predicted_spend", 0, 1e12),
        (predictions.revenue_forecast, "forecast_revenue", -1e12, 1e12),
        (predictions.customer_segments, "segment", 1, 5),
        (predictions.order_anomaly_scores, "anomaly_score", 0, 1e3),
    ],
)
@pytest.mark.usefixtures("without_broadcasts")
def test_predictions_stay_in_range_on_edge_case_data(
    spark, awkward_shop, query, predicted, lowest, highest
):
    values = query(spark, awkward_shop).toPandas()[predicted]
    assert len(values) and values.between(lowest, highest).all()


def test_models_handle_cold_start(spark):
    order_rows = [
        make_order(1, 1, day=days_ago(20), amount=-5),
        make_order(2, 2, day=days_ago(1)),
        make_order(3, 3, day=days_ago(1)),
    ]
    customers, _, orders = make_shop(
        spark, [customer(customer_id) for customer_id in (1, 2, 3)], orders=order_rows
    )
    inactive_buyer, recent_buyer, _ = collect_sorted_rows(
        predict_churn(orders, customers, AS_OF)
    )
    assert 1 > inactive_buyer[1] > recent_buyer[1] > 0
    refunded_buyer, paying_buyer, _ = collect_sorted_rows(
        predict_value(orders, customers, AS_OF)
    )
    assert paying_buyer[2] > refunded_buyer[2] > 0
    assert collect_sorted_rows(
        predict_value(orders.where("total_amount < 0"), customers, AS_OF),
        "predicted_spend",
    ) == [(0,)]
    assert [
        row[-1] for row in collect_sorted_rows(segment_buyers(orders, customers, AS_OF))
    ] == [2, 1, 1]


@pytest.mark.parametrize(
    "leavers_idle_days, expected", [(100, [0.5, 0.5]), (300, [0, 1])]
)
def test_churn_model_handles_constant_features_and_perfect_separation(
    spark, leavers_idle_days, expected
):
    retained_buyer_orders = [
        make_order(2 * customer_id + i, customer_id, day=days_ago(100 - 50 * i))
        for customer_id in range(30)
        for i in (0, 1)
    ]
    churned_buyer_orders = [
        make_order(customer_id, customer_id, day=days_ago(leavers_idle_days))
        for customer_id in range(100, 130)
    ]
    # These two buyers have the same features today as the retained and churned buyers had 90 days ago.
    lookalike_orders = [
        make_order(900, 900, day=days_ago(10)),
        make_order(901, 901, day=days_ago(leavers_idle_days - 90)),
    ]
    shop = make_shop(
        spark,
        map(customer, range(902)),
        orders=retained_buyer_orders + churned_buyer_orders + lookalike_orders,
    )
    prediction_rows = collect_sorted_rows(
        predict_churn(shop.orders, shop.customers, AS_OF)
    )
    assert [row[1] for row in prediction_rows[-2:]] == pytest.approx(expected, abs=0.05)


@pytest.mark.parametrize("shop", ["awkward_shop", "medium_shop"])
@pytest.mark.usefixtures("without_broadcasts")
def test_recommendations_are_unpurchased_complete_and_outperform_popularity(
    spark, request, shop
):
    input_dir = request.getfixturevalue(shop)
    history = get_purchases_by_buyer(input_dir, date.min, days_ago(180))
    holdout = get_purchases_by_buyer(input_dir, days_ago(179), AS_OF)
    buyer_counts = Counter(
        product_id for product_ids in history.values() for product_id in product_ids
    )
    products_by_popularity = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    ranks_by_customer = {customer_id: {} for customer_id in history}
    for customer_id, rank, product_id in collect_sorted_rows(
        predictions.product_recommendations(spark, input_dir)
    ):
        ranks_by_customer[customer_id][product_id] = rank

    hits = baseline_hits = 0
    for customer_id, ranks in ranks_by_customer.items():
        candidates = [
            product_id
            for product_id in products_by_popularity
            if product_id not in history[customer_id]
        ]
        assert list(ranks.values()) == list(
            range(1, len(candidates[:10]) + 1)
        ) and ranks.keys() <= set(candidates)
        hits += not holdout.get(customer_id, set()).isdisjoint(ranks)
        baseline_hits += not holdout.get(customer_id, set()).isdisjoint(candidates[:10])
    if shop == "medium_shop":
        assert hits > 1.5 * baseline_hits


def test_recommends_remaining_products_when_nearly_all_are_purchased(spark):
    product_ids = range(10_003)
    purchases = [(1, product_id) for product_id in product_ids[:-2]] + [
        (2, product_id) for product_id in product_ids
    ]
    order_rows = [
        make_order(order_id, *purchase) for order_id, purchase in enumerate(purchases)
    ]
    shop = make_shop(
        spark,
        [customer(1), customer(2)],
        [make_product(product_id) for product_id in product_ids],
        order_rows,
    )
    recommendations_df = recommend_products(
        shop.orders, shop.customers, shop.products, AS_OF
    )
    assert collect_sorted_rows(recommendations_df) == [(1, 1, 10_001), (1, 2, 10_002)]


@pytest.mark.usefixtures("without_broadcasts")
def test_typical_buyers_get_same_recommendations_without_candidate_shuffle(spark):
    purchases = np.random.default_rng(5).integers([300, 30], size=(1200, 2)).tolist()
    products = [
        make_product(product_id, category="Garden" if product_id < 22 else None)
        for product_id in range(30)
    ]
    shop = make_shop(
        spark,
        map(customer, range(300)),
        products,
        [
            make_order(order_id, *purchase)
            for order_id, purchase in enumerate(purchases)
        ],
    )

    def collect_recommendations():
        return collect_sorted_rows(
            recommend_products(shop.orders, shop.customers, shop.products, AS_OF)
        )

    recommendation_rows, stages = capture_stage_metrics(spark, collect_recommendations)
    assert max(stage.shuffleWriteRecords() for stage in stages) < len(
        recommendation_rows
    )
    with patch.object(recommendations, "_PRODUCTS_IN_ONE_ROW", 0):
        assert collect_recommendations() == recommendation_rows


def test_segments_are_compact_and_ordered_by_spend(spark, medium_shop):
    buyers = (
        predictions.customer_segments(spark, medium_shop)
        .toPandas()
        .sort_values(["total_spent", "customer_id"])
    )
    log_spend = np.log1p(buyers.total_spent.astype(float).clip(lower=0))
    features = np.column_stack(
        [log_spend, np.log1p(buyers.total_orders), buyers.days_since_last_order]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_centroids(labels):
        return np.array([features[labels == label].mean(axis=0) for label in range(5)])

    def compute_inertia(labels):
        return ((features - compute_centroids(labels)[labels]) ** 2).sum()

    segments = buyers.segment.to_numpy() - 1
    nearest_centroid = (
        ((features[:, None] - compute_centroids(segments)) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (
        set(segments) == set(range(5)) and (nearest_centroid == segments).mean() >= 0.97
    )
    assert compute_inertia(segments) < compute_inertia(
        np.arange(len(features)) * 5 // len(features)
    )
    assert (np.diff(compute_centroids(segments)[:, 0]) < 0).all()


def test_category_predictions_are_accurate_without_label_leakage(spark, medium_shop):
    rows = collect_sorted_rows(
        predictions.product_category_prediction(spark, medium_shop)
    )
    assert (
        np.mean(
            [
                category == predicted
                for _, category, predicted in rows
                if category is not None
            ]
        )
        > 0.8
    )
    assert {row[2] for row in rows} <= {row[1] for row in rows} - {None}

    product_id, _, predicted = next(row for row in rows if row[1] is not None)
    is_target_product = col("product_id") == product_id
    products = Inputs(spark, medium_shop).products
    relabelled_df = products.withColumn(
        "category", when(is_target_product, "Unheard Of").otherwise(col("category"))
    )
    assert (
        predict_categories(relabelled_df)
        .where(is_target_product)
        .first()
        .predicted_category
        == predicted
    )


@pytest.mark.parametrize("labelled, predicted", [(9, None), (10, "Garden")])
def test_category_prediction_requires_ten_labelled_examples(spark, labelled, predicted):
    products = [make_product(product_id) for product_id in range(labelled)] + [
        make_product(99, "-0.50", category=None, name="42 !")
    ]
    rows = collect_sorted_rows(
        predict_categories(make_shop(spark, products=products).products),
        "predicted_category",
    )
    assert rows == [(predicted,)] * len(products)


def test_injected_anomalies_get_highest_scores(spark):
    noon = datetime(2025, 12, 31, 12)
    normal_orders = [
        make_order(
            order_id,
            order_id % 4,
            1,
            AS_OF,
            1 + order_id % 3,
            10 * (1 + order_id % 3),
            noon,
        )
        for order_id in range(200)
    ]
    wholesale_orders = [
        make_order(order_id, 4, 2, AS_OF, 80, 800, noon) for order_id in range(200, 230)
    ]
    anomalous_orders = [
        make_order(901, 1, 1, AS_OF, 80, 800, noon),
        make_order(902, 2, 1, AS_OF, 1, 30, noon),
        make_order(903, 3, 1, AS_OF, 2, 20, noon + timedelta(days=40)),
    ]
    shop = make_shop(
        spark,
        [customer(customer_id) for customer_id in range(5)],
        [make_product(1), make_product(2)],
        normal_orders + wholesale_orders + anomalous_orders,
    )
    scored_rows = (
        score_orders(shop.orders, shop.customers, shop.products)
        .orderBy(desc("anomaly_score"))
        .collect()
    )
    aspects = {row.order_id: row.main_aspect for row in scored_rows[:3]}
    assert len(scored_rows) == 233
    assert aspects.pop(901) in ("quantity", "amount") and aspects == {
        902: "price",
        903: "timing",
    }

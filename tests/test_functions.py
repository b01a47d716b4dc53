from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array
from tillbook.functions.money import percent, ratio
from tillbook.functions.status import ChurnPolicy

DECIMAL_PAIR_SCHEMA = "a decimal(20,2), b decimal(20,2)"


def evaluate(spark, expression, schema, rows):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def evaluate_on_texts(spark, expression, texts):
    return evaluate(spark, expression, "text string", [(text,) for text in texts])


def exact_quotient(numerator, denominator):
    if denominator == 0:
        return None
    hundredths = 100 * Fraction(numerator) / Fraction(denominator)
    return Decimal(int(hundredths + Fraction(1 if hundredths > 0 else -1, 2))) / 100


money_strategy = st.one_of(
    st.integers(-400, 400), st.integers(-(10**13), 10**13)
).map(lambda cents: Decimal(cents) / 100)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    pairs=st.lists(st.tuples(money_strategy, money_strategy), min_size=30, max_size=60)
)
def test_ratio_and_percent_match_exact_arithmetic(spark, pairs):
    results = evaluate(
        spark, array(ratio("a", "b"), percent("a", "b")), DECIMAL_PAIR_SCHEMA, pairs
    )
    assert results == [
        [exact_quotient(a, b), exact_quotient(100 * a, b)] for a, b in pairs
    ]


def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = {
        ("2.01", "2"): "1.01",
        ("-2.01", "2"): "-1.01",
        ("100.00", "20001"): "0.00",
        ("500000000000000.00", "100000000000000000.00"): "0.01",
        ("499999999999999.99", "100000000000000000.00"): "0.00",
    }
    pairs = [tuple(map(Decimal, pair)) for pair in cases]
    assert evaluate(spark, ratio("a", "b"), DECIMAL_PAIR_SCHEMA, pairs) == list(
        map(Decimal, cases.values())
    )


def test_churn_status_changes_one_day_after_threshold(spark):
    days = [(-1,), (30,), (31,), (90,), (91,), (None,)]
    statuses = evaluate(spark, ChurnPolicy().status("days"), "days int", days)
    assert statuses == ["Active", "Active", "At Risk", "At Risk", "Churned", "Churned"]


def test_churn_policy_requires_increasing_thresholds():
    with pytest.raises(ValueError):
        ChurnPolicy(at_risk_days=90, churn_days=30)

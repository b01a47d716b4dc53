"""Reusable DuckDB SQL fragments for building the `*_SQL` reference queries."""

from tillbook.queries.defaults import AS_OF

TODAY = f"DATE '{AS_OF}'"
MONTH = "strftime(order_date, '%Y-%m')"

KNOWN_ORDERS = "(SELECT o.*, country, registration_date FROM shop_orders o JOIN shop_customers USING (customer_id))"

ACTIVITY = f"""(
    SELECT customer_id, customer_name, email, country, registration_date,
           count(order_id) AS total_orders, sum(total_amount) AS total_spent,
           max(order_date) AS last_order_date, {TODAY} - max(order_date) AS days_since_last_order
    FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
    GROUP BY ALL
)"""

KNOWN_CUSTOMER = "customer_id IN (SELECT customer_id FROM shop_customers)"
KNOWN_PRODUCT = "product_id IN (SELECT product_id FROM shop_products)"


def ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio rounded to 2 places, using integers because DuckDB divides decimals as floats."""
    scaled_num = f"(({numerator})::DECIMAL(30,2) * 10000)::HUGEINT"
    divisor = f"nullif((({denominator})::DECIMAL(30,2) * 100)::HUGEINT, 0)"
    hundredths = f"sign({scaled_num}) * sign({divisor}) * ((2 * abs({scaled_num}) + abs({divisor})) // (2 * abs({divisor})))"
    return f"(({hundredths})::DECIMAL(20,0) * 0.01)::DECIMAL(20,2)"


def status(days_inactive: str) -> str:
    return f"CASE WHEN {days_inactive} <= 30 THEN 'Active' WHEN {days_inactive} <= 90 THEN 'At Risk' ELSE 'Churned' END"


def growth_columns_sql(window: str) -> str:
    """Return SQL for the previous revenue, growth and trend columns, lagging `monthly_revenue` over `window`."""
    change = "(monthly_revenue - previous_month_revenue)"
    return f"""
        lag(monthly_revenue) OVER ({window}) AS previous_month_revenue,
        {ratio_sql(f"100 * {change}", "previous_month_revenue")} AS mom_growth_percentage,
        CASE WHEN previous_month_revenue IS NULL THEN 'First Month'
             WHEN sign({change}) * sign(previous_month_revenue) > 0 THEN 'Growth'
             ELSE 'Decline' END AS trend
    """


def normalise_text_sql(expr: str) -> str:
    return f"lower(strip_accents({expr}))"


def is_date(expr: str) -> str:
    return rf"(regexp_full_match({expr}, '[1-9]\d{{3}}-\d\d-\d\d') AND try_cast({expr} AS DATE) IS NOT NULL)"


def is_integer(expr: str) -> str:
    return rf"(regexp_full_match({expr}, '-?\d+') AND try_cast({expr} AS INTEGER) IS NOT NULL)"


def is_amount(expr: str) -> str:
    return rf"regexp_full_match({expr}, '-?\d{{1,8}}(\.\d\d?)?')"

"""Customer churn: current status, status history and forecasts."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc_nulls_last,
    explode,
    flatten,
    get,
    greatest,
    lag,
    last_day,
    lead,
    lit,
    map_from_arrays,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tillbook.functions.dates import days_since, month_start, month_sequence
from tillbook.functions.money import total
from tillbook.functions.status import (
    ACTIVE,
    AT_RISK,
    CHURNED,
    DEFAULT_CHURN_POLICY,
    STATUSES,
    ChurnPolicy,
)
from tillbook.operators.parents import compute_customer_activity

NEW_STATUS = "New"


def get_customer_last_order(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each customer's latest order date, or null if they have no orders."""
    return compute_customer_activity(customers, orders).select(
        "customer_id", "last_order_date"
    )


def customer_churn(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    policy: ChurnPolicy = DEFAULT_CHURN_POLICY,
    no_orders_status: str = ACTIVE,
) -> DataFrame:
    """Classify each customer by days since their last order, sorted by longest inactivity first.

    Customers who never ordered have not lapsed, so this report treats them as active by default, whereas
    the dashboard counts them as churned. `as_of` is the reference date and does not filter out later orders.
    """
    return build_churn_report(
        compute_customer_activity(customers, orders), as_of, policy, no_orders_status
    )


def build_churn_report(
    activity: DataFrame,
    as_of: date | None,
    policy: ChurnPolicy = DEFAULT_CHURN_POLICY,
    no_orders_status: str = ACTIVE,
) -> DataFrame:
    """Build the `customer_churn` report from the output of `compute_customer_activity`."""
    inactive_days = days_since("last_order_date", as_of)
    return (
        activity.select(
            "customer_id",
            "customer_name",
            "email",
            "last_order_date",
            inactive_days.alias("days_since_last_order"),
            policy.status(inactive_days, no_orders_status).alias("customer_status"),
        )
        # Many customers share a day count; the customer_id tiebreaker lets the sort split them across partitions.
        .orderBy(desc_nulls_last("days_since_last_order"), "customer_id")
    )


def compute_customer_statuses(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    policy: ChurnPolicy = DEFAULT_CHURN_POLICY,
) -> DataFrame:
    """Return the output of `compute_customer_activity` with the dashboard's `churn_status` added."""
    status = policy.status(days_since("last_order_date", as_of))
    return compute_customer_activity(customers, orders).withColumn(
        "churn_status", status
    )


def update_churn_state(
    state: DataFrame,
    customers: DataFrame,
    new_orders: DataFrame,
    as_of: date,
    policy: ChurnPolicy = DEFAULT_CHURN_POLICY,
) -> DataFrame:
    """Apply new orders to the stored state and return each customer's old and new last order date and status.

    `state` has `customer_id`, `last_order_date` and `churn_status`. Taking the later of two dates is
    idempotent, so batches of new orders may overlap.
    """
    old_state = state.select(
        "customer_id",
        col("last_order_date").alias("old_last_order_date"),
        col("churn_status").alias("old_status"),
    )
    latest_order_date = greatest("old_last_order_date", "last_order_date")
    return (
        get_customer_last_order(customers, new_orders)
        .join(old_state, "customer_id", "left")
        .select(
            "customer_id",
            "old_last_order_date",
            latest_order_date.alias("new_last_order_date"),
            "old_status",
            policy.status(days_since(latest_order_date, as_of)).alias("new_status"),
        )
    )


def compute_active_spells(
    orders: DataFrame, policy: ChurnPolicy = DEFAULT_CHURN_POLICY
) -> DataFrame:
    """Sessionise each customer's orders into active spells that end when the customer churns.

    Orders are pre-aggregated by day, so a customer's window partition has at most one row per day.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    gap_days = datediff("order_date", lag("order_date").over(customer_window))
    return (
        orders.groupBy("customer_id", "order_date")
        .agg(count("*").alias("orders"), total("total_amount").alias("revenue"))
        .withColumn("days_away", when(gap_days > policy.churn_days, gap_days))
        .withColumn(
            "spell_number", (count("days_away").over(customer_window) + 1).cast("int")
        )
        .groupBy("customer_id", "spell_number")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("orders").alias("orders"),
            total("revenue").alias("revenue"),
            F.max("days_away").alias("days_away"),
        )
    )


def derive_status_changes(
    order_dates: Column, policy: ChurnPolicy = DEFAULT_CHURN_POLICY
) -> Column:
    """Derive an array of (alert_date, from_status, to_status) from a sorted array of distinct order dates.

    The result ends with the two alerts that would fire if the customer never orders again.
    """

    def build_alert(
        alert_date: Column, from_status: Column | str, to_status: str
    ) -> Column:
        statuses = lit(from_status).alias("from_status"), lit(to_status).alias(
            "to_status"
        )
        return struct(alert_date.alias("alert_date"), *statuses)

    def build_gap_alerts(order_date: Column, index: Column) -> Column:
        next_date = get(order_dates, index + 1)
        inactive_days = datediff(next_date, order_date) - 1

        def build_inactivity_alert(
            threshold: int, from_status: str, to_status: str
        ) -> Column:
            exceeds_threshold = next_date.isNull() | (inactive_days > threshold)
            return when(
                exceeds_threshold,
                build_alert(
                    date_add(order_date, threshold + 1), from_status, to_status
                ),
            )

        return array(
            build_inactivity_alert(policy.at_risk_days, ACTIVE, AT_RISK),
            build_inactivity_alert(policy.churn_days, AT_RISK, CHURNED),
            when(
                inactive_days > policy.at_risk_days,
                build_alert(next_date, policy.status(inactive_days), ACTIVE),
            ),
        )

    return array_compact(flatten(transform(order_dates, build_gap_alerts)))


def count_churn_transitions(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    by: Sequence[str] = (),
    last_months: int | None = None,
    policy: ChurnPolicy = DEFAULT_CHURN_POLICY,
) -> DataFrame:
    """Count customers per status transition at each month end up to `as_of`.

    A customer's `from_status` is 'New' in their registration month. All month ends are included unless
    `last_months` limits the result to the most recent ones.
    """
    final_month = _last_closed_month(as_of)
    customer_window = Window.partitionBy("customer_id").orderBy("order_month")
    # One row per customer and interval of month ends that share the same latest order.
    intervals = (
        orders.filter(col("order_date") <= last_day(final_month))
        .groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(F.max("order_date").alias("latest"))
        .withColumns(
            {
                "earlier": lag("latest").over(customer_window),
                "until_month": add_months(
                    lead("order_month").over(customer_window), -1
                ),
            }
        )
    )
    # A customer's first interval starts in their registration month.
    lower_bounds = [
        col("joined_month"),
        when(col("earlier").isNotNull(), col("order_month")),
    ]
    if last_months is not None:
        lower_bounds.append(add_months(final_month, 1 - last_months))
    months = month_sequence(
        greatest(*lower_bounds), coalesce("until_month", final_month)
    )

    def get_status_on(day: Column) -> Column:
        last_order_date = when(col("latest") <= day, col("latest")).otherwise(
            col("earlier")
        )
        return policy.status(datediff(day, last_order_date))

    is_new_customer = col("month") == col("joined_month")
    return (
        customers.select(
            "customer_id", *by, month_start("registration_date").alias("joined_month")
        )
        .join(intervals, "customer_id", "left")
        .withColumn("month", explode(months))
        .withColumn("month_end", last_day("month"))
        .groupBy(
            *by,
            "month_end",
            when(is_new_customer, NEW_STATUS)
            .otherwise(get_status_on(date_sub("month", 1)))
            .alias("from_status"),
            get_status_on(col("month_end")).alias("to_status"),
        )
        .agg(count("*").alias("customers"))
    )


def forecast_churn(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    months_ahead: int = 12,
    months_observed: int = 12,
    policy: ChurnPolicy = DEFAULT_CHURN_POLICY,
) -> DataFrame:
    """Forecast customer counts by country and status, using a Markov chain fitted to each country's recent months."""
    transitions = count_churn_transitions(
        customers, orders, as_of, ["country"], months_observed, policy
    )

    def count_by_target_status(condition: Column) -> Column:
        counts = (
            F.sum(
                when(
                    condition & (col("to_status") == status), col("customers")
                ).otherwise(0)
            )
            for status in STATUSES
        )
        return array(*counts).cast("array<double>")

    markov_chains = transitions.groupBy("country").agg(
        count_by_target_status(
            col("month_end") == last_day(_last_closed_month(as_of))
        ).alias("today"),
        array(
            *(
                count_by_target_status(col("from_status") == status)
                for status in STATUSES
            )
        ).alias("steps"),
    )

    def to_probabilities(counts: Column, source: Column) -> Column:
        # Treat a status with no observed outgoing transitions as an absorbing state.
        return transform(
            counts,
            lambda n, target: coalesce(
                try_divide(n, _array_sum(counts)), (source == target).cast("double")
            ),
        )

    def advance_one_month(counts: Column, _: Column) -> Column:
        return transform(
            counts,
            lambda _, target: _array_sum(
                zip_with(counts, "rates", lambda n, rates: n * rates[target])
            ),
        )

    horizon = col("months_ahead")
    return (
        markov_chains.withColumn("rates", transform("steps", to_probabilities))
        .withColumn("months_ahead", explode(sequence(lit(1), lit(months_ahead))))
        .withColumn(
            "sizes", aggregate(sequence(lit(1), horizon), "today", advance_one_month)
        )
        .select(
            "country",
            "months_ahead",
            explode(map_from_arrays(lit(list(STATUSES)), "sizes")).alias(
                "churn_status", "expected_customers"
            ),
        )
    )


def _last_closed_month(as_of: date) -> Column:
    open_month = (as_of + timedelta(days=1)).replace(day=1)
    return add_months(lit(open_month), -1)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)

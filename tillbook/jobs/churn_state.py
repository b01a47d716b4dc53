"""Persisted per-customer churn state, updated incrementally from new orders."""

from datetime import date

from pyspark.sql import DataFrame

from tillbook.operators.churn import compute_customer_statuses, update_churn_state
from tillbook.plans.staging import stage
from tillbook.sources.warehouse import Release, Warehouse

CHURN_STATE = "churn_state"
CHURN_CHANGES = "churn_changes"

_AS_OF_NOTE = "churn_state as of"


def get_churn_state_date(release: Release) -> date | None:
    """Return the as-of date of the stored state, or None if there is no state."""
    return (
        date.fromisoformat(release.notes[_AS_OF_NOTE])
        if _AS_OF_NOTE in release.notes
        else None
    )


def rebuild_churn_state(
    warehouse: Warehouse, customers: DataFrame, orders: DataFrame, as_of: date
) -> None:
    """Recompute and publish each customer's last order date and status from the full order history."""
    state = compute_customer_statuses(customers, orders, as_of).select(
        "customer_id", "last_order_date", "churn_status"
    )
    with warehouse.publishing() as draft:
        draft.replace(CHURN_STATE, state)
        draft.drop(CHURN_CHANGES)
        draft.notes[_AS_OF_NOTE] = as_of.isoformat()


def refresh_churn_state(
    warehouse: Warehouse, customers: DataFrame, new_orders: DataFrame, as_of: date
) -> None:
    """Advance the state to `as_of` and publish changes in last order date or status to `churn_changes`.

    `as_of` must not precede the stored date. A same-date rerun with no changes leaves both tables untouched.
    """
    with warehouse.publishing() as draft:
        state_date = get_churn_state_date(draft)
        if state_date and as_of < state_date:
            raise ValueError(
                f"The churn state is as of {state_date}; rebuild it to go back to {as_of}."
            )
        comparison_df = stage(
            update_churn_state(draft.read(CHURN_STATE), customers, new_orders, as_of)
        )
        state = comparison_df.selectExpr(
            "customer_id",
            "new_last_order_date AS last_order_date",
            "new_status AS churn_status",
        )
        changes = comparison_df.filter(
            "old_last_order_date IS DISTINCT FROM new_last_order_date OR old_status IS DISTINCT FROM new_status"
        )
        if as_of != state_date or CHURN_CHANGES not in draft or not changes.isEmpty():
            draft.replace_all({CHURN_STATE: state, CHURN_CHANGES: changes})
            draft.notes[_AS_OF_NOTE] = as_of.isoformat()

"""Jobs that process delete requests. The `initial_*` arguments seed the tables of a new warehouse.

Decisions are logged by `request_id` and each request is evaluated only once. Reruns are therefore
idempotent: they neither rewrite the log nor delete a row that has since reused a requested key.
"""

from pyspark.sql import DataFrame

from tillbook.jobs.edits import edit_rows
from tillbook.operators.maintenance import delete_restrict, deleted_keys, judge_erasures
from tillbook.plans.joins import skew_safe_join
from tillbook.plans.staging import stage_and_count
from tillbook.schema import CUSTOMERS, ORDERS, PRODUCTS, TableSpec
from tillbook.sources.warehouse import Draft, Warehouse


def delete_customers(
    warehouse: Warehouse,
    requests: DataFrame,
    initial_customers: DataFrame | None = None,
    initial_orders: DataFrame | None = None,
) -> None:
    """Delete the requested customers and cascade to their orders atomically, so a failure cannot orphan orders.

    Earlier releases still contain the rows. To erase them permanently, remove `warehouse.expired(keep=1)`.
    """
    with warehouse.publishing() as draft:
        customers = draft.read_or(CUSTOMERS.name, initial_customers)
        keys_to_delete = _record_decisions(
            draft,
            CUSTOMERS,
            judge_erasures(
                customers, _get_pending_requests(draft, CUSTOMERS, requests)
            ),
        )
        edit_rows(draft, CUSTOMERS, customers, keys_to_delete)
        edit_rows(
            draft, ORDERS, draft.read_or(ORDERS.name, initial_orders), keys_to_delete
        )


def delete_products(
    warehouse: Warehouse,
    requests: DataFrame,
    initial_products: DataFrame | None = None,
    initial_orders: DataFrame | None = None,
) -> None:
    """Apply product delete requests that are not blocked by a referencing order, and publish each decision."""
    with warehouse.publishing() as draft:
        products = draft.read_or(PRODUCTS.name, initial_products)
        orders = draft.read_or(ORDERS.name, initial_orders)
        decisions = delete_restrict(
            products, orders, _get_pending_requests(draft, PRODUCTS, requests)
        ).decisions
        edit_rows(
            draft, PRODUCTS, products, _record_decisions(draft, PRODUCTS, decisions)
        )


def _get_pending_requests(
    draft: Draft, spec: TableSpec, requests: DataFrame
) -> DataFrame:
    requests = requests.select("request_id", spec.key)
    if spec.delete_decisions not in draft:
        return requests
    processed_ids = draft.read(spec.delete_decisions).select("request_id").distinct()
    return skew_safe_join(
        requests, processed_ids, "request_id", "left_anti", spread=spec.key
    )


def _record_decisions(draft: Draft, spec: TableSpec, decisions: DataFrame) -> DataFrame:
    """Append the decisions to the decision log and return the keys to delete."""
    decisions, count = stage_and_count(decisions)
    if count or spec.delete_decisions not in draft:
        draft.append(spec.delete_decisions, decisions)
    return deleted_keys(decisions, spec.key)

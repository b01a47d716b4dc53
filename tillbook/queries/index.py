"""Registry of all named queries, used by the CLI and batch runners."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.queries import (
    checks,
    churn,
    customers,
    dashboard,
    estimates,
    feeds,
    loads,
    predictions,
    products,
    reports,
    streams,
)

QUERY_MODULES = (
    reports,
    customers,
    churn,
    products,
    dashboard,
    checks,
    loads,
    feeds,
    streams,
    estimates,
    predictions,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for a query, or None if it has no exact SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)

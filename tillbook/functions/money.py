"""Exact decimal arithmetic for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when

from tillbook.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(20,2)"
_WIDE_DECIMAL_TYPE = "decimal(28,2)"


def total(amount: ColumnOrName) -> Column:
    """Return the exact sum, or null if there are no values. The type is stable across repeated aggregation."""
    return F.sum(amount).cast(MONEY_TYPE)


def coalesce_zero(amount: ColumnOrName) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def sum_if(condition: Column, amount: ColumnOrName) -> Column:
    """Return the exact sum over rows matching `condition`, or 0 if none match."""
    return coalesce_zero(F.sum(when(condition, as_column(amount))))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert to integer cents, which sum and sort much faster than wide decimals. Use before replicating rows."""
    return (as_column(amount) * 100).cast("long")


def from_cents(cents: ColumnOrName) -> Column:
    return (as_column(cents) * Decimal("0.01")).cast(MONEY_TYPE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide and round half away from zero to 2 decimal places. Return null if the denominator is zero."""
    return _scaled_quotient(numerator, denominator, scale=1)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `100 * numerator / denominator`, rounded to 2 decimal places as in `ratio`."""
    return _scaled_quotient(numerator, denominator, scale=100)


def list_total() -> Column:
    """Return the order total at list price. The result type is wide enough for any quantity and price."""
    return (col("quantity") * col("price")).cast(MONEY_TYPE)


def _scaled_quotient(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    # Decimal `/` and `avg` round their results, which can turn 0.004999... into 0.005.
    # Integer division truncates to three decimal places instead, avoiding double rounding.
    dividend = as_column(numerator).cast(_WIDE_DECIMAL_TYPE) * (100 * 1000 * scale)
    divisor = when(
        as_column(denominator) != 0,
        as_column(denominator).cast(_WIDE_DECIMAL_TYPE) * 100,
    )
    thousandths = coalesce(
        # Long division is much faster; fall back to decimals only if an operand overflows 64 bits.
        call_function("div", dividend.try_cast("long"), divisor.try_cast("long")),
        call_function("div", dividend, divisor),
    )
    return F.round(thousandths * Decimal("0.001"), 2).cast(MONEY_TYPE)

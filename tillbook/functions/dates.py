"""Date and timestamp expressions. Results for stored values are independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_date,
    date_format,
    datediff,
    dayofmonth,
    expr,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    sequence,
    trunc,
    when,
    year,
)

from tillbook.functions.columns import ColumnOrName, as_column


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the month. Group by this before formatting, as grouping by strings is much slower."""
    return trunc(date_col, "month")


def format_month(date_col: ColumnOrName) -> Column:
    return date_format(date_col, "yyyy-MM")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from `start` to `end`, or 0 within the same month."""
    return 12 * (year(end) - year(start)) + month(end) - month(start)


def month_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of month start dates from `start` to `end`, or null if `end` precedes `start`."""
    start, end = as_column(start), as_column(end)
    return when(start <= end, sequence(start, end, expr("INTERVAL 1 MONTH")))


def today(as_of: date | None) -> Column:
    """Return `as_of` as a literal, or the current date at query time if it is None."""
    return current_date() if as_of is None else lit(as_of)


def today_sql(as_of: date | None) -> str:
    """Return the SQL equivalent of `today` for view definitions."""
    return f"DATE '{as_of.isoformat()}'" if as_of else "current_date()"


def days_since(date_col: ColumnOrName, as_of: date | None) -> Column:
    """Return the number of days from `date_col` to `today(as_of)`, negative for later dates."""
    return datediff(today(as_of), date_col)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour, avoiding the session time zone conversion in `date_trunc`."""
    parts = (year(timestamp), month(timestamp), dayofmonth(timestamp), hour(timestamp))
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to seconds since the Unix epoch, with microsecond precision."""
    return (as_column(timestamp) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18,6)"
    )


def load_time() -> Column:
    """Return the current UTC timestamp as a literal, so all tables in a load share the same value."""
    return lit(datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")).cast(
        "timestamp_ntz"
    )

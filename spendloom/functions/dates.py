"""Date expressions. A month is always represented by the date of its first day."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendloom.functions.columns import ColumnLike, to_column

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def month_start(date_col: ColumnLike) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_key(date_col: ColumnLike) -> Column:
    """Format a date as a sortable month key, such as ``2024-03``."""
    return F.date_format(date_col, "yyyy-MM")


def month_label(date_col: ColumnLike) -> Column:
    """Format a date as a month label for display, such as ``Mar 2024``."""
    return F.date_format(date_col, "MMM yyyy")


def weekday_name(weekday_no: ColumnLike) -> Column:
    """Return the English name for a weekday number, where 0 is Monday."""
    return F.get(F.lit(list(WEEKDAYS)), to_column(weekday_no))


def day_bit(date_col: ColumnLike) -> Column:
    """Return the date's bit in a day-of-month bitmask.

    Merging masks with ``bit_or`` and applying ``bit_count`` gives the exact number of distinct
    days without the extra shuffle of a distinct count.
    """
    return F.call_function("shiftleft", F.lit(1), F.dayofmonth(date_col) - 1)


def days_late(
    posted_at: ColumnLike = "posted_at", txn_date: ColumnLike = "txn_date"
) -> Column:
    """Return the number of days from the transaction date to the posting date."""
    return F.datediff(to_column(posted_at).cast("date"), txn_date)


def timestamp_literal(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal, independent of the Python and session time zones."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def calendar_columns(date_col: ColumnLike) -> dict[str, Column]:
    """Return the calendar attributes that reports use to group and label dates."""
    return {
        "year_no": F.year(date_col),
        "month_no": F.month(date_col),
        "month_start": month_start(date_col),
        "month_key": month_key(date_col),
        "month_label": month_label(date_col),
        "weekday_name": weekday_name(F.weekday(date_col)),
        "weekday_no": F.weekday(date_col),
    }

"""Calendar period helpers. None of these depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from provender.functions.columns import ColumnOrName

# The year between the opening and closing inventory snapshots. Jobs can override it.
DEFAULT_YEAR = 2024


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month. Formatting is slow, so group by this and format later."""
    return F.trunc(day, "month")


def month_label(day: ColumnOrName) -> Column:
    """Format the date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(day, F.weekday(day))

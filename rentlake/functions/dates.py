"""Column expressions for dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(day: Column | str = "run_date") -> Column:
    """Return the Monday on or before `day`."""
    return F.trunc(day, "week")


def days_spanned(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of calendar days from `start_date` to `end_date`, inclusive."""
    return F.date_diff(end_date, start_date) + 1

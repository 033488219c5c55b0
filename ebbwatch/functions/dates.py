"""Date helpers for the Monday-based weekly calendar shared by snapshots, panels and scores."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    datediff,
    least,
    lit,
    next_day,
    trunc,
    weekday,
    when,
)


def get_week_start_date(day: date) -> date:
    """Return the Monday on or before a Python date."""
    return day - timedelta(days=day.weekday())


def week_start(day: Column | str) -> Column:
    """Truncate a date column to the Monday on or before each date."""
    return trunc(day, "week")


def first_snapshot_date(day: Column | str) -> Column:
    """Return the Monday on or after each date, which is the earliest snapshot that can include it."""
    return next_day(date_sub(day, 1), "MON")


def is_monday(day: Column | str) -> Column:
    """Return whether each date is a Monday."""
    return weekday(day) == 0


def count_business_days(start: Column | str, end: Column | str) -> Column:
    """Count weekdays in [`start`, `end`). Returns null if either is null or `end` is before `start`."""
    whole_weeks = datediff(week_start(end), week_start(start)) / 7
    end_offset, start_offset = (least(weekday(day), lit(5)) for day in (end, start))
    business_days = (whole_weeks * 5 + end_offset - start_offset).cast("int")
    return when(datediff(end, start) >= 0, business_days)

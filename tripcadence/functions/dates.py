"""Date arithmetic and calendar features, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
CALENDAR_FEATURES = (
    "compra_ano",
    "compra_mes",
    "compra_dia",
    "compra_dow",
    "compra_fds",
    "compra_semana_ano",
)


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the days between two timestamps, rounded down: 26 hours is 1 and -26 hours is -2."""
    return F.floor((end - start).cast("bigint") / SECONDS_PER_DAY)


def weekend_flag(moment: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days."""
    return (F.weekday(moment) >= 5).cast("int")


def calendar_features(moment: Column) -> dict[str, Column]:
    """Return the year, month, day, weekday (Monday is 0), weekend flag and ISO week, keyed by feature name."""
    extractors = (F.year, F.month, F.dayofmonth, F.weekday, weekend_flag, F.weekofyear)
    return {
        name: extract(moment)
        for name, extract in zip(CALENDAR_FEATURES, extractors, strict=True)
    }


def month_index(date: Column) -> Column:
    """Return an index that increases by one each calendar month."""
    return F.year(date) * 12 + F.month(date)

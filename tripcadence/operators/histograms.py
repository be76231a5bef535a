"""Exact order statistics from histograms.

Durations are whole days, so even a group with billions of rows has only a few thousand histogram
bins. Pre-aggregating to counts reduces the shuffle, and the window functions run only over the bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, count_col: str = "count"
) -> DataFrame:
    """Add each bin's cumulative count, `last_position`, and its group's `total`. Null values are not counted."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    non_null_count = F.sum(F.when(F.isnotnull(value_col), F.col(count_col)))
    return df.withColumns(
        {
            "last_position": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "total": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate `with_cumulative_counts` output to the value at a 1-based position, rounding the position up."""
    return F.min(F.when(F.col("last_position") >= position, F.col(value_col)))


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate `with_cumulative_counts` output to the nearest-rank percentile for `percent`."""
    return value_at(value_col, F.expr(f"total * {percent} / 100"))


def median(value_col: str) -> Column:
    """Aggregate `with_cumulative_counts` output to the median, averaging the two middle values for an even count."""
    return (
        value_at(value_col, F.expr("total / 2"))
        + value_at(value_col, F.expr("(total + 1) / 2"))
    ) / 2

"""Life tables over whole-day durations.

Rows are aggregated by duration first, so the running sums process at most one row per day of history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def kaplan_meier(
    df: DataFrame, group_cols: Sequence[str], duration_col: str, event_col: str
) -> DataFrame:
    """Compute `events`, `at_risk` and the Kaplan-Meier `survival` for each group and duration with an event."""
    life_table_df = df.groupBy(*group_cols, duration_col).agg(
        F.sum(event_col).alias("events"), F.count("*").alias("at_risk")
    )
    life_table_df = life_table_df.withColumn(
        "at_risk",
        F.sum("at_risk").over(
            Window.partitionBy(*group_cols).orderBy(F.desc(duration_col))
        ),
    )
    survival = F.product(F.expr("(at_risk - events) / at_risk")).over(
        Window.partitionBy(*group_cols).orderBy(duration_col)
    )
    return life_table_df.filter("events > 0").withColumn("survival", survival)


def breslow_hazard(
    df: DataFrame, duration_col: str, event_col: str, weight: Column
) -> DataFrame:
    """Compute `events`, the `at_risk` count, its `risk_weight` and Breslow's `cumulative_hazard` per duration."""
    life_table_df = df.groupBy(duration_col).agg(
        F.sum(event_col).alias("events"),
        F.count("*").alias("at_risk"),
        F.sum(weight).alias("risk_weight"),
    )
    risk_set_window = Window.orderBy(F.desc(duration_col))
    life_table_df = life_table_df.withColumns(
        {name: F.sum(name).over(risk_set_window) for name in ("at_risk", "risk_weight")}
    )
    hazard_increment = F.expr(
        "if(events = 0, 0, coalesce(try_divide(events, risk_weight), double('inf')))"
    )
    return life_table_df.withColumn(
        "cumulative_hazard", F.sum(hazard_increment).over(Window.orderBy(duration_col))
    )

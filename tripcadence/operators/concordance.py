"""Exact concordance index (Harrell's C) and AUC, computed without enumerating pairs.

Rows are range-partitioned by score. Each task counts the concordant pairs within its partition and
emits only a histogram of outcomes with one representative score. This is sufficient because rows in
any other partition score either above or below all of its rows. Repeating the step on the histograms,
with fewer partitions each round, counts the cross-partition pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcadence.operators.blocks import MERGE_FAN_IN, register_pickle_by_value
from tripcadence.session import shuffle_partitions
from tripcadence.sources.scratch import materialize, materialize_with_count

register_pickle_by_value(__name__)

# Approximate lower and upper bounds on the distinct (score, outcome) pairs that a task holds in memory.
FEWEST_POINTS, MOST_POINTS = 50_000, 5_000_000


def outcome_code(duration: Column, event: Column) -> Column:
    """Encode an outcome as an integer that sorts by duration, with events (even) before censored rows (odd)."""
    return (duration * 2 + 1 - event).cast("bigint")


def concordance_by_group(
    rows: DataFrame, group: Column, score: Column, outcome: Column
) -> DataFrame:
    """Compute `rows`, `events`, `comparable_pairs` and `concordance` for each integer `group`.

    `outcome` is an `outcome_code`. A pair is comparable if one row has an event and the other
    survives longer. It is concordant if the first has the higher score; tied scores count as 0.5.
    `concordance` is null without comparable pairs. The pair count is a decimal because it can
    overflow 64 bits.
    """
    keys = (
        group.cast("bigint").alias("group"),
        score.cast("double").alias("score"),
        outcome.alias("outcome"),
    )
    points, num_points = materialize_with_count(rows.groupBy(*keys).count())
    points = points.withColumn("concordant", F.lit(0.0))
    num_tasks = math.ceil(
        max(
            num_points / MOST_POINTS,
            min(num_points / FEWEST_POINTS, shuffle_partitions(rows.sparkSession)),
        )
    )
    tie_credit = 0.5
    while num_tasks > 1:
        partitioned = points.repartitionByRange(num_tasks, "group", "score")
        points = materialize(
            partitioned.mapInArrow(
                partial(_aggregate_partition, tie_credit), points.schema
            )
        )
        # After the first round, rows with the same representative score have already been compared.
        num_tasks = math.ceil(num_tasks / MERGE_FAN_IN)
        tie_credit = 0.0
    points = points.repartition("group").mapInArrow(
        partial(_aggregate_partition, tie_credit), points.schema
    )

    # There is now one histogram bin per (group, outcome).
    window = (
        Window.partitionBy("group")
        .orderBy(F.desc("outcome"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histogram = points.withColumns(
        {
            "events": F.expr("if(outcome % 2 = 0, count, 0)"),
            "outlasting": F.sum("count").over(window),
        }
    )
    comparable_pairs = F.expr(
        "coalesce(sum(CAST(events AS decimal(18)) * CAST(outlasting AS decimal(18))), 0)"
    )
    return histogram.groupBy("group").agg(
        F.sum("count").alias("rows"),
        F.sum("events").alias("events"),
        comparable_pairs.alias("comparable_pairs"),
        F.try_divide(F.sum("concordant"), comparable_pairs).alias("concordance"),
    )


def concordance(rows: DataFrame, score: Column, outcome: Column) -> DataFrame:
    """Compute the `concordance_by_group` metrics over all rows. Returns exactly one row, even for empty input."""
    counts = (
        f"if(count(*) = 0, 0, max({name})) AS {name}"
        for name in ("rows", "events", "comparable_pairs")
    )
    return concordance_by_group(rows, F.lit(0), score, outcome).selectExpr(
        *counts, "max(concordance) AS concordance"
    )


def area_under_curve(rows: DataFrame, score: Column, is_positive: Column) -> DataFrame:
    """Return one row with `rows`, `positives` and `auc`, the probability that a positive outscores a negative."""
    metrics = concordance(rows, score, outcome_code(F.lit(0), is_positive.cast("int")))
    return metrics.selectExpr("rows", "events AS positives", "concordance AS auc")


def _aggregate_partition(
    tie_credit: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the concordant pairs within one partition, and reduce it to one row per group and outcome."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    points = pa.Table.from_batches(batches).sort_by(
        [(name, "ascending") for name in ("group", "score", "outcome")]
    )
    _, starts, sizes = np.unique(
        points["group"].to_numpy(), return_index=True, return_counts=True
    )
    for start, size in zip(starts, sizes, strict=True):
        yield _aggregate_group(tie_credit, points.slice(start, size))


def _aggregate_group(tie_credit: float, points: pa.Table) -> pa.RecordBatch:
    group, score, outcome, count, prior_concordant = (
        column.to_numpy() for column in points.columns
    )
    outcomes, rank = np.unique(outcome, return_inverse=True)
    events = np.where(outcome % 2 == 0, count, 0).astype(float)

    tied_pairs = _segmented_exclusive_cumsum(count[::-1], score[::-1])[::-1]
    concordant_per_event = _count_inversions(rank, count) + tie_credit * tied_pairs
    concordant = np.zeros(len(outcomes))
    concordant[0] = prior_concordant.sum() + events @ concordant_per_event
    outcome_counts = np.zeros(len(outcomes), np.int64)
    np.add.at(outcome_counts, rank, count)
    key_columns = np.full(len(outcomes), group[0]), np.full(len(outcomes), score[0])
    return pa.record_batch(
        [*key_columns, outcomes, outcome_counts, concordant], points.column_names
    )


def _count_inversions(rank: np.ndarray, count: np.ndarray) -> np.ndarray:
    """For each position, sum the counts of all earlier positions with a higher rank.

    Two ranks are compared at their most significant differing bit, which takes one pass per bit.
    """
    inversions = np.zeros(len(rank), np.int64)
    rank = rank.astype(np.min_scalar_type(rank.max()))
    for bit in range(int(rank.max()).bit_length()):
        order = np.argsort(rank >> bit >> 1, kind="stable")
        prefix = rank[order] >> bit
        bit_is_set = prefix % 2 == 1
        inversions[order] += np.where(
            bit_is_set,
            0,
            _segmented_exclusive_cumsum(count[order] * bit_is_set, prefix >> 1),
        )
    return inversions


def _segmented_exclusive_cumsum(
    values: np.ndarray, segment_ids: np.ndarray
) -> np.ndarray:
    """Return the exclusive cumulative sum of non-negative values, restarting whenever the segment ID changes."""
    prefix_sums = np.cumsum(values) - values
    is_segment_start = np.append(True, segment_ids[1:] != segment_ids[:-1])
    return prefix_sums - np.maximum.accumulate(
        np.where(is_segment_start, prefix_sums, 0)
    )

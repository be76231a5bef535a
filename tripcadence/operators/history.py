"""Skew-aware lag, lead and running sums per key.

A plain window puts all of a key's rows in one task, and one travel agency can account for a third of
all purchases. Here each skewed key is range-partitioned into splits of roughly equal size, at
quantiles of its own sort order, so even a burst within one second is divided. The window runs per
split, and per-split summaries (first row, last row and sums) then correct the values across split
boundaries. The result is identical to the plain window's, and the rows are still shuffled only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripcadence.functions.text import quote_columns
from tripcadence.operators.skew import (
    SAMPLES_PER_SPLIT,
    SkewedKeys,
    find_skewed_keys,
    sample_for_skew,
    sample_for_estimate,
)
from tripcadence.sources.scratch import materialize


def with_history(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    earlier_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add lag, lead and running-sum columns, partitioned by `key_cols` and ordered by `order_cols`.

    `order_cols` sort ascending, nulls first, and must be unique within a key. Empty `key_cols` treat
    the whole table as one window partition; a null key is never split. Each mapping goes from an
    output column name to its source:

    * `previous`: a column's value in the previous row (lag), null in the first row;
    * `following`: a column's value in the next row (lead), null in the last row;
    * `earlier_sums`: the sum of an expression's non-null values over all preceding rows, or 0.
    """
    previous, following, earlier_sums = (
        previous or {},
        following or {},
        earlier_sums or {},
    )
    output_cols = [*df.columns, *previous, *following, *earlier_sums]
    if not key_cols:
        # Always 0. A literal would be constant-folded, turning the joins on it into nested loop joins.
        df = df.withColumn("_everything", F.hash(order_cols[-1]) % 1)
        key_cols = ["_everything"]

    split_plan = _plan_skew_split(df, key_cols, order_cols)
    if split_plan is None:
        window = Window.partitionBy(*key_cols).orderBy(*order_cols)
        return df.withColumns(
            _window_columns(window, previous, following, earlier_sums)
        ).drop("_everything")

    skewed_keys, boundaries_df = split_plan
    split_df = _assign_splits(df, order_cols, skewed_keys, boundaries_df)
    window = Window.partitionBy(*key_cols, "_piece").orderBy(*order_cols)
    boundary_flags = {
        "_opens": F.lag("_piece").over(window).isNull(),
        "_closes": F.lead("_piece").over(window).isNull(),
    }
    windowed_df = split_df.withColumns(
        {**_window_columns(window, previous, following, earlier_sums), **boundary_flags}
    )
    context_df = _cross_split_context(
        split_df.filter(skewed_keys.is_heavy()),
        key_cols,
        order_cols,
        previous,
        following,
        earlier_sums,
    )
    # Safe to broadcast: there is one summary per split, and `find_skewed_keys` bounds the number of splits.
    joined_df = windowed_df.join(F.broadcast(context_df), [*key_cols, "_piece"], "left")
    corrections = {
        **{name: f"if(_opens, _outside.`{name}`, `{name}`)" for name in previous},
        **{name: f"if(_closes, _outside.`{name}`, `{name}`)" for name in following},
        **{name: f"`{name}` + coalesce(_outside.`{name}`, 0)" for name in earlier_sums},
    }
    return joined_df.withColumns(
        {name: F.expr(expr) for name, expr in corrections.items()}
    ).select(*output_cols)


def _window_columns(
    window: WindowSpec,
    previous: Mapping[str, str],
    following: Mapping[str, str],
    earlier_sums: Mapping[str, Column],
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{name: F.lag(source).over(window) for name, source in previous.items()},
        **{name: F.lead(source).over(window) for name, source in following.items()},
        **{
            name: F.coalesce(F.sum(expr).over(preceding_window), F.lit(0))
            for name, expr in earlier_sums.items()
        },
    }


def _plan_skew_split(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> tuple[SkewedKeys, DataFrame] | None:
    """Return the skewed keys and their split boundaries from a single sample, or None if no key needs splitting."""
    sample_df = sample_for_skew(df, key_cols, order_cols[-1])
    if sample_df is None:
        return None
    sample_df = sample_df.select(*key_cols, *order_cols).persist()
    try:
        skewed_keys = find_skewed_keys(sample_df, key_cols)
        # Materialize the boundaries so that every task and every retry sees the same values.
        return (
            (
                skewed_keys,
                materialize(
                    _compute_split_boundaries(sample_df, order_cols, skewed_keys)
                ),
            )
            if skewed_keys
            else None
        )
    finally:
        sample_df.unpersist()


def _compute_split_boundaries(
    sample_df: DataFrame, order_cols: Sequence[str], skewed_keys: SkewedKeys
) -> DataFrame:
    """Return one row per skewed key, with the sorted lower bounds of its splits in `_cuts`."""
    subsample_df = sample_for_estimate(
        sample_df,
        [*skewed_keys.key, order_cols[-1]],
        SAMPLES_PER_SPLIT / skewed_keys.piece_rows,
    ).filter(skewed_keys.is_heavy())
    subsample_df = subsample_df.select(
        *skewed_keys.key, F.struct(*order_cols).alias("_position")
    )
    quantile = F.cume_dist().over(
        Window.partitionBy(*skewed_keys.key).orderBy("_position")
    )
    bucketed_df = subsample_df.withColumn(
        "_tile", F.ceil(quantile * skewed_keys.piece_count())
    )
    lower_bounds_df = bucketed_df.groupBy(*skewed_keys.key, "_tile").agg(
        F.min("_position").alias("_position")
    )
    return lower_bounds_df.groupBy(*skewed_keys.key).agg(
        F.sort_array(F.collect_list("_position")).alias("_cuts")
    )


def _assign_splits(
    df: DataFrame,
    order_cols: Sequence[str],
    skewed_keys: SkewedKeys,
    boundaries_df: DataFrame,
) -> DataFrame:
    """Add the split index `_piece`: the number of boundaries at or before the row, found by binary search."""
    # Safe to broadcast: there is one boundary per split, and `find_skewed_keys` bounds the number of splits.
    df = df.join(F.broadcast(boundaries_df), list(skewed_keys.key), "left").withColumn(
        "_piece", F.lit(0)
    )
    for bit in reversed(range(max(skewed_keys.pieces.values()).bit_length())):
        boundary_reached = (
            f"get(_cuts, _piece + {2**bit - 1}) <= struct({quote_columns(order_cols)})"
        )
        df = df.withColumn(
            "_piece", F.expr(f"_piece + if({boundary_reached}, {2**bit}, 0)")
        )
    return df.drop("_cuts")


def _cross_split_context(
    split_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    previous: Mapping[str, str],
    following: Mapping[str, str],
    earlier_sums: Mapping[str, Column],
) -> DataFrame:
    """Return one row per split, with the lag, lead and sum values from the key's other splits in `_outside`."""
    summaries_df = split_df.groupBy(*key_cols, "_piece").agg(
        *(
            _last_value(source, order_cols).alias(name)
            for name, source in previous.items()
        ),
        *(
            _first_value(source, order_cols).alias(name)
            for name, source in following.items()
        ),
        *(F.sum(expr).alias(name) for name, expr in earlier_sums.items()),
    )
    cross_split_cols = _window_columns(
        Window.partitionBy(*key_cols).orderBy("_piece"),
        {name: name for name in previous},
        {name: name for name in following},
        {name: F.col(name) for name in earlier_sums},
    )
    context = F.struct(*(expr.alias(name) for name, expr in cross_split_cols.items()))
    return materialize(
        summaries_df.select(*key_cols, "_piece", context.alias("_outside"))
    )


def _last_value(column: str, order_cols: Sequence[str]) -> Column:
    """Aggregate to the last value in sort order. The leading sort column only needs `max`, which avoids a sort."""
    return (
        F.max(column)
        if column == order_cols[0]
        else F.max_by(column, F.struct(*order_cols))
    )


def _first_value(column: str, order_cols: Sequence[str]) -> Column:
    if column == order_cols[0]:
        return F.when(F.count(column) == F.count("*"), F.min(column))
    return F.min_by(column, F.struct(*order_cols))

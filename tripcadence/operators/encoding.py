"""Categorical feature encoding.

Fitting and transforming are separate steps, so an encoding fitted on one table can be stored and
applied to new data. Levels are matched exactly and sorted by code point.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tripcadence.functions.text import string_array_literal
from tripcadence.operators.history import with_history
from tripcadence.operators.skew import skew_aware_join
from tripcadence.sources.scratch import materialize
from tripcadence.sources.stored import overwrite_table

NULL_LEVEL, RARE_LEVEL = "nan", "OTHER"

Levels = Mapping[str, Sequence[str]]


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to `column_name` and `value` rows, so several columns can be aggregated in one scan."""
    return df.unpivot(list(id_columns), list(columns), "column_name", "value")


@dataclass(frozen=True)
class Vocabulary:
    """A lookup table of categorical levels, of any size: `column_name`, `value` and a zero-based index, `number`.

    Level 0 is the reference level and has no indicator. `indicators` holds the indicator count per column.
    """

    levels: DataFrame
    indicators: Mapping[str, int]

    @classmethod
    def learn(
        cls, df: DataFrame, columns: Sequence[str], output: str, table_name: str
    ) -> Vocabulary:
        """Index each column's non-null levels in ascending order, and write them to `table_name`."""
        distinct_df = materialize(unpivot_columns(df, columns).dropna().distinct())
        indexed_df = with_history(
            distinct_df, ["column_name"], ["value"], earlier_sums={"number": F.lit(1)}
        )
        return cls.of(overwrite_table(indexed_df, output, table_name), columns)

    @classmethod
    def of(cls, levels_df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Build the vocabulary for the given columns from a stored table of levels."""
        max_indices = dict(
            levels_df.groupBy("column_name").agg(F.max("number")).collect()
        )
        return cls(
            levels_df, {column: max_indices.get(column, 0) for column in columns}
        )

    def encode(self, df: DataFrame, *, spread_by: str) -> DataFrame:
        """One-hot encode the vocabulary's columns, adding `flags` and `active_names`.

        `flags` holds the 0/1 indicators, ordered by column and then level. `active_names` lists those
        that are set, as `<column>_<level>`. Null and unseen levels are encoded as all zeros.
        """
        encoded_df, flags, active_names = df, [], []
        for column, size in self.indicators.items():
            lookup_df = (
                self.levels.filter(F.col("column_name") == column)
                .drop("column_name")
                .toDF(column, f"_{column}")
            )
            encoded_df = skew_aware_join(
                encoded_df, lookup_df, [column], spread_by=spread_by, keys_from=df
            )
            index = F.coalesce(f"_{column}", F.lit(0)).cast("int")
            # Rows without an indicator set the first element, which the slice then drops.
            flags.append(
                F.slice(
                    F.array_insert(F.array_repeat(F.lit(0), size), index + 1, 1),
                    2,
                    size,
                )
            )
            active_names.append(
                F.when(index > 0, F.concat(F.lit(f"{column}_"), column))
            )
        new_columns = F.concat(*flags).alias("flags"), F.array_compact(
            F.array(*active_names)
        ).alias("active_names")
        return encoded_df.select(*df.columns, *new_columns)


def distinct_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Collect each column's distinct non-null levels in ascending order.

    Intended for models, which already hold one coefficient per level. To encode a table, use a `Vocabulary`.
    """
    level_rows = sorted(unpivot_columns(df, columns).dropna().distinct().collect())
    return {
        column: [level for name, level in level_rows if name == column]
        for column in columns
    }


def indicator_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Return each column's levels that get an indicator, dropping the lowest as the reference level."""
    return {
        column: levels[1:] for column, levels in distinct_levels(df, columns).items()
    }


def level_index(value: Column, levels: Sequence[str]) -> Column:
    """Return the 1-based index of the value in `levels`, or 0 if it is null or not found."""
    return F.coalesce(
        F.array_position(string_array_literal(levels), value), F.lit(0)
    ).cast("int")


def most_frequent_levels(
    df: DataFrame, columns: Sequence[str], top_n: int
) -> dict[str, list[str]]:
    """Return each column's `top_n` levels by descending frequency, breaking ties by ascending level.

    Nulls are counted as the level `nan`.
    """
    counts_df = (
        unpivot_columns(df, columns)
        .fillna(NULL_LEVEL, "value")
        .groupBy("column_name", "value")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("column_name").orderBy(F.desc("count"), "value")
    )
    ranked = sorted(
        counts_df.select(rank.alias("rank"), "column_name", "value")
        .filter(F.col("rank") <= top_n)
        .collect()
    )
    return {
        column: [level for _, name, level in ranked if name == column]
        for column in columns
    }


def bucket_rare_levels(value: Column, frequent_levels: Sequence[str]) -> Column:
    """Replace levels that are not in `frequent_levels` with `OTHER`. Nulls are first mapped to `nan`."""
    level = F.coalesce(value, F.lit(NULL_LEVEL))
    return F.when(
        F.array_contains(string_array_literal(frequent_levels), level), level
    ).otherwise(RARE_LEVEL)


def level_statistics(
    df: DataFrame, columns: Sequence[str], measure_col: str
) -> DataFrame:
    """Compute the `share` of all rows and the `mean` of `measure_col` per `column_name` and non-null `value`."""
    grouped = unpivot_columns(df, columns, [measure_col]).groupBy(
        "column_name", "value"
    )
    observation = Observation()
    stats_df = grouped.agg(F.count("*").alias("rows"), F.avg(measure_col).alias("mean"))
    stats_df = materialize(stats_df.observe(observation, F.sum("rows").alias("fields")))
    total_rows = (observation.get["fields"] or 0) // len(columns)
    share = F.try_divide("rows", F.lit(total_rows)).alias("share")
    return stats_df.filter("value IS NOT NULL").select(
        "column_name", "value", share, "mean"
    )


def with_level_statistics(
    df: DataFrame,
    stats_df: DataFrame,
    output_columns: Mapping[str, tuple[str, str]],
    *,
    spread_by: str,
) -> DataFrame:
    """Join each column's level share and mean under the names in `output_columns`, filling missing values with 0."""
    encoded_df = df
    for column, (share_col, mean_col) in output_columns.items():
        lookup_df = (
            stats_df.filter(F.col("column_name") == column)
            .drop("column_name")
            .toDF(column, share_col, mean_col)
        )
        encoded_df = skew_aware_join(
            encoded_df, lookup_df, [column], spread_by=spread_by, keys_from=df
        )
    return encoded_df.fillna(
        0.0, [name for pair in output_columns.values() for name in pair]
    )

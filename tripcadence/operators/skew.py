"""Skewed key detection and salted joins.

Two session settings tune this module:

* `spark.tripcadence.rowsPerPiece`: a key is split only if it has more rows than this.
* `spark.tripcadence.smallInputBytes`: inputs up to this size fit in one task and skip skew detection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcadence.functions.text import quote_columns
from tripcadence.session import shuffle_partitions

ROWS_PER_SPLIT_CONF = "spark.tripcadence.rowsPerPiece"
SMALL_INPUT_BYTES_CONF = "spark.tripcadence.smallInputBytes"
_DEFAULTS = {ROWS_PER_SPLIT_CONF: 25_000, SMALL_INPUT_BYTES_CONF: 1 << 20}

# Any key outside the 1,000 most frequent holds less than 0.1% of the rows.
MAX_SKEWED_KEYS = 1_000
MAX_SPLITS = 65_536
SAMPLES_PER_SPLIT = 64


@dataclass(frozen=True)
class SkewedKeys:
    """The number of splits for each skewed key, indexed by key hash, targeting about `piece_rows` rows per split.

    This only affects partitioning. Missing a skewed key or misestimating its size does not change the results.
    """

    key: Sequence[str]
    pieces: dict[int, int]
    piece_rows: int

    def is_heavy(self) -> Column:
        """Return whether a row's key is skewed."""
        return F.expr(
            f"{_key_hash_expr(self.key)} IN ({', '.join(f'{key_hash}L' for key_hash in self.pieces)})"
        )

    def piece_count(self) -> Column:
        """Return the number of splits for a row's key, or 1 if the key is not skewed."""
        map_entries = ", ".join(
            f"{key_hash}L, {num_splits}" for key_hash, num_splits in self.pieces.items()
        )
        return F.when(
            self.is_heavy(), F.expr(f"map({map_entries})[{_key_hash_expr(self.key)}]")
        ).otherwise(1)


def sample_for_estimate(
    df: DataFrame, columns: Sequence[str], fraction: float
) -> DataFrame:
    """Sample about `fraction` of the rows by hash, for size estimates only.

    Unlike `DataFrame.sample`, this filter is pushed down to the scan, and a smaller fraction selects a
    subset of a larger one.
    """
    return df.filter(
        f"pmod({_key_hash_expr(columns)}, {2**40}) < {math.ceil(fraction * 2**40)}"
    )


def sample_for_skew(
    df: DataFrame, key_cols: Sequence[str], row_id_col: str
) -> DataFrame | None:
    """Sample enough rows to estimate the sizes of skewed keys, or return None if the input is too small to have any.

    `row_id_col` distinguishes rows that share a key.
    """
    if estimate_input_bytes(df) <= _get_int_conf(df, SMALL_INPUT_BYTES_CONF):
        return None
    return sample_for_estimate(df, [*key_cols, row_id_col], _sample_fraction(df))


def find_skewed_keys(
    sample_df: DataFrame, key_cols: Sequence[str]
) -> SkewedKeys | None:
    """Return the keys large enough to split, given the output of `sample_for_skew`, or None if there are none."""
    min_split_rows = _get_int_conf(sample_df, ROWS_PER_SPLIT_CONF)
    fraction = _sample_fraction(sample_df)
    counts_df = sample_df.groupBy(F.expr(_key_hash_expr(key_cols))).count()
    top_keys_df = (
        counts_df.filter(F.col("count") > min_split_rows * fraction)
        .orderBy(F.desc("count"))
        .limit(MAX_SKEWED_KEYS)
    )
    estimated_sizes = {
        key_hash: count / fraction for key_hash, count in top_keys_df.collect()
    }
    target_splits = min(MAX_SPLITS, 4 * shuffle_partitions(sample_df.sparkSession))
    rows_per_split = max(
        min_split_rows, math.ceil(sum(estimated_sizes.values()) / target_splits)
    )
    split_counts = {
        key_hash: math.ceil(size / rows_per_split)
        for key_hash, size in estimated_sizes.items()
        if size > rows_per_split
    }
    return SkewedKeys(key_cols, split_counts, rows_per_split) if split_counts else None


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a `lookup_df` with few rows per key.

    `lookup_df` is broadcast if it is small enough. Otherwise both sides are shuffled: the rows of each
    skewed key, including null, are salted with the hash of the column `spread_by`, and the matching
    lookup rows are replicated for each salt value. `how` is left, inner, left_semi or left_anti.
    `keys_from` is a cheaper DataFrame with the same keys as `df`, used for skew detection.
    """
    if any(df.schema[name].dataType != lookup_df.schema[name].dataType for name in on):
        raise TypeError(
            f"The keys {list(on)} must have the same types on both sides, or they would hash differently"
        )
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    sample_df = sample_for_skew(df if keys_from is None else keys_from, on, spread_by)
    skewed_keys = None if sample_df is None else find_skewed_keys(sample_df, on)
    if skewed_keys is None:
        return df.join(lookup_df, list(on), how)
    num_splits = skewed_keys.piece_count()
    salted_df = df.withColumn("_salt", F.pmod(F.hash(spread_by), num_splits))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_splits - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _key_hash_expr(key_cols: Sequence[str]) -> str:
    return f"xxhash64({quote_columns(key_cols)})"


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _sample_fraction(df: DataFrame) -> float:
    return min(1.0, SAMPLES_PER_SPLIT / _get_int_conf(df, ROWS_PER_SPLIT_CONF))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the tables that `df` reads from plan statistics, without executing it."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size())
    )

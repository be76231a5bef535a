"""Primary and foreign key checks, implemented as queries because Parquet cannot enforce constraints."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcadence.operators.skew import fits_broadcast
from tripcadence.session import shuffle_partitions
from tripcadence.sources.scratch import materialize

# Duplicate rows are numbered in chunks of this size, which can be processed by different tasks.
COPIES_PER_RUN = 20_000
# A fixed number of hash buckets bounds the size of the broadcast bucket list at any data volume.
HASH_BUCKETS = 1 << 20
# Above this ratio of duplicate keys to rows, a shuffle to filter out unique rows costs about as much as it saves.
MAX_REPEATED_KEYS_PER_ROW = 0.15


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def stack_table_keys(
    tables: Mapping[str, DataFrame], key_cols: Mapping[str, str]
) -> DataFrame:
    """Union the key column of each table in `key_cols` into rows of `table_name` and a string `key`."""
    return union_all(
        tables[name].selectExpr(
            f"'{name}' AS table_name", f"CAST(`{column}` AS string) AS key"
        )
        for name, column in key_cols.items()
    )


def offending_keys(
    tables: Mapping[str, DataFrame], key_cols: Mapping[str, str]
) -> DataFrame:
    """Return null and duplicate keys as `table_name`, `key` and `key_rows`."""
    counts_df = (
        stack_table_keys(tables, key_cols)
        .groupBy("table_name", "key")
        .agg(F.count("*").alias("key_rows"))
    )
    return counts_df.filter("key IS NULL OR key_rows > 1")


def find_duplicate_hashes(rows: DataFrame) -> DataFrame:
    """Return each `_hash` shared by multiple rows, shuffling only hashes. An empty result means all rows are distinct."""
    return (
        rows.groupBy(F.xxhash64(*rows.columns).alias("_hash"))
        .count()
        .filter("count > 1")
        .select("_hash")
    )


def find_duplicate_candidates(rows: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows with a duplicate `key`; the caller must still compare the keys.

    Rows with a unique key hash are filtered out. If the duplicate hashes are too large to broadcast, a shuffle
    join is used, with the rows pre-filtered by hash bucket.
    """
    duplicate_hashes_df = materialize(find_duplicate_hashes(rows.select(key)))
    hashed_df = rows.withColumn("_hash", F.xxhash64(key))
    if not fits_broadcast(duplicate_hashes_df):
        if duplicate_hashes_df.count() > MAX_REPEATED_KEYS_PER_ROW * rows.count():
            return rows
        bucket = F.pmod("_hash", HASH_BUCKETS)
        buckets_df = duplicate_hashes_df.select(bucket.alias("_bucket")).distinct()
        hashed_df = hashed_df.join(
            F.broadcast(buckets_df), bucket == F.col("_bucket"), "semi"
        )
    return hashed_df.join(duplicate_hashes_df, "_hash", "semi").drop("_hash")


def unpivot_foreign_keys(
    rows: DataFrame, parents: Mapping[str, str], passthrough_cols: Iterable[str] = ()
) -> DataFrame:
    """Return one row per non-null foreign key, with its `column_name`, `parent` table and string `key`."""
    struct_exprs = ", ".join(
        f"struct('{column}' AS column_name, '{parent}' AS parent, CAST(`{column}` AS string) AS key)"
        for column, parent in parents.items()
    )
    return rows.selectExpr(*passthrough_cols, f"inline(array({struct_exprs}))").filter(
        "key IS NOT NULL"
    )


def orphan_keys(
    child_tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, Mapping[str, str]],
    parent_keys_df: DataFrame,
) -> DataFrame:
    """Return foreign keys with no parent row, as `table_name`, `column_name`, `missing_key` and `orphan_rows`.

    `foreign_keys` maps each child table to its columns' parent tables, and `parent_keys_df` is the output of
    `stack_table_keys` for those parents. Keys are aggregated before the join, so skew adds no cost.
    """
    references_df = union_all(
        unpivot_foreign_keys(child_tables[name], parents, [f"'{name}' AS table_name"])
        for name, parents in foreign_keys.items()
    )
    counts_df = references_df.groupBy(
        "table_name", "column_name", "parent", "key"
    ).count()
    orphans_df = counts_df.join(
        parent_keys_df.toDF("parent", "key"), ["parent", "key"], "left_anti"
    )
    return orphans_df.selectExpr(
        "table_name", "column_name", "key AS missing_key", "count AS orphan_rows"
    )


def number_duplicates(rows: DataFrame, output_col: str) -> DataFrame:
    """Number identical rows from 1 in `output_col`, making every row distinct.

    A row with a unique hash has no duplicates, so it skips the shuffle if the duplicate hashes can be broadcast.
    """
    if fits_broadcast(rows):
        return _number_duplicates_by_count(rows, output_col)
    hashed_df = rows.withColumn("_hash", F.xxhash64(*rows.columns))
    duplicate_hashes_df = materialize(find_duplicate_hashes(rows))
    if not fits_broadcast(duplicate_hashes_df):
        return _number_duplicates_by_count(rows, output_col)
    unique_df, candidates_df = (
        hashed_df.join(F.broadcast(duplicate_hashes_df), "_hash", how).drop("_hash")
        for how in ("anti", "semi")
    )
    return unique_df.withColumn(output_col, F.lit(1).cast("long")).unionByName(
        _number_duplicates_by_count(candidates_df, output_col)
    )


def _number_duplicates_by_count(rows: DataFrame, output_col: str) -> DataFrame:
    """Count duplicates and explode the counts back into numbered rows, so no task processes a whole large group."""
    counts_df = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    small_groups_df = counts_df.filter(f"_copies <= {COPIES_PER_RUN}").selectExpr(
        "*", "1L AS _first"
    )
    large_groups_df = counts_df.filter(f"_copies > {COPIES_PER_RUN}")
    large_groups_df = large_groups_df.selectExpr(
        "*", f"explode(sequence(1L, _copies, {COPIES_PER_RUN})) AS _first"
    )
    chunks_df = small_groups_df.unionByName(
        large_groups_df.repartition(
            shuffle_partitions(rows.sparkSession), *large_groups_df.columns
        )
    )
    row_number = F.expr(
        f"explode(sequence(_first, least(_copies, _first + {COPIES_PER_RUN - 1})))"
    )
    return chunks_df.select(*rows.columns, row_number.alias(output_col))

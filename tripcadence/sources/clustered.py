"""Bucketed, sorted tables that support key lookups without a full scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence.operators.skew import skew_aware_join
from tripcadence.sources.stored import StoredTable

DEFAULT_BUCKETS = 16
# The partition column name ends with the bucket count, so the count can be read from the table metadata.
_BUCKET_COLUMN_PREFIX = "bucket_of_"
# Up to this many lookup keys are also pushed down to the Parquet reader for row group skipping.
_MAX_PUSHDOWN_KEYS = 1_000


@dataclass(frozen=True)
class Clustering:
    """A table layout that acts as an index on `key`.

    Rows are hash-partitioned into buckets by key, so a lookup prunes to one partition. Within it, rows
    are sorted by key and then by `order`, so Parquet statistics skip the row groups of other keys.
    Files are range-partitioned on all of those columns, which spreads a hot key across many files.
    """

    name: str
    key: Sequence[str]
    order: Sequence[str]

    def is_stored(self, spark: SparkSession, output: str) -> bool:
        """Return whether the clustered table has been published under `output`."""
        return StoredTable.exists(spark, f"{output}/{self.name}", published=True)

    def write(
        self, df: DataFrame, output: str, buckets: int = DEFAULT_BUCKETS
    ) -> DataFrame:
        """Overwrite the table with `df` and return the written rows. `buckets` must match any existing table."""
        bucket_column = f"{_BUCKET_COLUMN_PREFIX}{buckets}"
        sort_columns = [bucket_column, *self.key, *self.order]
        bucketed_df = df.withColumn(
            bucket_column, _bucket(bucket_column, map(F.col, self.key))
        )
        table = StoredTable(
            df.sparkSession,
            f"{output}/{self.name}",
            bucketed_df.schema,
            [bucket_column],
        ).create()
        commit = table.replace(
            bucketed_df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            ),
            "clustered",
        )
        return table.read([commit]).drop(bucket_column)

    def fetch(self, spark: SparkSession, output: str, *key_values: Any) -> DataFrame:
        """Return the rows whose key equals `key_values`. The comparison is null-safe, so None matches null."""
        df, bucket_column = self._open(spark, output)
        key_literals = {
            name: F.lit(value).cast(df.schema[name].dataType)
            for name, value in zip(self.key, key_values, strict=True)
        }
        for name, value in key_literals.items():
            df = df.filter(F.col(name).eqNullSafe(value))
        return df.filter(
            F.col(bucket_column) == _bucket(bucket_column, key_literals.values())
        ).drop(bucket_column)

    def fetch_all(self, output: str, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the table with `lookup_df` on all its columns, which must include the key. Nulls never match."""
        df, bucket_column = self._open(lookup_df.sparkSession, output)
        lookup_df = lookup_df.dropna().distinct()
        keys = lookup_df.select(
            *self.key, _bucket(bucket_column, map(F.col, self.key)).alias(bucket_column)
        ).distinct()
        pushdown_values = keys.limit(_MAX_PUSHDOWN_KEYS + 1).toArrow()
        if len(pushdown_values) > _MAX_PUSHDOWN_KEYS:
            pushdown_values = keys.select(bucket_column).distinct().toArrow()
        for name in pushdown_values.column_names:
            df = df.filter(F.col(name).isin(pushdown_values[name].unique().to_pylist()))
        matched_df = skew_aware_join(
            df, lookup_df, lookup_df.columns, "left_semi", spread_by=self.order[-1]
        )
        return matched_df.select(*df.drop(bucket_column).columns)

    def _open(self, spark: SparkSession, output: str) -> tuple[DataFrame, str]:
        table = StoredTable.open(spark, f"{output}/{self.name}")
        return table.read(), table.partition_by[0]


def _bucket(bucket_column: str, key_exprs: Iterable[Column]) -> Column:
    return F.pmod(
        F.xxhash64(*key_exprs),
        F.lit(int(bucket_column.removeprefix(_BUCKET_COLUMN_PREFIX))),
    ).cast("int")

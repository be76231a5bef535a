"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcadence.operators.skew import estimate_input_bytes
from tripcadence.session import session_setting
from tripcadence.sources.scratch import drop_materialized, materialize

# Work is partitioned by id. An id (including null) with more rows than this is skewed and must be split.
MAX_ROWS_PER_ID = 64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Below this many on-disk bytes per core, a table may have fewer row groups than there are cores.
_BYTES_PER_CORE = 8 << 20
_MIN_TASK_BYTES = 256 << 10


def select_id_and_text(docs_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types the operators expect, plus any extra columns."""
    return docs_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_columns
    )


def alias_extra_columns(docs_df: DataFrame) -> DataFrame:
    """Rename all columns except `doc_id` and `text` by position to avoid name collisions with operator columns."""
    return docs_df.toDF(
        *(
            name if name in ("doc_id", "text") else f"_{index}"
            for index, name in enumerate(docs_df.columns)
        )
    )


def has_skewed_key(df: DataFrame, key: str = "doc_id") -> bool:
    """Check whether any key value, including null, has more than `MAX_ROWS_PER_ID` rows. Reads only the key column."""
    max_count = (
        df.groupBy(F.col(key).alias("key")).count().agg(F.max("count")).first()[0]
    )
    return (max_count or 0) > MAX_ROWS_PER_ID


def numbered(df: DataFrame) -> DataFrame:
    """Add a unique, monotonically increasing `place` column, checkpointed so that it is stable across retries."""
    return checkpoint_df(df.withColumn("place", F.monotonically_increasing_id()))


def add_ordering_key(docs_df: DataFrame) -> DataFrame:
    """Add `place`, a numeric key that follows `doc_id` order and partitions the rows evenly.

    It equals `doc_id` unless an id is skewed. In that case, rows are numbered in (`doc_id`, `text`) order at
    the cost of an extra shuffle. An initial row id breaks ties, so the sort can split even exact duplicates.
    """
    if not has_skewed_key(docs_df):
        return docs_df.withColumn("place", F.col("doc_id"))
    unsorted_df = numbered(docs_df)
    sorted_df = numbered(unsorted_df.orderBy("doc_id", "text", "place"))
    drop_materialized(unsorted_df)
    return sorted_df


def repartition_if_small(docs_df: DataFrame) -> DataFrame:
    """Repartition a small table across the available cores. Large tables keep their input partitioning."""
    num_cores = docs_df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(docs_df)
    num_partitions = min(num_cores, input_bytes // _MIN_TASK_BYTES)
    return (
        docs_df.repartition(num_partitions, "doc_id")
        if num_partitions > 1 and input_bytes < num_cores * _BYTES_PER_CORE
        else docs_df
    )


def text_size() -> Column:
    """Return the UTF-8 byte length of `text` plus one, so that null and empty documents have a non-zero size."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def compute_batch_count(docs_df: DataFrame, batch_bytes: int) -> int:
    """Return the batch count for about `batch_bytes` of text per batch, increased if needed to keep the cores busy."""
    total_bytes = docs_df.agg(F.sum(text_size())).first()[0] or 1
    num_cores = docs_df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(total_bytes / batch_bytes),
        min(2 * num_cores, total_bytes // _MIN_TASK_BYTES),
    )


def batch_id_column(num_batches: int) -> Column:
    """Assign each document to a batch by hashing its `place`."""
    return F.pmod(F.xxhash64("place"), F.lit(num_batches)).cast("int")


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared checkpoint directory and clean up its upstream shuffle files."""
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df)


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, label_column: str, max_ids: int
) -> DataFrame:
    """Return `doc_id`, `text` and a boolean `label` for up to `max_ids` labelled ids, sampled by hash.

    Null labels and ids with conflicting labels are ignored. A duplicated id contributes at most
    `MAX_ROWS_PER_ID` rows.
    """
    label = F.col(label_column).cast("boolean")
    resolved_labels_df = labels_df.groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    ).agg(F.when(F.min(label) == F.max(label), F.min(label)).alias("label"))
    sampled_labels_df = (
        resolved_labels_df.dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_ids)
    )
    docs_df = select_id_and_text(docs_df)
    sample_df = docs_df.join(F.broadcast(sampled_labels_df), "doc_id")
    if not has_skewed_key(docs_df):
        return sample_df
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    )
    return (
        sample_df.withColumn("turn", row_number)
        .filter(F.col("turn") <= MAX_ROWS_PER_ID)
        .drop("turn")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if `func` uses it repeatedly or inside nested lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]

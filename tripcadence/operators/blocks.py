"""Repeated numeric aggregation over a DataFrame, for iterative model fitting.

Rows are packed once into blocks of NumPy arrays and cached on the executors. Each pass applies a
function to every block and merges the partial results by tree aggregation, so the driver collects only
a few small results. The cache keeps its lineage, so blocks on a lost executor are recomputed.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame

# Approximate number of values a block expands to during a pass; bounds memory use per task.
BLOCK_VALUES = 1_000_000
# Maximum number of partial results merged by one task or collected to the driver.
MERGE_FAN_IN = 32
# Approximate limit on the total values in those results. Larger results are merged pairwise until one remains.
MERGED_VALUES = 8_000_000

Block = list[np.ndarray]
Merge = Callable[[Any, Any], Any]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors need not import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Blocks:
    """The cached blocks of a DataFrame."""

    payloads: DataFrame
    partitions: int

    def aggregate(
        self, summarize: Callable[[Block], Any], merge: Merge, summary_size: int = 1
    ) -> Any:
        """Summarize each block and merge the summaries, returning None for empty input.

        `summary_size` is the approximate number of values in one summary.
        """
        partials_df = self.payloads.mapInArrow(
            partial(_summarize_blocks, summarize, merge), "payload binary"
        )
        num_tasks = self.partitions
        fan_in = min(MERGE_FAN_IN, MERGED_VALUES // summary_size)
        while num_tasks > max(fan_in, 1):
            num_tasks = math.ceil(num_tasks / max(fan_in, 2))
            partials_df = partials_df.repartition(num_tasks).mapInArrow(
                partial(_merge_partials, merge), "payload binary"
            )
        return _reduce_summaries(
            merge, (pickle.loads(row.payload) for row in partials_df.collect())
        )


@contextmanager
def cached_blocks(
    rows: DataFrame, prepare: Callable[[pa.Table], Block], row_values: int
) -> Iterator[Blocks]:
    """Convert each chunk of rows to a block with `prepare`, and cache the blocks until the context exits.

    `row_values` is the approximate number of values one row expands to during a pass.
    """
    pack = partial(_pack_blocks, prepare, math.ceil(BLOCK_VALUES / row_values))
    payloads_df = rows.mapInArrow(pack, "payload binary").persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        yield Blocks(payloads_df, payloads_df.rdd.getNumPartitions())
    finally:
        payloads_df.unpersist()


def rechunk_batches(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup Arrow batches into tables of `rows` to `2 * rows` rows. The last may be smaller, but is never empty."""
    buffer, buffered_rows = [], 0
    for batch_slice in (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, batch.num_rows, rows)
    ):
        buffer.append(batch_slice)
        buffered_rows += batch_slice.num_rows
        if buffered_rows >= rows:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _pack_blocks(
    prepare: Callable[[pa.Table], Block], rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, rows):
        yield _serialize_to_batch([_downcast(values) for values in prepare(chunk)])


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast to the smallest integer dtype, up to int32, that is lossless; otherwise return the values unchanged."""
    with np.errstate(invalid="ignore"):
        for dtype in (np.int8, np.int16, np.int32):
            if np.array_equal(downcast_values := values.astype(dtype), values):
                return downcast_values
    return values


def _summarize_blocks(
    summarize: Callable[[Block], Any], merge: Merge, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    merged = _reduce_summaries(
        merge, (summarize(pickle.loads(payload)) for payload in _iter_payloads(batches))
    )
    if merged is not None:
        yield _serialize_to_batch(merged)


def _merge_partials(
    merge: Merge, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    merged = _reduce_summaries(merge, map(pickle.loads, _iter_payloads(batches)))
    if merged is not None:
        yield _serialize_to_batch(merged)


def _reduce_summaries(merge: Merge, summaries: Iterable[Any]) -> Any:
    acc = None
    for summary in summaries:
        acc = summary if acc is None else merge(acc, summary)
    return acc


def _iter_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Buffer]:
    return (payload.as_buffer() for batch in batches for payload in batch.column(0))


def _serialize_to_batch(obj: Any) -> pa.RecordBatch:
    return pa.record_batch([pa.array([pickle.dumps(obj)], pa.binary())], ["payload"])

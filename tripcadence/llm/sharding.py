"""Uniform random shuffling into exactly sized shards, using a hypergeometric communication matrix.

Rows are hash-partitioned into source blocks, and each shard is divided into cells of consecutive slots.
Under a uniform permutation, the row counts sent from each block to each cell follow a multivariate
hypergeometric distribution. That matrix is sampled first. Each block then permutes its rows and assigns
them to cells according to its matrix row, and each cell permutes the rows it receives. No step sorts or
ranks more than one block or cell, however few shards there are. No process holds the whole matrix:
tasks sample it in bands of rows, and each matrix row is shuffled to its own block.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcadence.llm import arrays
from tripcadence.llm.corpus import has_skewed_key, numbered
from tripcadence.operators.blocks import register_pickle_by_value

register_pickle_by_value(__name__)

# Bounds the cost of sampling the matrix: at most this many blocks, and at most this many cells or one per shard.
MAX_BLOCKS = 4_096
MAX_MATRIX_ENTRIES = MAX_BLOCKS**2
_BAND_BLOCKS = 128
# NumPy's hypergeometric sampler requires a population smaller than this.
_NUMPY_POPULATION_LIMIT = 10**9


def shuffle_into_shards(
    rows: DataFrame,
    shards: int,
    *,
    key: str = "doc_id",
    seed: int = 0,
    block_rows: int = 256,
) -> DataFrame:
    """Add a 0-based `shard` and `slot`, the row's consecutive position in it. Shard sizes differ by at most one row.

    The result depends on the keys, the seed and `block_rows`, not on how the input is partitioned.
    Duplicate texts are shuffled like any others. Every row appears exactly once, and rows with a null or
    duplicate key get their own slots. If the key is skewed, input row positions are used in place of
    the keys, to avoid oversized blocks. Empty input gives empty output. Other columns pass through, but
    existing `shard` or `slot` columns are replaced.
    """
    if not 0 < shards <= MAX_MATRIX_ENTRIES:
        raise ValueError(
            f"The number of shards must lie between 1 and {MAX_MATRIX_ENTRIES}"
        )
    spark, total = rows.sparkSession, rows.count()
    num_blocks = max(
        1, min(math.ceil(total / block_rows), MAX_BLOCKS, MAX_MATRIX_ENTRIES // shards)
    )
    cells = _cells(total, shards, max(1, num_blocks // shards))

    source_df = rows.drop("shard", "slot").select(F.struct("*").alias("row"))
    source_df = (
        numbered(source_df)
        if has_skewed_key(rows, key)
        else source_df.withColumn("place", F.col("row")[key])
    )
    # Break ties by content hash. Otherwise a retried task could swap two rows with the same key and lose one.
    source_df = source_df.withColumn("content", F.xxhash64(F.col("row").cast("string")))

    def seeded_hash(salt: str) -> Column:
        return F.xxhash64(F.lit(salt), F.lit(seed), "place")

    def random_rank(partition_col: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(partition_col).orderBy(
                    seeded_hash(partition_col), "place", "content"
                )
            )
            - 1
        )

    source_df = source_df.withColumn(
        "block", F.pmod(seeded_hash("source"), F.lit(num_blocks))
    )
    block_sizes = np.zeros(num_blocks, np.int64)
    for block, size in source_df.groupBy("block").count().collect():
        block_sizes[block] = size
    bands = _plan_bands(
        block_sizes, cells["size"].to_numpy(), np.random.default_rng(seed)
    )
    routing_df = spark.createDataFrame(bands).mapInArrow(
        _sample_matrix_rows, "block long, limits array<int>"
    )

    # Force a sort-merge join, or Spark would size `routing_df` from the bands and broadcast it. Rows are already sorted by block.
    permuted_df = source_df.withColumn("rank", random_rank("block")).join(
        routing_df.hint("merge"), "block"
    )
    cell_ranked_df = _add_cell_index(permuted_df, len(cells)).select(
        "row", "cell", random_rank("cell").alias("rank")
    )
    sharded_df = cell_ranked_df.join(F.broadcast(spark.createDataFrame(cells)), "cell")
    return sharded_df.select(
        "row.*", "shard", (F.col("first_slot") + F.col("rank")).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard and sorted by slot."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def sample_communication_matrix(
    source_sizes: np.ndarray, target_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows sent from each source to each target under a uniform permutation."""
    matrix = np.empty((len(source_sizes), len(target_sizes)), np.int64)
    capacity = np.array(target_sizes, np.int64)
    for matrix_row, size in zip(matrix, source_sizes.tolist(), strict=True):
        matrix_row[:] = _sample_multivariate_hypergeometric(capacity, size, rng)
        capacity -= matrix_row
    return matrix


def _plan_bands(
    source_sizes: np.ndarray, target_sizes: np.ndarray, rng: np.random.Generator
) -> pa.Table:
    """Snapshot the RNG and remaining target capacity at the start of each band, so a task can resample its matrix rows."""
    bands = []
    capacity = np.array(target_sizes, np.int64)
    for first_block in range(0, len(source_sizes), _BAND_BLOCKS):
        sizes = source_sizes[first_block : first_block + _BAND_BLOCKS]
        initial_state = pickle.dumps((sizes, capacity, rng))
        matrix_rows = sample_communication_matrix(sizes, capacity, rng)
        bands.append(
            {
                "first": first_block,
                "start": initial_state,
                "checksum": zlib.crc32(matrix_rows),
            }
        )
        capacity -= matrix_rows.sum(axis=0)
    return pa.Table.from_pylist(bands)


def _sample_matrix_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block in the bands with its `limits`, the cumulative sums of its matrix row."""
    for band in (band for batch in batches for band in batch.to_pylist()):
        matrix_rows = sample_communication_matrix(*pickle.loads(band["start"]))
        if zlib.crc32(matrix_rows) != band["checksum"]:
            raise RuntimeError(
                "NumPy draws differently on this executor; install one version on all machines"
            )
        limits = matrix_rows.cumsum(axis=1, dtype=np.int32)
        limit_lists = arrays.to_list_array(
            limits.ravel(), np.arange(len(matrix_rows) + 1) * matrix_rows.shape[1]
        )
        yield pa.record_batch(
            {
                "block": band["first"] + np.arange(len(matrix_rows)),
                "limits": limit_lists,
            }
        )


def _sample_multivariate_hypergeometric(
    capacity: np.ndarray, draws: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample per-target counts for `draws` draws without replacement, recursively splitting populations too large for NumPy."""
    if len(capacity) == 1:
        return np.array([draws])
    if capacity.sum() < _NUMPY_POPULATION_LIMIT:
        return rng.multivariate_hypergeometric(capacity, draws)
    left, right = np.array_split(capacity, 2)
    left_draws = _sample_hypergeometric(int(left.sum()), int(right.sum()), draws, rng)
    return np.concatenate(
        [
            _sample_multivariate_hypergeometric(left, left_draws, rng),
            _sample_multivariate_hypergeometric(right, draws - left_draws, rng),
        ]
    )


def _sample_hypergeometric(
    n_good: int, n_bad: int, draws: int, rng: np.random.Generator
) -> int:
    """Sample by inverse transform. By Hoeffding's bound, the truncated tails have a probability under 1e-21."""
    mean = draws * n_good // (n_good + n_bad)
    radius = 5 * (math.isqrt(draws) + 2)
    support = np.arange(
        max(0, draws - n_bad, mean - radius), min(n_good, draws, mean + radius) + 1
    )
    k = support[:-1].astype(float)
    log_ratios = np.log(
        (n_good - k) * (draws - k) / ((k + 1) * (n_bad - draws + k + 1))
    )
    log_weights = np.append(0, np.cumsum(log_ratios))
    weights = np.exp(log_weights - log_weights.max())
    return int(rng.choice(support, p=weights / weights.sum()))


def _cells(total: int, shards: int, cells_per_shard: int) -> pa.Table:
    shard_sizes = total // shards + (np.arange(shards) < total % shards)
    boundaries = (
        shard_sizes[:, None] * np.arange(cells_per_shard + 1) // cells_per_shard
    )
    return pa.table(
        {
            "cell": np.arange(shards * cells_per_shard, dtype=np.int32),
            "shard": np.repeat(np.arange(shards, dtype=np.int32), cells_per_shard),
            "first_slot": boundaries[:, :-1].ravel(),
            "size": np.diff(boundaries).ravel(),
        }
    )


def _add_cell_index(rows: DataFrame, num_cells: int) -> DataFrame:
    """Add `cell`, the number of `limits` less than or equal to `rank`, using binary search.

    The search steps are folded over an array. With chained columns, Spark would inline each step into
    the next during planning, and the expression would triple in size with every step.
    """

    def advance(cell: Column, step: Column) -> Column:
        return F.when(
            F.get("limits", cell + step - 1) <= F.col("rank"), cell + step
        ).otherwise(cell)

    steps = F.lit([1 << bit for bit in reversed(range(num_cells.bit_length()))])
    return rows.withColumn("cell", F.aggregate(steps, F.lit(0), advance))

import tracemalloc
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    make_skewed_df,
    make_documents_df,
    sort_rows,
    make_edge_case_df,
)
from tests.support import get_physical_plan
from tripcadence.llm import sharding
from tripcadence.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)


def assert_balanced(rows, num_shards):
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(i, num_shards) for i in range(len(rows))
    ]


@pytest.mark.parametrize("scale", [1, 10**8])
def test_communication_matrix_has_exact_margins_and_hypergeometric_moments(scale):
    source_sizes = np.array([6, 20 * scale - 6])
    target_sizes = np.array([5, 7, 8]) * scale
    rng = np.random.default_rng(0)
    matrices = np.array(
        [
            sample_communication_matrix(source_sizes, target_sizes, rng)
            for _ in range(2000)
        ]
    )
    assert (matrices.sum(axis=2) == source_sizes).all() and (
        matrices.sum(axis=1) == target_sizes
    ).all()
    proportions = target_sizes / target_sizes.sum()
    assert matrices[:, 0].mean(axis=0) == pytest.approx(6 * proportions, rel=0.05)
    variances = (
        6 * proportions * (1 - proportions) * source_sizes[1] / (source_sizes.sum() - 1)
    )
    assert matrices[:, 0].var(axis=0) == pytest.approx(variances, rel=0.1)


def test_duplicates_are_distributed_evenly_and_deterministically(spark, tmp_path):
    docs = make_documents_df(spark, ["same"] * 1000 + [str(i) for i in range(2003)])
    sharded_df = shuffle_into_shards(docs, 4, block_rows=100)
    rows = sharded_df.collect()
    assert_balanced(rows, 4)
    assert all(
        200 < count < 300
        for count in Counter(row.shard for row in rows if row.text == "same").values()
    )
    assert (
        abs(np.corrcoef([row.doc_id for row in rows], [row.slot for row in rows])[0, 1])
        < 0.06
    )
    assert sort_rows(
        shuffle_into_shards(docs.repartition(5), 4, block_rows=100)
    ) == sort_rows(rows)
    assert sort_rows(shuffle_into_shards(docs, 4, block_rows=100, seed=1)) != sort_rows(
        rows
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    part_files = sorted(tmp_path.glob("shards/shard=3/*.parquet"))
    assert [
        slot
        for path in part_files
        for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
    ] == list(range(750))


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_df(spark)
    sharded_df = shuffle_into_shards(docs.withColumn("slot", docs.text), 16)
    assert_balanced(sharded_df.collect(), 16)
    assert sort_rows(sharded_df.drop("shard", "slot")) == sort_rows(docs)
    assert shuffle_into_shards(docs.limit(0), 16).count() == 0


def test_assignment_of_duplicate_keys_is_independent_of_input_order(spark):
    texts = [str(i) for i in range(120)]
    ids = [i % 6 or None for i in range(120)]
    forward_df, reversed_df = (
        shuffle_into_shards(make_documents_df(spark, texts[::step], ids[::step]), 4)
        for step in (1, -1)
    )
    assert sort_rows(forward_df) == sort_rows(reversed_df)


def test_skewed_key_rows_are_not_clustered(spark):
    docs = make_skewed_df(spark)
    rows = shuffle_into_shards(docs, 3).orderBy("shard", "slot").collect()
    assert_balanced(rows, 3)
    assert sort_rows(row[:2] for row in rows) == sort_rows(docs)
    assert max(len(list(run)) for _, run in groupby(row.doc_id for row in rows)) < 15


def test_largest_matrix_is_not_materialized_on_driver_or_broadcast(spark):
    docs = spark.range(sharding.MAX_BLOCKS).toDF("doc_id")
    tracemalloc.start()
    try:
        sharded_df = shuffle_into_shards(docs, 16, block_rows=1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * sharding.MAX_MATRIX_ENTRIES
    assert_balanced(sharded_df.collect(), 16)
    assert "BroadcastHashJoin [block" not in get_physical_plan(sharded_df)


def test_matrix_band_size_does_not_affect_shard_assignment(spark, monkeypatch):
    docs = spark.range(1000).toDF("doc_id")
    expected = sorted(shuffle_into_shards(docs, 4, block_rows=20).collect())
    monkeypatch.setattr(sharding, "_BAND_BLOCKS", 7)
    assert sorted(shuffle_into_shards(docs, 4, block_rows=20).collect()) == expected


def test_planning_memory_does_not_scale_with_matrix_size(spark):
    docs = spark.range(sharding.MAX_BLOCKS).toDF("doc_id")
    thread_bean = spark._jvm.java.lang.management.ManagementFactory.getThreadMXBean()
    thread_bean_class = spark._jvm.java.lang.Class.forName(
        "com.sun.management.ThreadMXBean"
    )
    get_allocated_bytes = thread_bean_class.getMethod(
        "getCurrentThreadAllocatedBytes", None
    )

    def measure_planning_bytes(block_rows):
        sharded_df = shuffle_into_shards(docs, 16, block_rows=block_rows)
        bytes_before = get_allocated_bytes.invoke(thread_bean, None)
        get_physical_plan(sharded_df)
        return get_allocated_bytes.invoke(thread_bean, None) - bytes_before

    small_matrix_bytes = measure_planning_bytes(256)
    large_matrix_bytes = measure_planning_bytes(1)
    assert large_matrix_bytes < 2 * small_matrix_bytes

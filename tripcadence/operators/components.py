"""Connected components by iterative graph contraction.

In each iteration, every task clusters its local edges and labels each cluster with a randomly chosen
member node. A node that appears in several tasks links their clusters, and those links form the next,
smaller graph. The graph shrinks geometrically, so even a long chain needs only a logarithmic number
of iterations. A high-degree node is reduced to one row per chunk before any shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcadence.operators.blocks import rechunk_batches, register_pickle_by_value
from tripcadence.operators.skew import skew_aware_join
from tripcadence.sources.scratch import materialize

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame, chunk_edges: int = 1_000_000) -> DataFrame:
    """Map each `node` to its `component`, which is identified by one of its member nodes.

    `edges` must have two columns of non-null node IDs.
    """
    edges = edges.toDF("left", "right")
    contractions = []
    for iteration in itertools.count():
        # Sort so that a retried task produces the same chunks, and therefore the same clusters.
        edges = edges.sortWithinPartitions("left", "right")
        ranked = edges.select(
            "*",
            F.xxhash64(F.lit(iteration), "left"),
            F.xxhash64(F.lit(iteration), "right"),
        )
        clusters = ranked.mapInArrow(
            partial(_local_components, chunk_edges),
            edges.toDF("node", "cluster").schema,
        )
        window = Window.partitionBy("node").orderBy(
            F.xxhash64(F.lit(iteration), "cluster"), "cluster"
        )
        clusters = (
            clusters.repartition("node")
            .distinct()
            .withColumn("component", F.first("cluster").over(window))
        )
        clusters = materialize(clusters)
        contractions.append(clusters.filter("cluster = component").drop("cluster"))
        edges = (
            clusters.filter("cluster <> component").drop("node").toDF("left", "right")
        )
        if edges.isEmpty():
            break
        edges = edges.distinct()

    components = contractions.pop()
    for mapping in reversed(contractions):
        joined = skew_aware_join(
            mapping,
            components.toDF("component", "coarser"),
            ["component"],
            spread_by="node",
        )
        components = materialize(
            joined.selectExpr("node", "coalesce(coarser, component) AS component")
        )
    return components


def _local_components(
    chunk_edges: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node in a chunk to the lowest-ranked node reachable through that chunk's edges."""
    for chunk in rechunk_batches(batches, chunk_edges):
        left, right, left_rank, right_rank = (
            column.combine_chunks() for column in chunk.columns
        )
        endpoints = pa.concat_arrays([left, right]).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        rank = np.empty(len(endpoints.dictionary), np.int64)
        rank[codes] = np.concatenate([left_rank, right_rank])
        rank_order = np.argsort(rank)
        nodes = endpoints.dictionary.take(rank_order)
        roots = _find_component_roots(
            np.argsort(rank_order)[codes].reshape(2, -1), len(nodes)
        )
        yield pa.record_batch([nodes, nodes.take(roots)], ["node", "cluster"])


def _find_component_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Find each node's root with vectorised union-find: link higher roots to lower ones, then compress paths."""
    parent = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent

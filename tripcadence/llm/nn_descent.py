"""Approximate k-nearest-neighbour graph by inner product, built with NN-descent.

The graph is initialised randomly. Each round expands every node to its neighbours' neighbours,
following forward and reverse edges, and keeps the top candidates. Identical vectors are deduplicated
into one node. Nodes are hash-partitioned into segments of bounded size, each with its own graph, so
that a task's vectors fit in memory, hub degree stays bounded, and recall does not drop as the table grows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcadence.llm import arrays
from tripcadence.llm.corpus import checkpoint_df
from tripcadence.sources.scratch import drop_materialized

_EDGE_SCHEMA = "segment int, node int, neighbours array<int>, changed int"
_NODES_PER_TASK = 2_048


@dataclass(frozen=True)
class NeighbourGraph:
    """Checkpointed graph tables. `rows` maps `vec_id` to `vector`; `nodes` and `edges` are keyed by `segment` and `node`."""

    rows: DataFrame
    nodes: DataFrame
    edges: DataFrame
    segments: int


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector` (as doubles) for rows with an id and a finite, non-zero `embedding` without nulls."""
    vectors_df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return vectors_df.dropna().filter(
        is_finite & F.exists("vector", lambda value: value != 0)
    )


def build_graph(
    embeddings: DataFrame,
    *,
    degree: int = 24,
    segment_size: int = 32_768,
    max_rounds: int = 5,
    convergence_threshold: float = 0.05,
    seed: int = 0,
) -> NeighbourGraph:
    """Build a neighbour graph over the rows returned by `select_valid_vectors`.

    Stops early once the fraction of edges changed in a round is at most `convergence_threshold`.
    """
    valid_df = checkpoint_df(select_valid_vectors(embeddings))
    distinct_df = checkpoint_df(
        valid_df.groupBy("vector").agg(F.min("vec_id").alias("first_id"))
    )
    num_nodes = distinct_df.count()
    num_segments = max(1, math.ceil(num_nodes / segment_size))
    num_slices = max(1, math.ceil(num_nodes / num_segments / _NODES_PER_TASK))
    nodes = distinct_df.withColumn(
        "segment", F.pmod(F.xxhash64("vector"), F.lit(num_segments)).cast("int")
    )
    node_id = (
        F.row_number().over(
            Window.partitionBy("segment").orderBy(
                F.hash("vector"), "first_id", "vector"
            )
        )
        - 1
    )
    nodes = checkpoint_df(nodes.select("segment", node_id.alias("node"), "vector"))
    drop_materialized(distinct_df)

    segment_sizes = nodes.groupBy("segment").count()
    edges = checkpoint_df(
        segment_sizes.groupBy("segment").applyInArrow(
            lambda segment: _init_random_edges(segment, degree, seed), _EDGE_SCHEMA
        )
    )
    vectors_by_slice = nodes.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(num_slices - 1)))
    ).groupBy("segment", "slice")
    for _ in range(max_rounds):
        hops = edges.select(
            "segment",
            "node",
            F.explode(F.array_append("neighbours", F.col("node"))).alias("via"),
        )
        candidates = hops.join(
            build_neighbourhoods(edges).toDF("segment", "via", "candidates"),
            ["segment", "via"],
        )
        candidates = candidates.withColumn("slice", F.col("node") % num_slices).groupBy(
            "segment", "slice"
        )
        updated_edges = candidates.cogroup(vectors_by_slice).applyInArrow(
            lambda candidate_table, node_table: _select_top_candidates(
                candidate_table, node_table, degree
            ),
            _EDGE_SCHEMA,
        )
        previous_edges = edges
        edges = checkpoint_df(updated_edges)
        drop_materialized(previous_edges)
        if (
            edges.agg(F.sum("changed")).first()[0] or 0
        ) <= convergence_threshold * degree * num_nodes:
            break
    return NeighbourGraph(
        valid_df, nodes, checkpoint_df(build_neighbourhoods(edges)), num_segments
    )


def build_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's neighbours plus up to as many reverse neighbours, preferring those that rank it highest."""
    reverse_edges = edges.select(
        "segment",
        F.col("node").alias("source"),
        F.posexplode("neighbours").alias("rank", "node"),
    )
    all_edges = reverse_edges.select(
        "segment", "node", F.struct("rank", "source").alias("edge")
    ).unionByName(
        edges.select("segment", "node", "neighbours"), allowMissingColumns=True
    )
    forward_neighbours = F.first("neighbours", ignorenulls=True)
    sources = F.sort_array(F.collect_list("edge"))["source"]
    reverse_neighbours = F.slice(
        F.array_except(sources, forward_neighbours), 1, F.size(forward_neighbours)
    )
    return all_edges.groupBy("segment", "node").agg(
        F.concat(forward_neighbours, reverse_neighbours).alias("neighbours")
    )


def to_padded_matrix(vectors: arrays.ArrowColumn) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padding the shorter ones."""
    lengths = np.diff(arrays.list_offsets(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = arrays.list_values(vectors)
    return matrix


def rescale_to_float32(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by a common factor so that their inner products fit in float32, for use in graph traversal."""
    return (vectors / np.abs(vectors).max()).astype(np.float32)


def _init_random_edges(segment: pa.Table, degree: int, seed: int) -> pa.Table:
    segment_id, num_nodes = (segment[name][0].as_py() for name in ("segment", "count"))
    shifts = np.random.default_rng([seed, segment_id]).integers(
        1, max(num_nodes, 2), (num_nodes, min(degree, num_nodes - 1))
    )
    neighbours = (np.arange(num_nodes)[:, None] + shifts) % num_nodes
    return _build_edge_table(
        segment_id,
        np.arange(num_nodes),
        list(map(np.unique, neighbours)),
        np.zeros(num_nodes),
    )


def _select_top_candidates(
    candidate_table: pa.Table, node_table: pa.Table, degree: int
) -> pa.Table:
    """Select the top `degree` candidates for each node in a slice, from its own and its neighbours' neighbourhoods."""
    vectors = rescale_to_float32(to_padded_matrix(node_table.sort_by("node")["vector"]))
    candidate_table = candidate_table.sort_by("node")
    nodes = candidate_table["node"].to_numpy()
    via_nodes = candidate_table["via"].to_numpy()
    candidates = arrays.list_values(candidate_table["candidates"])
    offsets = arrays.list_offsets(candidate_table["candidates"])
    node_offsets = arrays.run_offsets(nodes)
    neighbours = []
    changed_counts = []
    for start, stop in pairwise(node_offsets.tolist()):
        candidate_mask = np.zeros(len(vectors), bool)
        (
            candidate_mask[candidates[offsets[start] : offsets[stop]]],
            candidate_mask[nodes[start]],
        ) = (True, False)
        candidate_ids = np.flatnonzero(candidate_mask)
        top_ids = candidate_ids[
            np.argsort(vectors.take(candidate_ids, axis=0) @ -vectors[nodes[start]])[
                :degree
            ]
        ]
        candidate_mask[via_nodes[start:stop]] = False
        neighbours.append(top_ids)
        changed_counts.append(candidate_mask[top_ids].sum())
    return _build_edge_table(
        node_table["segment"][0].as_py(),
        nodes[node_offsets[:-1]],
        neighbours,
        np.array(changed_counts),
    )


def _build_edge_table(
    segment_id: int,
    nodes: np.ndarray,
    neighbours: list[np.ndarray],
    changed_counts: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "segment": np.full(len(nodes), segment_id, np.int32),
            "node": nodes.astype(np.int32),
            "neighbours": pa.array(
                [row.astype(np.int32) for row in neighbours], pa.list_(pa.int32())
            ),
            "changed": changed_counts.astype(np.int32),
        }
    )

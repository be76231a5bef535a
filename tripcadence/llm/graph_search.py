"""Approximate maximum inner product search, using greedy beam search over the `nn_descent` graphs.

Each (query block, graph segment) pair is searched in one task, and the per-segment top-k results are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcadence.llm import arrays
from tripcadence.llm.nn_descent import (
    NeighbourGraph,
    to_padded_matrix,
    rescale_to_float32,
    select_valid_vectors,
)

_MAX_QUERIES_PER_TASK = 8_192
_MIN_QUERIES_PER_TASK = 128
# Each search step expands about 1 / _STEPS_PER_BEAM of the beam at once.
_STEPS_PER_BEAM = 16
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def find_nearest_neighbours(
    graph: NeighbourGraph, queries: DataFrame, k: int, beam: int | None = 384
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours of each query (`vec_id`, `embedding`), excluding its own id.

    The output columns are `query_id`, `rank` (1-based), `vec_id` and `score` (the inner product in double
    precision). Ties are broken by the smaller id. A wider `beam` improves recall; None runs an exact
    brute-force search.

    Indexed rows and queries are skipped if their id or vector is null, or if the vector is zero or contains
    a null or non-finite value. Shorter vectors are zero-padded. Duplicate rows count once, and an id with
    several vectors gets its highest score. Other columns are ignored, and empty inputs produce no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = select_valid_vectors(queries)
    num_queries = queries.count()
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    blocks_for_parallelism = min(
        math.ceil(num_cores / graph.segments), num_queries // _MIN_QUERIES_PER_TASK
    )
    num_blocks = max(
        1, math.ceil(num_queries / _MAX_QUERIES_PER_TASK), blocks_for_parallelism
    )
    blocked_queries_df = queries.withColumn(
        "block", F.pmod(F.hash("vec_id"), F.lit(num_blocks))
    )
    blocked_queries_df = blocked_queries_df.withColumn(
        "segment", F.explode(F.sequence(F.lit(0), F.lit(graph.segments - 1)))
    )

    # Among rows with the same vector, only the smallest ids can reach the top k. Spark applies this limit before the shuffle.
    id_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    ids_df = (
        graph.rows.distinct().withColumn("turn", id_rank).filter(F.col("turn") <= k + 1)
    )
    nodes_df = graph.nodes.join(
        ids_df.groupBy("vector").agg(F.collect_list("vec_id").alias("ids")), "vector"
    )
    nodes_df = nodes_df.join(graph.edges, ["segment", "node"])
    nodes_df = nodes_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )

    candidates = blocked_queries_df.groupBy("segment", "block").cogroup(
        nodes_df.groupBy("segment", "block")
    )
    candidates = candidates.applyInArrow(
        lambda block, segment: _search_segment(block, segment, k, beam),
        _SEARCH_RESULT_SCHEMA,
    )
    max_scores_df = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return max_scores_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def measure_recall(
    graph: NeighbourGraph, queries: DataFrame, k: int, beam: int = 384
) -> float:
    """Return recall@k of the approximate search against exact search, or 1 if there are no true neighbours."""
    approx_df = find_nearest_neighbours(graph, queries, k, beam).select(
        "query_id", "vec_id", F.lit(1).alias("hit")
    )
    exact_df = find_nearest_neighbours(graph, queries, k, None).join(
        approx_df, ["query_id", "vec_id"], "left"
    )
    num_hits, num_expected = exact_df.agg(F.count("hit"), F.count("*")).first()
    return num_hits / num_expected if num_expected else 1.0


def greedy_search(
    vectors: np.ndarray, adjacency: np.ndarray, query: np.ndarray, beam: int
) -> np.ndarray:
    """Expand the best unexpanded nodes until every node in the beam is expanded, then return the beam.

    Nodes are numbered in random order, so the first ones serve as entry points.
    """
    visited, expanded = np.zeros((2, len(vectors)), bool)
    nodes = np.empty(0, np.intp)
    costs = np.empty(0, np.float32)
    new_nodes = np.arange(min(beam, len(vectors)))
    while True:
        visited[new_nodes] = True
        nodes = np.append(nodes, new_nodes)
        costs = np.append(costs, vectors.take(new_nodes, axis=0) @ -query)
        top_indices = np.argsort(costs)[:beam]
        nodes = nodes[top_indices]
        costs = costs[top_indices]
        frontier = nodes[~expanded[nodes]][: beam // _STEPS_PER_BEAM + 1]
        if not len(frontier):
            return nodes
        is_neighbour = np.zeros(len(vectors), bool)
        expanded[frontier] = is_neighbour[adjacency[frontier]] = True
        new_nodes = np.flatnonzero(is_neighbour > visited)


def _search_segment(
    queries: pa.Table, segment: pa.Table, k: int, beam: int | None
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(segment):
        segment = segment.sort_by("node")
        all_vectors = to_padded_matrix(
            pa.chunked_array([*segment["vector"].chunks, *queries["vector"].chunks])
        )
        node_vectors, query_vectors = np.split(all_vectors, [len(segment)])
        node_vectors_f32 = rescale_to_float32(node_vectors)
        adjacency = to_padded_matrix(segment["neighbours"]).astype(np.intp)
        ids = arrays.list_values(segment["ids"])
        id_offsets = arrays.list_offsets(segment["ids"])
        for query_id, query in zip(
            queries["vec_id"].to_pylist(), query_vectors, strict=True
        ):
            if beam is None:
                nodes = np.arange(len(segment))
            else:
                nodes = greedy_search(
                    node_vectors_f32,
                    adjacency,
                    rescale_to_float32(query),
                    max(beam, k + 1),
                )
            id_counts = id_offsets[nodes + 1] - id_offsets[nodes]
            candidate_ids = ids[arrays.concat_ranges(id_offsets[nodes], id_counts)]
            # Sum sequentially so that a pair gets the same floating-point score in every task.
            scores = np.repeat(
                np.cumsum(node_vectors[nodes] * query, axis=1)[:, -1], id_counts
            )
            top_indices = np.lexsort((candidate_ids, -scores))
            top_indices = top_indices[candidate_ids[top_indices] != query_id][:k]
            results.append(
                (
                    np.full(len(top_indices), query_id),
                    candidate_ids[top_indices],
                    scores[top_indices],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results, strict=True))),
        ["query_id", "vec_id", "score"],
    )

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES
from tripcadence.llm.graph_search import measure_recall, find_nearest_neighbours
from tripcadence.llm.nn_descent import build_graph


def make_embeddings_df(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns))


def test_nn_descent_finds_neighbours_and_search_meets_recall_target(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3000, 12)) * rng.uniform(0.5, 2, (3000, 1))).astype(
        np.float32
    )
    vectors[2000:] = vectors[7]
    embeddings_df = make_embeddings_df(spark, range(3000), vectors)
    graph = build_graph(embeddings_df, degree=12, segment_size=1000)
    queries_df = embeddings_df.filter("vec_id % 50 = 7")
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)

    segment_nodes = (
        graph.nodes.join(graph.edges, ["segment", "node"])
        .filter("segment = 0")
        .orderBy("node")
        .collect()
    )
    segment_matrix = np.array([node.vector for node in segment_nodes])
    segment_matrix = segment_matrix @ segment_matrix.T - 1e9 * np.eye(
        len(segment_nodes)
    )
    assert (
        np.mean(
            [
                nearest in node.neighbours
                for nearest, node in zip(
                    segment_matrix.argmax(axis=1), segment_nodes, strict=True
                )
            ]
        )
        > 0.9
    )

    neighbours = find_nearest_neighbours(graph, queries_df, 10, beam=48).collect()
    assert len(neighbours) == 600
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], rel=1e-12)
        for row in neighbours
    )
    recall = np.mean(
        [
            row.vec_id in np.argsort(-scores[row.query_id].round(9), kind="stable")[:10]
            for row in neighbours
        ]
    )
    assert recall >= 0.9
    assert measure_recall(graph, queries_df, 10, beam=48) == pytest.approx(recall)


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1]]
    valid_vectors = {1: [1, 0], 2: [1, 0], 3: [1, 5], 4: [2], 5: [-3e38, 1]}
    ids = [*valid_vectors, 2, None, *range(10, 16)]
    vectors = [*valid_vectors.values(), [1, 0], [9, 9], *invalid_vectors]
    embeddings_df = make_embeddings_df(spark, ids, vectors).withColumns(
        {name: F.lit(0) for name in [*CONFLICTING_COLUMN_NAMES, "vector", "node"]}
    )
    neighbours_df = find_nearest_neighbours(
        build_graph(embeddings_df), embeddings_df.filter("vec_id IN (2, 10, 12)"), 20
    ).orderBy("rank")
    assert [row[:3] for row in neighbours_df.collect()] == [
        (2, 1, 4),
        (2, 2, 1),
        (2, 3, 3),
        (2, 4, 5),
    ]
    assert (
        find_nearest_neighbours(
            build_graph(embeddings_df.limit(0)), embeddings_df, 3
        ).count()
        == 0
    )


def test_handles_all_identical_vectors(spark):
    embeddings_df = make_embeddings_df(spark, range(5), [[1, 2]] * 5)
    neighbours_df = find_nearest_neighbours(
        build_graph(embeddings_df), embeddings_df.filter("vec_id = 1"), 2
    ).orderBy("rank")
    assert [tuple(row) for row in neighbours_df.collect()] == [
        (1, 1, 0, 5.0),
        (1, 2, 2, 5.0),
    ]

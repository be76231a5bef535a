import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_skewed_rows,
    make_documents_df,
    replace_random_words,
    sort_rows,
    make_edge_case_df,
    make_edge_case_rows,
    generate_text,
)
from tripcadence.llm.arrays import lengths_to_offsets
from tripcadence.llm.jaccard_join import cluster_near_duplicates, find_similar_pairs
from tripcadence.llm.shingle_blocks import build_blocked_sets
from tripcadence.llm.signature_tree import Node, Traversal, build_bitmaps, build_tree


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def connected_components(ids, edges):
    components = {node: node for node in ids}
    for src, dst in edges:
        low, high = sorted([components[src], components[dst]])
        components = {
            node: low if component_id == high else component_id
            for node, component_id in components.items()
        }
    return components


def brute_force_pairs(ids, sets, threshold):
    valid_sets = [
        (node, tokens)
        for node, tokens in zip(ids, sets, strict=True)
        if node is not None and tokens
    ]
    return [
        (a, b)
        for (a, x), (b, y) in combinations(valid_sets, 2)
        if len(x & y) >= threshold * len(x | y)
    ]


def brute_force_components(ids, texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    components = connected_components(ids, brute_force_pairs(ids, sets, threshold))
    return sort_rows(
        (node, len(tokens), components[node])
        for node, tokens in zip(ids, sets, strict=True)
    )


def run_traversal(sets, threshold):
    signatures = build_bitmaps(
        np.array([token for tokens in sets for token in tokens]),
        lengths_to_offsets(list(map(len, sets))),
    )
    leaves = [
        Node(bitmap, *[len(sets[i])] * 3, label=i)
        for i, bitmap in enumerate(signatures)
    ]
    traversal = Traversal(threshold)
    traversal.within(build_tree(leaves))
    return traversal


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=25),
    st.integers(3, 10),
)
def test_traversal_components_match_brute_force(sets, threshold_tenths):
    ids = range(len(sets))
    threshold = Fraction(threshold_tenths, 10)
    edges = run_traversal(sets, threshold).links
    assert connected_components(ids, edges) == connected_components(
        ids, brute_force_pairs(ids, sets, threshold)
    )


def test_near_duplicate_clusters_need_few_comparisons_per_set():
    sets = [set(range(i % 2 * 100, i % 2 * 100 + 100)) - {i % 200} for i in range(1000)]
    traversal = run_traversal(sets, Fraction(4, 5))
    assert len(traversal.links) == 998
    assert traversal.comparisons < 10 * len(sets)


@pytest.mark.parametrize("sizes", [{}, {"batch_bytes": 9_000, "tile_shingles": 1_500}])
def test_clusters_match_brute_force(spark, sizes):
    texts = [
        replace_random_words(generate_text(i % 3, 150), i, i % 7) for i in range(150)
    ] + [generate_text(9, 40)] * 30
    words = generate_text(7, 400).split()
    texts += [" ".join(words[i : i + 100]) for i in range(0, 200, 7)]
    texts += [" ".join(words[300 : 303 + size]) for size in (14, 17, 20)] + [
        "Ab É",
        "aB\tÉ",
        "ab é",
        "ab",
        "",
        None,
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts, ids), shingle_words=4, threshold=0.85, **sizes
    )
    assert sort_rows(clusters_df) == brute_force_components(
        ids, texts, 4, Fraction(85, 100)
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    texts = [
        replace_random_words(generate_text(i % 2, 120), i % 50, i % 5)
        for i in range(80)
    ] + [None, "alone"]
    sets = [shingles(text, 5) for text in texts]
    canonical_ids = [sets.index(tokens) for tokens in sets]
    pairs_df, membership_df = find_similar_pairs(
        make_documents_df(spark, texts), tile_shingles=1_500
    )
    assert sort_rows(membership_df) == sort_rows(enumerate(canonical_ids))
    distinct_ids = sorted(set(canonical_ids))
    assert sort_rows(pairs_df) == sort_rows(
        brute_force_pairs(distinct_ids, [sets[i] for i in distinct_ids], Fraction(4, 5))
    )


@pytest.mark.parametrize("texts", [[None, ""], [generate_text(0, 90), "short"]])
def test_documents_without_shared_shingles_are_not_clustered(spark, texts):
    assert sort_rows(
        cluster_near_duplicates(make_documents_df(spark, texts))
    ) == brute_force_components(range(2), texts, 5, Fraction(4, 5))


def test_passage_shared_by_all_documents_creates_no_blocks(spark):
    docs = make_documents_df(
        spark, [f"{generate_text(0, 200)} {generate_text(i, 90)}" for i in range(1, 80)]
    )
    assert (
        build_blocked_sets(docs, 5, Fraction(4, 5), 20_000)
        .filter("size(blocks) > 0")
        .isEmpty()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_df(spark)
    assert sort_rows(cluster_near_duplicates(docs)) == brute_force_components(
        *make_edge_case_rows(), 5, Fraction(4, 5)
    )
    assert cluster_near_duplicates(docs.limit(0)).count() == 0


def test_clusters_match_brute_force_with_skewed_and_null_ids(spark):
    ids, texts = make_skewed_rows()
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts, ids), batch_bytes=20_000, tile_shingles=8_000
    )
    assert sort_rows(clusters_df) == brute_force_components(
        ids, texts, 5, Fraction(4, 5)
    )

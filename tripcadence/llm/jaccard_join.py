"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

Documents are grouped into blocks (see `shingle_blocks`), and signature trees are joined within each.
A block too large for one task is first hash-partitioned into tiles in two independent passes, which
is enough to connect a group of duplicates. Members left outside the block's largest connected
component are then joined with all other members, one tile pair at a time, so no edge between two
components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcadence.llm import arrays
from tripcadence.llm.corpus import checkpoint_df
from tripcadence.llm.shingle_blocks import build_blocked_sets
from tripcadence.llm.signature_tree import Node, Traversal, build_bitmaps, build_tree
from tripcadence.llm.texts import CHUNK_BYTES, TextBuffer
from tripcadence.operators.components import connected_components
from tripcadence.operators.skew import skew_aware_join

# Fixed per-set cost, in shingles, used when sizing tiles. It bounds the number of small sets per tile.
_SET_OVERHEAD = 256
# A tile fits this many sets of any size. Otherwise a few very long documents would be replicated to many tiles.
_MIN_SETS_PER_TILE = 8
_LINKS_PER_BATCH = 100_000

_TraversalFactory = Callable[[], Traversal]


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    batch_bytes: int = CHUNK_BYTES,
    tile_shingles: int = 1 << 18,
) -> DataFrame:
    """Assign each row of `docs` to a cluster of near duplicates.

    The output has one row per input row, with columns `doc_id`, `n_shingles` and `component_id` (the
    smallest id in the document's connected component).

    Text is split on ASCII whitespace, and A-Z are lowercased. Each document is represented by its set
    of distinct shingles, compared by 64-bit hash; a document with fewer than `shingle_words` words forms
    a single shingle. Two documents match if their Jaccard similarity is at least `threshold`.
    `batch_bytes` and `tile_shingles` affect only the execution plan, never the result.

    A null text or one with no words has an empty set and matches nothing. Long texts are not truncated.
    A row with a null id matches nothing and gets a null `component_id`. All rows that share an id form
    one node, which can match through any of their texts. Other columns are ignored, and an empty input
    produces no rows.
    """
    min_similarity = Fraction(threshold).limit_denominator()
    sets_df = build_blocked_sets(docs, shingle_words, min_similarity, batch_bytes)
    members_df = _explode_blocks(sets_df)
    traversal = partial(Traversal, min_similarity)

    # Size of the largest set a member can match, given its `reach`. For the smaller set of a pair, this is at least its own size.
    max_partner_size = F.expr(
        f"reach * {min_similarity.numerator + min_similarity.denominator} div {min_similarity.numerator} - size"
    )
    large_blocks_df = members_df.groupBy("block").agg(
        _tile_count(F.sum(_member_weight(tile_shingles)), tile_shingles).alias("tiles"),
        F.min(F.when(max_partner_size >= F.col("size"), F.col("size"))).alias(
            "least_partner"
        ),
    )
    large_blocks_df = checkpoint_df(large_blocks_df.filter("tiles > 1"))
    members_df = skew_aware_join(
        members_df, large_blocks_df, ["block"], spread_by="place"
    )
    is_split = F.col("tiles").isNotNull()
    members_df = members_df.filter(
        ~is_split | (max_partner_size >= F.col("least_partner"))
    )

    replicated_df = members_df.withColumn(
        "deal", F.explode(F.sequence(F.lit(0), is_split.cast("int")))
    )
    tile_key = F.xxhash64(
        "block", "deal", F.pmod(F.xxhash64("block", "deal", "place"), F.col("tiles"))
    )
    edges_df = _join_tiles(replicated_df, tile_key, F.lit(0), traversal)
    components_df = _connected_components(edges_df)
    if not large_blocks_df.isEmpty():
        missed_edges_df = _join_outside_largest_component(
            _add_component_labels(members_df.filter(is_split), components_df),
            traversal,
            tile_shingles,
        )
        if missed_edges_df is not None and not missed_edges_df.isEmpty():
            components_df = _connected_components(edges_df.union(missed_edges_df))
    return _add_component_labels(sets_df, components_df).selectExpr(
        "doc_id", "size AS n_shingles", "label AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    batch_bytes: int = CHUNK_BYTES,
    tile_shingles: int = 1 << 18,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets (ids `left` < `right`) and each `doc_id`'s `representative`.

    Identical sets are deduplicated and represented by their smallest id. Shingling, matching and edge
    cases are the same as in `cluster_near_duplicates`. Prefer that function when clusters are enough,
    because the number of pairs grows quadratically with the size of a near-duplicate group.
    """
    min_similarity = Fraction(threshold).limit_denominator()
    sets_df = build_blocked_sets(docs, shingle_words, min_similarity, batch_bytes)
    # A set can only have an exact duplicate if all of its shingles are shared.
    fully_shared_df = sets_df.filter("size > 0 AND length(shared) = 8 * size")
    fully_shared_df = fully_shared_df.selectExpr(
        "doc_id", "place", "sha2(shared, 256) AS digest"
    )
    min_ids_df = checkpoint_df(
        fully_shared_df.groupBy("digest").agg(F.min("doc_id").alias("smallest"))
    )
    duplicates_by_doc = skew_aware_join(
        fully_shared_df, min_ids_df, ["digest"], spread_by="place"
    ).groupBy("doc_id")
    sets_df = _add_component_labels(
        sets_df,
        checkpoint_df(duplicates_by_doc.agg(F.min("smallest").alias("smallest"))),
    )

    members_df = _explode_blocks(sets_df.filter("label = doc_id"))
    blocks_df = members_df.groupBy("block").agg(
        _tile_count(F.sum(_member_weight(tile_shingles)), tile_shingles).alias("tiles")
    )
    members_df = skew_aware_join(
        members_df,
        checkpoint_df(blocks_df.filter("tiles > 1")),
        ["block"],
        spread_by="place",
    ).fillna(1, "tiles")
    tile_index = F.pmod(F.xxhash64("place"), F.col("tiles"))
    pairs_df = _join_across_tiles(
        members_df,
        tile_index,
        F.col("tiles"),
        partial(Traversal, min_similarity, every_pair=True),
    )
    return pairs_df.distinct(), sets_df.selectExpr("doc_id", "label AS representative")


def _explode_blocks(sets_df: DataFrame) -> DataFrame:
    return sets_df.select(
        "doc_id", "place", "size", "shared", F.inline("blocks")
    ).withColumn("label", F.col("doc_id"))


def _join_outside_largest_component(
    members_df: DataFrame, traversal: _TraversalFactory, tile_shingles: int
) -> DataFrame | None:
    """Join the members outside each split block's largest component with all members of that block.

    Return None if there are no such members.
    """
    component_weights_df = members_df.groupBy("block", "label").agg(
        F.sum(_member_weight(tile_shingles)).alias("weight")
    )
    blocks_df = component_weights_df.groupBy("block").agg(
        F.max(F.struct("weight", "label"))["label"].alias("inside"),
        _tile_count(F.max("weight"), tile_shingles).alias("inner_tiles"),
        _tile_count(F.sum("weight") - F.max("weight"), tile_shingles).alias(
            "outer_tiles"
        ),
    )
    blocks_df = checkpoint_df(blocks_df.filter("outer_tiles > 0"))
    if blocks_df.isEmpty():
        return None
    in_largest = F.col("label") == F.col("inside")
    inner_tiles = F.col("inner_tiles")
    outer_tiles = F.col("outer_tiles")
    row_hash = F.xxhash64("place")
    tile_index = F.when(
        in_largest, outer_tiles + F.pmod(row_hash, inner_tiles)
    ).otherwise(F.pmod(row_hash, outer_tiles))
    members_df = skew_aware_join(
        members_df, blocks_df, ["block"], "inner", spread_by="place"
    )
    return _join_across_tiles(
        members_df,
        tile_index,
        F.when(in_largest, outer_tiles).otherwise(outer_tiles + inner_tiles),
        traversal,
    )


def _join_across_tiles(
    members_df: DataFrame,
    tile_index: Column,
    num_tiles: Column,
    traversal: _TraversalFactory,
) -> DataFrame:
    """Join each member, assigned to tile `tile_index`, with the first `num_tiles` tiles of its block."""
    replicated_df = members_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    other_index = F.col("other")
    tile_key = F.xxhash64(
        "block", F.least(tile_index, other_index), F.greatest(tile_index, other_index)
    )
    return _join_tiles(
        replicated_df, tile_key, F.sign(tile_index - other_index).cast("int"), traversal
    )


def _member_weight(tile_shingles: int) -> Column:
    return F.least(
        F.col("size") + _SET_OVERHEAD, F.lit(tile_shingles // _MIN_SETS_PER_TILE + 1)
    )


def _tile_count(weight: Column, tile_shingles: int) -> Column:
    return F.ceil(weight / tile_shingles)


def _join_tiles(
    members_df: DataFrame, tile_key: Column, side: Column, traversal: _TraversalFactory
) -> DataFrame:
    """Within each tile, self-join the members on side 0 and join those on side -1 with those on side 1."""
    tiles_df = members_df.select(
        tile_key.alias("tile"), side.alias("side"), "label", "size", "reach", "shared"
    )
    tiles_df = tiles_df.repartition("tile").sortWithinPartitions("tile")
    return checkpoint_df(
        tiles_df.mapInArrow(
            partial(_join_tile_batches, traversal), "left long, right long"
        )
    )


def _connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each id in `edges_df` to the smallest id in its connected component."""
    components_df = connected_components(edges_df)
    min_ids_df = checkpoint_df(
        components_df.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return skew_aware_join(
        components_df, min_ids_df, ["component"], spread_by="node"
    ).selectExpr("node AS doc_id", "smallest")


def _add_component_labels(df: DataFrame, components_df: DataFrame) -> DataFrame:
    return skew_aware_join(df, components_df, ["doc_id"], spread_by="place").withColumn(
        "label", F.coalesce("smallest", "doc_id")
    )


def _join_tile_batches(
    traversal: _TraversalFactory, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = []
    for _, tile_batches in groupby(
        arrays.split_batches_by_key(batches, "tile"),
        lambda batch: batch["tile"][0].as_py(),
    ):
        if len(tile := pa.concat_batches(list(tile_batches))) > 1:
            edges += _join_single_tile(tile, traversal())
        if len(edges) >= _LINKS_PER_BATCH:
            yield pa.record_batch(list(zip(*edges, strict=True)), ["left", "right"])
            edges = []
    if edges:
        yield pa.record_batch(list(zip(*edges, strict=True)), ["left", "right"])


def _join_single_tile(
    tile: pa.RecordBatch, traversal: Traversal
) -> list[tuple[int, int]]:
    shared_shingles = TextBuffer.of(tile["shared"])
    nodes_by_side = {-1: [], 0: [], 1: []}
    columns = (tile[name].to_pylist() for name in ("side", "size", "reach", "label"))
    signatures = build_bitmaps(
        shared_shingles.data.view(np.uint64), shared_shingles.offsets // 8
    )
    for bitmap, side, size, reach, label in zip(signatures, *columns, strict=True):
        nodes_by_side[side].append(Node(bitmap, size, size, reach, label))
    if nodes_by_side[0]:
        traversal.within(build_tree(nodes_by_side[0]))
    if nodes_by_side[-1] and nodes_by_side[1]:
        traversal.between(build_tree(nodes_by_side[-1]), build_tree(nodes_by_side[1]))
    return traversal.links

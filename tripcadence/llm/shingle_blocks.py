"""Blocking for a set similarity join: any two documents with similar shingle sets share a block.

Shingles are ordered by ascending document frequency. Two sets that reach a Jaccard threshold `t` share
a shingle within the first `1 - t` of each (the prefix filter). Each shingle is assigned to one document
that contains it, its leader, and a document joins the block of every leader in its prefix. Near-duplicates
share their leaders, so a document joins few blocks regardless of its length. A document whose prefix
occurs nowhere else joins none, and boilerplate is too frequent to appear in a prefix.

Counts are pre-aggregated per batch of documents and the totals are sent back to each batch, so even a
shingle that occurs in every document produces only one record per batch.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripcadence.llm import arrays
from tripcadence.llm.corpus import (
    compute_batch_count,
    batch_id_column,
    select_id_and_text,
    numbered,
    checkpoint_df,
    add_ordering_key,
)
from tripcadence.llm.texts import TextBuffer, hash_words, split_lowercase_words
from tripcadence.sources.scratch import drop_materialized

_ROW_BITS = 15
_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_KEY_COUNT_SCHEMA = (
    "bucket int, key array<int>, holders array<short>, first array<short>, batch int"
)
_SHARED_KEY_SCHEMA = (
    "batch int, key array<int>, holders array<int>, leader array<long>, bucket int"
)
_BLOCKED_SET_SCHEMA = "doc_id long, size long, blocks array<struct<block: long, reach: long>>, shared binary"


def build_shingle_sets(texts: TextBuffer, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text under `width` words has one shingle, or none without words."""
    words = split_lowercase_words(texts)
    word_counts = np.diff(words.offsets)
    padding = np.maximum(width - word_counts, 0) * (word_counts > 0)
    word_hashes = hash_words(words.distinct.to_numpy(zero_copy_only=False))[words.codes]
    word_hashes = np.append(
        np.insert(word_hashes, np.repeat(words.offsets[1:], padding), 0),
        np.zeros(width, np.uint64),
    )
    rolling_hashes = np.zeros(len(word_hashes) - width, np.uint64)
    for shift in range(width):
        rolling_hashes *= _WORD_HASH_MULTIPLIER
        rolling_hashes += word_hashes[shift : shift + len(rolling_hashes)]
    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
    )
    return arrays.sort_unique_per_list(
        rolling_hashes[starts], arrays.lengths_to_offsets(shingle_counts)
    )


def build_blocked_sets(
    docs: DataFrame, width: int, threshold: Fraction, batch_bytes: int
) -> DataFrame:
    """Return one row per document: `doc_id`, its set `size`, its `blocks` and, if it has any, its `shared` shingles.

    Each block has a `reach`: the number of shingles, in frequency order, from the first one that assigned
    the document to that block onwards. Two similar sets share a block in which both reaches are at least
    their overlap. Each row also has a unique `place`, so even rows with the same id can be partitioned.
    """
    if not (0 < threshold <= 1 and width > 0):
        raise ValueError(
            "The threshold must lie above 0 and up to 1, and a shingle needs a word"
        )
    docs = add_ordering_key(select_id_and_text(docs))
    num_batches = compute_batch_count(docs, batch_bytes)
    docs_by_batch = docs.groupBy(batch_id_column(num_batches))
    # Shingles are counted by their leading bits: a bucket and a 32-bit key. A hash collision only enlarges a block.
    dropped_bits = np.uint64(32 - (num_batches // 2).bit_length())

    def count_keys(group_key, rows):
        return _count_batch_keys(group_key[0].as_py(), rows, width, dropped_bits)

    def assign_blocks(rows, shared_keys):
        return _assign_blocks(rows, shared_keys, width, threshold, dropped_bits)

    shared_keys_df = checkpoint_df(
        docs_by_batch.applyInArrow(count_keys, _KEY_COUNT_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_find_shared_keys, _SHARED_KEY_SCHEMA)
    )
    blocked_df = numbered(
        docs_by_batch.cogroup(shared_keys_df.groupBy("batch")).applyInArrow(
            assign_blocks, _BLOCKED_SET_SCHEMA
        )
    )
    drop_materialized(shared_keys_df)
    return blocked_df


def _count_batch_keys(
    batch_id: int, rows: pa.Table, width: int, dropped_bits: np.uint64
) -> pa.Table:
    """Return the document frequency and first row of each key in a batch. Rows are sorted so that retries are deterministic."""
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    shingles, offsets = build_shingle_sets(TextBuffer.of(rows["text"]), width)
    order = np.argsort(shingles)
    keys = shingles[order] >> dropped_bits
    group_offsets = arrays.run_offsets(keys)
    keys = keys[group_offsets[:-1]]
    max_value = (1 << _ROW_BITS) - 1
    key_counts = arrays.group_into_lists(
        "bucket",
        keys >> np.uint64(32),
        key=keys.astype(np.int32),
        holders=np.minimum(np.diff(group_offsets), max_value).astype(np.int16),
        first=(
            np.minimum.reduceat(
                arrays.offsets_to_parent_indices(offsets)[order], group_offsets[:-1]
            )
            & max_value
        ).astype(np.int16),
    )
    return pa.table(key_counts).append_column(
        "batch", pa.array(np.full(len(key_counts), batch_id, np.int32))
    )


def _find_shared_keys(questions: pa.Table) -> pa.Table:
    """Aggregate per-batch key counts and return each batch's shared keys with their document frequency and leader."""
    keys = arrays.list_values(questions["key"])
    order = np.argsort(keys)
    keys = keys[order]
    batch_ids = questions["batch"].to_numpy()[
        arrays.offsets_to_parent_indices(arrays.list_offsets(questions["key"]))[order]
    ]
    group_offsets = arrays.run_offsets(keys)
    doc_freqs = np.add.reduceat(
        arrays.list_values(questions["holders"])[order],
        group_offsets[:-1],
        dtype=np.int64,
    )
    row_ids = (
        batch_ids.astype(np.int64) << _ROW_BITS
        | arrays.list_values(questions["first"])[order]
    )
    group_ids = arrays.offsets_to_parent_indices(group_offsets)
    shared_idx = np.flatnonzero(doc_freqs[group_ids] > 1)
    shared_keys = arrays.group_into_lists(
        "batch",
        batch_ids[shared_idx],
        key=keys[shared_idx],
        holders=doc_freqs.clip(max=2**31 - 1).astype(np.int32)[group_ids[shared_idx]],
        leader=np.minimum.reduceat(row_ids, group_offsets[:-1])[group_ids[shared_idx]],
    )
    return pa.table(shared_keys).append_column(
        "bucket", pa.repeat(questions["bucket"][0], len(shared_keys))
    )


def _assign_blocks(
    rows: pa.Table,
    shared_keys: pa.Table,
    width: int,
    threshold: Fraction,
    dropped_bits: np.uint64,
) -> pa.Table:
    shingles, offsets = build_shingle_sets(TextBuffer.of(rows["text"]), width)
    sizes = np.diff(offsets)
    buckets = (
        shared_keys["bucket"]
        .to_numpy()
        .astype(np.uint64)[
            arrays.offsets_to_parent_indices(arrays.list_offsets(shared_keys["key"]))
        ]
    )
    keys = buckets << np.uint64(32) | arrays.list_values(shared_keys["key"]).view(
        np.uint32
    )
    key_order = np.argsort(keys)
    key_idx = arrays.find(keys[key_order], shingles >> dropped_bits)

    row_idx = arrays.offsets_to_parent_indices(offsets)
    shared_counts = np.bincount(row_idx[key_idx >= 0], minlength=len(rows))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    shared_counts *= (shared_counts >= min_overlap) & np.asarray(
        rows["doc_id"].is_valid()
    )
    shared_idx = np.flatnonzero((key_idx >= 0) & (shared_counts > 0)[row_idx])
    shared_offsets = arrays.lengths_to_offsets(shared_counts)
    row_idx = row_idx[shared_idx]
    key_idx = key_order[key_idx[shared_idx]]

    leaders = arrays.list_values(shared_keys["leader"])[key_idx]
    leaders = leaders[
        np.lexsort(
            (leaders, arrays.list_values(shared_keys["holders"])[key_idx], row_idx)
        )
    ]
    reach = shared_offsets[row_idx + 1] - np.arange(len(row_idx))
    entries = arrays.run_offsets(row_idx, leaders)[:-1]
    entries = entries[reach[entries] >= min_overlap[row_idx[entries]]]
    entries = entries[np.lexsort((leaders[entries], row_idx[entries]))]
    entries = entries[arrays.run_offsets(row_idx[entries], leaders[entries])[:-1]]
    blocks = pa.StructArray.from_arrays(
        [leaders[entries], reach[entries]], ["block", "reach"]
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "size": sizes,
            "blocks": arrays.to_list_array(
                blocks, np.searchsorted(entries, shared_offsets)
            ),
            "shared": TextBuffer(
                shingles[shared_idx].view(np.uint8), 8 * shared_offsets
            )
            .to_arrow()
            .cast(pa.binary()),
        }
    )

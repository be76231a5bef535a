"""Exact substring deduplication, using suffix arrays built column by column.

A suffix array over the whole corpus does not fit in one task, and column-wise construction works best
on short strings. The windows of `min_bytes` bytes are therefore first partitioned by anchor (their
minimizer), which co-locates equal windows:

1. Count the anchors. A run of windows whose anchor is unique cannot contain a duplicate.
2. Shuffle the remaining runs by anchor as short text segments. Equal segments are deduplicated before
   and after the shuffle, keeping the earliest. Runs with a hot anchor are split into single windows,
   each keyed by its own hash, so that a very common passage cannot overload a task.
3. Group segments that share an anchor with a different segment into collections. The Burrows-Wheeler
   transform (BWT) and longest common prefix (LCP) array of each collection identify the windows that
   also occur earlier.

Hashes are used only for partitioning. Window equality is always decided by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tripcadence.llm import arrays, bwt, minimizers
from tripcadence.llm.corpus import (
    compute_batch_count,
    batch_id_column,
    checkpoint_df,
    add_ordering_key,
    alias_extra_columns,
)
from tripcadence.llm.minimizers import MinimizerRuns, iter_minimizer_runs
from tripcadence.llm.texts import CHUNK_BYTES, TextBuffer, hash_words, iter_text_chunks
from tripcadence.sources import files
from tripcadence.sources.scratch import create_scratch_folder

# Maximum number of hot anchors sent to the tasks. Any other anchor accounts for under a millionth of the runs.
MAX_HOT_ANCHORS = 1 << 20

# A document's windows that start in [`start`, `stop`). `variant` distinguishes rows with the same `place`.
_WINDOW_SCHEMA = pa.schema(
    {
        "place": pa.int64(),
        "variant": pa.int32(),
        "start": pa.int32(),
        "stop": pa.int32(),
    }
)
# Null `bytes` marks a segment that is already known to be a duplicate.
_SEGMENT_SCHEMA = pa.schema(
    [*_WINDOW_SCHEMA, ("anchor", pa.int64()), ("bytes", pa.binary())]
)
_CANDIDATE_SCHEMA = "place long, start int, stop int, crowded long, sightings long"
_ADDED_COLUMNS_SCHEMA = (
    "n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
)


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    whole_characters: bool = False,
    batch_bytes: int = CHUNK_BYTES,
    collection_bytes: int = 4 << 20,
    crowd: int = 4_000,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also starts earlier in the corpus.

    Earlier means in a smaller `doc_id`, or at a lower offset in the same document. The two occurrences
    may overlap, and both refer to the original input. `text` is replaced by `n_bytes`, its UTF-8 size;
    `removed`, the maximal removed byte ranges; and `kept`, the remaining bytes. With `whole_characters`,
    partly covered characters are removed entirely, so that `kept` stays valid UTF-8. An anchor is hot
    if it occurs more than `crowd` times. `crowd`, `batch_bytes` and `collection_bytes` affect only the
    execution plan, never the result.

    Null text is treated as empty, and long texts are never truncated. Rows with a null id are excluded
    from matching and keep their text. Rows that share an id are separate documents ordered by text, so a
    duplicate row is deduplicated like any other copy. Empty input gives empty output. Other columns pass
    through, unless their names collide with an added column.
    """
    if not 2 <= min_bytes <= minimizers.BLOCK_SIZE:
        raise ValueError(f"min_bytes must lie between 2 and {minimizers.BLOCK_SIZE}")
    spark = docs.sparkSession
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    docs = docs.drop(*added_schema.names).withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
    output_columns = [*docs.drop("text").columns, *added_schema.names]
    docs = add_ordering_key(alias_extra_columns(docs))
    num_batches = compute_batch_count(docs, batch_bytes)
    batch_id = batch_id_column(num_batches)

    occurrence_schema = "bucket int, anchor array<long>, copies array<int>, place array<long>, start array<int>, stop array<int>"
    # Sort so that a retried task builds the same chunks and sends each run to the same bucket.
    sorted_df = (
        docs.dropna(subset=["doc_id", "text"])
        .select("place", "text")
        .sortWithinPartitions("place", "text")
    )
    occurrences_df = sorted_df.mapInArrow(
        partial(_emit_anchor_occurrences, min_bytes, math.ceil(num_batches / 2)),
        occurrence_schema,
    )
    candidates_df = checkpoint_df(
        occurrences_df.groupBy("bucket").applyInArrow(
            lambda occurrences: _find_candidate_runs(occurrences, crowd),
            _CANDIDATE_SCHEMA,
        )
    )
    hot_anchors = (
        candidates_df.select("crowded", "sightings")
        .dropna()
        .orderBy(F.desc("sightings"), "crowded")
    )
    hot_anchors = np.sort(hot_anchors.limit(MAX_HOT_ANCHORS).toArrow()["crowded"])

    segments = docs.groupBy(batch_id).cogroup(
        candidates_df.select("place", "start", "stop").groupBy(batch_id)
    )
    segments = segments.applyInArrow(
        lambda rows, candidates: _extract_segments(
            _DocumentBatch.of(rows), candidates, min_bytes, hot_anchors
        ),
        from_arrow_schema(_SEGMENT_SCHEMA),
    )
    find_repeats = partial(
        _find_repeated_windows,
        min_bytes,
        collection_bytes,
        files.qualify_path(spark, create_scratch_folder(spark)),
    )
    segments = segments.repartition("anchor").sortWithinPartitions(
        "anchor", "place", "variant", "start"
    )
    repeated_df = segments.mapInArrow(find_repeats, from_arrow_schema(_WINDOW_SCHEMA))
    deduplicated_df = (
        docs.groupBy(batch_id)
        .cogroup(repeated_df.groupBy(batch_id))
        .applyInArrow(
            lambda rows, windows: _remove_windows(
                _DocumentBatch.of(rows), windows, min_bytes, whole_characters
            ),
            StructType(
                [*docs.drop("text", "place").schema, *added_schema]
            ).toNullable(),
        )
    )
    return deduplicated_df.toDF(*output_columns)


@dataclass(frozen=True)
class _DocumentBatch:
    """A batch of documents sorted by precedence. Rows with a null id come last and have no entry in `places`."""

    rows: pa.Table
    places: np.ndarray
    texts: TextBuffer

    @classmethod
    def of(cls, rows: pa.Table) -> _DocumentBatch:
        rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "place", "text")]
        )
        return cls(
            rows,
            rows["place"].filter(rows["doc_id"].is_valid()).to_numpy(),
            TextBuffer.of(rows["text"]),
        )

    def segments(self, runs: MinimizerRuns, contents: pa.Array) -> pa.Table:
        row_idx = self.texts.owners(runs.starts)
        places = self.places[row_idx]
        doc_offsets = self.texts.offsets[row_idx]
        window_columns = [
            places,
            row_idx - np.searchsorted(self.places, places),
            runs.starts - doc_offsets,
            runs.stops - doc_offsets,
        ]
        return pa.table(
            [*window_columns, runs.anchors, contents], _SEGMENT_SCHEMA.names
        ).cast(_SEGMENT_SCHEMA)


def _emit_anchor_occurrences(
    length: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each anchor once per chunk. Its later runs are always candidates, so they get synthetic anchors."""
    for chunk in iter_text_chunks(batches):
        texts = TextBuffer.of(chunk["text"])
        places = chunk["place"].to_numpy()
        for runs in iter_minimizer_runs(texts, length):
            _, first_idx, counts = np.unique(
                runs.anchors, return_index=True, return_counts=True
            )
            later_runs = _merge_adjacent_runs(
                runs.take(np.delete(np.arange(len(runs.starts)), first_idx)),
                texts,
                places,
            )
            runs = MinimizerRuns(
                *map(np.concatenate, zip(runs.take(first_idx), later_runs, strict=True))
            )
            row_idx = texts.owners(runs.starts)
            yield arrays.group_into_lists(
                "bucket",
                runs.anchors % buckets,
                anchor=runs.anchors,
                copies=np.append(counts, np.full(len(later_runs.starts), 2)).astype(
                    np.int32
                ),
                place=places[row_idx],
                start=(runs.starts - texts.offsets[row_idx]).astype(np.int32),
                stop=(runs.stops - texts.offsets[row_idx]).astype(np.int32),
            )


def _merge_adjacent_runs(
    runs: MinimizerRuns, texts: TextBuffer, places: np.ndarray
) -> MinimizerRuns:
    """Merge adjacent runs that need no comparison, and assign synthetic anchors to distribute them evenly."""
    starts, stops = arrays.merge_intervals(runs.starts, runs.stops)
    row_idx = texts.owners(starts)
    position_keys = arrays.splitmix64(places[row_idx]).view(np.int64) ^ (
        starts - texts.offsets[row_idx]
    )
    return MinimizerRuns(starts, stops, arrays.splitmix64(position_keys).view(np.int64))


def _find_candidate_runs(occurrences: pa.Table, crowd: int) -> pa.Table:
    """Return the runs whose anchor occurs more than once. One run per hot anchor also carries the anchor and its count."""
    anchors = arrays.list_values(occurrences["anchor"])
    _, first_idx, group_ids = np.unique(anchors, return_index=True, return_inverse=True)
    anchor_counts = np.bincount(
        group_ids, arrays.list_values(occurrences["copies"])
    ).astype(np.int64)[group_ids]
    null_mask = (anchor_counts <= crowd) | (
        first_idx[group_ids] != np.arange(len(group_ids))
    )
    run_columns = {
        name: arrays.list_values(occurrences[name])
        for name in ("place", "start", "stop")
    }
    hot_anchor_columns = {
        "crowded": pa.array(anchors, mask=null_mask),
        "sightings": pa.array(anchor_counts, mask=null_mask),
    }
    return pa.table(run_columns | hot_anchor_columns).filter(anchor_counts > 1)


def _extract_segments(
    batch: _DocumentBatch, candidates: pa.Table, length: int, hot_anchors: np.ndarray
) -> pa.Table:
    """Extract the text segments for a batch's candidate runs."""
    texts_with_id = TextBuffer.of(batch.rows["text"][: len(batch.places)])
    starts, stops = _candidate_ranges(batch, candidates)
    windows = sliding_window_view(
        np.append(texts_with_id.data, np.zeros(2 * length, np.uint8)), 2 * length
    )
    tables = [_SEGMENT_SCHEMA.empty_table()]

    def append_segments(runs: MinimizerRuns, *, key_by_content: bool = False) -> None:
        sizes = runs.stops - runs.starts + length - 1
        contents = TextBuffer(
            windows[runs.starts][np.arange(2 * length) < sizes[:, None]],
            arrays.lengths_to_offsets(sizes),
        )
        is_first = _is_first_occurrence(contents.to_arrow())
        distinct_runs = runs.take(is_first)
        contents = contents.to_arrow().filter(is_first)
        if key_by_content:
            distinct_runs = distinct_runs._replace(
                anchors=hash_words(contents.to_pylist()).view(np.int64)
            )
        duplicate_runs = _merge_adjacent_runs(
            runs.take(~is_first), texts_with_id, batch.places
        )
        tables.extend(
            [
                batch.segments(distinct_runs, contents),
                batch.segments(duplicate_runs, pa.nulls(len(duplicate_runs.starts))),
            ]
        )

    for runs in iter_minimizer_runs(texts_with_id, length):
        runs = runs.take(
            np.searchsorted(stops, runs.starts, side="right")
            < np.searchsorted(starts, runs.stops)
        )
        is_hot = arrays.find(hot_anchors, runs.anchors) >= 0
        regular_runs = runs.take(~is_hot)
        hot_runs = runs.take(is_hot)
        hot_window_starts = arrays.concat_ranges(
            hot_runs.starts, hot_runs.stops - hot_runs.starts
        )
        for chunk in arrays.iter_slices(
            len(regular_runs.starts), 2 * CHUNK_BYTES // length
        ):
            append_segments(regular_runs.take(chunk))
        for chunk in arrays.iter_slices(
            len(hot_window_starts), 2 * CHUNK_BYTES // length
        ):
            append_segments(
                MinimizerRuns(
                    hot_window_starts[chunk],
                    hot_window_starts[chunk] + 1,
                    hot_window_starts[chunk],
                ),
                key_by_content=True,
            )
    return pa.concat_tables(tables).combine_chunks()


def _candidate_ranges(
    batch: _DocumentBatch, candidates: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate window starts as ranges of the batch's buffer. Rows that share a `place` are included in full."""
    offsets = batch.texts.offsets
    duplicate_key_idx = np.flatnonzero(batch.places[1:] == batch.places[:-1])
    doc_offsets = offsets[np.searchsorted(batch.places, candidates["place"].to_numpy())]
    starts = doc_offsets + candidates["start"].to_numpy()
    stops = doc_offsets + candidates["stop"].to_numpy()
    return arrays.merge_intervals(
        np.append(starts, offsets[duplicate_key_idx]),
        np.append(stops, offsets[duplicate_key_idx + 2]),
    )


def _is_first_occurrence(values: pa.Array) -> np.ndarray:
    """Return a mask that selects the first occurrence of each non-null value."""
    codes = values.dictionary_encode().indices.fill_null(-1).to_numpy()
    return codes > np.maximum.accumulate(np.append(-1, codes))[:-1]


def _find_repeated_windows(
    length: int, collection_bytes: int, folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the windows that also occur earlier. Segments must be sorted by anchor and precedence."""
    pending = collection = _SEGMENT_SCHEMA.empty_table()
    for batch in batches:
        segments = pa.concat_tables([pending, pa.table(batch).cast(_SEGMENT_SCHEMA)])
        is_first = _is_first_occurrence(segments["bytes"].combine_chunks())
        yield from segments.select(_WINDOW_SCHEMA.names).filter(~is_first).to_batches()
        segments = segments.filter(is_first)
        group_sizes = np.diff(arrays.run_offsets(segments["anchor"].to_numpy()))[:-1]
        complete = segments[: group_sizes.sum()]
        pending = segments[group_sizes.sum() :]
        # Skip single-segment groups: each window of a segment has the anchor at a different offset, so no two are equal.
        collection = pa.concat_tables(
            [collection, complete.filter(np.repeat(group_sizes > 1, group_sizes))]
        )
        if collection["bytes"].nbytes >= collection_bytes:
            yield from _find_repeats_in_collection(
                collection, length, folder
            ).to_batches()
            collection = _SEGMENT_SCHEMA.empty_table()
    if len(remaining := pa.concat_tables([collection, pending])) > 1:
        yield from _find_repeats_in_collection(remaining, length, folder).to_batches()


def _find_repeats_in_collection(
    segments: pa.Table, length: int, folder: str
) -> pa.Table:
    """Return all but the earliest occurrence of each window. Equal windows are adjacent in the suffix array."""
    strings = TextBuffer.of(segments["bytes"])
    transform, lcp = bwt.build_bwt_and_lcp(strings, folder)
    matches_previous = lcp >= length
    suffix_ranks = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    positions = bwt.build_suffix_array(strings, transform)[suffix_ranks].astype(
        np.int64
    )
    is_group_start = ~matches_previous[suffix_ranks]
    duplicate_positions = positions[
        positions
        > np.minimum.reduceat(positions, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    ]
    starts, stops = arrays.merge_intervals(duplicate_positions, duplicate_positions + 1)
    segment_idx = strings.owners(starts)
    matches = segments.select(_WINDOW_SCHEMA.names).take(segment_idx)
    shift = matches["start"].to_numpy() - strings.offsets[segment_idx]
    return pa.table(
        [matches["place"], matches["variant"], starts + shift, stops + shift],
        _WINDOW_SCHEMA.names,
    ).cast(_WINDOW_SCHEMA)


def _remove_windows(
    batch: _DocumentBatch, windows: pa.Table, length: int, whole_characters: bool
) -> pa.Table:
    texts = batch.texts
    row_idx = (
        np.searchsorted(batch.places, windows["place"].to_numpy())
        + windows["variant"].to_numpy()
    )
    starts = texts.offsets[row_idx] + windows["start"].to_numpy()
    stops = texts.offsets[row_idx] + windows["stop"].to_numpy() + length - 1
    if whole_characters:
        is_continuation_byte = np.append(texts.data >> 6 == 0b10, False)
        is_continuation_byte[texts.offsets] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            stops = stops + is_continuation_byte[stops]
    # Adding the row index leaves a one-byte gap between documents, so ranges never merge across them.
    starts, stops = arrays.merge_intervals(starts + row_idx, stops + row_idx)
    range_offsets = np.searchsorted(starts, texts.offsets + np.arange(len(texts) + 1))
    row_idx = arrays.offsets_to_parent_indices(range_offsets)
    starts, stops = starts - row_idx, stops - row_idx

    span_lengths = np.diff(
        np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), [len(texts.data)]]
        )
    )
    keep_mask = np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)
    kept_texts = TextBuffer(
        texts.data[keep_mask],
        texts.offsets - arrays.lengths_to_offsets(stops - starts)[range_offsets],
    )
    removed_ranges = pa.StructArray.from_arrays(
        [starts - texts.offsets[row_idx], stops - texts.offsets[row_idx]],
        ["start", "stop"],
    )
    passthrough = batch.rows.drop_columns(["text", "place"])
    added_columns = [
        texts.lengths,
        arrays.to_list_array(removed_ranges, range_offsets),
        kept_texts.to_arrow().cast(pa.binary()),
    ]
    return pa.table(
        [*passthrough.columns, *added_columns],
        [*passthrough.column_names, "n_bytes", "removed", "kept"],
    )

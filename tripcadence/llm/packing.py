"""Pack tokenised documents into fixed-capacity sequences in `doc_id` order.

The corpus is split into chunks of consecutive documents, a few megabytes each. Within a chunk, dynamic
programming chooses the sequence boundaries that minimise padding plus a penalty for each cut inside
a document. Chunking adds at most one partially filled sequence per chunk.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcadence.llm import arrays
from tripcadence.llm.byte_bpe import ByteBpeTokenizer, validate_tokenizer_definition
from tripcadence.llm.corpus import (
    select_id_and_text,
    checkpoint_df,
    text_size,
    add_ordering_key,
)
from tripcadence.llm.texts import TextBuffer, iter_text_chunks
from tripcadence.session import shuffle_partitions

# Limit on the ordering keys collected to the driver to range-partition the corpus into runs.
MAX_BOUNDARY_SAMPLES = 1 << 22
_SAMPLES_PER_RUN = 8
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Penalties are measured in padding tokens.

    A sentence may be split every `stride` tokens, so that long sentences fit with little padding.
    """

    capacity: int = 2048
    end_id: int = 1
    between_sentences_penalty: int = 4
    inside_sentence_penalty: int = 24
    stride: int = 32

    def __post_init__(self) -> None:
        if min(self.capacity, self.stride) < 1:
            raise ValueError("The capacity and the stride must be positive")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    layout: PackingConfig,
    *,
    run_bytes: int = 2 << 20,
) -> DataFrame:
    """Tokenise each document, append `layout.end_id`, and return one row per packed piece.

    The output columns are `doc_id`; `start`, the token offset within the document; `length`;
    `doc_tokens`; `sequence_id`; `offset`, the position in the sequence, contiguous from 0; and `ids`,
    encoded as little-endian uint32. Sequence ids increase with `doc_id` but have gaps between runs of
    about `run_bytes` of text. The result is independent of input partitioning, unless an id is
    heavily skewed (see `add_ordering_key`).

    A null or empty text yields only the end id, and a long text spans multiple sequences. Null ids
    sort first. Rows with duplicate ids are all packed, ordered by text. Other columns are ignored,
    and an empty input returns no rows.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    validate_tokenizer_definition(definition)
    docs = add_ordering_key(select_id_and_text(docs))
    run_boundaries = _sample_run_boundaries(docs, run_bytes)
    num_runs = len(run_boundaries) + 1

    @F.arrow_udf("int")
    def assign_run_id(ordering_keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                run_boundaries, ordering_keys.fill_null(-(2**63)), side="right"
            ),
            pa.int32(),
        )

    # Prefer large partitions when the core count allows, since the tokenizer speeds up as its word cache warms.
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_runs,
        max(
            min(3 * num_cores, shuffle_partitions(docs.sparkSession)),
            math.ceil(num_runs / 32),
        ),
    )
    partitioned_df = docs.select(
        "doc_id",
        F.make_valid_utf8("text").alias("text"),
        assign_run_id("place").alias("run"),
    )
    partitioned_df = partitioned_df.repartitionById(
        num_partitions, F.col("run") % num_partitions
    )
    return partitioned_df.sortWithinPartitions("run", "doc_id", "text").mapInArrow(
        partial(_pack_partition, definition, layout), _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per `sequence_id`, with its `length`, unpadded `ids` and piece `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    aggregations = (
        F.sum("length").alias("length"),
        ids.alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
    return pieces.groupBy("sequence_id").agg(*aggregations)


def find_optimal_cuts(
    positions: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Select the cuts from ascending `positions` that minimise padding plus penalties, including both endpoints.

    A sequence from `a` to `b` needs `capacity - (b - a)` padding tokens. These terms telescope, so each
    sequence costs a constant `capacity`, and a position's best predecessor is the cheapest one at most
    `capacity` tokens back. A monotonic queue tracks this sliding minimum. Ties go to the latest position.
    """
    costs = [0] * len(positions)
    predecessors = [0] * len(positions)
    queue = deque([0])
    for i in range(1, len(positions)):
        window_start = positions[i] - capacity
        while positions[queue[0]] < window_start:
            queue.popleft()
        predecessors[i] = queue[0]
        costs[i] = cost = costs[queue[0]] + capacity + penalties[i]
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(i)
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[i] for i in reversed(cut_indices)]


def _sample_run_boundaries(docs: DataFrame, run_bytes: int) -> np.ndarray:
    """Return ordering keys that split the corpus into runs of similar size, using size-weighted hash sampling."""
    bytes_per_sample = max(1, run_bytes // _SAMPLES_PER_RUN)
    sample_weight = F.floor(
        (F.pmod(F.xxhash64("place"), F.lit(bytes_per_sample)) + text_size())
        / bytes_per_sample
    )
    samples = checkpoint_df(
        docs.select("place", sample_weight.alias("ticks")).filter("ticks > 0").dropna()
    )
    downsample_factor = max(1, math.ceil(samples.count() / MAX_BOUNDARY_SAMPLES))
    samples = samples.filter(
        F.pmod(F.hash("place"), F.lit(downsample_factor)) == 0
    ).toArrow()
    samples = samples.sort_by([("place", "ascending"), ("ticks", "ascending")])
    run_ids = (
        arrays.lengths_to_offsets(samples["ticks"].to_numpy())[:-1] // _SAMPLES_PER_RUN
    )
    return np.unique(samples["place"].to_numpy()[arrays.run_offsets(run_ids)[1:-1]])


def _pack_partition(
    definition: str, layout: PackingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = None
    for run_id, run_batches in groupby(
        arrays.split_batches_by_key(batches, "run"),
        lambda batch: batch["run"][0].as_py(),
    ):
        tokenizer = tokenizer or ByteBpeTokenizer(definition)
        next_sequence_id = run_id << 32
        for chunk in iter_text_chunks(run_batches):
            pieces = _pack_chunk(chunk, tokenizer, layout, next_sequence_id)
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces


def _pack_chunk(
    docs: pa.RecordBatch,
    tokenizer: ByteBpeTokenizer,
    layout: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    ids, text_offsets = tokenizer.encode(TextBuffer.of(docs["text"]))
    sentence_ends = tokenizer.sentence_ends(ids)
    sentence_ends += np.searchsorted(text_offsets[1:], sentence_ends, side="right")
    ids = np.insert(ids, text_offsets[1:], layout.end_id)
    doc_offsets = text_offsets + np.arange(len(text_offsets))
    cuts = np.array(
        find_optimal_cuts(
            *_candidate_cuts(doc_offsets, sentence_ends, layout), layout.capacity
        )
    )

    piece_offsets = np.union1d(doc_offsets, cuts)
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    sequence_indices = np.searchsorted(cuts, starts, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "ids": TextBuffer(
                ids.astype("<u4", copy=False).view(np.uint8), 4 * piece_offsets
            )
            .to_arrow()
            .cast(pa.binary()),
        }
    )


def _candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, layout: PackingConfig
) -> tuple[list[int], list[int]]:
    penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = layout.between_sentences_penalty
    penalties[doc_offsets] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    stride = min(layout.stride, layout.capacity)
    inner_cut_counts = (np.diff(boundaries) - 1) // stride
    penalties[
        np.repeat(boundaries[:-1], inner_cut_counts)
        + stride * arrays.concat_ranges(1, inner_cut_counts)
    ] = layout.inside_sentence_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()

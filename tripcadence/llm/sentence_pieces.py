"""N-best SentencePiece encoding and decoding of whole documents.

A document's lattice splits into independent fragments wherever no piece can span two adjacent bytes,
so the Viterbi pass runs once per distinct fragment. A document's n best paths can deviate from its best
path only in the n - 1 fragments with the smallest score margins. A* search enumerates the best paths of
those fragments, and then their best combinations. Token ids are stored as little-endian unsigned 32-bit
integers in a binary column.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcadence.llm import arrays
from tripcadence.llm.corpus import select_id_and_text, repartition_if_small
from tripcadence.llm.piece_lattice import Lattice, PieceTable, find_n_best_paths
from tripcadence.llm.texts import (
    TextBuffer,
    chunk_slices,
    split_texts_at,
    iter_text_chunks,
)

_CHUNK_BYTES = 2 << 20
_TOKEN_ID_DTYPE = np.dtype("<u4")


def encode_pieces(
    docs: DataFrame, model_file: str, *, n_best: int = 1, verify: bool = False
) -> DataFrame:
    """Encode each document into up to `n_best` rows of `doc_id`, 1-based `rank`, path `score` and token `ids`.

    With `verify`, each path is also decoded, and `round_trip` reports whether it matches the input text.
    Out-of-vocabulary characters fall back to byte pieces. A null or empty text has one path, with no
    ids and score 0. Long texts are never truncated. Ties are broken deterministically, longer final pieces
    first. Rows are encoded independently, so null ids, duplicate rows and empty input need no special
    handling. Other columns are ignored.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    schema = "doc_id long, rank int, score double, ids binary" + (
        ", round_trip boolean" if verify else ""
    )
    return repartition_if_small(select_id_and_text(docs)).mapInArrow(
        partial(_encode_partition, PieceTable.load(model_file), n_best, verify), schema
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode `ids` into a `text` column, replacing any existing one. Other columns pass through.

    Null `ids` give a null text. Control ids decode to nothing, out-of-range ids to the unknown piece,
    and invalid UTF-8 to U+FFFD. Trailing bytes that do not form a complete id are ignored.
    """
    table = PieceTable.load(model_file)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        decoded_chunks = [
            _decode_ids(table, ids[chunk]).cast(pa.binary())
            for chunk in chunk_slices(ids)
        ]
        return pc.if_else(
            ids.is_valid(),
            pa.chunked_array(decoded_chunks, pa.binary()).combine_chunks(),
            None,
        )

    complete_ids = F.col("ids").substr(
        F.lit(1), F.length("ids") - F.length("ids") % _TOKEN_ID_DTYPE.itemsize
    )
    return df.withColumn("text", F.make_valid_utf8(decode(complete_ids).cast("string")))


def _encode_partition(
    table: PieceTable, count: int, verify: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        texts = TextBuffer.of(chunk["text"])
        offset_shifts = arrays.lengths_to_offsets(texts.lengths > 0)
        prefixed_texts = TextBuffer(
            np.insert(texts.data, texts.offsets[:-1][texts.lengths > 0], ord(" ")),
            texts.offsets + offset_shifts,
        )
        row_idx, ranks, scores, ids = map(
            pa.array,
            zip(*_iter_segmentations(table, prefixed_texts, count), strict=True),
        )
        columns = {
            "doc_id": chunk["doc_id"].take(row_idx),
            "rank": ranks.cast(pa.int32()),
            "score": scores,
            "ids": ids,
        }
        if verify:
            decoded = pa.concat_arrays(
                [_decode_ids(table, ids[id_slice]) for id_slice in chunk_slices(ids)]
            )
            columns["round_trip"] = pc.equal(decoded, texts.to_arrow().take(row_idx))
        yield pa.record_batch(columns)


def _iter_segmentations(
    table: PieceTable, texts: TextBuffer, count: int
) -> Iterator[tuple[int, int, float, bytes]]:
    """Yield (text index, rank, score, packed ids) for up to `count` best paths of each text."""
    is_boundary = np.zeros(len(texts.data), bool)
    is_boundary[1:] = table.separable.take(
        texts.data[1:].astype(np.uint16) << 8 | texts.data[:-1]
    )
    fragments = split_texts_at(texts, is_boundary)
    lattice = Lattice(table, TextBuffer.of(fragments.distinct))
    ids, id_offsets = arrays.take_lists(*lattice.viterbi_paths(), fragments.codes)
    best_scores = np.diff(
        np.append(0, lattice.scores[fragments.codes].cumsum())[fragments.offsets]
    ).tolist()

    bounds = list(pairwise(fragments.offsets.tolist()))
    margins = lattice.margins[fragments.codes]
    low_margin_positions = [
        (low + _smallest_k_indices(margins[low:high], count - 1)).tolist()
        for low, high in bounds
    ]
    candidate_codes = np.unique(
        fragments.codes[
            [position for positions in low_margin_positions for position in positions]
        ]
    )
    alternatives = {
        code: [
            (score - paths[0][0], np.array(path, _TOKEN_ID_DTYPE).tobytes())
            for score, path in paths
        ]
        for code, paths in lattice.n_best(candidate_codes, count).items()
    }
    for row_idx, ((low, high), positions) in enumerate(
        zip(bounds, low_margin_positions, strict=True)
    ):
        span_offsets = id_offsets[
            [low, *(position + side for position in positions for side in (0, 1)), high]
        ].tolist()
        id_spans = [ids[start:stop].tobytes() for start, stop in pairwise(span_offsets)]
        incoming_edges = {
            node
            + 1: [
                (node, score_delta, 0.0, path)
                for score_delta, path in alternatives[code]
            ]
            for node, code in enumerate(fragments.codes[positions].tolist())
        }
        for rank, (score_delta, paths) in enumerate(
            find_n_best_paths(incoming_edges.get, len(positions), count), 1
        ):
            id_spans[1::2] = paths
            yield row_idx, rank, best_scores[row_idx] + score_delta, b"".join(id_spans)


def _smallest_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the `count` smallest values, breaking ties by lowest index."""
    if count >= len(values):
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, count)[count])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:count]])


def _decode_ids(table: PieceTable, packed_ids: pa.Array) -> pa.Array:
    packed_ids = TextBuffer.of(packed_ids)
    ids = packed_ids.data.view(_TOKEN_ID_DTYPE)
    ids = np.where(ids < len(table.surfaces), ids, table.unknown_id)
    data, offsets = arrays.take_lists(table.surfaces.data, table.surfaces.offsets, ids)
    decoded = TextBuffer(
        data, offsets[packed_ids.offsets // _TOKEN_ID_DTYPE.itemsize]
    ).to_arrow()
    return pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, b""),
        decoded,
    )

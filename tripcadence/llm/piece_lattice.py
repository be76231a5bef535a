"""SentencePiece segmentation lattices with Viterbi and n-best decoding."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tripcadence.llm import arrays
from tripcadence.llm.texts import TextBuffer

_SPACE_MARKER = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_FALLBACK_PENALTY = 10
# Scores are quantised to this step so that sums are exact and ties are unaffected by rounding error.
_SCORE_STEP = 2.0**-16


@dataclass(frozen=True)
class PieceTable:
    """A SentencePiece vocabulary: surface bytes and score per id, the ordinary piece ids, and the byte fallback ids."""

    surfaces: TextBuffer
    scores: np.ndarray
    ordinary: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int

    @classmethod
    def load(cls, model_file: str) -> PieceTable:
        """Load a model, which must use byte fallback, add a leading space and apply no other normalisation.

        Unigram scores are already log-probabilities. BPE scores are only ranks, so they are converted
        to log-probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        probe = " A  ﬁ\n"
        if model.unk_id() in byte_ids or model.normalize(probe) != f" {probe}".replace(
            " ", _SPACE_MARKER
        ):
            raise ValueError(
                f"{model_file} lacks byte fallback or a leading space, or it normalises text"
            )
        pieces = (
            "" if model.is_control(piece_id) else model.id_to_piece(piece_id)
            for piece_id in ids
        )
        piece_bytes = [piece.replace(_SPACE_MARKER, " ").encode() for piece in pieces]
        special_surfaces = {model.unk_id(): _UNKNOWN_SURFACE.encode()} | {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        ordinary_ids = np.array(
            [
                piece_id
                for piece_id in ids
                if piece_bytes[piece_id]
                and piece_id not in special_surfaces
                and not model.is_unused(piece_id)
            ]
        )

        ordinary_scores = np.array(model.get_score(ordinary_ids.tolist()))
        if np.array_equal(ordinary_scores, ordinary_scores.round()):
            weights = 1 / (1 + np.argsort(np.argsort(-ordinary_scores, kind="stable")))
            ordinary_scores = np.log(weights / weights.sum())
        scores = np.full(len(ids), ordinary_scores.min() - _FALLBACK_PENALTY)
        scores[ordinary_ids] = ordinary_scores
        surfaces = TextBuffer.of(
            pa.array(
                [
                    special_surfaces.get(piece_id, piece_bytes[piece_id])
                    for piece_id in ids
                ]
            )
        )
        return cls(
            surfaces,
            (scores / _SCORE_STEP).round() * _SCORE_STEP,
            ordinary_ids,
            byte_ids,
            model.unk_id(),
        )

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The trie's transition table, indexed by node and byte, and each node's piece id (-1 if none).

        Node 0 is the root and also marks a missing transition.
        """
        piece_bytes = self.surfaces.to_arrow().to_pylist()
        children = {}
        terminal_pieces = {}
        for piece_id in self.ordinary.tolist():
            node = 0
            for byte in piece_bytes[piece_id]:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_pieces[node] = piece_id
        transitions = np.zeros(
            (len(children) + 1) << 8, np.min_scalar_type(len(children))
        )
        piece_by_node = np.full(len(children) + 1, -1, np.int32)
        transitions[list(children)], piece_by_node[list(terminal_pieces)] = list(
            children.values()
        ), list(terminal_pieces.values())
        return transitions, piece_by_node

    @cached_property
    def separable(self) -> np.ndarray:
        """Mask indexed by little-endian byte pair, true where no piece or character can span both bytes."""
        is_separable = np.ones((256, 256), bool)
        is_separable[0x80:0xC0] = False
        data, offsets = arrays.take_lists(
            self.surfaces.data, self.surfaces.offsets, self.ordinary
        )
        non_initial_positions = np.delete(np.arange(len(data)), offsets[:-1])
        is_separable[data[non_initial_positions], data[non_initial_positions - 1]] = (
            False
        )
        return is_separable.ravel()


class Lattice:
    """Segmentation lattices for a batch of non-empty texts, scored by a forward Viterbi pass.

    Node `p` is the position after byte `p - 1` of the buffer; all texts start from node 0. The pass also
    tracks each node's second-best score, which gives the minimum score loss of any other segmentation.
    """

    def __init__(self, table: PieceTable, texts: TextBuffer) -> None:
        self._table = table
        self._texts = texts
        self._sizes = table.surfaces.lengths.astype(np.int32)
        starts, pieces = self._edges()
        depths = arrays.concat_ranges(0, texts.lengths).astype(
            np.min_scalar_type(texts.lengths.max(initial=0))
        )[starts]
        order = np.argsort(depths, kind="stable")
        starts = starts[order]
        self._pieces = pieces[order]
        depths = depths[order]
        self._sources, self._targets = (
            starts * (depths > 0),
            starts + self._sizes[self._pieces],
        )

        self._best, self._second = np.full((2, len(texts.data) + 1), -np.inf)
        self._best[0], self._last_piece = 0, np.zeros(len(self._best), np.int32)
        for low, high in itertools.pairwise(arrays.run_offsets(depths).tolist()):
            sources = self._sources[low:high].astype(np.intp)
            targets = self._targets[low:high].astype(np.intp)
            scores = table.scores.take(self._pieces[low:high])
            current_scores = self._best[targets]
            candidate_scores = self._best[sources] + scores
            second_best = np.maximum(
                self._second[targets], self._second[sources] + scores
            )
            self._second[targets] = np.maximum(
                second_best, np.minimum(current_scores, candidate_scores)
            )
            improved = np.flatnonzero(candidate_scores > current_scores)
            self._best[targets[improved]], self._last_piece[targets[improved]] = (
                candidate_scores[improved],
                self._pieces[low + improved],
            )

    @property
    def scores(self) -> np.ndarray:
        """The score of each text's best path."""
        return self._best[self._texts.offsets[1:]]

    @property
    def margins(self) -> np.ndarray:
        """The score gap between each text's best and second-best paths; infinite if there is only one path."""
        return self.scores - self._second[self._texts.offsets[1:]]

    def viterbi_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of the best paths and each text's offsets into them."""
        on_path = np.zeros(len(self._best), bool)
        starts = self._texts.offsets[:-1]
        nodes = self._texts.offsets[1:]
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self._sizes[self._last_piece[nodes]]
            starts, nodes = starts[nodes > starts], nodes[nodes > starts]
        nodes = np.flatnonzero(on_path)
        return self._last_piece[nodes].astype("<u4"), np.searchsorted(
            nodes, self._texts.offsets, side="right"
        )

    def n_best(
        self, text_indices: np.ndarray, max_paths: int
    ) -> dict[int, list[tuple[float, list[int]]]]:
        """Return the scores and piece ids of up to `max_paths` best paths for each text in `text_indices`."""
        is_selected = np.repeat(
            np.isin(np.arange(len(self._texts)), text_indices), self._texts.lengths
        )
        edges = np.flatnonzero(is_selected[self._targets - 1])
        edges = edges[np.argsort(self._targets[edges], kind="stable")]
        sources = self._sources[edges]
        pieces = self._pieces[edges]
        records = np.asarray(
            np.rec.fromarrays(
                [sources, self._table.scores[pieces], self._best[sources], pieces]
            )
        )
        edge_offsets = arrays.lengths_to_offsets(np.bincount(self._targets[edges]))

        def get_incoming_edges(node: int) -> list[tuple[int, float, float, int]]:
            return records[edge_offsets[node] : edge_offsets[node + 1]].tolist()

        return {
            index: find_n_best_paths(
                get_incoming_edges, int(self._texts.offsets[index + 1]), max_paths
            )
            for index in text_indices.tolist()
        }

    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every piece match, traversing the trie from all characters at once."""
        (transitions, piece_by_node), data = self._table.trie, self._texts.data
        is_char_start = np.append(data >> 6 != 0b10, True)
        is_text_end = np.zeros(len(data) + 1, bool)
        is_text_end[self._texts.offsets] = is_char_start[self._texts.offsets] = True
        char_offsets = np.flatnonzero(is_char_start)
        starts = char_offsets[:-1]
        first_char_lengths = np.diff(char_offsets)
        nodes = np.zeros(len(char_offsets) - 1, np.intp)
        matches = []
        has_piece = np.zeros(len(data), bool)
        match_length = 0
        while len(starts):
            nodes = transitions[nodes << 8 | data[starts + match_length]].astype(
                np.intp
            )
            match_length = match_length + 1
            pieces = piece_by_node[nodes]
            hits = np.flatnonzero(pieces >= 0)
            matches.append((starts[hits].astype(np.int32), pieces[hits]))
            has_piece[starts[hits[first_char_lengths[hits] == match_length]]] = True
            active = np.flatnonzero((nodes > 0) & ~is_text_end[starts + match_length])
            starts = starts[active]
            first_char_lengths = first_char_lengths[active]
            nodes = nodes[active]
        fallback_positions = np.flatnonzero(
            np.repeat(~has_piece[char_offsets[:-1]], np.diff(char_offsets))
        )
        matches.append(
            (
                fallback_positions.astype(np.int32),
                self._table.byte_ids[data[fallback_positions]],
            )
        )
        starts, pieces = map(np.concatenate, zip(*matches, strict=True))
        return starts, pieces


def find_n_best_paths(
    get_incoming_edges: Callable[[int], Iterable[tuple[int, float, float, Any]]],
    end_node: int,
    max_paths: int,
) -> list[tuple[float, list]]:
    """Return the scores and edge labels of the best paths from node 0 to `end_node`, using backward A* search.

    `get_incoming_edges` returns a node's edges as (source, score, forward Viterbi score of source, label).
    The forward score is an exact heuristic, so complete paths are popped best first and the agenda can be
    pruned to the number of paths still needed. Ties go to the hypothesis closest to the start.
    """
    agenda = [(0.0, end_node, 0, 0.0, None)]
    results = []
    tie_breaker = itertools.count(1)
    while agenda:
        _, node, _, backward_score, path = agenda.pop(0)
        if node:
            for source, score, forward_score, label in get_incoming_edges(node):
                agenda.append(
                    (
                        -(backward_score + score + forward_score),
                        source,
                        next(tie_breaker),
                        backward_score + score,
                        (label, path),
                    )
                )
            agenda = sorted(agenda)[: max_paths - len(results)]
        else:
            labels = []
            while path:
                label, path = path
                labels.append(label)
            results.append((backward_score, labels))
    return results

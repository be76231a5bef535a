"""Minimizer anchors for fixed-length byte windows. Identical windows always get the same anchor.

A window's anchor is its minimizer: the hash of its lowest-ranked k-mer (fixed-length substring).
Adjacent windows usually share a minimizer, so each text reduces to a small number of runs of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tripcadence.llm import arrays
from tripcadence.llm.texts import TextBuffer

# Number of windows hashed per block, sized to fit the CPU cache. Also the maximum window length.
BLOCK_SIZE = 1 << 15
_RUNS_PER_BATCH = 1 << 17
_POSITION_MASK = np.uint32(2 * BLOCK_SIZE - 1)
_HASH_MULTIPLIERS = arrays.splitmix64(np.arange(1, 17)) | np.uint64(1)


class MinimizerRuns(NamedTuple):
    """Ranges of window start offsets in a buffer, each with the anchor shared by its windows."""

    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray

    def take(self, indices: np.ndarray | slice) -> MinimizerRuns:
        """Return the runs selected by `indices`."""
        return MinimizerRuns(*(values[indices] for values in self))


def iter_minimizer_runs(texts: TextBuffer, window_size: int) -> Iterator[MinimizerRuns]:
    """Yield minimizer runs in ascending order, in batches of bounded size.

    Every window of `window_size` bytes that lies within a single text is covered exactly once.
    """
    pending, num_runs = [], 0
    for block in arrays.iter_slices(len(texts.data) - window_size + 1, BLOCK_SIZE):
        pending.append(_compute_block_runs(texts, block, window_size))
        num_runs += len(pending[-1].starts)
        if num_runs >= _RUNS_PER_BATCH:
            yield MinimizerRuns(*map(np.concatenate, zip(*pending, strict=True)))
            pending, num_runs = [], 0
    if num_runs:
        yield MinimizerRuns(*map(np.concatenate, zip(*pending, strict=True)))


def _compute_block_runs(
    texts: TextBuffer, block: slice, window_size: int
) -> MinimizerRuns:
    hashes = texts.data[block.start : block.stop + window_size - 1].astype(np.uint64)
    kmer_size = 1
    while 6 * kmer_size <= window_size:
        hashes = (
            hashes[:-kmer_size] * _HASH_MULTIPLIERS[kmer_size.bit_length()]
            + hashes[kmer_size:]
        )
        kmer_size *= 2
    hashes *= _HASH_MULTIPLIERS[0]

    # Pack the position into the low bits so that the sliding minimum breaks ties by leftmost k-mer.
    ranks = (hashes >> np.uint64(32)).astype(np.uint32) & ~_POSITION_MASK | np.arange(
        len(hashes), dtype=np.uint32
    )
    covered = 1
    kmers_per_window = window_size - kmer_size + 1
    while covered < kmers_per_window:
        step = min(covered, kmers_per_window - covered)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        covered = covered + step

    text_ends = (
        texts.offsets[
            slice(
                *np.searchsorted(texts.offsets, (block.start, block.stop + window_size))
            )
        ]
        - block.start
    )
    forced_splits = np.concatenate([text_ends, text_ends - window_size + 1]).clip(
        0, len(ranks)
    )
    boundaries = (
        np.sort(np.concatenate([arrays.run_offsets(ranks), forced_splits]))
        + block.start
    )
    starts, stops = boundaries[:-1], boundaries[1:]
    is_valid = (starts < stops) & (
        texts.owners(starts) == texts.owners(starts + window_size - 1)
    )
    starts, stops = starts[is_valid], stops[is_valid]
    return MinimizerRuns(
        starts,
        stops,
        arrays.splitmix64(hashes[ranks[starts - block.start] & _POSITION_MASK]).view(
            np.int64
        ),
    )

"""Executor-side aggregation for Cox regression: weighted covariate sums per outcome.

An outcome is a (duration, event flag) pair. Durations are whole days, so the size of a summary
depends on the length of the history rather than the row count. A summary has these fields:

* `outcomes` and `counts`: the distinct outcome codes in ascending order, and their row counts;
* `first`: the weighted sum of the vector (1, covariates - centre) for each outcome;
* `second`: the weighted sum of that vector's outer product over all rows, with each row also
  multiplied by its outcome's exposure;
* `centre`: a point near the mean of the numeric covariates, used to avoid catastrophic cancellation.

Categorical columns are never one-hot encoded; their terms are aggregated by level index.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from tripcadence.operators.blocks import Block, register_pickle_by_value

register_pickle_by_value(__name__)

Summaries = dict[Hashable, SimpleNamespace]
# For each categorical column: the level index of every row, and the number of levels with an indicator.
LevelColumns = Sequence[tuple[np.ndarray, int]]


def prepare_block(chunk: pa.Table) -> Block:
    """Split a column of equal-length arrays into one array per position, with rows sorted by outcome.

    The positions hold the numeric covariates, one level index per categorical column (0 for no
    indicator), the group and the outcome, in that order.
    """
    values = (
        chunk.column(0)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(chunk.num_rows, -1)
    )
    return list(values[np.argsort(values[:, -1], kind="stable")].T.copy())


def summarize_block(
    scales: np.ndarray,
    level_counts: Sequence[int],
    trials: Mapping[Hashable, SimpleNamespace],
    block: Block,
) -> Summaries:
    """Compute a summary for each trial that has rows in the block.

    A trial specifies its `groups` (None for all) and, after the first pass, its `coefficients`, an
    `offset` to subtract from scores, and the `exposures` of its `outcomes`. Numeric covariates are
    multiplied by `scales` before aggregation.
    """
    num_numeric = len(scales)
    dense = (
        np.array([np.ones(len(block[0])), *block[:num_numeric]], float)
        * np.append(1.0, scales)[:, None]
    )
    group, outcome = block[-2:]
    summaries = {}
    for groups in {trial.groups for trial in trials.values()}:
        row_mask = slice(None) if groups is None else np.isin(group, groups)
        outcomes, counts = np.unique(outcome[row_mask], return_counts=True)
        if not len(outcomes):
            continue
        levels = [
            (block[i][row_mask].astype(np.intp), size)
            for i, size in enumerate(level_counts, num_numeric)
        ]
        with np.errstate(over="ignore", invalid="ignore"):
            centre = np.concatenate(
                [[0.0], dense[1:, row_mask].mean(axis=1), np.zeros(sum(level_counts))]
            )
            centred = np.subtract(
                dense[:, row_mask], centre[: len(dense), None], order="C"
            )
            for name, trial in trials.items():
                if trial.groups == groups:
                    weights, exposure_weights = _weights(
                        centred, levels, centre, trial, outcomes, counts
                    )
                    summaries[name] = SimpleNamespace(
                        outcomes=outcomes,
                        counts=counts,
                        first=_first_moment_sums(centred, levels, weights, counts),
                        second=_second_moment_sums(centred, levels, exposure_weights),
                        centre=centre,
                    )
    return summaries


def largest_values(numeric: int, block: Block) -> np.ndarray:
    """Return the maximum finite absolute value of each numeric covariate."""
    magnitudes = np.abs(np.array(block[:numeric], float))
    return magnitudes.max(axis=1, initial=0, where=np.isfinite(magnitudes))


def merge_summaries(left: Summaries, right: Summaries) -> Summaries:
    """Merge the per-trial summaries of two sets of rows."""
    return {
        **left,
        **right,
        **{
            name: _merge_sums(left[name], right[name])
            for name in left.keys() & right.keys()
        },
    }


def recentre_sums(sums: SimpleNamespace, centre: np.ndarray) -> SimpleNamespace:
    """Return the moment sums shifted to a new centre."""
    with np.errstate(over="ignore", invalid="ignore"):
        shift = sums.centre - centre
        cross = np.outer(shift, sums.second[0])
        first = sums.first + np.outer(sums.first[:, 0], shift)
        second = (
            sums.second + cross + cross.T + sums.second[0, 0] * np.outer(shift, shift)
        )
    return SimpleNamespace(
        outcomes=sums.outcomes,
        counts=sums.counts,
        first=first,
        second=second,
        centre=centre,
    )


def _weights(
    centred: np.ndarray,
    levels: LevelColumns,
    centre: np.ndarray,
    trial: SimpleNamespace,
    outcomes: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's relative risk, and that risk multiplied by its outcome's exposure."""
    if trial.coefficients is None:
        return centred[0], centred[0]
    numeric_coefs, *level_coefs, _ = np.split(
        trial.coefficients, np.cumsum([len(centred) - 1, *(n for _, n in levels)])
    )
    scores = numeric_coefs @ centred[1:] + (
        trial.coefficients @ centre[1:] - trial.offset
    )
    for (indices, _), coefficients in zip(levels, level_coefs, strict=True):
        scores += np.append(0.0, coefficients)[indices]
    weights = np.exp(scores)
    return weights, weights * np.repeat(
        trial.exposures[np.searchsorted(trial.outcomes, outcomes)], counts
    )


def _first_moment_sums(
    centred: np.ndarray, levels: LevelColumns, weights: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    outcome_column = np.repeat(np.arange(1, len(counts) + 1), counts), len(counts)
    numeric_sums = np.add.reduceat(
        centred * weights, np.cumsum(counts) - counts, axis=1
    ).T
    return np.hstack(
        [
            numeric_sums,
            *(_weighted_crosstab(outcome_column, column, weights) for column in levels),
        ]
    )


def _second_moment_sums(
    centred: np.ndarray, levels: LevelColumns, weights: np.ndarray
) -> np.ndarray:
    weighted = centred * weights
    upper = {(0, 0): weighted @ centred.T}
    for j, (indices, size) in enumerate(levels, 1):
        upper[0, j] = np.array(
            [np.bincount(indices, row, size + 1)[1:] for row in weighted]
        )
        for i in range(1, j + 1):
            upper[i, j] = _weighted_crosstab(levels[i - 1], (indices, size), weights)
    block_indices = range(len(levels) + 1)
    return np.block(
        [
            [upper[i, j] if i <= j else upper[j, i].T for j in block_indices]
            for i in block_indices
        ]
    )


def _weighted_crosstab(
    rows: tuple[np.ndarray, int], columns: tuple[np.ndarray, int], weights: np.ndarray
) -> np.ndarray:
    """Sum the weights for each pair of row and column indices, excluding index 0."""
    height, width = rows[1] + 1, columns[1] + 1
    return np.bincount(rows[0] * width + columns[0], weights, height * width).reshape(
        height, width
    )[1:, 1:]


def _merge_sums(left: SimpleNamespace, right: SimpleNamespace) -> SimpleNamespace:
    right = recentre_sums(right, left.centre)
    outcomes = np.union1d(left.outcomes, right.outcomes)
    counts = np.zeros(len(outcomes), np.int64)
    first = np.zeros((len(outcomes), len(left.centre)))
    with np.errstate(over="ignore", invalid="ignore"):
        for summary in (left, right):
            indices = np.searchsorted(outcomes, summary.outcomes)
            counts[indices] += summary.counts
            first[indices] += summary.first
        second = left.second + right.second
    return SimpleNamespace(
        outcomes=outcomes, counts=counts, first=first, second=second, centre=left.centre
    )

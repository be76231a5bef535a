"""Distributed L2-regularised logistic regression on nested rows.

Each training row groups the *cases* (samples) of one entity, such as one customer paired with each
event. Features shared by all cases are top-level columns; the rest are stored in an array of structs.
Shared features are cached and multiplied once per row instead of once per case. With few features,
Newton's method reaches the exact optimum in about ten passes, far fewer than a first-order solver.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence.models import newton
from tripcadence.operators.blocks import Block, cached_blocks, register_pickle_by_value
from tripcadence.sources import files

register_pickle_by_value(__name__)

log = logging.getLogger("tripcadence")

_TYPICAL_CASES_PER_ROW = 100


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with an intercept and one weight per feature. `fit` holds training diagnostics."""

    intercept: float
    weights: Mapping[str, float]
    fit: Mapping[str, Any]

    def probability(self) -> Column:
        """Return the predicted probability of label 1 for a flat feature row, treating nulls as 0."""
        terms = [
            f"{weight!r}D * coalesce(`{name}`, 0)"
            for name, weight in self.weights.items()
        ]
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))"
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        files.write_json(spark, f"{directory}/logistic_model.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> LogisticModel:
        return cls(**files.read_json(spark, f"{directory}/logistic_model.json"))


def fit_logistic(
    df: DataFrame, shared_cols: Sequence[str], cases: Column, c: float = 1.0
) -> LogisticModel | None:
    """Fit a model by minimising the total log loss plus ||weights||^2 / (2c).

    `cases` is an array of structs with at least one feature field followed by the 0/1 label.
    Inputs must not contain nulls. Features are not scaled, and the intercept is not penalised.
    Returns None if the data has fewer than two classes.
    """
    input_df = df.select(*shared_cols, cases.alias("cases"))
    feature_names = [
        *shared_cols,
        *input_df.schema["cases"].dataType.elementType.names[:-1],
    ]
    with cached_blocks(
        input_df, _prepare_block, _TYPICAL_CASES_PER_ROW
    ) as blocks, np.errstate(all="ignore"):
        extreme_rows = blocks.aggregate(
            partial(_extreme_rows, len(shared_cols)), _merge_extreme_rows
        )
        if extreme_rows is None:
            return None
        mixing = _separating_basis(extreme_rows)
        basis = np.eye(1 + len(feature_names))
        basis[1 : 1 + len(shared_cols), 1 : 1 + len(shared_cols)] = mixing

        def evaluate(params: np.ndarray) -> newton.Evaluation:
            return newton.Evaluation(
                *blocks.aggregate(
                    partial(_likelihood_sums, mixing, params), _add_tuples
                )
            )

        # With zero weights every probability is 0.5, so this pass yields counts and feature moments.
        initial_eval = evaluate(np.zeros(1 + len(feature_names)))
        num_cases = round(4 * initial_eval.information[0, 0])
        num_positives = round(initial_eval.gradient[0] + num_cases / 2)
        if num_positives in (0, num_cases):
            return None
        mean_square = 4 * np.diag(initial_eval.information) / num_cases
        scale = np.sqrt(
            np.where(np.isfinite(mean_square) & (mean_square > 0), mean_square, 1.0)
        )
        penalties = np.append(0.0, np.full(len(feature_names), 1 / c))

        solver = newton.NewtonAscent(len(scale), has_optimum=True)
        solver.advance(
            _rescale_evaluation(
                initial_eval.penalized(solver.trial, penalties, basis), scale
            )
        )
        solver.trial = (
            _warm_start_weights(solver.trial / scale, initial_eval, c) * scale
        )
        while solver.outcome is None:
            params = solver.trial / scale
            solver.advance(
                _rescale_evaluation(
                    evaluate(params).penalized(params, penalties, basis), scale
                )
            )

    if solver.outcome != newton.CONVERGED:
        log.warning("Logistic model: %s", solver.outcome)
    intercept, *weights = (basis @ (solver.trial / scale)).tolist()
    diagnostics = {
        "status": solver.outcome,
        "rows": num_cases,
        "positives": num_positives,
        "passes": solver.passes,
    }
    return LogisticModel(
        intercept, dict(zip(feature_names, weights, strict=True)), diagnostics
    )


def _extreme_rows(shared_count: int, block: Block) -> np.ndarray:
    """For each shared feature, return the shared feature vector of the row where its magnitude is largest.

    Rows without cases are ignored.
    """
    shared_features = (
        np.array(block[1 : 1 + shared_count], float)
        .reshape(shared_count, len(block[0]))
        .T
    )
    return _merge_extreme_rows(
        shared_features[block[0] > 0], np.zeros((1, shared_count))
    )


def _merge_extreme_rows(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    rows = np.vstack([some, others])
    return rows[np.abs(rows).argmax(axis=0)]


def _separating_basis(extreme_rows: np.ndarray) -> np.ndarray:
    """Use Gaussian elimination to find a shared feature basis where each extreme row dominates only one direction.

    Otherwise, two features with very large values in the same row would appear collinear in double precision.
    """
    matrix = extreme_rows.copy()
    basis = np.eye(len(extreme_rows))
    while matrix.any():
        row, col = np.unravel_index(np.abs(matrix).argmax(), matrix.shape)
        factors = matrix[row] / matrix[row, col]
        pivot_vector = basis[:, col].copy()
        pivot_value = matrix[row, col]
        matrix -= np.outer(matrix[:, col], factors)
        basis -= np.outer(pivot_vector, factors)
        matrix[row], basis[:, col] = 0, np.ldexp(
            pivot_vector, -max(np.frexp(pivot_value)[1] - 1, 0)
        )
    return basis


def _rescale_evaluation(
    evaluation: newton.Evaluation, scale: np.ndarray
) -> newton.Evaluation:
    return newton.Evaluation(
        evaluation.value,
        evaluation.gradient / scale,
        evaluation.information / np.outer(scale, scale),
    )


def _warm_start_weights(
    weights: np.ndarray, initial_eval: newton.Evaluation, c: float
) -> np.ndarray:
    """Initialise the weights of binary features that are set in only one class close to their optimum.

    Under such quasi-complete separation only the penalty bounds the weight, at about log(m) for
    m cases, and Newton's method would approach that value by just one unit per pass.
    """
    sums = 4 * initial_eval.information[0]
    squared_sums = 4 * np.diag(initial_eval.information)
    is_separating = (
        (sums == squared_sums)
        & (2 * np.abs(initial_eval.gradient) == sums)
        & (c * sums > 100)
    )
    bound = np.log(c * sums)
    return np.where(
        is_separating,
        np.sign(initial_eval.gradient) * (bound - np.log(bound)) - weights[0],
        weights,
    )


def _prepare_block(chunk: pa.Table) -> Block:
    """Convert a chunk to arrays: the case count per row, the shared features, then the flattened case fields."""
    cases = chunk["cases"].combine_chunks()
    return [
        column.to_numpy()
        for column in (
            cases.value_lengths(),
            *chunk.columns[:-1],
            *cases.flatten().flatten(),
        )
    ]


def _likelihood_sums(
    mixing: np.ndarray, weights: np.ndarray, block: Block
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute a block's log-likelihood, gradient and information matrix.

    The shared features are first transformed by the change-of-basis matrix `mixing`.
    """
    case_counts, *features, label = block
    x_shared = np.array([np.ones(len(case_counts)), *features[: len(mixing)]], float)
    x_shared[1:] = mixing.T @ x_shared[1:]
    x_case = np.array(features[len(mixing) :], float)
    row_index = np.repeat(np.arange(len(case_counts)), case_counts)

    def sum_by_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_index, values, len(case_counts))

    with np.errstate(over="ignore", invalid="ignore"):
        sign = 2 * label - 1
        margin = sign * (
            (weights[: len(x_shared)] @ x_shared)[row_index]
            + weights[len(x_shared) :] @ x_case
        )
        odds = np.exp(-np.abs(margin))
        max_prob = 1 / (1 + odds)
        residual = sign * np.where(margin < 0, max_prob, odds * max_prob)
        variance = odds * max_prob**2

        log_likelihood = np.minimum(margin, 0).sum() - np.log1p(odds).sum()
        gradient = np.append(x_shared @ sum_by_row(residual), x_case @ residual)
        weighted = x_case * variance
        cross = x_shared @ np.column_stack(
            [sum_by_row(feature) for feature in weighted]
        )
        information = np.block(
            [
                [(x_shared * sum_by_row(variance)) @ x_shared.T, cross],
                [cross.T, weighted @ x_case.T],
            ]
        )
    return log_likelihood, gradient, information


def _add_tuples(left: tuple, right: tuple) -> tuple:
    return tuple(a + b for a, b in zip(left, right, strict=True))

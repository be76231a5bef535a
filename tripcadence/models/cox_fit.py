"""Distributed Cox regression with Efron ties and an optional ridge penalty.

Each Newton step is one pass over cached blocks of the training rows, without shuffling them.
Multiple models, on different row groups or with different penalties, can share the same passes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from types import SimpleNamespace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcadence.models import newton
from tripcadence.models.cox import Covariates, CoxModel
from tripcadence.models.efron import EfronLikelihood
from tripcadence.models.risk_sums import (
    Summaries,
    largest_values,
    merge_summaries,
    prepare_block,
    recentre_sums,
    summarize_block,
)
from tripcadence.operators.blocks import Blocks, cached_blocks

log = logging.getLogger("tripcadence")

# Bounds the result size of each pass; additional models run in additional passes.
MODELS_PER_PASS = 16

# A covariate is constant if its standard deviation is below the first fraction of its mean, and redundant
# (collinear) if the preceding covariates leave less than the second fraction of its variance unexplained.
_CONSTANT, _REDUNDANT = 1e-11, 1e-10


@dataclass(frozen=True)
class CoxTask:
    """Specification of one model to fit on the rows in `groups` (None for all rows).

    The fit maximises log-likelihood - penalty * n * ||beta||^2 / 2 over n rows, with beta on the scale of
    standardised covariates. `diagnostics` adds standard errors and drift scores at the cost of one extra pass.
    """

    penalty: float = 0.0
    groups: tuple[int, ...] | None = None
    diagnostics: bool = False


def fit_cox(
    df: DataFrame,
    covariates: Covariates,
    outcome: Column,
    *,
    penalty: float = 0.0,
    diagnostics: bool = False,
) -> CoxModel:
    """Fit one model on the rows with no null covariates. `outcome` is an `outcome_code` of whole-day durations."""
    task = CoxTask(penalty, diagnostics=diagnostics)
    return fit_cox_models(df, covariates, outcome, F.lit(0), {"all rows": task})[
        "all rows"
    ]


def fit_cox_models(
    df: DataFrame,
    covariates: Covariates,
    outcome: Column,
    group_id: Column,
    tasks: Mapping[Hashable, CoxTask],
) -> dict[Hashable, CoxModel]:
    """Fit several models in shared passes. `group_id` is each row's integer group.

    Constant covariates are omitted, and unpenalised fits also omit those collinear with preceding ones.
    A fit that does not converge returns its last estimate and records the status in the model's `fit`.
    """
    # A single array column transfers to Python about twice as fast as separate columns.
    values_col = F.array(
        *covariates.numeric,
        *covariates.level_numbers(),
        group_id,
        outcome.cast("double"),
    ).alias("values")
    input_df = covariates.complete(df).select(values_col)
    values_per_row = 3 * (1 + len(covariates.numeric)) + len(covariates.levels)
    with cached_blocks(input_df, prepare_block, values_per_row) as blocks, np.errstate(
        all="ignore"
    ):
        scales = np.ones(len(covariates.numeric))
        row_set_stats = _compute_row_set_stats(
            partial(_run_pass, blocks, covariates, scales), tasks
        )
        if not all(
            np.isfinite(stats.deviation).all() for stats in row_set_stats.values()
        ):
            # A variance overflowed. Rescaling by powers of two avoids this and is exact, so the fit is unchanged.
            max_values = blocks.aggregate(
                partial(largest_values, len(scales)), np.maximum
            )
            scales = np.ldexp(1.0, -np.frexp(max_values)[1].clip(0, 1000))
            row_set_stats = _compute_row_set_stats(
                partial(_run_pass, blocks, covariates, scales), tasks
            )
        fits = _fit_all(
            partial(_run_pass, blocks, covariates, scales), tasks, row_set_stats
        )
        fitted_models = {
            name: _unscale_model(fit.model(covariates), scales)
            for name, fit in fits.items()
        }
    models = {
        name: fitted_models.get(name) or _unfitted_model(covariates) for name in tasks
    }
    for name, model in models.items():
        if not model.converged:
            log.warning("Cox model %r: %s", name, model.fit["status"])
    return models


def _compute_row_set_stats(
    run_pass: Callable[[Mapping], Summaries], tasks: Mapping[Hashable, CoxTask]
) -> dict[Hashable, _RowSetStats]:
    """Compute summary statistics for each distinct row set in an initial unweighted pass."""
    row_sets = {task.groups for task in tasks.values()}
    unweighted_sums = run_pass(
        {
            groups: SimpleNamespace(groups=groups, coefficients=None)
            for groups in row_sets
        }
    )
    return {groups: _RowSetStats(sums) for groups, sums in unweighted_sums.items()}


def _fit_all(
    run_pass: Callable[[Mapping], Summaries],
    tasks: Mapping[Hashable, CoxTask],
    row_set_stats: Mapping[Hashable, _RowSetStats],
) -> dict[Hashable, _FitState]:
    """Run all fits to completion, skipping tasks that have no rows."""
    fits = {
        name: _FitState(task, row_set_stats[task.groups])
        for name, task in tasks.items()
        if task.groups in row_set_stats
    }
    while trials := {
        name: fit.next_trial() for name, fit in fits.items() if not fit.finished
    }:
        for name, sums in run_pass(trials).items():
            fits[name].advance(sums)
    return fits


def _run_pass(
    blocks: Blocks,
    covariates: Covariates,
    scales: np.ndarray,
    trials: Mapping[Hashable, SimpleNamespace],
) -> Summaries:
    level_counts = [len(levels) for levels in covariates.levels.values()]
    trial_items, summaries = list(trials.items()), {}
    for start in range(0, len(trial_items), MODELS_PER_PASS):
        trial_batch = dict(trial_items[start : start + MODELS_PER_PASS])
        summarize = partial(summarize_block, scales, level_counts, trial_batch)
        summaries |= (
            blocks.aggregate(
                summarize,
                merge_summaries,
                len(trial_batch) * (1 + len(covariates.names)) ** 2,
            )
            or {}
        )
    return summaries


def _unscale_model(model: CoxModel, scales: np.ndarray) -> CoxModel:
    factors = [*scales.tolist(), *[1.0] * (len(model.coefficients) - len(scales))]

    def unscale(values: Sequence[float | None] | None) -> Sequence[float | None] | None:
        return values and [
            value and value * factor
            for value, factor in zip(values, factors, strict=True)
        ]

    return replace(
        model,
        coefficients=unscale(model.coefficients),
        std_errors=unscale(model.std_errors),
    )


def _unfitted_model(covariates: Covariates) -> CoxModel:
    fit_summary = {"status": newton.NO_ROWS, "rows": 0, "events": 0, "omitted": {}}
    return CoxModel(
        covariates, [None] * len(covariates.names), days=[], hazards=[], fit=fit_summary
    )


class _RowSetStats:
    """Summary statistics for one row set, from the initial unweighted pass."""

    def __init__(self, sums: SimpleNamespace) -> None:
        self.rows = int(sums.counts.sum())
        self.mean = sums.centre[1:] + sums.first[:, 1:].sum(axis=0) / self.rows
        self.sums = recentre_sums(sums, np.append(0.0, self.mean))
        self.covariance = self.sums.second[1:, 1:] / max(self.rows - 1, 1)
        self.deviation = np.sqrt(np.maximum(np.diag(self.covariance), 0))

    def standardised(
        self, sums: SimpleNamespace, covariate_indices: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a pass's first- and second-moment sums for the given covariates at zero mean and unit variance."""
        sums = recentre_sums(sums, self.sums.centre)
        indices = [0, *(idx + 1 for idx in covariate_indices)]
        scale = np.append(1.0, self.deviation[covariate_indices])
        return sums.first[:, indices] / scale, sums.second[
            np.ix_(indices, indices)
        ] / np.outer(scale, scale)

    def omitted(self, *, allow_redundant: bool) -> dict[int, str]:
        """Map the index of each covariate that cannot be estimated to the reason."""
        reasons = {}
        residual_cov = self.covariance / np.outer(self.deviation, self.deviation)
        for idx, std_dev in enumerate(self.deviation):
            if not np.isfinite(std_dev):
                reasons[idx] = "not finite"
            elif std_dev <= _CONSTANT * abs(self.mean[idx]):
                reasons[idx] = "constant"
            elif allow_redundant:
                continue
            elif residual_cov[idx, idx] < _REDUNDANT:
                reasons[idx] = "redundant"
            else:
                residual_cov -= (
                    np.outer(residual_cov[idx], residual_cov[idx])
                    / residual_cov[idx, idx]
                )
        return reasons


class _FitState:
    """Optimiser state of one model between passes."""

    def __init__(self, task: CoxTask, stats: _RowSetStats) -> None:
        self.task, self._sample = task, stats
        self._omitted = stats.omitted(allow_redundant=task.penalty > 0)
        self._kept = [idx for idx in range(len(stats.mean)) if idx not in self._omitted]
        self._deviation = stats.deviation[self._kept]
        first, _ = stats.standardised(stats.sums, self._kept)
        self._likelihood = EfronLikelihood(
            stats.sums.outcomes, stats.sums.counts, first
        )
        self._ascent = newton.NewtonAscent(len(self._kept))
        self._first = first
        self._exposures = np.ones(len(first))
        self._diagnostics: dict[str, list[float | None]] = {}
        self._log_likelihood: float | None = None
        self.advance(stats.sums)

    @property
    def finished(self) -> bool:
        """Whether the fit is done. Diagnostics need an extra pass to evaluate the information matrix at the optimum."""
        return self._ascent.outcome is not None and (
            bool(self._diagnostics) or not self.task.diagnostics
        )

    @property
    def coefficients(self) -> np.ndarray:
        """The current estimate on the unstandardised scale, with 0 for omitted covariates."""
        coefficients = np.zeros(len(self._sample.mean))
        coefficients[self._kept] = self._ascent.trial / self._deviation
        return coefficients

    def next_trial(self) -> SimpleNamespace:
        """Return the parameters for this model's next pass."""
        return SimpleNamespace(
            groups=self.task.groups,
            coefficients=self.coefficients,
            offset=self._sample.mean @ self.coefficients,
            outcomes=self._likelihood.outcomes,
            exposures=self._exposures,
        )

    def advance(self, sums: SimpleNamespace) -> None:
        """Update the state with the sums from the pass specified by `next_trial`."""
        beta = self._ascent.trial
        first, second = self._sample.standardised(sums, self._kept)
        unpenalized = self._likelihood.evaluate(beta, first, second, self._exposures)
        penalized = unpenalized.penalized(
            beta, np.full(len(beta), self.task.penalty * self._sample.rows)
        )
        if self._ascent.outcome is not None:
            covariance = np.linalg.pinv(penalized.information)
            self._diagnostics = {
                "std_errors": self._per_covariate(
                    np.sqrt(np.diag(covariance)) / self._deviation
                ),
                "drift_scores": self._per_covariate(
                    self._likelihood.drift_scores(unpenalized.residuals, covariance)
                ),
            }
        elif self._ascent.advance(penalized):
            self._first, self._exposures = first, unpenalized.exposures
            self._log_likelihood = float(unpenalized.value)

    def model(self, covariates: Covariates) -> CoxModel:
        # The last step is small enough to update the weights by linear approximation, avoiding another pass.
        weights = self._first @ np.append(
            1.0, self._ascent.trial - self._ascent.accepted
        )
        days, hazards = self._likelihood.breslow_hazard(weights)
        fit_summary = {
            "status": self._ascent.outcome,
            "rows": self._sample.rows,
            "events": int(self._likelihood.events.sum()),
            "omitted": {
                covariates.names[idx]: reason for idx, reason in self._omitted.items()
            },
            "passes": self._ascent.passes,
            "log_likelihood": self._log_likelihood,
        }
        offset = float(self._sample.mean @ self.coefficients)
        coefficients = self._per_covariate(self._ascent.trial / self._deviation)
        return CoxModel(
            covariates,
            coefficients,
            days.tolist(),
            hazards.tolist(),
            offset,
            fit=fit_summary,
            **self._diagnostics,
        )

    def _per_covariate(self, estimates: np.ndarray) -> list[float | None]:
        values_by_index = {
            idx: value
            for idx, value in zip(self._kept, estimates.tolist(), strict=True)
            if np.isfinite(value)
        }
        return [values_by_index.get(idx) for idx in range(len(self._sample.mean))]

"""Cox partial likelihood with Efron's tie correction, computed from per-outcome sums.

Consider a duration with d events of total weight D, where the rows surviving past it have total weight S. It
contributes the terms log(S + u*D) for u = 1/d, 2/d, ..., 1 (Efron 1977, JASA 72). Two optimisations keep this cheap:

* The sum over u uses Gauss quadrature, exact to rounding error, so a day with a billion
  repurchases needs only a few hundred terms.
* Second moments are accumulated in a single matrix, with each row weighted by its outcome's *exposure*:
  the sum of 1 / (S + u*D) over the terms in which it is at risk.

Exposures are known only after a pass, so each pass uses those from the previous one. This affects only
the within-outcome covariance in the information matrix, and the error shrinks as the fit converges.
The likelihood and its gradient, and therefore the optimum, are exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from tripcadence.models.newton import Evaluation

_NODES_PER_PANEL = 10
_MIN_WEIGHT = 1e-290


@dataclass(frozen=True)
class CoxEvaluation(Evaluation):
    """An `Evaluation` with each outcome's exposure and the sum of its events' Schoenfeld residuals."""

    exposures: np.ndarray
    residuals: np.ndarray


class EfronLikelihood:
    """Partial likelihood of one row set, given its outcomes and their unweighted first-moment sums (`first`)."""

    def __init__(
        self, outcomes: np.ndarray, counts: np.ndarray, first: np.ndarray
    ) -> None:
        self.outcomes = outcomes
        self.events = np.where(outcomes % 2 == 0, counts, 0)
        self._event_covariates = np.where(self.events[:, None] > 0, first[:, 1:], 0)
        quadrature_rules = [tie_rule(int(events)) for events in self.events]
        self._owner = np.repeat(
            np.arange(len(quadrature_rules)),
            [len(nodes) for nodes, _ in quadrature_rules],
        )
        self._nodes, self._weights = (
            np.concatenate(part) for part in zip(*quadrature_rules, strict=True)
        )

    def evaluate(
        self,
        beta: np.ndarray,
        first: np.ndarray,
        second: np.ndarray,
        prev_exposures: np.ndarray,
    ) -> CoxEvaluation:
        """Evaluate the likelihood at `beta`, using the sums from a pass that weighted `second` by `prev_exposures`."""
        survivor_sums = np.vstack(
            [_reverse_cumsum(first)[1:], np.zeros(first.shape[1])]
        )
        risk = survivor_sums[self._owner, 0] + self._nodes * first[self._owner, 0]

        def sum_terms(node_power: int, risk_power: int) -> np.ndarray:
            terms = self._weights * self._nodes**node_power / risk**risk_power
            return np.bincount(self._owner, terms, len(first)).astype(float)

        exposures = np.append(0.0, np.cumsum(sum_terms(0, 1))[:-1]) + sum_terms(1, 1)
        log_likelihood = self._event_covariates.sum(
            axis=0
        ) @ beta - self._weights @ np.log(risk)
        outcome_weights = first[:, 0]
        outcome_moments = first[:, 1:]
        survivor_moments = survivor_sums[:, 1:]
        residuals = (
            self._event_covariates
            - (
                survivor_moments.T * sum_terms(0, 1)
                + outcome_moments.T * sum_terms(1, 1)
            ).T
        )

        scale_factor = self.events.sum() / max(
            prev_exposures @ outcome_weights, np.finfo(float).tiny
        )
        # Reweight the part of `second` explained by the per-outcome means to use the current exposures.
        exposure_delta = exposures - scale_factor * prev_exposures
        correction = np.divide(
            exposure_delta,
            outcome_weights,
            np.zeros(len(outcome_weights)),
            where=outcome_weights > _MIN_WEIGHT,
        )
        cross_term = (survivor_moments.T * sum_terms(1, 2)) @ outcome_moments
        information = (
            scale_factor * second[1:, 1:]
            + (outcome_moments.T * (correction - sum_terms(2, 2))) @ outcome_moments
            - (survivor_moments.T * sum_terms(0, 2)) @ survivor_moments
            - cross_term
            - cross_term.T
        )
        return CoxEvaluation(
            log_likelihood, residuals.sum(axis=0), information, exposures, residuals
        )

    def drift_scores(self, residuals: np.ndarray, covariance: np.ndarray) -> np.ndarray:
        """Test each covariate's scaled Schoenfeld residuals for a trend over event rank (Grambsch and Therneau 1994)."""
        total_events = self.events.sum()
        centred_rank = np.cumsum(self.events) - self.events / 2 - total_events / 2
        return (
            covariance
            @ (centred_rank @ residuals)
            * np.sqrt(
                total_events / (np.diag(covariance) * (self.events @ centred_rank**2))
            )
        )

    def breslow_hazard(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct durations and the cumulative baseline hazard at each, given per-outcome weights."""
        increments = np.divide(
            self.events,
            _reverse_cumsum(weights),
            np.zeros(len(weights)),
            where=self.events > 0,
        )
        days, first_indices = np.unique(self.outcomes // 2, return_index=True)
        return days, np.cumsum(increments)[first_indices]


@lru_cache(maxsize=4096)
def tie_rule(events: int) -> tuple[np.ndarray, np.ndarray]:
    """Return quadrature nodes and weights approximating a sum over u = 1/d, ..., 1, where d is `events`.

    The terms are singular only at u <= 0, so panels that double in length are all equally smooth.
    """
    nodes, weights = [np.empty(0)], [np.empty(0)]
    for panel in range(events.bit_length()):
        start = 2**panel
        offsets, panel_weights = _gauss_sum_rule(min(start, events - start + 1))
        nodes.append((start + offsets) / events)
        weights.append(panel_weights)
    return np.concatenate(nodes), np.concatenate(weights)


@lru_cache(maxsize=4096)
def _gauss_sum_rule(points: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gauss rule for a sum over 0, ..., points - 1, using discrete Chebyshev polynomials (Golub-Welsch)."""
    if points <= _NODES_PER_PANEL:
        return np.arange(points, dtype=float), np.ones(points)
    degree = np.arange(1.0, _NODES_PER_PANEL)
    recurrence = np.sqrt(
        degree**2 * (float(points) ** 2 - degree**2) / (16 * degree**2 - 4)
    )
    nodes, eigenvectors = np.linalg.eigh(np.diag(recurrence, -1))
    return nodes + (points - 1) / 2, points * eigenvectors[0] ** 2


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    """Return cumulative sums from the last row to the first."""
    return np.cumsum(values[::-1], axis=0)[::-1]

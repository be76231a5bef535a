"""Newton's method for maximising concave objectives, with one iteration per data pass.

The caller evaluates the objective, so several fits can share each pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CONVERGED = "converged"
NO_ROWS = "no rows to fit"
NO_FINITE_OPTIMUM = "did not converge: the likelihood has no single finite optimum"
OVERFLOW = "did not converge: the inputs are too large to compute with"
MAX_PASSES_EXCEEDED = "did not converge within the allowed passes"

MAX_PASSES = 100

# Convergence is superlinear, so the error remaining after a step this small is much smaller than the step.
_STEP_TOLERANCE = 1e-6
# A step's gain is its squared length in standard errors; gains below this threshold are rounding noise.
_GAIN_TOLERANCE = 1e-16
# A long step with negligible gain indicates that a coefficient is diverging to infinity.
_LONG_STEP, _NEGLIGIBLE_GAIN = 1e-2, 1e-8


@dataclass(frozen=True)
class Evaluation:
    """The objective value, gradient and information matrix (negative Hessian) at one point."""

    value: float
    gradient: np.ndarray
    information: np.ndarray

    @property
    def finite(self) -> bool:
        return all(
            np.isfinite(part).all()
            for part in (self.value, self.gradient, self.information)
        )

    def penalized(
        self, params: np.ndarray, penalties: np.ndarray, basis: np.ndarray | None = None
    ) -> Evaluation:
        """Subtract the L2 penalty `penalties @ weights**2 / 2` from the objective.

        The weights are `params`, or `basis @ params` if a basis is given.
        """
        if basis is None:
            weights = params
            l2_grad = penalties * params
            l2_hess = np.diag(penalties)
        else:
            weights = basis @ params
            l2_grad = basis.T @ (penalties * weights)
            l2_hess = (basis.T * penalties) @ basis
        return Evaluation(
            self.value - penalties @ weights**2 / 2,
            self.gradient - l2_grad,
            self.information + l2_hess,
        )

    def newton_step(self, min_curvature: float) -> tuple[np.ndarray, bool]:
        """Return the step to the maximum of the local quadratic approximation, and whether it is unique.

        Eigenvalues below the rounding tolerance are clamped to it, so no direction is dropped.
        """
        scale = np.sqrt(np.maximum(np.diag(self.information), min_curvature))
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.information / np.outer(scale, scale)
        )
        tolerance = len(scale) * np.finfo(float).eps
        step = eigenvectors @ (
            eigenvectors.T
            @ (self.gradient / scale)
            / np.maximum(eigenvalues, tolerance)
        )
        return step / scale, bool((eigenvalues > tolerance).all())


class NewtonAscent:
    """A Newton solver with backtracking, driven by the caller.

    Evaluate the objective at `trial` and call `advance` until `outcome` is set; `trial` then holds the
    solution. Coordinates should have similar scales, for example by standardising the features.
    Set `has_optimum` if a finite optimum is guaranteed, as with an L2 penalty, so that a flat
    objective is not reported as divergence.
    """

    def __init__(self, size: int, *, has_optimum: bool = False) -> None:
        self._has_optimum = has_optimum
        self.trial = np.zeros(size)
        self.accepted = self.trial
        self.outcome: str | None = None
        self.passes = 0
        self._value = -np.inf

    def advance(self, evaluation: Evaluation) -> bool:
        """Take a Newton step from the trial point, or backtrack towards the last accepted point.

        Returns whether the trial point was accepted.
        """
        self.passes += 1
        is_accepted = evaluation.finite and evaluation.value >= self._value - 1e-11 * (
            1 + abs(self._value)
        )
        if is_accepted:
            self.accepted, self._value = self.trial, evaluation.value
            step, is_unique = evaluation.newton_step(
                np.finfo(float).tiny if self._has_optimum else 1.0
            )
            self.trial = self.accepted + step
            step_sizes = np.abs(step) / (
                np.maximum(np.abs(self.trial), 1) if self._has_optimum else 1
            )
            step_norm = step_sizes.max(initial=0)
            gain = evaluation.gradient @ step
            if self._has_optimum:
                if step_norm < _STEP_TOLERANCE or (
                    step_norm < _LONG_STEP and abs(gain) < _GAIN_TOLERANCE
                ):
                    self.outcome = CONVERGED
            elif step_norm > _LONG_STEP and gain < _NEGLIGIBLE_GAIN:
                self.trial, self.outcome = self.accepted, NO_FINITE_OPTIMUM
            elif step_norm < _STEP_TOLERANCE or abs(gain) < _GAIN_TOLERANCE:
                self.outcome = CONVERGED if is_unique else NO_FINITE_OPTIMUM
        elif self.passes == 1:
            self.outcome = OVERFLOW
        else:
            self.trial = self.accepted + (self.trial - self.accepted) * (
                0.5 if evaluation.finite else 0.1
            )
        if self.outcome is None and self.passes >= MAX_PASSES:
            self.trial, self.outcome = self.accepted, MAX_PASSES_EXCEEDED
        return is_accepted

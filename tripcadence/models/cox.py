"""Fitted Cox proportional hazards model: covariates, scoring expressions and persistence."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence.models.newton import CONVERGED
from tripcadence.operators.encoding import level_index
from tripcadence.schemas import DOUBLE, INT, TEXT, schema_of
from tripcadence.sources import files
from tripcadence.sources.scratch import create_local_dataframe

_COEFFICIENT_SCHEMA = schema_of(
    covariate_no=INT, covariate=TEXT, coefficient=DOUBLE, std_error=DOUBLE, drift=DOUBLE
)


@dataclass(frozen=True)
class Covariates:
    """Model inputs: numeric columns, followed by a one-hot indicator for each listed level of a categorical column."""

    numeric: Sequence[str]
    levels: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [
            *self.numeric,
            *(
                f"{column}_{level}"
                for column, levels in self.levels.items()
                for level in levels
            ),
        ]

    def complete(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null numeric covariate. Indicators are never null."""
        return df.dropna(subset=list(self.numeric))

    def level_numbers(self) -> list[Column]:
        """Return the 1-based level index for each categorical column, or 0 for an unlisted level."""
        return [
            level_index(F.col(column), levels) for column, levels in self.levels.items()
        ]


@dataclass(frozen=True)
class CoxModel:
    """P(event within t days) = 1 - exp(-H(t) * exp(score)), where score = dot(x, coefficients) - offset.

    H linearly interpolates `hazards` at `days` and is constant outside that range. Covariates omitted
    from the fit have a coefficient of None. A drift score is standard normal under the proportional hazards
    assumption that the covariate's effect is constant over time. `fit` holds the fit status and statistics.
    """

    covariates: Covariates
    coefficients: Sequence[float | None]
    days: Sequence[int]
    hazards: Sequence[float]
    offset: float = 0.0
    std_errors: Sequence[float | None] | None = None
    drift_scores: Sequence[float | None] | None = None
    fit: Mapping[str, Any] = field(default_factory=dict)

    @property
    def converged(self) -> bool:
        return self.fit.get("status") == CONVERGED

    def score(self) -> Column:
        """Return each row's log relative risk, or null if any numeric covariate is null."""
        weights = iter(coefficient or 0.0 for coefficient in self.coefficients)
        terms = [
            f"{next(weights)!r}D * `{column}`" for column in self.covariates.numeric
        ]
        score = F.expr(" + ".join([*terms, f"{-self.offset!r}D"]))
        for levels, index_col in zip(
            self.covariates.levels.values(),
            self.covariates.level_numbers(),
            strict=True,
        ):
            level_weights_sql = ", ".join(
                ["0D", *(f"{next(weights)!r}D" for _ in levels)]
            )
            score += F.get(F.expr(f"array({level_weights_sql})"), index_col)
        return score

    def hazard_at(self, days: float | np.ndarray) -> float | np.ndarray:
        """Return the cumulative baseline hazard H at `days`."""
        return np.interp(days, self.days or [0], self.hazards or [0.0])

    def probability(self, horizon: float, score: Column | None = None) -> Column:
        """Return the event probability within `horizon` days, from the covariates or a precomputed `score`."""
        return event_probability(
            F.lit(float(self.hazard_at(horizon))),
            self.score() if score is None else score,
        )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per covariate, numbered from 1, with its coefficient, standard error and drift score."""
        names = self.covariates.names
        nulls = [None] * len(names)
        columns = (
            names,
            self.coefficients,
            self.std_errors or nulls,
            self.drift_scores or nulls,
        )
        return create_local_dataframe(
            spark,
            zip(range(1, len(names) + 1), *columns, strict=True),
            _COEFFICIENT_SCHEMA,
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        files.write_json(spark, f"{model_dir}/cox_model.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> CoxModel:
        model_dict = files.read_json(spark, f"{model_dir}/cox_model.json")
        return cls(Covariates(**model_dict.pop("covariates")), **model_dict)


def event_probability(hazard: Column, score: Column) -> Column:
    """Return 1 - exp(-hazard * exp(score)), which is exactly 0 for zero hazard even if exp(score) overflows."""
    return F.nanvl(F.abs(F.expm1(-hazard * F.exp(score))), F.lit(0.0))

"""Jobs that apply saved or built-in models to new data without refitting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence.models.cox import Covariates, CoxModel
from tripcadence.operators.life_tables import breslow_hazard
from tripcadence.plans.purchases import (
    NUMBERS,
    TIMELINE_COLUMNS,
    prepare_timed_purchases,
)
from tripcadence.plans.repurchase.customers import probability_column_name
from tripcadence.plans.repurchase.features import customer_survival_rows
from tripcadence.sources.csv_files import write_csv
from tripcadence.sources.scratch import materialize, resolve_output_folder
from tripcadence.sources.tables import Source, read_table

# Small default model for scoring until one has been fitted on a deployment's own data.
STARTER_MODEL = CoxModel(
    Covariates(
        numeric=[
            "amount",
            "tickets",
            "dias_desde_ultima",
            "compras_ate_agora",
            "compra_fds",
        ],
        levels={"nome_categoria": ["VIP"]},
    ),
    coefficients=[-0.0002, -0.05, -0.002, 0.00001, -0.1, 0.6],
    days=[0, 7, 45, 365],
    hazards=[0.2, 0.5, 1.1, 2.0],
)

# The starter model's coefficients, with a baseline hazard calibrated for the 30-day horizon only.
THIRTY_DAY_MODEL = replace(STARTER_MODEL, days=[30], hazards=[0.85])

# Coefficients for purchase timing features only, with no baseline hazard.
TIMING_MODEL = CoxModel(
    Covariates(["dias_desde_ultima", "compra_fds", "compra_mes"]),
    coefficients=[-0.004, -0.05, -0.01],
    days=[],
    hazards=[],
)


def load_or_create_model(
    spark: SparkSession, model: str | None, default: CoxModel, output: str
) -> CoxModel:
    """Load the model from the folder `model`. If it is None, save `default` to `<output>/scoring_model` and load that."""
    if model is None:
        model = f"{output}/scoring_model"
        default.save(spark, model)
    return CoxModel.load(spark, model)


def score_with_saved_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model: str | None = None,
    horizons: Sequence[int] = (7, 30, 90),
) -> DataFrame:
    """Score every purchase with complete covariates at each horizon using a saved model, and write the scores to CSV.

    `model` is a model folder, such as one written by `customer_cox_coefficients`. Defaults to `STARTER_MODEL`.
    """
    output = resolve_output_folder(spark, output)
    cox_model = load_or_create_model(spark, model, STARTER_MODEL, output)
    scores = _complete_rows(spark, source, cox_model).select(
        "row_seq", "email_cliente", cox_model.score().alias("score")
    )
    probabilities = {
        probability_column_name(horizon): cox_model.probability(horizon, F.col("score"))
        for horizon in horizons
    }
    scored = materialize(scores).withColumns(probabilities).drop("score")
    write_csv(scored, output, "purchase_scores")
    return scored


def baseline_hazard(
    spark: SparkSession, source: Source, *, model: str | None = None
) -> DataFrame:
    """Compute Breslow's cumulative baseline hazard for fixed coefficients, to recalibrate a model without refitting.

    `model` is the folder of a saved customer model. Defaults to `TIMING_MODEL`.
    """
    cox_model = CoxModel.load(spark, model) if model else TIMING_MODEL
    hazard_table = breslow_hazard(
        _complete_rows(spark, source, cox_model),
        "tempo_prox",
        "evento",
        F.exp(cox_model.score()),
    )
    return hazard_table.withColumnRenamed("events", "repurchases")


def _complete_rows(spark: SparkSession, source: Source, model: CoxModel) -> DataFrame:
    columns = [*TIMELINE_COLUMNS, *NUMBERS.values(), *model.covariates.levels]
    export = read_table(spark, source, "travel_export", columns)
    return model.covariates.complete(
        customer_survival_rows(prepare_timed_purchases(export))
    )

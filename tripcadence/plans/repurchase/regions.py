"""Per-region Cox models for comparing repurchase drivers across regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence.models.cox import Covariates
from tripcadence.models.cox_fit import CoxTask, fit_cox_models
from tripcadence.operators.encoding import distinct_levels, level_index
from tripcadence.plans.purchases import (
    NUMBERS,
    TIMELINE_COLUMNS,
    prepare_timed_purchases,
)
from tripcadence.plans.repurchase.features import (
    PURCHASE_FEATURES,
    customer_survival_rows,
    outcome,
)
from tripcadence.plans.repurchase.routes import RIDGE_PENALTY
from tripcadence.schemas import BIGINT, DOUBLE, INT, TEXT, schema_of
from tripcadence.sources.files import write_report
from tripcadence.sources.scratch import (
    materialize,
    resolve_output_folder,
    create_local_dataframe,
)
from tripcadence.sources.tables import Source, read_table

_REGION_COLUMN = "regiao_ida_origem"


def cox_models_by_region(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Fit one ridge Cox repurchase model per origin region, and return the coefficients.

    Customer histories are computed across regions. Each pass over the data updates all models, so
    even the largest region is distributed across the whole cluster.
    """
    export = read_table(
        spark,
        source,
        "travel_export",
        [*TIMELINE_COLUMNS, *NUMBERS.values(), _REGION_COLUMN],
    )
    rows = customer_survival_rows(prepare_timed_purchases(export)).select(
        *PURCHASE_FEATURES, _REGION_COLUMN, "tempo_prox", "evento"
    )
    rows = materialize(rows.dropna())
    regions = distinct_levels(rows.filter("evento = 1"), [_REGION_COLUMN])[
        _REGION_COLUMN
    ]
    tasks = {
        region: CoxTask(penalty, groups=(group_id,))
        for group_id, region in enumerate(regions, 1)
    }
    region_index = level_index(F.col(_REGION_COLUMN), regions)
    models = fit_cox_models(
        rows, Covariates(PURCHASE_FEATURES), outcome(), region_index, tasks
    )

    fit_stats = {region: model.fit for region, model in models.items()}
    write_report(
        spark,
        resolve_output_folder(spark, output),
        "cox_models_by_region",
        fits=fit_stats,
    )
    coefficients = [
        (region, covariate_no, model.fit["rows"], coefficient)
        for region, model in models.items()
        for covariate_no, coefficient in enumerate(model.coefficients, 1)
    ]
    return create_local_dataframe(
        spark,
        coefficients,
        schema_of(
            regiao_ida_origem=TEXT,
            covariate_no=INT,
            model_rows=BIGINT,
            coefficient=DOUBLE,
        ),
    )

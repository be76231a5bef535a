"""Customer-level repurchase model.

Fits an unpenalised Cox model of the days from a purchase to the same customer's next one. First
purchases have no history features, so customers with a single purchase get no prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcadence.functions.draws import DEFAULT_SEED
from tripcadence.models.cox import Covariates, CoxModel, event_probability
from tripcadence.models.cox_fit import fit_cox
from tripcadence.operators.encoding import indicator_levels
from tripcadence.operators.skew import skew_aware_join
from tripcadence.plans.purchases import (
    NUMBERS,
    TIMELINE_COLUMNS,
    max_purchase_timestamp,
    prepare_timed_purchases,
)
from tripcadence.plans.repurchase.encodings import CATEGORIES
from tripcadence.plans.repurchase.features import (
    PURCHASE_FEATURES,
    customer_survival_rows,
    outcome,
)
from tripcadence.plans.repurchase.sampling import run_on_sample
from tripcadence.schemas import BIGINT, DOUBLE, schema_of
from tripcadence.session import run_in_parallel
from tripcadence.sources.csv_files import write_csv
from tripcadence.sources.files import write_report
from tripcadence.sources.scratch import (
    COMPACT_CODEC,
    drop_materialized,
    materialize,
    resolve_output_folder,
    create_local_dataframe,
)
from tripcadence.sources.tables import Source, read_table

HORIZON_DAYS = 30
TOP_PURCHASES = 10
_INPUT_COLUMNS = (*TIMELINE_COLUMNS, *NUMBERS.values(), *CATEGORIES)


def probability_column_name(horizon: int) -> str:
    """Return the column name for the probability of a purchase within `horizon` days."""
    return f"prob_{horizon}dias"


@dataclass(frozen=True)
class FittedCustomerModel:
    """A fitted Cox model and the materialized table of all survival rows."""

    model: CoxModel
    survival: DataFrame

    @classmethod
    def fit(
        cls,
        purchases: DataFrame,
        *,
        censored_at: Column | None = None,
        diagnostics: bool = False,
    ) -> FittedCustomerModel:
        """Fit on timestamped purchases. Incomplete rows are excluded but still contribute category levels."""
        survival = materialize(
            customer_survival_rows(purchases, censored_at), COMPACT_CODEC
        )
        covariates = Covariates(
            PURCHASE_FEATURES, indicator_levels(survival, CATEGORIES)
        )
        return cls(
            fit_cox(survival, covariates, outcome(), diagnostics=diagnostics), survival
        )

    @property
    def rows(self) -> DataFrame:
        """The survival rows used for training, i.e. those with no missing covariates."""
        return self.model.covariates.complete(self.survival)

    def customer_probabilities(self, horizon: int = HORIZON_DAYS) -> DataFrame:
        """Return each customer's probability of a repurchase within `horizon` days, averaged over their purchases."""
        mean_probability = F.avg(self.model.probability(horizon))
        return self.rows.groupBy("email_cliente").agg(
            mean_probability.alias(probability_column_name(horizon))
        )

    def top_purchases(
        self, count: int = TOP_PURCHASES, horizon: int = HORIZON_DAYS
    ) -> DataFrame:
        """Return the top `count` purchases, ranked by score because probabilities saturate at 1."""
        sort_keys = [F.desc("score"), "row_seq"]
        top_rows = (
            self.rows.withColumn("score", self.model.score())
            .orderBy(*sort_keys)
            .limit(count)
        )
        return top_rows.select(
            F.row_number().over(Window.orderBy(*sort_keys)).alias("score_rank"),
            "row_seq",
            "email_cliente",
            self.model.probability(horizon).alias(probability_column_name(horizon)),
        )


def read_model_input(spark: SparkSession, source: Source) -> DataFrame:
    """Read the export columns required by the customer model."""
    return read_table(spark, source, "travel_export", _INPUT_COLUMNS)


def fit_and_report(
    spark: SparkSession,
    source: Source,
    output: str,
    job_name: str,
    *,
    diagnostics: bool = False,
) -> FittedCustomerModel:
    """Fit on the full export, and report convergence and omitted covariates under `job_name`."""
    fitted = FittedCustomerModel.fit(
        prepare_timed_purchases(read_model_input(spark, source)),
        diagnostics=diagnostics,
    )
    write_report(spark, output, job_name, fit=fitted.model.fit)
    return fitted


def publish_customer_predictions(
    export: DataFrame,
    output: str,
    horizon: int = HORIZON_DAYS,
    sample_fraction: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the model on `export`, and write `customer_repurchase.csv` and a report."""

    def fit_model(sampled: DataFrame) -> FittedCustomerModel:
        return FittedCustomerModel.fit(prepare_timed_purchases(sampled))

    fitted, counts = run_on_sample(
        fit_model, export.select(*_INPUT_COLUMNS), sample_fraction, seed
    )
    predictions, top_purchases = run_in_parallel(
        export.sparkSession,
        lambda: materialize(fitted.customer_probabilities(horizon)),
        lambda: [
            row.asDict()
            for row in fitted.top_purchases(horizon=horizon)
            .drop("email_cliente")
            .collect()
        ],
    )
    drop_materialized(fitted.survival)
    output_df = predictions.withColumnRenamed("email_cliente", "EMAIL_CLIENTE")
    write_csv(output_df, output, "customer_repurchase", row_count=predictions.count())
    write_report(
        export.sparkSession,
        output,
        "customer_repurchase",
        **counts,
        fit=fitted.model.fit,
        top_purchases=top_purchases,
    )
    return predictions


def customer_repurchase(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    horizon: int = HORIZON_DAYS,
    sample_fraction: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish each customer's probability of a repurchase within `horizon` days.

    The probability is averaged over their past purchases; `repurchase_forecast` predicts from the latest one.
    """
    export = read_model_input(spark, source)
    return publish_customer_predictions(
        export, resolve_output_folder(spark, output), horizon, sample_fraction, seed
    )


def customer_cox_coefficients(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fit the customer model, save it as `customer_model`, and return its coefficients with standard errors."""
    output = resolve_output_folder(spark, output)
    model = fit_and_report(
        spark, source, output, "customer_cox_coefficients", diagnostics=True
    ).model
    model.save(spark, f"{output}/customer_model")
    return model.coefficient_table(spark).drop("drift")


def top_scored_purchases(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    count: int = TOP_PURCHASES,
) -> DataFrame:
    """Fit the customer model and return the purchases with the highest repurchase scores."""
    return fit_and_report(
        spark, source, resolve_output_folder(spark, output), "top_scored_purchases"
    ).top_purchases(count)


def expected_repurchasers_by_segment(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the sum of customers' probabilities by the tier and origin region of their last scored purchase."""
    output = resolve_output_folder(spark, output)
    fitted = fit_and_report(spark, source, output, "expected_repurchasers")
    customers = fitted.rows.groupBy("email_cliente").agg(
        F.avg(fitted.model.probability(HORIZON_DAYS)).alias("probability"),
        *(
            F.max_by(name, "compras_ate_agora").alias(name)
            for name in ("nome_categoria", "regiao_ida_origem")
        ),
    )
    segments = customers.groupBy("nome_categoria", "regiao_ida_origem").agg(
        F.count("*").alias("customers"),
        F.sum("probability").alias("expected_repurchasers"),
    )
    segments = materialize(segments)
    write_csv(segments, output, "expected_repurchasers")
    return segments


def repurchase_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Publish each customer's probability of a purchase in the `horizon` days after the data ends.

    Last purchases are right-censored at the latest timestamp in the data, and the forecast is
    conditional on the number of days since the customer's last purchase.
    """
    output = resolve_output_folder(spark, output)
    purchases = prepare_timed_purchases(read_model_input(spark, source))
    fitted = FittedCustomerModel.fit(
        purchases, censored_at=max_purchase_timestamp(purchases)
    )
    model = fitted.model
    days = np.array(fitted.model.days)
    hazard_increments = zip(
        model.days,
        (model.hazard_at(days + horizon) - model.hazard_at(days)).tolist(),
        strict=True,
    )
    hazard_increments = create_local_dataframe(
        spark, hazard_increments, schema_of(tempo_prox=BIGINT, hazard_ahead=DOUBLE)
    )
    forecast = skew_aware_join(
        fitted.rows.filter("evento = 0"),
        hazard_increments,
        ["tempo_prox"],
        spread_by="row_seq",
    ).select(
        "email_cliente",
        F.col("tempo_prox").alias("days_idle"),
        event_probability(F.col("hazard_ahead"), model.score()).alias(
            f"prob_next_{horizon}"
        ),
    )
    write_csv(forecast, output, "repurchase_forecast")
    write_report(spark, output, "repurchase_forecast", fit=model.fit)
    return forecast

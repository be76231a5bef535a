"""The route model, which predicts the route each customer is most likely to repurchase within a horizon.

It is a ridge Cox model of the days from a purchase to the customer's next purchase on the same route.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcadence.functions.draws import DEFAULT_SEED
from tripcadence.models.cox import Covariates, CoxModel
from tripcadence.models.cox_fit import fit_cox
from tripcadence.operators.encoding import (
    RARE_LEVEL,
    Levels,
    most_frequent_levels,
    bucket_rare_levels,
)
from tripcadence.plans.purchases import (
    CITIES,
    NUMBERS,
    TIMELINE_COLUMNS,
    prepare_route_purchases,
)
from tripcadence.plans.repurchase.customers import HORIZON_DAYS, probability_column_name
from tripcadence.plans.repurchase.encodings import (
    CITY_FEATURES,
    MAX_CATEGORY_LEVELS,
    city_statistics,
    with_city_features,
)
from tripcadence.plans.repurchase.features import (
    PURCHASE_FEATURES,
    outcome,
    route_survival_rows,
)
from tripcadence.plans.repurchase.sampling import run_on_sample
from tripcadence.session import run_in_parallel
from tripcadence.sources.csv_files import write_csv
from tripcadence.sources.files import read_json, write_report, write_json
from tripcadence.sources.scratch import (
    COMPACT_CODEC,
    drop_materialized,
    materialize,
    resolve_output_folder,
)
from tripcadence.sources.stored import StoredTable, overwrite_table
from tripcadence.sources.tables import Source, read_table

RIDGE_PENALTY = 0.3
_CATEGORIES = ("genero", "nome_categoria")
_INPUT_COLUMNS = (*TIMELINE_COLUMNS, *NUMBERS.values(), *_CATEGORIES, *CITIES)


@dataclass(frozen=True)
class RouteEncoder:
    """Fitted city and category encodings for the route model.

    `ranked_levels` holds up to one level beyond `MAX_CATEGORY_LEVELS`, to detect whether any level is bucketed as rare.
    """

    cities: DataFrame
    ranked_levels: Levels

    @classmethod
    def learn(cls, survival_rows: DataFrame) -> RouteEncoder:
        """Fit the encoder on all materialized survival rows, including those with missing features."""
        cities, levels = run_in_parallel(
            survival_rows.sparkSession,
            lambda: city_statistics(survival_rows),
            lambda: most_frequent_levels(
                survival_rows, _CATEGORIES, MAX_CATEGORY_LEVELS + 1
            ),
        )
        return cls(cities, levels)

    @property
    def covariates(self) -> Covariates:
        bucketed_levels = {
            column: {
                level if rank < MAX_CATEGORY_LEVELS else RARE_LEVEL
                for rank, level in enumerate(levels)
            }
            for column, levels in self.ranked_levels.items()
        }
        indicators = {
            column: sorted(levels)[1:] for column, levels in bucketed_levels.items()
        }
        return Covariates([*PURCHASE_FEATURES, *CITY_FEATURES], indicators)

    def encode(self, survival_rows: DataFrame) -> DataFrame:
        """Add the city features and bucket rare category levels."""
        bucketed_columns = {
            name: bucket_rare_levels(F.col(name), levels[:MAX_CATEGORY_LEVELS])
            for name, levels in self.ranked_levels.items()
        }
        return with_city_features(survival_rows, self.cities).withColumns(
            bucketed_columns
        )

    def save(self, folder: str) -> None:
        overwrite_table(self.cities, folder, "cities")
        write_json(
            self.cities.sparkSession, f"{folder}/ranked_levels.json", self.ranked_levels
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RouteEncoder:
        return cls(
            StoredTable.open(spark, f"{folder}/cities").read(),
            read_json(spark, f"{folder}/ranked_levels.json"),
        )


def read_route_input(spark: SparkSession, source: Source) -> DataFrame:
    """Read the export columns required by the route model."""
    return read_table(spark, source, "travel_export", _INPUT_COLUMNS)


def route_training_rows(purchases: DataFrame) -> tuple[DataFrame, RouteEncoder]:
    """Return the encoded survival rows with no missing purchase features, and the encoder fitted on all rows."""
    return _fit_and_encode(materialize(route_survival_rows(purchases)))


def _fit_and_encode(survival_rows: DataFrame) -> tuple[DataFrame, RouteEncoder]:
    encoder = RouteEncoder.learn(survival_rows)
    return encoder.encode(survival_rows.dropna(subset=PURCHASE_FEATURES)), encoder


def select_best_routes(
    rows: DataFrame, model: CoxModel, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's highest-probability route, breaking ties by route order.

    Spark prunes each partition to the top row per customer before the window's shuffle.
    """
    rank = F.row_number().over(
        Window.partitionBy("email_cliente").orderBy(
            F.desc("probability"), "compras_ate_agora"
        )
    )
    best_routes = (
        rows.withColumn("probability", model.probability(horizon))
        .withColumn("rank", rank)
        .filter("rank = 1")
    )
    probability = (
        F.col("probability").cast("float").alias(probability_column_name(horizon))
    )
    return best_routes.select("email_cliente", "origem", "destino", probability)


def fit_and_predict(
    purchases: DataFrame, penalty: float, horizon: int
) -> tuple[DataFrame, CoxModel]:
    """Fit the model on route purchases, and return each customer's most probable route and the fitted model."""
    # After the history features are computed, `row_seq` is only used to distribute rows across tasks, so a hash suffices.
    survival_rows = (
        route_survival_rows(purchases)
        .withColumn("row_seq", F.hash("row_seq"))
        .drop("purchase_ts")
    )
    survival_rows = materialize(survival_rows, COMPACT_CODEC)
    rows, encoder = _fit_and_encode(survival_rows)
    model = fit_cox(rows, encoder.covariates, outcome(), penalty=penalty)
    predictions = materialize(select_best_routes(rows, model, horizon))
    drop_materialized(survival_rows)
    return predictions, model


def publish_route_predictions(
    export: DataFrame,
    output: str,
    horizon: int = HORIZON_DAYS,
    penalty: float = RIDGE_PENALTY,
    sample_fraction: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the model on an export, and write a report and `route_repurchase.csv`, sorted by descending probability."""

    def predict(sampled_export: DataFrame) -> tuple[DataFrame, CoxModel]:
        return fit_and_predict(
            prepare_route_purchases(sampled_export), penalty, horizon
        )

    (predictions, model), counts = run_on_sample(
        predict, export.select(*_INPUT_COLUMNS), sample_fraction, seed
    )
    sorted_predictions = predictions.orderBy(
        F.desc(probability_column_name(horizon)), "email_cliente"
    )
    csv_rows = sorted_predictions.toDF(
        "EMAIL_CLIENTE", "ORIGEM", "DESTINO", probability_column_name(horizon)
    )
    write_csv(csv_rows, output, "route_repurchase", row_count=predictions.count())
    write_report(
        export.sparkSession, output, "route_repurchase", **counts, fit=model.fit
    )
    return predictions


def route_repurchase(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    horizon: int = HORIZON_DAYS,
    penalty: float = RIDGE_PENALTY,
    sample_fraction: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish the route that each customer is most likely to repurchase within the horizon."""
    export = read_route_input(spark, source)
    return publish_route_predictions(
        export,
        resolve_output_folder(spark, output),
        horizon,
        penalty,
        sample_fraction,
        seed,
    )


def route_cox_coefficients(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Fit the route model, save it with its encoder as `route_model`, and return its coefficients."""
    output = resolve_output_folder(spark, output)
    rows, encoder = route_training_rows(
        prepare_route_purchases(read_route_input(spark, source))
    )
    model, _ = run_in_parallel(
        spark,
        lambda: fit_cox(rows, encoder.covariates, outcome(), penalty=penalty),
        lambda: encoder.save(f"{output}/route_model"),
    )
    model.save(spark, f"{output}/route_model")
    write_report(spark, output, "route_cox_coefficients", fit=model.fit)
    return model.coefficient_table(spark).drop("std_error", "drift")

"""Compact tables of the repurchase models' training data, for inspection or for training other models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence.operators.encoding import Vocabulary
from tripcadence.plans.purchases import prepare_route_purchases, prepare_timed_purchases
from tripcadence.plans.repurchase.customers import read_model_input
from tripcadence.plans.repurchase.encodings import CATEGORIES
from tripcadence.plans.repurchase.features import (
    PURCHASE_FEATURES,
    customer_survival_rows,
)
from tripcadence.plans.repurchase.routes import read_route_input, route_training_rows
from tripcadence.schemas import BIGINT, TEXT, schema_of
from tripcadence.sources.scratch import resolve_output_folder, create_local_dataframe
from tripcadence.sources.stored import overwrite_table
from tripcadence.sources.tables import Source


def customer_training_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the customer model's complete training rows and the vocabulary for their one-hot `flags` column."""
    purchases = prepare_timed_purchases(read_model_input(spark, source))
    output = resolve_output_folder(spark, output)
    vocabulary = Vocabulary.learn(
        purchases, CATEGORIES, output, "customer_training_levels"
    )
    rows = customer_survival_rows(purchases).dropna(subset=PURCHASE_FEATURES)
    return overwrite_table(
        _downcast_features(rows, PURCHASE_FEATURES, vocabulary),
        output,
        "customer_training",
    )


def route_training_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the route model's complete, encoded training rows and the vocabulary for their one-hot `flags` column."""
    rows, encoder = route_training_rows(
        prepare_route_purchases(read_route_input(spark, source))
    )
    covariates = encoder.covariates
    output = resolve_output_folder(spark, output)
    levels = [
        (name, level, index)
        for name, column_levels in covariates.levels.items()
        for index, level in enumerate(column_levels, 1)
    ]
    levels = create_local_dataframe(
        spark, levels, schema_of(column_name=TEXT, value=TEXT, number=BIGINT)
    )
    vocabulary = Vocabulary.of(
        overwrite_table(levels, output, "route_training_levels"),
        list(covariates.levels),
    )
    return overwrite_table(
        _downcast_features(rows, covariates.numeric, vocabulary),
        output,
        "route_training",
    )


def _downcast_features(
    rows: DataFrame, numeric_columns: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Cast numeric features to 32-bit floats and pack the indicators into one byte array, so the schema is fixed."""
    return vocabulary.encode(rows, spread_by="row_seq").select(
        "row_seq",
        "email_cliente",
        "tempo_prox",
        "evento",
        *(F.col(column).cast("float") for column in numeric_columns),
        F.col("flags").cast("array<tinyint>"),
    )

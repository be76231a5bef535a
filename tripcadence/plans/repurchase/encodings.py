"""City and category encodings used by the repurchase models, exposed as standalone jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence.operators import encoding
from tripcadence.plans.purchases import (
    CITIES,
    NUMBERS,
    TIMELINE_COLUMNS,
    prepare_route_purchases,
)
from tripcadence.sources.files import write_json
from tripcadence.sources.scratch import resolve_output_folder
from tripcadence.sources.tables import Source, read_table

CATEGORIES = ("genero", "nome_categoria", "regiao_ida_origem", "regiao_ida_destino")
MAX_CATEGORY_LEVELS = 10
CITY_FEATURES = (
    "origem_freq",
    "destino_freq",
    "origem_ticket_mean",
    "destino_ticket_mean",
)

_BUCKETED_COLUMNS = {
    "genero": "genero_cap",
    "nome_categoria": "nome_categoria_cap",
    "cidade_ida_destino": "destino_cap",
}


def city_statistics(purchases: DataFrame) -> DataFrame:
    """Compute the relative frequency and mean amount of each origin and destination among route purchases."""
    return encoding.level_statistics(purchases, list(CITIES.values()), "amount")


def with_city_features(purchases: DataFrame, statistics: DataFrame) -> DataFrame:
    """Add the `CITY_FEATURES` columns, defaulting to 0 for null or unseen cities."""
    feature_names = {
        city: (f"{city}_freq", f"{city}_ticket_mean") for city in CITIES.values()
    }
    return encoding.with_level_statistics(
        purchases, statistics, feature_names, spread_by="row_seq"
    )


def city_encodings(spark: SparkSession, source: Source) -> DataFrame:
    """Encode each purchase's origin and destination by the city's frequency and mean amount."""
    export = read_table(
        spark, source, "travel_export", [*TIMELINE_COLUMNS, NUMBERS["amount"], *CITIES]
    )
    purchases = prepare_route_purchases(export)
    encoded = with_city_features(purchases, city_statistics(purchases))
    return encoded.selectExpr(
        "row_seq", *(f"CAST({name} AS float) AS {name}" for name in CITY_FEATURES)
    )


def cap_rare_categories(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    kept_levels: int = MAX_CATEGORY_LEVELS,
) -> DataFrame:
    """Bucket all but the most frequent genders, tiers and destinations into OTHER, and save the retained levels."""
    export = read_table(spark, source, "travel_export", ["row_seq", *_BUCKETED_COLUMNS])
    top_levels = encoding.most_frequent_levels(
        export, list(_BUCKETED_COLUMNS), kept_levels
    )
    write_json(
        spark, f"{resolve_output_folder(spark, output)}/kept_levels.json", top_levels
    )
    bucketed = (
        encoding.bucket_rare_levels(F.col(column), top_levels[column]).alias(name)
        for column, name in _BUCKETED_COLUMNS.items()
    )
    return export.select("row_seq", *bucketed)


def one_hot_categories(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """One-hot encode gender, tier and both regions, dropping each column's first level, and save the vocabulary."""
    export = read_table(spark, source, "travel_export", ["row_seq", *CATEGORIES])
    vocabulary = encoding.Vocabulary.learn(
        export, CATEGORIES, resolve_output_folder(spark, output), "indicator_levels"
    )
    return vocabulary.encode(export, spread_by="row_seq").select(
        "row_seq", "flags", "active_names"
    )

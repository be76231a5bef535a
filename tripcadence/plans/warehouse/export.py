"""Denormalize the star schema into the travel export consumed by the predictors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence import schemas
from tripcadence.operators.skew import fits_broadcast, skew_aware_join
from tripcadence.sources.csv_files import write_csv
from tripcadence.sources.scratch import (
    COMPACT_CODEC,
    materialize,
    resolve_output_folder,
)
from tripcadence.sources.tables import Source, read_table, read_tables

EXPORT_COLUMNS = ("id_compra", *schemas.TRAVEL_EXPORT.names[1:])

# The four roles of the location dimension, and the attributes exported for each.
_ROLE_ATTRIBUTES = {
    "ida_origem": ("regiao", "cidade", "estado"),
    "ida_destino": ("regiao", "cidade", "estado"),
    "retorno_origem": ("estado",),
    "retorno_destino": ("estado",),
}


@dataclass(frozen=True)
class ExportDimensions:
    """The dimension tables joined to the facts to build the export."""

    customers: DataFrame
    tiers: DataFrame
    locations: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source: Source) -> ExportDimensions:
        return cls(
            *read_tables(
                spark,
                source,
                ["dim_cliente", "dim_categoria_cliente", "dim_localidade"],
            ).values()
        )

    def flatten(self, facts: DataFrame, *, reused: bool = False) -> DataFrame:
        """Return one export row per fact. Null or unmatched foreign keys yield null attributes.

        If `reused` is set, joins that shuffle the facts are materialized eagerly so later actions don't recompute them.
        """
        df = facts
        customers = self.customers.select(
            "id_cliente", "email_cliente", "genero", "data_cadastro", "id_categoria"
        )
        # Join locations first: their attributes are shorter than their ids, which shrinks any later shuffle.
        # If they can be broadcast, shuffle only their surrogate keys and join the attributes afterwards.
        use_surrogate = fits_broadcast(self.locations) and not fits_broadcast(customers)
        for role, attributes in _ROLE_ATTRIBUTES.items():
            locations, columns = (
                (self._numbered_locations, ["number"])
                if use_surrogate
                else (self.locations, attributes)
            )
            role_df = _alias_for_role(locations, role, "id_localidade", *columns)
            df = skew_aware_join(
                df,
                role_df,
                [f"id_localidade_{role}"],
                spread_by="id_compra",
                keys_from=facts,
            )
        df = skew_aware_join(
            df, customers, ["id_cliente"], spread_by="id_compra", keys_from=facts
        )
        if reused and not (
            fits_broadcast(self.locations) and fits_broadcast(customers)
        ):
            df = materialize(df.drop(*schemas.FOREIGN_KEYS["fato_compra"]))
        if use_surrogate:
            for role, attributes in _ROLE_ATTRIBUTES.items():
                role_df = _alias_for_role(
                    self._numbered_locations, role, "number", *attributes
                )
                df = df.join(F.broadcast(role_df), f"number_{role}", "left")
        customer_facts = facts.join(customers, "id_cliente", "left")
        df = skew_aware_join(
            df,
            self.tiers,
            ["id_categoria"],
            spread_by="id_compra",
            keys_from=customer_facts,
        )
        return df.select(*EXPORT_COLUMNS)

    @cached_property
    def _numbered_locations(self) -> DataFrame:
        """Locations with a surrogate key `number`, materialized so the keys stay stable across retries."""
        return materialize(
            self.locations.withColumn("number", F.monotonically_increasing_id()),
            COMPACT_CODEC,
        )


def _alias_for_role(locations: DataFrame, role: str, *columns: str) -> DataFrame:
    return locations.selectExpr(*(f"{column} AS {column}_{role}" for column in columns))


def to_predictor_input(export_df: DataFrame) -> DataFrame:
    """Cast the export to the string columns the predictors expect, with `id_compra` as the ordering key `row_seq`."""
    cast_exprs = (f"CAST({name} AS string) AS {name}" for name in EXPORT_COLUMNS[1:])
    return export_df.selectExpr("id_compra AS row_seq", *cast_exprs)


def write_export(
    export_df: DataFrame, output: str, row_count: int, *, fast_gzip: bool = False
) -> None:
    """Write an export of `row_count` rows to `travel_export.csv`, with an upper-case header."""
    headers = {name: name.upper() for name in EXPORT_COLUMNS}
    write_csv(
        export_df,
        output,
        "travel_export",
        headers,
        row_count=row_count,
        fast_gzip=fast_gzip,
    )


def build_travel_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Denormalize the star schema to one row per purchase and write it as CSV for the predictors."""
    facts = read_table(spark, source, "fato_compra")
    export_df = ExportDimensions.read(spark, source).flatten(facts, reused=True)
    write_export(
        export_df, resolve_output_folder(spark, output), facts.count(), fast_gzip=True
    )
    return export_df

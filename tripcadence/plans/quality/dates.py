"""Finding the dates that the predictors would have to treat as missing."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence.functions.parsing import parse_date, parse_day_first_date
from tripcadence.operators.encoding import unpivot_columns
from tripcadence.sources.tables import Source, read_table

EXPORT_DATES = ("data_compra", "data_cadastro")


class InvalidDatesError(ValueError):
    """A strict run met text that is not a date."""


def invalid_dates(export: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per non-null purchase, sign-up or event date that is not a real day in its format."""
    return _find_unparseable_values(
        "travel_export", export, EXPORT_DATES, parse_date
    ).union(
        _find_unparseable_values(
            "event_calendar", calendar, ["data_evento"], parse_day_first_date
        )
    )


def count_invalid_dates(findings: DataFrame, *, strict: bool) -> dict[str, int]:
    """The number of findings per column; with `strict`, any finding stops the run."""
    counts = dict(findings.groupBy("column_name").count().collect())
    if strict and counts:
        raise InvalidDatesError(f"Invalid dates per column: {counts}")
    return counts


def check_strict_dates(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """List the invalid dates of the export and the calendar; with `strict`, fail if there is any."""
    export = read_table(spark, source, "travel_export", ["row_seq", *EXPORT_DATES])
    findings = invalid_dates(export, read_table(spark, source, "event_calendar"))
    if strict:
        count_invalid_dates(findings, strict=True)
    return findings


def _find_unparseable_values(
    name: str,
    rows: DataFrame,
    columns: Sequence[str],
    parse: Callable[[Column], Column],
) -> DataFrame:
    fields = unpivot_columns(rows, columns, ["row_seq"]).filter(
        F.isnotnull("value") & parse(F.col("value")).isNull()
    )
    return fields.selectExpr(
        f"'{name}' AS table_name", "row_seq", "column_name", "value AS raw_value"
    )

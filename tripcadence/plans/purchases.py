"""Parse the travel export's raw string columns into typed purchase data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcadence.functions.parsing import parse_date, parse_number, parse_timestamp

# Export columns needed to order each customer's purchases chronologically.
TIMELINE_COLUMNS = ("row_seq", "email_cliente", "data_compra", "hora_compra")

# Maps each parsed numeric column to its raw export column.
NUMBERS = {"amount": "valor_total_passagem", "tickets": "quantidade_passagens"}

CITIES = {"cidade_ida_origem": "origem", "cidade_ida_destino": "destino"}


def with_numeric_columns(export: DataFrame) -> DataFrame:
    """Replace the raw amount and ticket columns, where present, with the double columns `amount` and `tickets`."""
    parsed = {
        name: parse_number(F.col(raw_name))
        for name, raw_name in NUMBERS.items()
        if raw_name in export.columns
    }
    return export.withColumns(parsed).drop(*NUMBERS.values())


def purchase_date() -> Column:
    """Return the parsed purchase date, or null if it is invalid."""
    return parse_date(F.col("data_compra"))


def purchase_timestamp(*, default_to_midnight: bool = False) -> Column:
    """Return the parsed purchase timestamp, or null if the date or time is invalid."""
    return parse_timestamp(
        F.col("data_compra"),
        F.col("hora_compra"),
        default_to_midnight=default_to_midnight,
    )


def prepare_timed_purchases(
    export: DataFrame, *, default_to_midnight: bool = False
) -> DataFrame:
    """Return purchases with a non-null customer and a valid `purchase_ts`, with numeric columns parsed."""
    # Wrapping the timestamp in explode() keeps Spark from parsing it a second time for the null
    # filter, while still letting filters on other columns be pushed down ahead of the parsing.
    timestamp = F.explode(
        F.array(purchase_timestamp(default_to_midnight=default_to_midnight))
    )
    timestamped = export.withColumn("purchase_ts", timestamp)
    valid_purchases = timestamped.filter(
        "email_cliente IS NOT NULL AND purchase_ts IS NOT NULL"
    )
    return with_numeric_columns(valid_purchases.drop("data_compra", "hora_compra"))


def prepare_route_purchases(export: DataFrame) -> DataFrame:
    """Prepare purchases for route jobs: default missing times to midnight, rename cities to `origem` and `destino`."""
    return prepare_timed_purchases(export, default_to_midnight=True).withColumnsRenamed(
        CITIES
    )


def max_purchase_timestamp(purchases: DataFrame) -> Column:
    """Return the latest `purchase_ts` as a literal column."""
    (latest,) = purchases.agg(F.max("purchase_ts").cast("string")).first()
    return F.lit(latest).cast("timestamp_ntz")

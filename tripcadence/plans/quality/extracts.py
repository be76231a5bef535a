"""Checks to run on a raw purchase extract before loading it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence import schemas
from tripcadence.functions.parsing import (
    is_valid_time,
    parse_amount,
    parse_count,
    parse_date,
    parse_number,
)
from tripcadence.functions.text import is_longer_than
from tripcadence.operators.encoding import unpivot_columns
from tripcadence.operators.keys import (
    unpivot_foreign_keys,
    find_duplicate_candidates,
    stack_table_keys,
)
from tripcadence.sources.scratch import resolve_output_folder, create_local_dataframe
from tripcadence.sources.stored import overwrite_table
from tripcadence.sources.tables import Source, read_table

_FIELDS = schemas.PURCHASE_FIELDS.names


def field_validation_errors() -> dict[str, Column]:
    """Map each validated field to an expression giving a non-null value's error code, or null if it is valid."""
    errors = {
        name: F.when(is_longer_than(name, width), "too_long")
        for name, width in schemas.FIELD_WIDTHS.items()
    }
    errors["time_purchase"] = errors["time_purchase"].when(
        ~is_valid_time(F.col("time_purchase")), "bad_time"
    )
    errors["date_purchase"] = F.when(
        parse_date(F.col("date_purchase")).isNull(), "bad_date"
    )
    for name, parse in (
        ("gmv_success", parse_amount),
        ("total_tickets_quantity_success", parse_count),
    ):
        raw_value = F.col(name)
        error_code = F.when(parse_number(raw_value).isNull(), "bad_number").otherwise(
            "out_of_range"
        )
        errors[name] = F.when(parse(raw_value).isNull(), error_code)
    return errors


def validate_raw_purchases(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write and return every extract value that violates the warehouse's column types or widths."""
    raw = read_table(spark, source, "raw_purchases", schemas.DELIVERED_PURCHASES.names)
    errors = field_validation_errors()
    with_errors = raw.withColumns(
        {f"{name}_problem": error for name, error in errors.items()}
    )
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, {name}_problem AS problem, {name} AS raw_value)"
        for name in errors
    )
    findings = with_errors.selectExpr(
        "nk_ota_localizer_id", "received_on", f"inline(array({structs_sql}))"
    )
    return overwrite_table(
        findings.dropna(subset=["problem", "raw_value"]),
        resolve_output_folder(spark, output),
        "extract_findings",
    )


def profile_raw_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each purchase field in the extract: null count, distinct count, max length and most frequent value."""
    values = unpivot_columns(
        read_table(spark, source, "raw_purchases", _FIELDS), _FIELDS
    )
    counts = values.groupBy("column_name", "value").count()
    # Add a zero count per field so that every field is profiled even if the extract is empty.
    counts = counts.union(
        create_local_dataframe(
            spark, [(name, None, 0) for name in _FIELDS], counts.schema
        )
    )
    most_frequent_expr = "min(if(value IS NULL, NULL, struct(-count AS rank, value)))"
    return counts.groupBy("column_name").agg(
        F.sum("count").alias("total_rows"),
        F.expr("sum(if(value IS NULL, count, 0))").alias("null_rows"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
        F.expr(f"{most_frequent_expr}.value").alias("top_value"),
        F.expr("max(if(value IS NULL, 0, count))").alias("top_rows"),
    )


def repeated_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate orders in the extract. The load drops the order ID, so it would count every duplicate."""
    raw = read_table(spark, source, "raw_purchases", schemas.DELIVERED_PURCHASES.names)
    versions = find_duplicate_candidates(
        raw.filter("nk_ota_localizer_id IS NOT NULL"), "nk_ota_localizer_id"
    ).groupBy(*_FIELDS)
    versions = versions.agg(
        F.count("*").alias("copies"),
        F.min("received_on").alias("first"),
        F.max("received_on").alias("last"),
    )
    orders = versions.groupBy("nk_ota_localizer_id").agg(
        F.sum("copies").alias("deliveries"),
        F.count("*").alias("versions"),
        F.count_distinct("fk_contact").alias("customers"),
        F.min("first").alias("first_received"),
        F.max("last").alias("last_received"),
    )
    return orders.filter("deliveries > 1")


def extract_dimension_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List the extract's customer, location and carrier keys, and flag those missing from the warehouse."""
    parent_tables = {
        field: schemas.FOREIGN_KEYS["fato_compra"][column]
        for field, column in schemas.KEY_FIELDS.items()
    }
    raw = read_table(spark, source, "raw_purchases", list(parent_tables))
    key_counts = (
        unpivot_foreign_keys(raw, parent_tables).groupBy("parent", "key").count()
    )
    primary_keys = {
        name: schemas.PRIMARY_KEYS[name] for name in schemas.FACT_DIMENSIONS
    }
    existing_keys = stack_table_keys(
        {
            name: read_table(spark, source, name, [key])
            for name, key in primary_keys.items()
        },
        primary_keys,
    )
    joined = key_counts.join(
        existing_keys.selectExpr("table_name AS parent", "key", "true AS known"),
        ["parent", "key"],
        "left",
    )
    return joined.selectExpr(
        "parent AS dimension",
        "key AS dimension_key",
        "count AS uses",
        "known IS NULL AS is_new",
    )

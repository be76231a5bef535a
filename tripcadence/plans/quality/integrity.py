"""Audits of the warehouse's keys and column widths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence import schemas
from tripcadence.operators.keys import (
    offending_keys,
    orphan_keys,
    stack_table_keys,
    union_all,
)
from tripcadence.schemas import TEXT, schema_of
from tripcadence.sources.scratch import resolve_output_folder, create_local_dataframe
from tripcadence.sources.stored import overwrite_table
from tripcadence.sources.tables import Source, read_tables

AUDITED_KEYS = {
    **schemas.PRIMARY_KEYS,
    "raw_purchases": "nk_ota_localizer_id",
    "customer_updates": "id_cliente",
    "estados": "cod",
}


def primary_key_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count null and duplicate keys in the warehouse and its keyed inputs, and write out the violations."""
    tables = read_tables(spark, source, AUDITED_KEYS)
    violations = overwrite_table(
        offending_keys(tables, AUDITED_KEYS),
        resolve_output_folder(spark, output),
        "offending_keys",
    )
    violation_counts = violations.groupBy("table_name").agg(
        F.expr("sum(key_rows) FILTER (WHERE key IS NULL)").alias("null_keys"),
        F.count("key").alias("repeated_keys"),
        F.expr("sum(key_rows - 1) FILTER (WHERE key IS NOT NULL)").alias(
            "surplus_rows"
        ),
    )
    row_counts = (
        stack_table_keys(tables, AUDITED_KEYS)
        .groupBy("table_name")
        .agg(F.count("*").alias("total_rows"))
    )
    audited_tables = create_local_dataframe(
        spark, AUDITED_KEYS.items(), schema_of(table_name=TEXT, key_column=TEXT)
    )
    return (
        audited_tables.join(row_counts, "table_name", "left")
        .join(violation_counts, "table_name", "left")
        .fillna(0)
    )


def foreign_key_violations(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write and return orphaned values of the fact table's seven foreign keys and the customer tier key."""
    tables = read_tables(spark, source, schemas.STAR)
    parent_keys = stack_table_keys(
        tables,
        {
            name: key
            for name, key in schemas.PRIMARY_KEYS.items()
            if name != "fato_compra"
        },
    )
    return overwrite_table(
        orphan_keys(tables, schemas.FOREIGN_KEYS, parent_keys),
        resolve_output_folder(spark, output),
        "orphan_keys",
    )


def column_width_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Check each string column in the warehouse and the customer updates against its declared width.

    Lengths are measured in code points. Values that exceed the limit are written to `overlong_values`,
    with the table's first column as the row key.
    """
    tables = read_tables(spark, source, [*schemas.STAR, "customer_updates"])
    string_columns = {
        name: [field.name for field in df.schema if field.dataType == TEXT]
        for name, df in tables.items()
    }

    def find_overlong_values(table_name: str) -> DataFrame:
        df = tables[table_name]
        struct_exprs = (
            f"struct('{column}', if({_exceeds_width_expr(column)}, {column}, NULL))"
            for column in string_columns[table_name]
        )
        violations = df.filter(
            " OR ".join(map(_exceeds_width_expr, string_columns[table_name]))
        )
        values = violations.selectExpr(
            f"'{table_name}'",
            f"string({df.columns[0]})",
            f"inline(array({', '.join(struct_exprs)}))",
        )
        return values.toDF("table_name", "row_key", "column_name", "value").dropna(
            subset="value"
        )

    def compute_length_stats(table_name: str) -> DataFrame:
        struct_exprs = (
            f"struct('{column}', {schemas.COLUMN_WIDTHS[column]}, max(length({column})), count_if({_exceeds_width_expr(column)}))"
            for column in string_columns[table_name]
        )
        stats = tables[table_name].selectExpr(
            f"array({', '.join(struct_exprs)}) AS totals"
        )
        stats = stats.selectExpr(f"'{table_name}'", "inline(totals)")
        return stats.toDF(
            "table_name", "column_name", "allowed_length", "max_length", "overlong_rows"
        )

    overwrite_table(
        union_all(map(find_overlong_values, tables)),
        resolve_output_folder(spark, output),
        "overlong_values",
    )
    return union_all(map(compute_length_stats, tables))


def _exceeds_width_expr(column: str) -> str:
    return f"length({column}) > {schemas.COLUMN_WIDTHS[column]}"

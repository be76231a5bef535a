"""Read CSV files by header name and write results as CSV."""

from __future__ import annotations

import csv
import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripcadence.functions.parsing import null_if_missing
from tripcadence.operators.history import with_history
from tripcadence.operators.skew import skew_aware_join
from tripcadence.schemas import TEXT
from tripcadence.sources import files
from tripcadence.sources.csv_records import (
    assemble_records,
    ends_inside_quotes,
    compute_quote_states,
)
from tripcadence.sources.scratch import drop_materialized, materialize

PLAIN_CSV_ROWS_CONF = "spark.tripcadence.plainCsvRows"
# Roughly the row limit of a spreadsheet.
_DEFAULT_PLAIN_ROWS = 1_000_000

_DIALECT = {"escape": '"', "unescapedQuoteHandling": "STOP_AT_DELIMITER"}


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    headers: Mapping[str, str],
    *,
    optional: Collection[str] = (),
    numbered: bool = False,
) -> DataFrame:
    """Read CSV files or folders as string columns, converting missing-value tokens to null.

    `headers` maps each output column to its CSV header. Files may differ in column order and have
    extra columns, but a missing column raises `ValueError` unless it is listed in `optional`.
    With `numbered`, a 1-based `row_seq` column is added, ordered by file name and position.
    The result is materialized to a scratch table, so reusing it does not parse the files again.
    """
    layout_dfs, scratch_dfs = [], []
    for (header, is_multiline), paths in _group_files_by_layout(spark, path).items():
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        missing = [
            name
            for column, name in headers.items()
            if name not in names and column not in optional
        ]
        if missing:
            raise ValueError(f"{paths[0]} lacks the columns {', '.join(missing)}")
        schema = _text_schema(names)
        if is_multiline:
            scratch_dfs.append(
                compute_quote_states(_read_lines_with_position(spark, paths))
            )
            parsed = F.from_csv("value", schema.toDDL(), _DIALECT)
            # Wrap from_csv in a generator so that it runs once per record instead of once per field.
            fields_df = assemble_records(scratch_dfs[-1]).withColumn(
                "value", F.explode_outer(F.array(parsed))
            )
            row_number = F.row_number().over(
                Window.partitionBy("file", "split").orderBy("read_order")
            )
            fields_df = fields_df.select(
                "value.*", "file", "split", row_number.cast("long").alias("read_order")
            )
        else:
            fields_df = spark.read.csv(
                paths, schema=schema, header=True, **_DIALECT
            ).select("*", *_position_columns())
        fields_df = fields_df.toDF(
            *(f"field_{i}" for i in range(len(names))), *fields_df.columns[len(names) :]
        )
        selected_cols = {
            column: (
                F.col(f"field_{names.index(name)}")
                if name in names
                else F.lit(None).cast("string")
            )
            for column, name in headers.items()
        }
        value_cols = (
            null_if_missing(raw_col).alias(column)
            for column, raw_col in selected_cols.items()
        )
        layout_dfs.append(
            fields_df.select(
                *value_cols, *(fields_df.columns[len(names) :] if numbered else ())
            )
        )
    df = materialize(reduce(DataFrame.unionByName, layout_dfs))
    drop_materialized(*scratch_dfs)
    return _with_row_seq(df).select("row_seq", *headers) if numbered else df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text lines as `row_seq`, `file_name` and `csv_line`. File names are relative to the input folder."""
    qualified_path = files.qualify_path(spark, path)
    depth = qualified_path.partition(":")[2].lstrip("/").count("/") + (
        not files.is_file(spark, path)
    )
    relative_path = F.regexp_replace("file", f"^[^:]+:/+([^/]+/){{{depth}}}", "")
    file_name = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    lines_df = _with_row_seq(materialize(_read_lines_with_position(spark, path)))
    return lines_df.select(
        "row_seq", file_name.alias("file_name"), F.col("value").alias("csv_line")
    )


def write_csv(
    df: DataFrame,
    output: str,
    name: str,
    headers: Mapping[str, str] | None = None,
    *,
    row_count: int = 0,
    fast_gzip: bool = False,
) -> None:
    """Write a DataFrame to the CSV folder `<output>/<name>.csv`, replacing any previous output.

    `headers` selects and renames columns. Sort order is preserved across the numbered part files.
    The new output is fully staged before it is moved into place, and the previous output is archived
    under `<output>/_superseded`. Raises `FileExistsError` if the path holds anything but Spark output.
    Part files are gzipped if `row_count` exceeds the session setting `spark.tripcadence.plainCsvRows`.
    With `fast_gzip`, compression uses much less CPU and produces somewhat larger files.
    """
    spark = df.sparkSession
    path = f"{output}/{name}.csv"
    unexpected_count = files.count_matches(
        spark, f"{path}/[^_.]*"
    ) - files.count_matches(spark, f"{path}/part-*")
    if unexpected_count or files.is_file(spark, path):
        raise FileExistsError(f"{path} is not an earlier output of this job")
    if headers:
        df = df.select(*headers).toDF(*headers.values())
    versioned_name = f"{name}-{uuid.uuid4().hex}.csv"
    staging_path = f"{output}/_staged/{versioned_name}"
    skip_compression = row_count <= int(
        spark.conf.get(PLAIN_CSV_ROWS_CONF, str(_DEFAULT_PLAIN_ROWS))
    )
    writer = df.write if skip_compression else df.write.option("compression", "gzip")
    if fast_gzip:
        writer = writer.option("zlib.compress.level", "BEST_SPEED")
    writer.csv(
        staging_path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    if files.exists(spark, path):
        files.move(spark, path, f"{output}/_superseded/{versioned_name}")
    files.move(spark, staging_path, path)


def _read_lines_with_position(
    spark: SparkSession, path: str | Sequence[str]
) -> DataFrame:
    return spark.read.text(path, recursiveFileLookup=True).select(
        "value", *_position_columns()
    )


def _text_schema(header: Sequence[str]) -> StructType:
    """Build an all-string schema from a header. Duplicate or empty names get a suffix, as Spark needs unique names."""
    lower_names = [name.lower() for name in header]
    names = (
        name if name and lower_names.index(lower_names[i]) == i else f"{name}#{i}"
        for i, name in enumerate(header)
    )
    return StructType([StructField(name, TEXT) for name in names])


def _position_columns() -> list[Column]:
    """Return columns for a row's source file, split offset and monotonically increasing ID within the split."""
    return [
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("read_order"),
    ]


def _group_files_by_layout(
    spark: SparkSession, path: str | Sequence[str]
) -> dict[tuple[str, bool], list[str]]:
    """Group files by header and by whether they contain multiline quoted values, which cost more to parse.

    Collects one row per layout to the driver; the collected paths are no larger than Spark's own file listing.
    """
    layouts_df = (
        _read_lines_with_position(spark, path)
        .filter("trim(value) <> ''")
        .groupBy("file")
    )
    layouts_df = layouts_df.agg(
        F.min_by("value", F.struct("split", "read_order")).alias("header"),
        F.max(ends_inside_quotes(F.col("value"))).alias("spans_lines"),
    )
    layouts_df = layouts_df.groupBy("header", "spans_lines").agg(
        F.sort_array(F.collect_list("file"))
    )
    paths_by_layout = {
        (header, is_multiline): [files.escape_glob(unquote(uri)) for uri in file_uris]
        for header, is_multiline, file_uris in sorted(layouts_df.collect())
    }
    if not paths_by_layout:
        raise FileNotFoundError(f"{path} holds no CSV file with a header")
    return paths_by_layout


def _with_row_seq(df: DataFrame) -> DataFrame:
    """Add `row_seq` to a materialized DataFrame by offsetting each split by the row count of preceding splits."""
    splits_df = df.groupBy("file", "split").agg(
        F.min("read_order").alias("first"), F.count("*").alias("size")
    )
    splits_df = with_history(
        materialize(splits_df),
        [],
        ["file", "split"],
        earlier_sums={"before": F.col("size")},
    )
    offsets_df = splits_df.selectExpr("file", "split", "before - first + 1 AS shift")
    df = skew_aware_join(df, offsets_df, ["file", "split"], spread_by="read_order")
    return df.withColumn("row_seq", F.expr("read_order + shift"))

"""Locate a job's input tables and read them with their declared schemas.

A job's `source` is either a folder that contains each table as `<name>.parquet`, `<name>.csv` or
`<name>/`, or a mapping from table names to paths. A table may be Parquet, CSV with a header, or a
`StoredTable` written by another job; Parquet and CSV may be a single file or a folder, partitioned or not.
A stored table at `<name>/` takes precedence over plain files of the same name in that folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripcadence import schemas
from tripcadence.functions.parsing import (
    parse_amount,
    parse_count,
    parse_date,
    parse_integer,
)
from tripcadence.session import run_in_parallel
from tripcadence.sources import files
from tripcadence.sources.csv_files import read_csv, read_lines
from tripcadence.sources.stored import DEFINITION_FILE, StoredTable

Source = str | Mapping[str, str]

# Source mapping key for the fallback folder, used for tables without an explicit entry.
OTHER_TABLES = "*"
_PLAIN_SUFFIXES = (".parquet", ".csv")


def resolve_table_path(spark: SparkSession, source: Source, name: str) -> str:
    """Return the path of a table; raise `FileNotFoundError` if it is missing."""
    first_path, *other_paths = _find_table_paths(spark, source, name)
    return (
        other_paths[-1]
        if other_paths and StoredTable.exists(spark, other_paths[-1], published=True)
        else first_path
    )


def has_plain_files(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether a folder contains the table as `<name>.parquet` or `<name>.csv`."""
    return any(
        files.exists(spark, f"{folder}/{name}{suffix}") for suffix in _PLAIN_SUFFIXES
    )


def open_stored_table(spark: SparkSession, path: str) -> StoredTable | None:
    """Open the stored table at a path, or return None if the path contains plain files."""
    if path.endswith(_PLAIN_SUFFIXES) or not files.exists(
        spark, f"{path}/{DEFINITION_FILE}"
    ):
        return None
    return StoredTable.open(spark, path)


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the plain files at a path are Parquet rather than text. An empty folder counts as Parquet."""
    return path.endswith(".parquet") or (
        files.first_data_file(spark, path) or ".parquet"
    ).endswith(".parquet")


def fingerprint_tables(
    spark: SparkSession, source: Source, names: Sequence[str], *, ignoring: str
) -> str:
    """Return a hash that changes whenever a table does, excluding commits whose label starts with `ignoring`.

    Uses only commit metadata and the paths, sizes and modification times of plain files; no data is read.
    """
    tables_by_path = {
        path: open_stored_table(spark, path)
        for name in names
        for path in _find_table_paths(spark, source, name)
    }
    commits = [
        (path, commit)
        for path, table in tables_by_path.items()
        if table
        for commit in table.commits()
    ]
    hash_inputs = [
        f"{path}/{commit.folder}"
        for path, commit in commits
        if not commit.label.startswith(ignoring)
    ]
    if plain_paths := [path for path, table in tables_by_path.items() if table is None]:
        files_df = spark.read.load(plain_paths, "binaryFile", recursiveFileLookup=True)
        hash_inputs.append(
            files_df.agg(
                F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
            ).first()[0]
        )
    return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()[:24]


def read_table(
    spark: SparkSession, source: Source, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the given columns of a table (all by default); raise `ValueError` if a required column is missing."""
    declared_schema = schemas.TABLES[name]
    schema = StructType(
        [declared_schema[column] for column in columns or declared_schema.names]
    )
    path = resolve_table_path(spark, source, name)
    if table := open_stored_table(spark, path):
        df = table.read()
    elif is_parquet(spark, path):
        df = spark.read.parquet(path)
    elif name == "export_lines":
        df = read_lines(spark, path)
    else:
        df = _read_csv_table(spark, path, schema, schemas.CSV_HEADERS.get(name, {}))
    available = {column.lower() for column in df.columns}.union(
        schemas.OPTIONAL_COLUMNS
    )
    missing = [column for column in schema.names if column not in available]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return df.to(schema)


def read_tables(
    spark: SparkSession, source: Source, names: Collection[str]
) -> dict[str, DataFrame]:
    """Read all columns of several tables in parallel."""
    dfs = run_in_parallel(
        spark, *(partial(read_table, spark, source, name) for name in names)
    )
    return dict(zip(names, dfs, strict=True))


def _find_table_paths(spark: SparkSession, source: Source, name: str) -> list[str]:
    """Return the candidate paths for a table that exist; raise `FileNotFoundError` if there are none."""
    paths = source if isinstance(source, Mapping) else {OTHER_TABLES: str(source)}
    if name in paths:
        candidates = [paths[name].rstrip("/")]
    elif OTHER_TABLES in paths:
        candidates = [
            f"{paths[OTHER_TABLES].rstrip('/')}/{name}{suffix}"
            for suffix in (*_PLAIN_SUFFIXES, "")
        ]
    else:
        raise FileNotFoundError(f"No location was given for the table {name}")
    if existing := [path for path in candidates if files.exists(spark, path)]:
        return existing
    raise FileNotFoundError(f"The table {name} is not at {' or '.join(candidates)}")


def _read_csv_table(
    spark: SparkSession, path: str, schema: StructType, headers: Mapping[str, str]
) -> DataFrame:
    fields = [field for field in schema if field.name != "row_seq"]
    column_headers = {
        field.name: headers.get(field.name, field.name) for field in fields
    }
    df = read_csv(
        spark,
        path,
        column_headers,
        optional=schemas.OPTIONAL_COLUMNS,
        numbered="row_seq" in schema.names,
    )
    return df.withColumns({field.name: _cast_field(field) for field in fields})


def _cast_field(field: StructField) -> Column:
    raw_col = F.col(field.name)
    match field.dataType:
        case schemas.DATE:
            return parse_date(raw_col)
        case schemas.AMOUNT:
            return parse_amount(raw_col)
        case schemas.INT:
            return parse_count(raw_col)
        case schemas.BIGINT:
            return F.coalesce(parse_integer(raw_col), parse_count(raw_col))
    return raw_col

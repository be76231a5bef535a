"""Helpers for building inputs and comparing results."""

import csv
import gzip
import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from tripcadence import schemas
from tripcadence.operators.skew import ROWS_PER_SPLIT_CONF, SMALL_INPUT_BYTES_CONF
from tripcadence.sources.stored import StoredTable
from tripcadence.statements import build_query


def to_arrow_table(table_name, rows):
    """Convert dict rows to an Arrow table with the named table's schema. Missing columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLES[table_name]))


def write_tables(folder, **tables):
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            to_arrow_table(table_name, rows), Path(folder) / f"{table_name}.parquet"
        )
    return str(folder)


def read_table_rows(folder, table_name):
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def write_as_csv(path, table_name, rows):
    """Write a table in its source CSV format: ordered by `row_seq`, with the source header names."""
    columns = [
        column for column in schemas.TABLES[table_name].names if column != "row_seq"
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(
            schemas.CSV_HEADERS.get(table_name, {}).get(column, column)
            for column in columns
        )
        for row in sorted(rows, key=lambda row: row.get("row_seq", 0)):
            writer.writerow(row.get(column) for column in columns)


def sql(folder, query, tables=schemas.TABLES):
    """Run a DuckDB query against the named Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in tables:
                connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def run_sql_statement(folder, statement_name):
    """Run one of the library's SQL statements in DuckDB and return the result."""
    return sql(folder, build_query(statement_name))


def to_records(result):
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def assert_same_rows(actual, expected, tolerance=1e-6):
    """Compare two results as multisets of rows, with a relative tolerance for floats."""
    actual, expected = (
        sorted(to_records(result), key=_row_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(actual_row[column], expected_row[column], tolerance)
            for column in actual_row
        ), f"{actual_row} != {expected_row}"


def read_stored_table(spark, output_dir, table_name):
    return StoredTable.open(spark, f"{output_dir}/{table_name}").read()


def read_published_csv(output_dir, table_name):
    """Read the rows of a published CSV folder in part-file order."""
    rows = []
    for path in sorted(Path(output_dir, f"{table_name}.csv").glob("part-*")):
        with open(path, newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_gzipped_csv(output_dir, table_name):
    """Like `read_published_csv`, but require every part file to be gzipped."""
    rows = []
    for path in sorted(Path(output_dir, f"{table_name}.csv").glob("part-*")):
        with gzip.open(path, "rt", newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def get_shuffle_inputs(plans, partitioning):
    """Return the child plan line of each Exchange with the given partitioning, which shows what is shuffled."""
    lines = "\n".join(plans).splitlines()
    return [
        lines[i + 1]
        for i, line in enumerate(lines)
        if f"Exchange {partitioning}" in line
    ]


def read_job_report(output_dir, job):
    return json.loads(
        Path(output_dir, f"{job}_report.json").read_text(encoding="utf-8")
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df):
    """Execute a DataFrame and return the number of rows written by each shuffle."""

    def iter_shuffle_row_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for i in range(node.children().size()):
            yield from iter_shuffle_row_counts(node.children().apply(i))

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
        return list(iter_shuffle_row_counts(df._jdf.queryExecution().executedPlan()))


@contextmanager
def written_plans():
    """Capture the physical plan of every DataFrame written inside the context."""
    plans = []
    original_init = DataFrameWriter.__init__

    def init_and_capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_and_capture_plan)
        yield plans


@contextmanager
def settings(spark, values):
    """Set Spark session configs inside the context and unset them on exit."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def force_large_table_plans(spark):
    """Force large-table code paths on small inputs by disabling broadcast joins and splitting skewed keys."""
    return settings(
        spark,
        {
            ROWS_PER_SPLIT_CONF: "15",
            SMALL_INPUT_BYTES_CONF: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


@contextmanager
def stopped_at(table, label="", *, published=False):
    """Inject and expect a failure just before the job publishes to `table`, or just after if `published` is true."""
    original_publish = StoredTable.publish

    def publish_with_failure(self, commit):
        if not (self.path.endswith(f"/{table}") and commit.label.startswith(label)):
            return original_publish(self, commit)
        if published:
            original_publish(self, commit)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(StoredTable, "publish", publish_with_failure)
        yield


def _row_sort_key(row):
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in row.values() if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
    return actual == expected

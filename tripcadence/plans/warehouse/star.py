"""The star schema as a folder of stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripcadence import schemas
from tripcadence.functions.tiers import TIER_ROWS
from tripcadence.operators.keys import union_all
from tripcadence.session import run_in_parallel
from tripcadence.sources.scratch import resolve_output_folder, create_local_dataframe
from tripcadence.sources.stored import StoredTable
from tripcadence.sources.tables import (
    Source,
    has_plain_files,
    resolve_table_path,
    read_table,
    open_stored_table,
)

# Commit label of a table's initial load.
INITIAL_LOAD_LABEL = "opening"
# Prefix of the commit labels that identify a loaded extract by its content hash.
EXTRACT_LABEL_PREFIX = "extract-"


class Warehouse:
    """The fact table and four dimensions under one folder, which other jobs can use as their source."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.tables = {
            name: StoredTable(spark, f"{path}/{name}", schema)
            for name, schema in schemas.STAR.items()
        }

    def create(
        self, source: Source | None = None, tables_to_copy: Sequence[str] = ()
    ) -> Warehouse:
        """Create missing tables, seed the tier dimension, and populate `tables_to_copy` from `source`.

        Tables that have already been written are skipped, so this is idempotent.
        """
        init_actions = (
            partial(self.start, name, source if name in tables_to_copy else None)
            for name in self.tables
        )
        run_in_parallel(self.spark, *init_actions)
        return self

    def start(self, name: str, source: Source | None = None) -> StoredTable:
        """Initialize one table from `source`, or else from any plain files that it would supersede.

        The source table's extract labels are carried over, so those extracts aren't loaded again.
        """
        spark = self.spark
        table = self.tables[name].create()
        if any(
            commit.rows or not commit.label.startswith(EXTRACT_LABEL_PREFIX)
            for commit in table.commits()
        ):
            return table
        if source is None and has_plain_files(spark, self.path, name):
            source = self.path
        if source is not None:
            df = read_table(spark, source, name)
            source_table = open_stored_table(
                spark, resolve_table_path(spark, source, name)
            )
            for commit in source_table.commits() if source_table else ():
                if commit.label.startswith(EXTRACT_LABEL_PREFIX):
                    table.append(df.limit(0), commit.label)
            table.append(df, INITIAL_LOAD_LABEL)
        elif name == "dim_categoria_cliente":
            table.append(
                create_local_dataframe(spark, TIER_ROWS, schemas.TIERS),
                INITIAL_LOAD_LABEL,
            )
        return table

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name, for `spark.sql`."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row per column with its position, the table's row count and its non-null count."""
    struct_exprs = ", ".join(
        f"struct('{column}' AS column_name, {position} AS column_position,"
        f" count(*) AS table_rows, count(`{column}`) AS filled_rows)"
        for position, column in enumerate(df.columns, 1)
    )
    return df.selectExpr(f"array({struct_exprs}) AS census").selectExpr(
        f"'{table_name}' AS table_name", "inline(census)"
    )


def create_warehouse(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Create the star schema, seed its three tiers, and populate it from an existing warehouse.

    Returns a profile of every stored column. The job is idempotent.
    """
    warehouse = Warehouse(spark, resolve_output_folder(spark, output)).create(
        source, ["fato_compra", *schemas.FACT_DIMENSIONS]
    )
    return union_all(
        profile_columns(name, table.read()) for name, table in warehouse.tables.items()
    )

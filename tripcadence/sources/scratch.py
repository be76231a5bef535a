"""Intermediate tables, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Sequence
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripcadence.sources import files

# This Parquet codec compresses hex IDs and emails by about half; Spark's default barely compresses them.
COMPACT_CODEC = "zstd"

_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends.

    Only a local session may leave the setting out; it then uses the machine's temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = f"file://{tempfile.gettempdir()}"
    return files.make_temporary_folder(spark, checkpoint_dir.rstrip("/"))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output folder, or a new scratch folder if none was given."""
    return output.rstrip("/") if output else create_scratch_folder(spark)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, truncating its lineage and exposing size statistics."""
    folder = create_scratch_folder(df.sparkSession)
    df.write.parquet(f"{folder}/rows", compression=compression)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
    _SCRATCH_FOLDERS[materialized_df] = folder
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by `materialize`. DataFrames derived from them must not be read afterwards."""
    for df in dfs:
        files.remove_temporary_folder(df.sparkSession, _SCRATCH_FOLDERS.pop(df))


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the row count observed during the write."""
    observation = Observation()
    return (
        materialize(df.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from in-memory rows, such as model coefficients."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

"""Parquet tables with atomic commits, safe against failed or retried jobs.

Plain Parquet does not support updates, and a failed overwrite loses the existing data. Every write
therefore goes to a new numbered subfolder, a *commit*, which readers ignore until it contains an
empty marker file whose name records the row count:

    dim_cliente/_table.json
    dim_cliente/commit=00000001.append.opening/{_PUBLISHED-2000, part-*.parquet}
    dim_cliente/commit=00000002.replace.tiers/{_PUBLISHED-2000, part-*.parquet}

The current snapshot is the latest `replace` commit plus all later `append` commits. Nothing is renamed
or deleted, so this is as safe on object stores as on HDFS. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripcadence.schemas import TEXT, schema_of
from tripcadence.sources import files
from tripcadence.sources.scratch import COMPACT_CODEC, create_local_dataframe

DEFINITION_FILE = "_table.json"
_COMMIT_MARKER_PREFIX = "_PUBLISHED-"

# Compact a keyed table once it has more live commits than this and its stored row count has doubled.
COMPACT_AFTER = 16


@dataclass(frozen=True)
class Commit:
    """Metadata for a single write to a table."""

    number: int
    kind: str
    label: str
    rows: int = 0

    @property
    def folder(self) -> str:
        return f"commit={self.number:08d}.{self.kind}.{self.label}"

    @classmethod
    def of_marker(cls, path: str) -> Commit:
        *_, folder, marker = path.split("/")
        number, kind, label = folder.removeprefix("commit=").split(".", 2)
        return cls(
            int(number), kind, label, int(marker.removeprefix(_COMMIT_MARKER_PREFIX))
        )


@dataclass(frozen=True)
class StoredTable:
    """A commit-based Parquet table with a declared schema.

    With a `key`, appends are upserts: for each key, readers see the row with the highest
    `newest_by` value, which by default is the most recently committed row.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    key: Sequence[str] = ()
    newest_by: str = "commit"

    @staticmethod
    def exists(spark: SparkSession, path: str, *, published: bool = False) -> bool:
        """Return whether the table at this path has any commits. With `published`, ignore staged commits."""
        return (
            files.count_matches(
                spark, f"{path}/commit=*" + published * f"/{_COMMIT_MARKER_PREFIX}*"
            )
            > 0
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StoredTable:
        """Open an existing table from its stored definition."""
        definition = files.read_json(spark, f"{path}/{DEFINITION_FILE}")
        return cls(
            spark, path, StructType.fromJson(definition.pop("schema")), **definition
        )

    def create(self) -> StoredTable:
        """Create the table if it does not exist; raise `ValueError` if it exists with a different definition."""
        path = f"{self.path}/{DEFINITION_FILE}"
        definition = {
            "schema": schema_of(
                **{c.name: c.dataType for c in self.schema.toNullable()}
            ).jsonValue(),
            "partition_by": list(self.partition_by),
            "key": list(self.key),
            "newest_by": self.newest_by,
        }
        if not self.exists(self.spark, self.path):
            files.write_json(self.spark, path, definition)
        elif files.read_json(self.spark, path) != definition:
            raise ValueError(f"{self.path} holds a table with a different definition")
        return self

    def commits(self) -> list[Commit]:
        """Return all published commits, oldest first, including superseded ones."""
        markers = files.glob(
            self.spark, f"{self.path}/commit=*/{_COMMIT_MARKER_PREFIX}*"
        )
        return [Commit.of_marker(marker) for marker in markers]

    def live_commits(self, before: Commit | None = None) -> list[Commit]:
        """Return the commits in the current snapshot, or in the snapshot just `before` a given commit."""
        commits = [
            commit
            for commit in self.commits()
            if before is None or commit.number < before.number
        ]
        start = max(
            (i for i, commit in enumerate(commits) if commit.kind == "replace"),
            default=0,
        )
        return commits[start:]

    def superseded_files(self) -> list[str]:
        """Return glob patterns for data files that new readers no longer need, for use by retention tooling.

        Commit markers must be retained because they record which labels have been applied.
        """
        live_commits = self.live_commits()
        return [
            f"{self.path}/{commit.folder}/[^_]*"
            for commit in self.commits()
            if commit not in live_commits
        ]

    def find(self, label: str) -> Commit | None:
        """Return the latest published commit with this label, if any."""
        return next(
            (commit for commit in reversed(self.commits()) if commit.label == label),
            None,
        )

    def stage(self, rows: DataFrame, label: str, kind: str = "append") -> Commit:
        """Write a commit without publishing it, so that it can be validated before readers see it."""
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        commit_paths = files.glob(self.spark, f"{self.path}/commit=*")
        number = (
            int(commit_paths[-1].rpartition("commit=")[2].partition(".")[0]) + 1
            if commit_paths
            else 1
        )
        observation = Observation()
        writer = (
            rows.select(*self.schema.names)
            .to(self.schema)
            .observe(observation, F.count("*").alias("rows"))
            .write
        )
        folder = f"{self.path}/{Commit(number, kind, label).folder}"
        writer.parquet(
            folder,
            partitionBy=list(self.partition_by) or None,
            compression=COMPACT_CODEC,
        )
        return Commit(number, kind, label, observation.get["rows"])

    def publish(self, commit: Commit) -> Commit:
        """Atomically make a staged commit visible to readers."""
        files.touch(
            self.spark,
            f"{self.path}/{commit.folder}/{_COMMIT_MARKER_PREFIX}{commit.rows}",
        )
        return commit

    def append(self, rows: DataFrame, label: str) -> Commit | None:
        """Append rows idempotently: if this label was already published, skip the write and return None."""
        if self.find(label):
            return None
        commit = self.publish(self.stage(rows, label))
        row_counts = (
            [live_commit.rows for live_commit in self.live_commits()]
            if self.key
            else []
        )
        if len(row_counts) > COMPACT_AFTER and sum(row_counts) >= 2 * row_counts[0]:
            self.replace(self.read(), "compacted")
        return commit

    def replace(self, rows: DataFrame, label: str) -> Commit:
        """Overwrite the table with the given rows, which may be derived from the table itself."""
        return self.publish(self.stage(rows, label, "replace"))

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the current snapshot, or the given commits. Later writes don't affect the result."""
        commits = self.live_commits() if commits is None else commits
        df = self.versions(commits)
        return (
            self.newest(df)
            if self.key and len(commits) > 1
            else df.select(*self.schema.names)
        )

    def versions(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read all row versions with their `commit`, including superseded upserts. Requires no shuffle."""
        commits = self.live_commits() if commits is None else commits
        schema = schema_of(self.schema, commit=TEXT)
        if not commits:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{commit.folder}" for commit in commits))

    def newest(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate the output of `versions` to the latest row per key. The input may be pre-filtered by key."""
        value_struct = F.struct(
            *(name for name in self.schema.names if name not in self.key)
        )
        latest_df = versions_df.groupBy(*self.key).agg(
            F.max_by(value_struct, F.struct(self.newest_by)).alias("newest")
        )
        return latest_df.select(
            *(
                name if name in self.key else f"newest.{name}"
                for name in self.schema.names
            )
        )


def overwrite_table(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite the table `name` under `output` with the given rows and read them back."""
    table = StoredTable(rows.sparkSession, f"{output}/{name}", rows.schema).create()
    return table.read([table.replace(rows, "snapshot")])

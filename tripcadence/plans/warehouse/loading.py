"""Load the seller's purchase extracts into the star schema.

Loads follow the write-audit-publish pattern and publish dimensions before facts. Each table commits a
load label at most once, so resubmitting an extract or retrying an interrupted load is idempotent.
"""

from __future__ import annotations

import datetime
import hashlib
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence import schemas
from tripcadence.functions.draws import DEFAULT_SEED
from tripcadence.functions.identity import format_uuid, content_hash
from tripcadence.functions.parsing import parse_amount, parse_count, parse_date
from tripcadence.functions.text import is_longer_than
from tripcadence.operators.keys import (
    unpivot_foreign_keys,
    number_duplicates,
    offending_keys,
    find_duplicate_hashes,
    stack_table_keys,
    union_all,
)
from tripcadence.plans.warehouse import enrichment
from tripcadence.plans.warehouse.star import (
    EXTRACT_LABEL_PREFIX,
    INITIAL_LOAD_LABEL,
    Warehouse,
)
from tripcadence.session import run_in_parallel
from tripcadence.sources.files import write_report
from tripcadence.sources.scratch import (
    drop_materialized,
    materialize,
    resolve_output_folder,
)
from tripcadence.sources.stored import Commit, StoredTable
from tripcadence.sources.tables import Source, read_table

QUARANTINE_TABLE = "quarantined_purchases"


class IntegrityError(ValueError):
    """Raised when a load would violate a primary or foreign key constraint."""


def quarantine_reason() -> Column:
    """Return the first length violation of a raw purchase, or null if it has none."""
    violations = (
        F.when(is_longer_than(field, width), f"{field} exceeds {width} characters")
        for field, width in schemas.FIELD_WIDTHS.items()
    )
    return F.coalesce(*violations)


def get_quarantine_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of rejected raw purchases and their rejection reasons."""
    return StoredTable(
        warehouse.spark,
        f"{warehouse.path}/{QUARANTINE_TABLE}",
        schemas.QUARANTINED_PURCHASES,
    )


def build_purchase_facts(raw_df: DataFrame, load_id: str) -> DataFrame:
    """Build one typed fact row per raw purchase, keeping duplicates.

    `id_compra` is a hash of the fact, its row number among duplicates and `load_id`, so it is
    unique within and across loads, and deterministic when a load is rerun.
    """
    typed_df = raw_df.withColumnsRenamed(
        {**schemas.KEY_FIELDS, "time_purchase": "hora_compra"}
    ).select(
        *schemas.KEY_FIELDS.values(),
        "hora_compra",
        parse_date(F.col("date_purchase")).alias("data_compra"),
        parse_amount(F.col("gmv_success")).alias("valor_total_passagem"),
        parse_count(F.col("total_tickets_quantity_success")).alias(
            "quantidade_passagens"
        ),
    )
    numbered_df = number_duplicates(typed_df, "copy").withColumn("load", F.lit(load_id))
    hashed_df = numbered_df.withColumn("digest", content_hash(numbered_df.columns))
    return hashed_df.withColumn("id_compra", format_uuid(F.col("digest"))).select(
        *schemas.FACTS.names
    )


def find_missing_keys(
    foreign_keys: DataFrame, table_name: str, dimension: DataFrame
) -> DataFrame:
    """Return the keys that reference the dimension `table_name` but are missing from it.

    `foreign_keys` is the deduplicated output of `unpivot_foreign_keys`.
    """
    primary_key = schemas.PRIMARY_KEYS[table_name]
    referenced_keys = foreign_keys.filter(F.col("parent") == table_name).select(
        F.col("key").alias(primary_key)
    )
    return referenced_keys.join(dimension.select(primary_key), primary_key, "left_anti")


def extract_label(raw_df: DataFrame) -> str:
    """Return a content-based label for an extract, independent of row order and file layout."""
    fingerprint = F.sum(
        F.xxhash64(F.to_json(F.struct(*schemas.PURCHASE_FIELDS.names))).cast(
            "decimal(28)"
        )
    )
    row_count, checksum = raw_df.agg(F.count("*"), fingerprint).first()
    return (
        EXTRACT_LABEL_PREFIX
        + hashlib.sha256(f"{row_count}:{checksum}".encode()).hexdigest()[:24]
    )


def load_extract(
    warehouse: Warehouse,
    raw_df: DataFrame,
    label: str,
    enrichers: enrichment.Enrichers | None = None,
) -> None:
    """Load an extract into the warehouse under `label`, resuming any incomplete earlier attempt.

    `enrichers` build full dimension rows from new keys; without them the attributes stay null.
    """
    spark = warehouse.spark
    fact_table = warehouse.tables["fato_compra"]
    if fact_table.find(label):
        return
    checked_df = raw_df.withColumn("reason", quarantine_reason())
    quarantine = get_quarantine_table(warehouse).create()
    # The table is append-only, even across copies, so its row count distinguishes loads that share a label.
    existing_row_count = sum(commit.rows for commit in fact_table.live_commits())
    new_facts = build_purchase_facts(
        checked_df.filter("reason IS NULL"), f"{existing_row_count}:{label}"
    )
    fact_commit, _ = run_in_parallel(
        spark,
        lambda: fact_table.stage(new_facts, label),
        lambda: quarantine.append(
            checked_df.filter("reason IS NOT NULL").to(quarantine.schema), label
        ),
    )
    foreign_keys = unpivot_foreign_keys(
        fact_table.read([fact_commit]), schemas.FOREIGN_KEYS["fato_compra"]
    )
    foreign_keys = materialize(foreign_keys.select("parent", "key").distinct())

    def stage_keys(name: str) -> Commit:
        table = warehouse.tables[name]
        missing_keys = find_missing_keys(foreign_keys, name, table.read())
        return table.stage(
            (
                enrichers[name](missing_keys)
                if enrichers
                else missing_keys.to(table.schema)
            ),
            label,
        )

    pending = [
        name
        for name in schemas.FACT_DIMENSIONS
        if not warehouse.tables[name].find(label)
    ]
    staged = dict(
        zip(
            pending,
            run_in_parallel(spark, *(partial(stage_keys, name) for name in pending)),
            strict=True,
        )
    )
    _validate_keys(warehouse, {**staged, "fato_compra": fact_commit}, foreign_keys)
    drop_materialized(foreign_keys)
    for name, commit in staged.items():
        warehouse.tables[name].publish(commit)
    fact_table.publish(fact_commit)


def load_warehouse(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    today: datetime.date = enrichment.DEFAULT_TODAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load the raw extract into a new star schema with enriched dimensions, and return its facts.

    Rows whose id or time exceeds the maximum length are quarantined. Invalid dates and numbers become null.
    """
    warehouse = Warehouse(spark, resolve_output_folder(spark, output)).create()
    load_and_enrich(warehouse, source, today=today, seed=seed)
    return warehouse.tables["fato_compra"].read()


def append_purchase_extract(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    today: datetime.date = enrichment.DEFAULT_TODAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append the raw extract to a warehouse, inserting and enriching only the missing dimension keys.

    If `output` has no warehouse yet, it is initialized from the one in `source`. Returns each
    table's row count before and after this extract, computed from the stored data.
    """
    table_names = [*schemas.FACT_DIMENSIONS, "fato_compra"]
    warehouse = Warehouse(spark, resolve_output_folder(spark, output)).create(
        source, table_names
    )
    label = load_and_enrich(warehouse, source, today=today, seed=seed)
    return union_all(
        _table_growth(name, warehouse.tables[name], label) for name in table_names
    )


def load_and_enrich(
    warehouse: Warehouse, source: Source, *, today: datetime.date, seed: int
) -> str:
    """Load the source extract with synthetic attributes, write a row count report, and return the load label."""
    spark = warehouse.spark
    raw_df = read_table(
        spark, source, "raw_purchases", schemas.DELIVERED_PURCHASES.names
    )
    label, enrichers = run_in_parallel(
        spark,
        lambda: extract_label(raw_df),
        lambda: enrichment.build_enrichers(spark, source, today=today, seed=seed),
    )
    load_extract(warehouse, raw_df, label, enrichers)
    tables = {**warehouse.tables, QUARANTINE_TABLE: get_quarantine_table(warehouse)}
    inserted = {
        name: commit.rows
        for name, table in tables.items()
        if (commit := table.find(label))
    }
    enriched = {name: inserted.get(name, 0) for name in enrichers}
    write_report(
        spark,
        warehouse.path,
        "load",
        extract=label,
        rows_inserted=inserted,
        rows_enriched=enriched,
    )
    return label


def _validate_keys(
    warehouse: Warehouse, staged: Mapping[str, Commit], foreign_keys: DataFrame
) -> None:
    """Raise `IntegrityError` if the staged rows have null or duplicate primary keys, or orphaned foreign keys."""
    staged_dfs = {
        name: warehouse.tables[name].read([commit]) for name, commit in staged.items()
    }
    dimensions = {
        name: table.read(
            table.live_commits() + ([staged[name]] if name in staged else [])
        )
        for name, table in warehouse.tables.items()
        if name != "fato_compra"
    }
    parent_keys = stack_table_keys(
        dimensions, {name: schemas.PRIMARY_KEYS[name] for name in dimensions}
    )
    if "dim_cliente" in staged_dfs:
        tier_keys = unpivot_foreign_keys(
            staged_dfs["dim_cliente"], schemas.FOREIGN_KEYS["dim_cliente"]
        )
        foreign_keys = foreign_keys.union(tier_keys.select("parent", "key").distinct())
    existing_ids = warehouse.tables["fato_compra"].read().select("id_compra")
    # Distinct hashes imply distinct ids, in which case only null ids can violate the primary key.
    may_have_duplicates = (
        find_duplicate_hashes(
            existing_ids.union(staged_dfs["fato_compra"].select("id_compra"))
        ).count()
        > 0
    )
    if not may_have_duplicates:
        staged_dfs["fato_compra"] = staged_dfs["fato_compra"].filter(
            "id_compra IS NULL"
        )
    violations = [
        offending_keys(
            staged_dfs, {name: schemas.PRIMARY_KEYS[name] for name in staged_dfs}
        ),
        foreign_keys.join(
            parent_keys.toDF("parent", "key"), ["parent", "key"], "left_anti"
        ),
    ]
    if may_have_duplicates:
        violations.append(
            existing_ids.join(staged_dfs["fato_compra"], "id_compra", "left_semi")
        )
    if any(run_in_parallel(warehouse.spark, *(df.count for df in violations))):
        examples = [row for df in violations for row in df.take(5)]
        raise IntegrityError(
            f"The load was not published. Among the broken keys: {examples}"
        )


def _table_growth(name: str, table: StoredTable, label: str) -> DataFrame:
    """Return row counts before and after a load. An extract included in the initial load adds no rows."""
    commit = table.find(label)
    initial_commit = table.find(INITIAL_LOAD_LABEL)
    if commit and initial_commit and commit.number < initial_commit.number:
        commit = None
    before_df = table.read(table.live_commits(before=commit)).selectExpr(
        "false AS added"
    )
    after_df = before_df.union(
        table.read([commit] if commit else []).selectExpr("true AS added")
    )
    return after_df.selectExpr(
        f"'{name}' AS table_name",
        "count_if(NOT added) AS rows_before",
        "count_if(added) AS rows_added",
        f"{'count_if(added)' if name in schemas.FACT_DIMENSIONS else '0L'} AS rows_enriched",
        "count(*) AS rows_after",
    )

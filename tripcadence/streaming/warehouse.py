"""Streaming jobs that incrementally update the warehouse and its export from new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence import schemas
from tripcadence.functions.parsing import parse_date
from tripcadence.operators.keys import unpivot_foreign_keys, stack_table_keys
from tripcadence.operators.skew import skew_aware_join
from tripcadence.operators.updates import latest_by_key
from tripcadence.plans.warehouse.export import EXPORT_COLUMNS, ExportDimensions
from tripcadence.plans.warehouse.loading import load_extract, quarantine_reason
from tripcadence.plans.warehouse.star import Warehouse
from tripcadence.plans.warehouse.tiers import purchase_counts, with_refreshed_tiers
from tripcadence.schemas import BIGINT, DATE, TEXT, schema_of
from tripcadence.sources.scratch import (
    drop_materialized,
    materialize,
    resolve_output_folder,
    create_local_dataframe,
)
from tripcadence.sources.stored import Commit, StoredTable, overwrite_table
from tripcadence.sources.tables import (
    Source,
    resolve_table_path,
    read_table,
    open_stored_table,
)
from tripcadence.streaming.runner import arriving, drain, drain_aggregate

_LOAD_NAME = "load"
# Per micro-batch: row counts by `kind` and day, plus each dimension key's first-seen date (`kind` names the dimension).
_ARRIVALS_SCHEMA = schema_of(kind=TEXT, key=TEXT, received_on=DATE, count=BIGINT)
_ARRIVAL_KINDS_BY_METRIC = {
    "facts": ("dated", "undated"),
    "quarantined": ("quarantined",),
    "undated_facts": ("undated",),
    "new_customers": ("dim_cliente",),
    "new_locations": ("dim_localidade",),
    "new_carriers": ("dim_viacao",),
}


def streamed_commits(table: StoredTable) -> list[Commit]:
    """Return the commits that `stream_load_purchases` wrote to a warehouse table."""
    return [
        commit
        for commit in table.commits()
        if commit.label.startswith(f"{_LOAD_NAME}-")
    ]


def get_applied_updates_table(warehouse: Warehouse) -> StoredTable:
    """Get or create the side table that tracks the highest applied `row_seq` for each updated customer."""
    schema = schema_of(id_cliente=TEXT, last_seq=BIGINT)
    return StoredTable(
        warehouse.spark, f"{warehouse.path}/applied_updates", schema, key=["id_cliente"]
    ).create()


def stream_load_purchases(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load new raw purchases into the star schema exactly once, inserting dimension keys before their facts.

    `output` may be an existing warehouse; otherwise the dimensions are initialized from the source. New keys
    have no attributes until `enrich_key_only_rows` runs. Returns load metrics per arrival date.
    """
    output = resolve_output_folder(spark, output)
    warehouse = Warehouse(spark, output).create(source, schemas.FACT_DIMENSIONS)
    arrivals_table = StoredTable(
        spark, f"{output}/purchase_arrivals", _ARRIVALS_SCHEMA
    ).create()

    def load_batch(raw_df: DataFrame, label: str) -> None:
        arrivals_table.append(_count_arrivals(raw_df), label)
        load_extract(warehouse, raw_df, label)

    drain(
        arriving(spark, source, "raw_purchases", output, files_per_batch).drop(
            "order_note"
        ),
        output,
        _LOAD_NAME,
        load_batch,
    )
    return _count_daily_additions(warehouse, arrivals_table.read())


def refresh_tiers_incremental(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Refresh customer tiers from fact files added since the last run, and overwrite the dimension.

    The streaming state holds one purchase count per customer. This includes customers not yet in the
    dimension, so late-arriving dimension rows get the correct tier.
    """
    output = resolve_output_folder(spark, output)
    counts_stream = purchase_counts(
        arriving(spark, source, "fato_compra", output, files_per_batch)
    )
    counts_table = StoredTable(
        spark, f"{output}/purchase_counts", counts_stream.schema, key=["id_cliente"]
    ).create()
    # A stored table that supersedes plain files contains the same rows, so use fresh state to avoid double counting.
    job_name = (
        "warehouse-tiers"
        if open_stored_table(spark, resolve_table_path(spark, source, "fato_compra"))
        else "tiers"
    )
    drain_aggregate(counts_stream, output, job_name, counts_table)
    refreshed_df = with_refreshed_tiers(
        read_table(spark, source, "dim_cliente"), counts_table.read()
    )
    customers_df = overwrite_table(
        refreshed_df.to(schemas.CUSTOMERS), output, "dim_cliente"
    )
    customer_counts_df = customers_df.join(
        counts_table.read(), "id_cliente", "left"
    ).fillna(0, "purchases")
    return customer_counts_df.select("id_cliente", "purchases", "id_categoria")


def stream_upsert_customers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming customer updates into the customer dimension.

    `output` may be an existing warehouse; otherwise the dimension is initialized from the source. The update
    with the highest `row_seq` takes precedence regardless of arrival order. Updates with a null customer id
    or an unknown tier are written to `quarantined_updates`.
    """
    output = resolve_output_folder(spark, output)
    warehouse = Warehouse(spark, output)
    dimension = warehouse.start("dim_cliente", source)
    applied_updates = get_applied_updates_table(warehouse)
    quarantine_schema = schema_of(schemas.TABLES["customer_updates"], reason=TEXT)
    quarantine_table = StoredTable(
        spark, f"{output}/quarantined_updates", quarantine_schema
    ).create()
    tiers_df = read_table(spark, source, "dim_categoria_cliente").selectExpr(
        "id_categoria", "true AS known_tier"
    )
    reason_sql = """
        CASE WHEN id_cliente IS NULL THEN 'no customer id'
             WHEN id_categoria IS NOT NULL AND known_tier IS NULL THEN 'unknown tier' END
    """

    def upsert_batch(updates_df: DataFrame, label: str) -> None:
        checked_df = skew_aware_join(
            updates_df, tiers_df, ["id_categoria"], spread_by="row_seq"
        ).withColumn("reason", F.expr(reason_sql))
        quarantine_table.append(checked_df.filter("reason IS NOT NULL"), label)
        latest_df = latest_by_key(
            checked_df.filter("reason IS NULL"), "id_cliente", "row_seq"
        )
        newer_df = latest_df.join(applied_updates.read(), "id_cliente", "left").filter(
            "last_seq IS NULL OR row_seq > last_seq"
        )
        upserts_df = materialize(newer_df.withColumn("last_seq", F.col("row_seq")))
        if not dimension.find(label):
            unchanged_df = dimension.read().join(upserts_df, "id_cliente", "left_anti")
            dimension.replace(
                unchanged_df.union(upserts_df.select(*unchanged_df.columns)), label
            )
        applied_updates.append(upserts_df, label)
        drop_materialized(upserts_df)

    drain(
        arriving(spark, source, "customer_updates", output, files_per_batch),
        output,
        "updates",
        upsert_batch,
    )
    return dimension.read().join(applied_updates.read(), "id_cliente", "left")


def stream_travel_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Denormalize new facts and append them to `export_by_year`, which is partitioned by `purchase_year`."""
    output = resolve_output_folder(spark, output)
    dimensions = ExportDimensions.read(spark, source)

    def denormalize(facts_df: DataFrame) -> DataFrame:
        return dimensions.flatten(facts_df).withColumn(
            "purchase_year", F.year("data_compra")
        )

    schema = denormalize(create_local_dataframe(spark, [], schemas.FACTS)).schema
    export_table = StoredTable(
        spark, f"{output}/export_by_year", schema, partition_by=["purchase_year"]
    ).create()
    facts_stream = arriving(spark, source, "fato_compra", output, files_per_batch)
    drain(
        facts_stream,
        output,
        "export",
        lambda batch_df, label: export_table.append(denormalize(batch_df), label),
    )
    return export_table.read().select(*EXPORT_COLUMNS)


def _count_arrivals(raw_df: DataFrame) -> DataFrame:
    is_undated = parse_date(F.col("date_purchase")).isNull()
    kind = (
        F.when(quarantine_reason().isNotNull(), "quarantined")
        .when(is_undated, "undated")
        .otherwise("dated")
    )
    valid_df = raw_df.filter(quarantine_reason().isNull()).withColumnsRenamed(
        schemas.KEY_FIELDS
    )
    keys_df = unpivot_foreign_keys(
        valid_df, schemas.FOREIGN_KEYS["fato_compra"], ["received_on"]
    )
    first_seen = keys_df.groupBy(F.col("parent").alias("kind"), "key").agg(
        F.min("received_on").alias("received_on")
    )
    return (
        raw_df.groupBy(kind.alias("kind"), "received_on")
        .count()
        .unionByName(first_seen, allowMissingColumns=True)
    )


def _count_daily_additions(warehouse: Warehouse, arrivals_df: DataFrame) -> DataFrame:
    """Count facts, quarantined rows and new dimension keys (by first-seen date) per arrival date."""
    tables = {name: warehouse.tables[name] for name in schemas.FACT_DIMENSIONS}
    streamed_dfs = {
        name: table.read(streamed_commits(table)) for name, table in tables.items()
    }
    new_keys_df = stack_table_keys(
        streamed_dfs, {name: schemas.PRIMARY_KEYS[name] for name in streamed_dfs}
    ).toDF("kind", "key")
    first_seen = arrivals_df.join(new_keys_df, ["kind", "key"], "left_semi").groupBy(
        "kind", "key"
    )
    first_seen = first_seen.agg(
        F.min("received_on").alias("received_on"), F.lit(1).alias("count")
    )
    agg_exprs = (
        F.sum(F.when(F.col("kind").isin(*kinds), F.col("count")).otherwise(0)).alias(
            name
        )
        for name, kinds in _ARRIVAL_KINDS_BY_METRIC.items()
    )
    return (
        arrivals_df.filter("key IS NULL")
        .unionByName(first_seen)
        .groupBy("received_on")
        .agg(*agg_exprs)
    )

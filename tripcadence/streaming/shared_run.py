"""End-to-end incremental pipeline: ingest new data into a shared warehouse, then score customers."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripcadence import schemas
from tripcadence.functions.draws import DEFAULT_SEED
from tripcadence.operators.skew import skew_aware_join
from tripcadence.plans.daily import daily_scoring_run
from tripcadence.plans.warehouse.enrichment import (
    DEFAULT_TODAY,
    enrich_in_place,
    build_enrichers,
    is_key_only,
)
from tripcadence.plans.warehouse.star import INITIAL_LOAD_LABEL, Warehouse
from tripcadence.plans.warehouse.tiers import purchase_counts
from tripcadence.schemas import BOOLEAN, TEXT, schema_of
from tripcadence.session import run_in_parallel
from tripcadence.sources.files import write_report
from tripcadence.sources.scratch import resolve_output_folder
from tripcadence.sources.stored import StoredTable
from tripcadence.sources.tables import OTHER_TABLES, Source, resolve_table_path
from tripcadence.streaming import warehouse as streams

_STREAMED_TABLES = ("raw_purchases", "customer_updates", "event_calendar")
_SCORE_COLUMNS = (
    "probabilidade_evento",
    "prob_30dias",
    "origem",
    "destino",
    "route_prob_30dias",
)


def shared_warehouse_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    today: datetime.date = DEFAULT_TODAY,
    seed: int = DEFAULT_SEED,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply new purchases and customer updates to the shared warehouse, and score all buyers.

    Copies the source warehouse if `output` has none, then loads new purchases, enriches key-only rows,
    upserts customer updates, refreshes tiers and runs daily scoring. Each step is also a standalone job
    that is safe to interrupt and rerun. Returns each buyer with their data provenance and scores.
    """
    output = resolve_output_folder(spark, output)
    warehouse = Warehouse(spark, output).create(
        source, ["fato_compra", *schemas.FACT_DIMENSIONS]
    )
    table_paths = {
        OTHER_TABLES: output,
        **{name: resolve_table_path(spark, source, name) for name in _STREAMED_TABLES},
    }
    preexisting_df = _preexisting_customers(warehouse)
    applied_updates = streams.get_applied_updates_table(warehouse)

    streams.stream_load_purchases(
        spark, table_paths, output, files_per_batch=files_per_batch
    )
    # Exclude updated customers: attributes cleared by an update must not be enriched on later runs.
    enrichers = build_enrichers(spark, source, today=today, seed=seed)
    exclusions = {"dim_cliente": applied_updates.read()}
    tasks = (
        partial(
            enrich_in_place,
            warehouse.tables[name],
            name,
            enricher,
            exclusions.get(name),
        )
        for name, enricher in enrichers.items()
    )
    enriched_counts = {
        name: count
        for name, (_, count) in zip(
            enrichers, run_in_parallel(spark, *tasks), strict=True
        )
    }
    write_report(spark, output, "enrich_key_only_rows", rows_enriched=enriched_counts)
    streams.stream_upsert_customers(
        spark, table_paths, output, files_per_batch=files_per_batch
    )
    buyers_df = streams.refresh_tiers_incremental(spark, table_paths, output).filter(
        "purchases > 0"
    )
    scores_df = daily_scoring_run(spark, table_paths, output).select(
        "email_cliente", *_SCORE_COLUMNS
    )

    fact_table = warehouse.tables["fato_compra"]
    customers_df = warehouse.tables["dim_cliente"].read()
    streamed_counts_df = purchase_counts(
        fact_table.read(streams.streamed_commits(fact_table))
    ).toDF("id_cliente", "streamed_purchases")
    for lookup_df in (
        customers_df.select("id_cliente", "email_cliente"),
        streamed_counts_df,
        preexisting_df,
        applied_updates.read(),
    ):
        buyers_df = buyers_df.join(lookup_df, "id_cliente", "left")
    return skew_aware_join(
        buyers_df,
        scores_df,
        ["email_cliente"],
        spread_by="id_cliente",
        keys_from=customers_df,
    ).selectExpr(
        "id_cliente",
        "nvl2(was_bare, 'dim_cliente', nvl2(streamed_purchases, 'raw_purchases', 'customer_updates')) AS first_source",
        "purchases",
        "coalesce(streamed_purchases, 0) AS streamed_purchases",
        "id_categoria",
        "nvl2(last_seq, 'update', if(NOT was_bare, 'given', 'invented')) AS attributes_from",
        "email_cliente",
        *_SCORE_COLUMNS,
    )


def _preexisting_customers(warehouse: Warehouse) -> DataFrame:
    """Return the first-run snapshot of customers not added by a stream, flagging key-only rows."""
    spark = warehouse.spark
    dimension = warehouse.tables["dim_cliente"]
    snapshot_table = StoredTable(
        spark,
        f"{warehouse.path}/given_customers",
        schema_of(id_cliente=TEXT, was_bare=BOOLEAN),
    )
    stream_commits = streams.streamed_commits(dimension)
    customers_df = dimension.read(
        [
            commit
            for commit in dimension.commits()
            if commit.kind == "append" and commit not in stream_commits
        ]
    )
    snapshot_table.create().append(
        customers_df.withColumn("was_bare", is_key_only("dim_cliente")),
        INITIAL_LOAD_LABEL,
    )
    return snapshot_table.read()

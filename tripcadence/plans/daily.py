"""End-to-end pipelines that build per-customer scores from the warehouse or from a raw extract."""

from __future__ import annotations

import datetime
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence import schemas
from tripcadence.functions.draws import DEFAULT_SEED
from tripcadence.operators.skew import skew_aware_join
from tripcadence.plans.events.interest import publish_event_interest
from tripcadence.plans.repurchase.customers import publish_customer_predictions
from tripcadence.plans.repurchase.routes import publish_route_predictions
from tripcadence.plans.warehouse.enrichment import DEFAULT_TODAY
from tripcadence.plans.warehouse.export import (
    ExportDimensions,
    to_predictor_input,
    write_export,
)
from tripcadence.plans.warehouse.loading import load_and_enrich
from tripcadence.plans.warehouse.star import Warehouse
from tripcadence.plans.warehouse.tiers import purchase_counts, with_refreshed_tiers
from tripcadence.session import run_in_parallel
from tripcadence.sources.scratch import resolve_output_folder
from tripcadence.sources.stored import StoredTable
from tripcadence.sources.tables import (
    OTHER_TABLES,
    Source,
    resolve_table_path,
    read_tables,
    fingerprint_tables,
)

_RUN_LABEL_PREFIX = "run-"
_INPUT_TABLES = (
    "fato_compra",
    "dim_cliente",
    "dim_categoria_cliente",
    "dim_localidade",
    "event_calendar",
)


@dataclass(frozen=True)
class PipelineRun:
    """A resumable run. Each stage is checkpointed as a table labelled with the run ID, so a restart skips completed stages."""

    spark: SparkSession
    output: str
    run_id: str

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        finish: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Return this run's version of the table `name`, building it if needed and publishing after `build` and `finish` succeed."""
        path = f"{self.output}/{name}"
        label = _RUN_LABEL_PREFIX + self.run_id
        if StoredTable.exists(self.spark, path):
            table = StoredTable.open(self.spark, path)
            if (commit := table.find(label)) in table.live_commits():
                return table.read([commit])
        df = build()
        table = StoredTable(self.spark, path, df.schema).create()
        commit = table.stage(df, label, "replace")
        staged_df = table.read([commit])
        if finish:
            finish(staged_df)
        table.publish(commit)
        return staged_df


def score_sheet(
    export_df: DataFrame,
    shares_df: DataFrame,
    calendar_df: DataFrame,
    customer_scores_df: DataFrame,
    route_scores_df: DataFrame,
) -> DataFrame:
    """Return one row per customer email in the export, with the scores from each predictor."""
    event_counts_df = calendar_df.groupBy("estado").agg(F.count("*").alias("events"))
    event_coverage = skew_aware_join(
        shares_df, event_counts_df, ["estado"], spread_by="email_cliente"
    ).groupBy("email_cliente")
    event_coverage = event_coverage.agg(
        F.count("*").alias("states"), F.sum("events").alias("events")
    )
    customers_df = (
        export_df.filter("email_cliente IS NOT NULL")
        .groupBy("email_cliente")
        .agg(F.count("*").alias("purchases"))
    )
    return (
        customers_df.join(event_coverage, "email_cliente", "left")
        .fillna(0)
        .withColumn("probabilidade_evento", F.expr("if(events > 0, 1 / states, NULL)"))
        .join(customer_scores_df, "email_cliente", "left")
        .join(
            route_scores_df.withColumnRenamed("prob_30dias", "route_prob_30dias"),
            "email_cliente",
            "left",
        )
    )


def daily_scoring_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Refresh tiers, build the export, run the three predictors and publish the per-customer score table.

    `run_id` defaults to a fingerprint of the inputs, so changed inputs are always rescored. Rerunning with
    the same ID, on any day, resumes the incomplete stages. The score table is the last stage, so it is
    published only after all other outputs.
    """
    output = resolve_output_folder(spark, output)
    run = PipelineRun(
        spark,
        output,
        run_id
        or fingerprint_tables(spark, source, _INPUT_TABLES, ignoring=_RUN_LABEL_PREFIX),
    )
    facts_df, customers_df, tiers_df, locations_df, calendar_df = read_tables(
        spark, source, _INPUT_TABLES
    ).values()

    counts_df = purchase_counts(facts_df)
    refreshed_customers_df = run.stage(
        "dim_cliente",
        lambda: with_refreshed_tiers(customers_df, counts_df).to(schemas.CUSTOMERS),
    )
    flattened_df = run.stage(
        "flat_purchases",
        lambda: ExportDimensions(
            refreshed_customers_df, tiers_df, locations_df
        ).flatten(facts_df),
        finish=lambda staged_df: write_export(staged_df, output, staged_df.count()),
    )
    export_df = to_predictor_input(flattened_df)
    customer_scores_df, route_scores_df, shares_df = run_in_parallel(
        spark,
        lambda: run.stage(
            "customer_scores", lambda: publish_customer_predictions(export_df, output)
        ),
        lambda: run.stage(
            "route_scores", lambda: publish_route_predictions(export_df, output)
        ),
        lambda: run.stage(
            "state_shares",
            lambda: publish_event_interest(export_df, calendar_df, output),
        ),
    )
    return run.stage(
        "score_sheet",
        lambda: score_sheet(
            export_df, shares_df, calendar_df, customer_scores_df, route_scores_df
        ),
    )


def raw_extract_to_predictions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    today: datetime.date = DEFAULT_TODAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load a raw extract into a warehouse under `output`, then run daily scoring on it.

    A restart resumes where the job stopped. Returns the score table; the export and the three
    prediction files are written alongside the warehouse tables.
    """
    calendar_path = resolve_table_path(spark, source, "event_calendar")
    warehouse = Warehouse(spark, resolve_output_folder(spark, output)).create()
    load_and_enrich(warehouse, source, today=today, seed=seed)
    warehouse_source = {OTHER_TABLES: warehouse.path, "event_calendar": calendar_path}
    return daily_scoring_run(spark, warehouse_source, warehouse.path)

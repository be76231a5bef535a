"""Incrementally update purchase gaps, repurchase scores and event interest as export rows arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from tripcadence.functions.dates import calendar_features, elapsed_days
from tripcadence.models.cox import CoxModel
from tripcadence.operators.history import with_history
from tripcadence.operators.skew import skew_aware_join
from tripcadence.plans.events.customers import extract_state_visits
from tripcadence.plans.events.interest import read_events, join_events_by_state
from tripcadence.plans.purchases import (
    NUMBERS,
    TIMELINE_COLUMNS,
    prepare_timed_purchases,
)
from tripcadence.plans.repurchase.customers import HORIZON_DAYS
from tripcadence.plans.repurchase.features import TIME_ORDER, duration_columns
from tripcadence.plans.repurchase.saved_models import (
    THIRTY_DAY_MODEL,
    load_or_create_model,
)
from tripcadence.schemas import BIGINT, DOUBLE, INT, TEXT, TIMESTAMP, schema_of
from tripcadence.sources.scratch import (
    drop_materialized,
    materialize,
    resolve_output_folder,
)
from tripcadence.sources.stored import StoredTable
from tripcadence.sources.tables import Source
from tripcadence.streaming.runner import arriving, drain, drain_aggregate

_GAPS_SCHEMA = schema_of(
    row_seq=BIGINT,
    email_cliente=TEXT,
    purchase_ts=TIMESTAMP,
    next_seq=BIGINT,
    tempo_prox=BIGINT,
    evento=INT,
)
# Sentinel partition value for open gaps (no next purchase yet). It sorts after all real months.
_OPEN_GAP_MONTH = 999_999
_SCORES_SCHEMA = schema_of(
    email_cliente=TEXT, purchases=BIGINT, last_ts=TIMESTAMP, prob_30dias=DOUBLE
)
_INTEREST_SCHEMA = schema_of(
    event_seq=BIGINT, email_cliente=TEXT, probabilidade_evento=DOUBLE
)


def stream_purchase_gaps(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the time from each purchase to the next. A late purchase also updates the preceding row.

    Gaps are partitioned by end month. A purchase can only split a gap that ends after it, so each batch
    reads only the open gaps and the partitions from its earliest purchase onward, not the full history.
    """
    output = resolve_output_folder(spark, output)
    schema = schema_of(_GAPS_SCHEMA, end_month=INT)
    key = ["email_cliente", "row_seq"]
    gaps_table = StoredTable(
        spark, f"{output}/purchase_gaps", schema, ["end_month"], key
    ).create()

    def upsert_gaps(batch_df: DataFrame, label: str) -> None:
        min_month = batch_df.agg(_month_key(F.min("purchase_ts"))).first()[0]
        changed_df = compute_changed_gaps(
            gaps_table.versions().filter(F.col("end_month") >= min_month), batch_df
        )
        gaps_table.append(
            changed_df.withColumn("end_month", _month_key(F.col("next_ts"))).hint(
                "rebalance", "end_month"
            ),
            label,
        )

    export_df = arriving(spark, source, "travel_export", output, files_per_batch)
    drain(
        prepare_timed_purchases(export_df.select(*TIMELINE_COLUMNS)),
        output,
        "gaps",
        upsert_gaps,
    )
    return gaps_table.read().drop("purchase_ts", "end_month")


def _month_key(timestamp: Column) -> Column:
    return F.coalesce(
        100 * F.year(timestamp) + F.month(timestamp), F.lit(_OPEN_GAP_MONTH)
    )


def compute_changed_gaps(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Compute gaps for the batch's purchases and for stored purchases whose next purchase is in the batch.

    Only the tail of each customer's history is re-sorted. Rows before the customer's earliest purchase
    in the batch are reduced to the latest one before any shuffle.
    """
    earliest_df = batch_df.groupBy("email_cliente").agg(
        F.min("purchase_ts").alias("since")
    )
    affected_df = skew_aware_join(
        stored_df, earliest_df, ["email_cliente"], "inner", spread_by="row_seq"
    )
    tails_df = affected_df.groupBy(
        "email_cliente", F.expr("if(purchase_ts < since, NULL, row_seq)")
    )
    tails_df = tails_df.agg(F.max(F.struct(*TIME_ORDER)).alias("last")).select(
        "email_cliente", "last.*"
    )
    timeline_df = with_history(
        batch_df.withColumn("is_new", F.lit(True)).unionByName(
            tails_df, allowMissingColumns=True
        ),
        ["email_cliente"],
        TIME_ORDER,
        following={
            "next_ts": "purchase_ts",
            "next_seq": "row_seq",
            "next_is_new": "is_new",
        },
    )
    return timeline_df.filter("is_new OR next_is_new").withColumns(
        duration_columns(F.col("next_ts"))
    )


def stream_repurchase_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each customer's 30-day repurchase score from their latest purchase.

    `model` is the folder of a saved customer model. The streaming state holds all scoring inputs (each
    customer's last two purchases and running totals), so a batch reads neither history nor stored scores.
    """
    output = resolve_output_folder(spark, output)
    cox_model = load_or_create_model(spark, model, THIRTY_DAY_MODEL, output)
    export_df = arriving(spark, source, "travel_export", output, files_per_batch)
    purchases_df = prepare_timed_purchases(
        export_df.select(
            *TIMELINE_COLUMNS, *NUMBERS.values(), *cox_model.covariates.levels
        )
    )
    scores_table = StoredTable(
        spark, f"{output}/repurchase_scores", _SCORES_SCHEMA, key=["email_cliente"]
    ).create()
    drain_aggregate(
        purchase_summaries(purchases_df),
        output,
        "scores",
        scores_table,
        lambda changed_df: score_latest_purchases(changed_df, cox_model),
    )
    return scores_table.read()


def purchase_summaries(purchases_df: DataFrame) -> DataFrame:
    """Aggregate each customer's totals and `last_two` purchases, latest first. Supports streaming input."""
    purchase_struct = F.struct(
        *TIME_ORDER, *purchases_df.drop("email_cliente", *TIME_ORDER).columns
    )
    return purchases_df.groupBy("email_cliente").agg(
        F.count("*").alias("purchases"),
        F.sum("amount").alias("spent"),
        F.count("amount").alias("priced"),
        # Streaming doesn't support ranking windows. Top-k keeps two rows per customer per task, even for a hot key.
        InternalFunction.collect_top_k(purchase_struct, 2, reverse=False).alias(
            "last_two"
        ),
    )


def score_latest_purchases(summaries_df: DataFrame, model: CoxModel) -> DataFrame:
    """Score each customer's latest purchase in the output of `purchase_summaries`."""
    latest_df = summaries_df.withColumn("last", F.get("last_two", 0)).select(
        *summaries_df.columns, "last.*"
    )
    features = {
        "last_ts": F.col("purchase_ts"),
        "dias_desde_ultima": elapsed_days(
            F.get("last_two", 1)["purchase_ts"], F.col("purchase_ts")
        ),
        "compras_ate_agora": F.expr("purchases - 1"),
        "valor_medio_historico": F.expr(
            "try_divide(spent - coalesce(amount, 0), priced - nvl2(amount, 1, 0))"
        ),
        **calendar_features(F.col("purchase_ts")),
    }
    return latest_df.withColumns(features).withColumn(
        "prob_30dias", model.probability(HORIZON_DAYS)
    )


def stream_event_interest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update event-interest scores. Visiting a new state lowers the customer's other scores.

    The stream tracks each customer's visited states and rescores only the customers in each batch. The
    event calendar must not change between runs. An event with no matching customer has one placeholder
    row with a null email and a score of 0.
    """
    output = resolve_output_folder(spark, output)
    events_df = read_events(spark, source)
    matched_table = StoredTable(
        spark, f"{output}/matched_events", schema_of(event_seq=BIGINT)
    ).create()
    scores_table = StoredTable(
        spark,
        f"{output}/event_scores",
        _INTEREST_SCHEMA,
        key=["event_seq", "email_cliente"],
    ).create()
    scores_table.append(
        events_df.withColumn("probabilidade_evento", F.lit(0.0)).to(_INTEREST_SCHEMA),
        "unmatched",
    )

    def upsert_scores(changed_df: DataFrame, label: str) -> None:
        score = (1 / F.size("states")).alias("probabilidade_evento")
        state_scores_df = materialize(
            changed_df.select(
                "email_cliente", F.explode("states").alias("estado"), score
            )
        )
        scores_table.append(join_events_by_state(state_scores_df, events_df), label)
        newly_matched_df = events_df.join(
            state_scores_df.select("estado").distinct(), "estado"
        )
        newly_matched_df = newly_matched_df.join(
            matched_table.read(), "event_seq", "left_anti"
        )
        if not newly_matched_df.isEmpty():
            # Dropping an event's placeholder rewrites the table, which happens at most once per state.
            current_df = scores_table.read()
            unmatched_df = current_df.filter("email_cliente IS NULL").join(
                newly_matched_df, "event_seq", "left_anti"
            )
            scores_table.replace(
                current_df.dropna(subset="email_cliente").unionByName(unmatched_df),
                "matched",
            )
            matched_table.append(newly_matched_df, label)
        drop_materialized(state_scores_df)

    visits_df = extract_state_visits(
        arriving(spark, source, "travel_export", output, files_per_batch)
    )
    visited_states_df = visits_df.groupBy("email_cliente").agg(
        F.collect_set("estado").alias("states")
    )
    drain(visited_states_df, output, "visits", upsert_scores, mode="update")
    return scores_table.read()

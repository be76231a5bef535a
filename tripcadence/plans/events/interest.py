"""Score customers' interest in calendar events based on the states they have visited."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcadence.functions.parsing import parse_day_first_date
from tripcadence.operators.skew import fits_broadcast, skew_aware_join
from tripcadence.plans.events.customers import (
    PROFILE_COLUMNS,
    VISIT_COLUMNS,
    build_customer_profiles,
    state_shares,
    extract_state_visits,
)
from tripcadence.plans.purchases import purchase_date
from tripcadence.plans.quality.dates import (
    EXPORT_DATES,
    count_invalid_dates,
    invalid_dates,
)
from tripcadence.session import run_in_parallel
from tripcadence.sources.csv_files import write_csv
from tripcadence.sources.files import write_report
from tripcadence.sources.scratch import materialize, resolve_output_folder
from tripcadence.sources.tables import Source, read_table

# CSV headers for the published predictions. Downstream dashboards depend on these names.
PREDICTION_HEADERS = {
    "email_cliente": "EMAIL_CLIENTE",
    "probabilidade_evento": "probabilidade_evento",
    "evento": "Evento",
    "data_evento": "Data",
    "cidade": "Cidade",
}

PROFILE_FEATURES = (
    "last_amount",
    "last_tickets",
    "compras_historicas",
    "valor_medio_historico",
)

# Sorting this many customer-event pairs takes about 350 MB per task, which avoids spilling to disk.
PAIRS_PER_TASK = 3_000_000
_MIN_PAIRS_PER_FILE = 20_000


def parse_events(calendar: DataFrame) -> DataFrame:
    """Parse the calendar's dates and rename `row_seq` to `event_seq`. Invalid dates become null."""
    parsed = calendar.withColumn(
        "data_evento", parse_day_first_date(F.col("data_evento"))
    )
    return parsed.withColumnRenamed("row_seq", "event_seq")


def read_events(spark: SparkSession, source: Source) -> DataFrame:
    """Read the event calendar and parse it with `parse_events`."""
    return parse_events(read_table(spark, source, "event_calendar"))


def profile_features(export: DataFrame) -> DataFrame:
    """Build customer profiles and rename their metrics to match `PROFILE_FEATURES`."""
    column_mapping = {
        "purchases": "compras_historicas",
        "mean_amount": "valor_medio_historico",
    }
    return build_customer_profiles(export).withColumnsRenamed(column_mapping)


def pair_features(event_date: Column, event_state: Column) -> dict[str, Column]:
    """Return the feature expressions that depend on both the event and the customer profile."""
    return {
        "dias_para_evento": F.datediff(event_date, "last_purchase_date"),
        "lives_in_state": F.when(F.col("home_state") == event_state, 1).otherwise(0),
    }


def join_events_by_state(customer_states: DataFrame, events: DataFrame) -> DataFrame:
    """Inner join each customer-state row to all events in that state."""
    return skew_aware_join(
        customer_states, events, ["estado"], "inner", spread_by="email_cliente"
    )


def event_candidates(customer_states: DataFrame, events: DataFrame) -> DataFrame:
    """Apply `join_events_by_state` and add one row with a null customer for each unmatched event.

    This avoids an outer join, which would shuffle all customers by state, a heavily skewed, low-cardinality key.
    """
    unmatched = events.join(
        customer_states.select("estado").distinct(), "estado", "left_anti"
    )
    return join_events_by_state(customer_states, events).unionByName(
        unmatched, allowMissingColumns=True
    )


def write_event_predictions(
    predictions: DataFrame, events: DataFrame, output: str, name: str
) -> None:
    """Write the scored customer-event pairs to CSV, sorted by descending probability.

    If `events` is small enough to broadcast, each event is replaced by its index during the sort,
    and its name, date and city are restored afterwards.
    """
    event = F.struct("event_seq", "evento", "data_evento", "cidade")
    count = predictions.count()
    pairs = predictions.select(
        "probabilidade_evento", "email_cliente", event.alias("event")
    )
    if fits_broadcast(events):
        event_array = events.agg(F.sort_array(F.collect_set(event)).alias("events"))
        event_indices = event_array.select(
            F.posexplode("events").alias("place", "event")
        )
        sorted_pairs = _sort_by_probability(
            pairs.join(F.broadcast(event_indices), "event").drop("event"),
            "place",
            count,
        )
        sorted_pairs = sorted_pairs.withColumn(
            "event", F.get(event_array.scalar(), F.col("place"))
        )
    else:
        sorted_pairs = _sort_by_probability(pairs, "event", count)
    write_csv(
        sorted_pairs.select("*", "event.*"),
        output,
        name,
        PREDICTION_HEADERS,
        row_count=count,
    )


def publish_event_interest(
    export: DataFrame, calendar: DataFrame, output: str, *, strict: bool = False
) -> DataFrame:
    """Write `event_interest.csv` and a report, and return the `state_shares` used for scoring."""
    shares, invalid_date_counts = run_in_parallel(
        export.sparkSession,
        lambda: materialize(state_shares(extract_state_visits(export))),
        lambda: count_invalid_dates(invalid_dates(export, calendar), strict=strict),
    )
    events = parse_events(calendar)
    write_event_predictions(
        _historical_interest(shares, events), events, output, "event_interest"
    )
    scored_by = "historical share, because every candidate has visited the state and one class trains no model"
    write_report(
        export.sparkSession,
        output,
        "event_interest",
        scored_by=scored_by,
        invalid_dates=invalid_date_counts,
    )
    return shares


def event_interest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish each customer's interest score for events in the states they have visited.

    The score is 1 divided by the number of states the customer has visited. Each unmatched event appears
    once with score 0. Invalid dates are reported; with `strict`, they fail the job before it publishes.
    """
    export = read_table(
        spark, source, "travel_export", ["row_seq", *VISIT_COLUMNS, *EXPORT_DATES]
    )
    calendar = read_table(spark, source, "event_calendar")
    shares = publish_event_interest(
        export, calendar, resolve_output_folder(spark, output), strict=strict
    )
    return _historical_interest(shares, parse_events(calendar))


def event_candidate_features(spark: SparkSession, source: Source) -> DataFrame:
    """Build the event model's feature table: each event paired with its state's visitors, six features and a label."""
    export = read_table(spark, source, "travel_export", PROFILE_COLUMNS)
    visitors = materialize(
        extract_state_visits(export)
        .distinct()
        .join(profile_features(export), "email_cliente")
    )
    features = pair_features(F.col("data_evento"), F.col("estado"))
    candidates = event_candidates(visitors, read_events(spark, source)).withColumns(
        features
    )
    label = F.isnotnull("email_cliente").cast("int").alias("label")
    return candidates.select(
        "event_seq", "email_cliente", label, *features, *PROFILE_FEATURES
    )


def top_events_per_customer(
    spark: SparkSession, source: Source, output: str | None = None, *, count: int = 3
) -> DataFrame:
    """Publish each customer's top `count` events after their last purchase, ranked by visits to the event's state."""
    export = read_table(spark, source, "travel_export", [*VISIT_COLUMNS, "data_compra"])
    last_purchase_dates = export.groupBy("email_cliente").agg(
        F.max(purchase_date()).alias("last_purchase_date")
    )
    candidates = join_events_by_state(
        state_shares(extract_state_visits(export)).join(
            last_purchase_dates, "email_cliente"
        ),
        read_events(spark, source),
    )
    rank_window = Window.partitionBy("email_cliente").orderBy(
        F.desc("visits"), "data_evento", "event_seq"
    )
    ranked = candidates.filter("data_evento > last_purchase_date").select(
        "email_cliente",
        F.row_number().over(rank_window).alias("event_rank"),
        "event_seq",
        "evento",
        F.datediff("data_evento", "last_purchase_date").alias("dias_para_evento"),
        "visit_share",
    )
    recommendations = materialize(ranked.filter(F.col("event_rank") <= count))
    write_csv(
        recommendations, resolve_output_folder(spark, output), "event_recommendations"
    )
    return recommendations


def _sort_by_probability(pairs: DataFrame, event: str, count: int) -> DataFrame:
    """Sort `count` pairs into range partitions of bounded size. The tie-breakers keep file sizes balanced."""
    parallelism = pairs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        math.ceil(count / PAIRS_PER_TASK),
        min(parallelism, count // _MIN_PAIRS_PER_FILE),
    )
    sort_keys = (F.desc("probabilidade_evento"), event, "email_cliente")
    return pairs.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )


def _historical_interest(shares: DataFrame, events: DataFrame) -> DataFrame:
    scored = event_candidates(shares, events).withColumn(
        "probabilidade_evento", F.expr("coalesce(prob_historica, 0)")
    )
    return scored.select("event_seq", *PREDICTION_HEADERS)

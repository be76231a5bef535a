"""Event audience sizing, audience overlap and demand lift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence.operators.pairing import cross_join_nested
from tripcadence.operators.skew import skew_aware_join
from tripcadence.plans.events.customers import (
    VISIT_COLUMNS,
    last_non_null,
    state_shares,
    extract_state_visits,
)
from tripcadence.plans.events.interest import read_events
from tripcadence.plans.purchases import purchase_date
from tripcadence.session import shuffle_partitions
from tripcadence.sources.scratch import materialize
from tripcadence.sources.tables import Source, read_table

# Theta sketches of 2^12 entries have a standard error of about 1.6% of the union.
_SKETCH_BITS = 12


def event_audiences(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each event's audience: the visitors to its state, the residents among them and their total interest."""
    export_df = read_table(
        spark, source, "travel_export", ["row_seq", *VISIT_COLUMNS]
    ).filter("email_cliente IS NOT NULL")
    audiences = state_shares(extract_state_visits(export_df)).groupBy("estado")
    audiences = audiences.agg(
        F.count("*").alias("audience"), F.sum("prob_historica").alias("total_interest")
    )
    home_states_df = export_df.groupBy("email_cliente").agg(
        last_non_null("estado_ida_origem").alias("estado")
    )
    residents_df = home_states_df.groupBy("estado").agg(F.count("*").alias("residents"))
    event_audiences_df = read_events(spark, source).join(
        audiences.join(residents_df, "estado", "left"), "estado", "left"
    )
    return event_audiences_df.select(
        "event_seq", "evento", "estado", "audience", "residents", "total_interest"
    ).fillna(0)


def approx_event_audience_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the combined reach and the number of shared customers for each pair of events.

    A single scan builds a fixed-size theta sketch per state. Estimates are computed once per pair of
    states and then joined to the events.
    """
    visits_df = extract_state_visits(
        read_table(spark, source, "travel_export", VISIT_COLUMNS)
    )
    # Hash the customer key first: sketches ignore the empty string, which is a valid key.
    sketch = F.theta_sketch_agg(F.xxhash64("email_cliente"), _SKETCH_BITS)
    sketches_df = visits_df.groupBy("estado").agg(sketch.alias("sketch"))
    events_df = read_events(spark, source).select("estado", "event_seq")
    host_sketches_df = materialize(sketches_df.join(events_df, "estado", "left_semi"))
    repartitioned_df = host_sketches_df.repartition(shuffle_partitions(spark), "estado")
    pairs_df = cross_join_nested(
        repartitioned_df,
        host_sketches_df,
        "others",
        entry_id="estado",
        spread_by="estado",
    )
    reach = F.theta_sketch_estimate(
        F.theta_union("sketch", "other.sketch", _SKETCH_BITS)
    )
    overlap = F.least(
        reach, F.theta_sketch_estimate(F.theta_intersection("sketch", "other.sketch"))
    )
    estimates_df = pairs_df.select(
        "estado", "sketch", F.explode("others").alias("other")
    )
    estimates_df = estimates_df.select("estado", "other.estado", reach, overlap)
    estimates_df = materialize(
        estimates_df.toDF("state_a", "state_b", "reach", "shared_customers")
    )
    for side in ("a", "b"):
        estimates_df = estimates_df.join(
            events_df.toDF(f"state_{side}", f"event_{side}"), f"state_{side}"
        )
    return estimates_df.filter("event_a < event_b").select(
        "event_a", "event_b", "reach", "shared_customers"
    )


def event_demand_lift(
    spark: SparkSession, source: Source, *, days: int = 30
) -> DataFrame:
    """Compare purchases to each event's city in the `days` days before it with a preceding baseline of equal length.

    Each event is exploded to one row per day, which turns the range join into an equi-join.
    """
    events_df = read_events(spark, source).filter("data_evento IS NOT NULL")
    lookback_df = events_df.withColumn(
        "lead", F.explode(F.sequence(F.lit(1), F.lit(2 * days)))
    )
    lookback_df = lookback_df.withColumns(
        {"day": F.date_sub("data_evento", "lead"), "near": F.col("lead") <= days}
    )
    destination_renames = {
        "cidade_ida_destino": "cidade",
        "estado_ida_destino": "estado",
    }
    export_df = read_table(
        spark,
        source,
        "travel_export",
        ["row_seq", "email_cliente", "data_compra", *destination_renames],
    )
    trips_df = export_df.withColumnsRenamed(destination_renames).withColumn(
        "day", purchase_date()
    )
    matched_df = skew_aware_join(
        trips_df, lookback_df, ["cidade", "estado", "day"], "inner", spread_by="row_seq"
    )
    demand_df = matched_df.groupBy("event_seq").agg(
        F.count_if("near").alias("purchases_before"),
        F.count_distinct(F.expr("if(near, email_cliente, NULL)")).alias(
            "customers_before"
        ),
        F.count_if(~F.col("near")).alias("purchases_baseline"),
    )
    event_demand_df = (
        events_df.select("event_seq", "data_evento")
        .join(demand_df, "event_seq", "left")
        .fillna(0)
    )
    return event_demand_df.withColumn(
        "lift", F.try_divide("purchases_before", "purchases_baseline")
    )

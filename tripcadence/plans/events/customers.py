"""Customer features for the event jobs: state visits and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcadence.plans.purchases import NUMBERS, purchase_date, with_numeric_columns
from tripcadence.schemas import STATE_COLUMNS
from tripcadence.sources.tables import Source, read_table

VISIT_COLUMNS = ("email_cliente", *STATE_COLUMNS)
PROFILE_COLUMNS = (*VISIT_COLUMNS, "row_seq", "data_compra", *NUMBERS.values())

# Covers Brazil's 27 states plus some alternative spellings. Each adds one counter per customer to task memory.
MAX_STATE_COUNTERS = 40


def extract_state_visits(export_df: DataFrame) -> DataFrame:
    """Return an (`email_cliente`, `estado`) row per non-null origin or destination of each leg, regardless of purchase date."""
    return export_df.select(
        "email_cliente", F.explode(F.array(*STATE_COLUMNS)).alias("estado")
    ).dropna()


def state_shares(visits_df: DataFrame) -> DataFrame:
    """Compute each visited state's share of a customer's distinct states and of their total visits.

    `visits_df` is scanned twice: eagerly to find the distinct states, and again when the result is evaluated.
    """
    top_states_df = (
        visits_df.groupBy("estado")
        .count()
        .orderBy(F.desc("count"))
        .limit(MAX_STATE_COUNTERS + 1)
    )
    # Collect as bytes so that names containing invalid UTF-8 still match their rows.
    state_names = [
        name
        for (name,) in top_states_df.select(F.col("estado").cast("binary")).collect()
    ]
    use_counters = (
        0 < len(state_names) <= MAX_STATE_COUNTERS and None not in state_names
    )
    counts_df = (
        _count_visits_by_customer(visits_df, state_names)
        if use_counters
        else _count_visits_by_customer_state(visits_df)
    )
    return counts_df.selectExpr(
        "email_cliente",
        "estado",
        "states",
        "1 / states AS prob_historica",
        "visits",
        "visits / total AS visit_share",
    )


def _count_visits_by_customer(
    visits_df: DataFrame, state_names: list[bytes]
) -> DataFrame:
    """Count `visits` per state, plus each customer's `states` and `total`, in one shuffle of a row per customer and task."""
    states_array = F.lit(state_names).cast("array<string>")
    indexed_df = visits_df.withColumn(
        "number", F.array_position(states_array, F.col("estado")) - 1
    )
    counters = F.array(
        *(F.expr(f"count_if(number = {index})") for index in range(len(state_names)))
    )
    customers_df = indexed_df.groupBy("email_cliente").agg(
        counters.alias("counters"), F.count("*").alias("total")
    )
    customers_df = customers_df.withColumn(
        "states", F.size(F.array_remove("counters", 0)).cast("long")
    )
    counts_df = customers_df.select(
        "email_cliente",
        "states",
        "total",
        F.posexplode("counters").alias("number", "visits"),
    )
    return counts_df.filter("visits > 0").withColumn(
        "estado", F.get(states_array, "number")
    )


def _count_visits_by_customer_state(visits_df: DataFrame) -> DataFrame:
    """Compute the same counts for any number of states, in two shuffles of a row per customer and state."""
    customer_window = Window.partitionBy("email_cliente")
    counts_df = visits_df.groupBy("email_cliente", "estado").agg(
        F.count("*").alias("visits")
    )
    return counts_df.withColumns(
        {
            "states": F.count("*").over(customer_window),
            "total": F.sum("visits").over(customer_window),
        }
    )


def build_customer_profiles(export_df: DataFrame) -> DataFrame:
    """Return one row per customer. Home state, last amount and last tickets each use the last valid value in file order."""
    by_customer = (
        with_numeric_columns(export_df)
        .filter("email_cliente IS NOT NULL")
        .groupBy("email_cliente")
    )
    return by_customer.agg(
        F.max(purchase_date()).alias("last_purchase_date"),
        last_non_null("estado_ida_origem").alias("home_state"),
        last_non_null("amount").alias("last_amount"),
        last_non_null("tickets").alias("last_tickets"),
        F.count("*").alias("purchases"),
        F.avg("amount").alias("mean_amount"),
    )


def last_non_null(column: str) -> Column:
    """Aggregate to the column's non-null value with the highest `row_seq`."""
    return F.max_by(column, F.when(F.isnotnull(column), F.col("row_seq")))


def customer_state_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each customer's affinity for each state, by distinct states and by actual visit counts."""
    return state_shares(
        extract_state_visits(read_table(spark, source, "travel_export", VISIT_COLUMNS))
    )


def customer_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each customer: last purchase date, home state, last known trip and lifetime metrics."""
    return build_customer_profiles(
        read_table(spark, source, "travel_export", PROFILE_COLUMNS)
    )

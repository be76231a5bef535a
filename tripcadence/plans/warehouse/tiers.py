"""Refresh customer loyalty tiers and reconstruct their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcadence import schemas
from tripcadence.functions.tiers import NEW_UP_TO, RECURRING_UP_TO, customer_tier
from tripcadence.operators.skew import skew_aware_join
from tripcadence.sources.scratch import materialize, resolve_output_folder
from tripcadence.sources.stored import overwrite_table
from tripcadence.sources.tables import Source, read_table


def purchase_counts(facts: DataFrame) -> DataFrame:
    """Count lifetime `purchases` per non-null `id_cliente`. `facts` may be a streaming DataFrame."""
    return (
        facts.filter("id_cliente IS NOT NULL")
        .groupBy("id_cliente")
        .agg(F.count("*").alias("purchases"))
    )


def with_refreshed_tiers(
    customers: DataFrame,
    counts: DataFrame,
    new_up_to: int = NEW_UP_TO,
    recurring_up_to: int = RECURRING_UP_TO,
) -> DataFrame:
    """Recompute each customer's tier from their purchase count, keeping the old tier as `previous_categoria`.

    Customers without purchases keep their tier, even if it is null.
    """
    computed_tier = customer_tier(F.col("purchases"), new_up_to, recurring_up_to)
    return customers.join(counts, "id_cliente", "left").withColumns(
        {
            "purchases": F.coalesce("purchases", F.lit(0)),
            "previous_categoria": F.col("id_categoria"),
            "id_categoria": F.coalesce(computed_tier, "id_categoria"),
        }
    )


def daily_purchase_counts(facts: DataFrame) -> DataFrame:
    """Return running purchase counts per customer and day, excluding (`before`) and including (`through`) that day.

    The window runs over daily aggregates rather than purchases, so every customer's partition stays small.
    """
    daily_counts = (
        facts.dropna(subset=["id_cliente", "data_compra"])
        .groupBy("id_cliente", "data_compra")
        .count()
    )
    running_total = F.sum("count").over(
        Window.partitionBy("id_cliente").orderBy("data_compra")
    )
    return (
        daily_counts.withColumn("through", running_total)
        .withColumn("before", F.expr("through - count"))
        .drop("count")
    )


def refresh_customer_tiers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    new_up_to: int = NEW_UP_TO,
    recurring_up_to: int = RECURRING_UP_TO,
) -> DataFrame:
    """Recompute customer tiers from lifetime purchase counts and overwrite the customer dimension.

    Pass the warehouse as both `source` and `output` to refresh it in place. Readers see the previous
    snapshot until the new one is committed.
    """
    counts = materialize(
        purchase_counts(read_table(spark, source, "fato_compra", ["id_cliente"]))
    )
    refreshed = with_refreshed_tiers(
        read_table(spark, source, "dim_cliente"), counts, new_up_to, recurring_up_to
    )
    overwrite_table(
        refreshed.to(schemas.CUSTOMERS),
        resolve_output_folder(spark, output),
        "dim_cliente",
    )
    return refreshed.select(
        "id_cliente", "purchases", "previous_categoria", "id_categoria"
    )


def tier_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer, purchase and revenue totals for each tier transition the next refresh would produce."""
    facts = read_table(
        spark, source, "fato_compra", ["id_cliente", "valor_total_passagem"]
    )
    totals = facts.groupBy("id_cliente").agg(
        F.count("*").alias("purchases"), F.sum("valor_total_passagem").alias("spent")
    )
    refreshed = with_refreshed_tiers(
        read_table(spark, source, "dim_cliente", ["id_cliente", "id_categoria"]), totals
    )
    transitions = refreshed.withColumnsRenamed(
        {"previous_categoria": "from_categoria", "id_categoria": "to_categoria"}
    )
    return transitions.groupBy("from_categoria", "to_categoria").agg(
        F.count("*").alias("customers"),
        F.sum("purchases").alias("purchases"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast(schemas.TOTAL_AMOUNT).alias("amount"),
    )


def tier_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rebuild and write each customer's tier history (SCD Type 2), which a refresh does not retain.

    `valid_from` is the first day the customer ended in that tier; `valid_to` is null for the current tier.
    """
    daily_counts = daily_purchase_counts(
        read_table(spark, source, "fato_compra", ["id_cliente", "data_compra"])
    )
    tier = customer_tier(F.col("through"))
    periods = daily_counts.filter(
        ~tier.eqNullSafe(customer_tier(F.col("before")))
    ).select(
        "id_cliente",
        tier.alias("id_categoria"),
        F.col("data_compra").alias("valid_from"),
        F.lead("data_compra")
        .over(Window.partitionBy("id_cliente").orderBy("data_compra"))
        .alias("valid_to"),
        F.col("through").alias("purchases_at_start"),
    )
    return overwrite_table(
        periods, resolve_output_folder(spark, output), "tier_history"
    )


def tier_at_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Return each purchase with its customer's tier as of the start of the purchase day.

    Unlike the stored tier, this is a point-in-time model feature with no leakage from later purchases.
    """
    facts = read_table(
        spark, source, "fato_compra", ["id_compra", "id_cliente", "data_compra"]
    )
    return skew_aware_join(
        facts,
        daily_purchase_counts(facts),
        ["id_cliente", "data_compra"],
        spread_by="id_compra",
    ).select(
        "id_compra",
        "id_cliente",
        "data_compra",
        F.col("before").alias("earlier_purchases"),
        customer_tier(F.col("before")).alias("id_categoria"),
    )

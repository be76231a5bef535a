"""Reports on customer retention and time to repurchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcadence.functions.dates import month_index
from tripcadence.operators import histograms
from tripcadence.operators.life_tables import kaplan_meier
from tripcadence.plans.purchases import (
    CITIES,
    TIMELINE_COLUMNS,
    max_purchase_timestamp,
    purchase_date,
    prepare_route_purchases,
    prepare_timed_purchases,
)
from tripcadence.plans.repurchase.features import with_next_purchase
from tripcadence.sources.tables import Source, read_table

GAP_PERCENTILES = (25, 50, 75, 90, 99)

# HyperLogLog sketches of 2^14 registers have a standard error of about 0.8%.
_SKETCH_BITS = 14


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    export = read_table(
        spark, source, "travel_export", ["email_cliente", "data_compra"]
    )
    customer_months = (
        export.groupBy(
            "email_cliente", F.trunc(purchase_date(), "month").alias("month")
        )
        .count()
        .dropna()
    )
    customer_months = customer_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("email_cliente"))
    )
    cohort_age = (
        month_index(F.col("month")) - month_index(F.col("cohort_month"))
    ).alias("months_since")
    cohorts = customer_months.groupBy("cohort_month", cohort_age).agg(
        F.count("*").alias("active_customers"), F.sum("count").alias("purchases")
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    with_cohort_size = cohorts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_cohort_size.withColumn(
        "retention", F.expr("active_customers / cohort_size")
    )


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct buyers per origin state and month, and over the trailing twelve months.

    The twelve-month estimate merges the monthly HyperLogLog sketches, so purchases are scanned only once.
    """
    export = read_table(
        spark,
        source,
        "travel_export",
        ["email_cliente", "estado_ida_origem", "data_compra"],
    )
    purchases = export.withColumn(
        "month_start", F.trunc(purchase_date(), "month")
    ).dropna()
    # Hash the customer key first: sketches ignore empty strings, which are valid keys.
    monthly_sketches = purchases.groupBy(
        F.col("estado_ida_origem").alias("estado"), "month_start"
    ).agg(
        F.count("*").alias("purchases"),
        F.hll_sketch_agg(F.xxhash64("email_cliente"), _SKETCH_BITS).alias("sketch"),
    )
    trailing_year_window = (
        Window.partitionBy("estado")
        .orderBy(month_index(F.col("month_start")))
        .rangeBetween(-11, 0)
    )
    estimates = {
        "customers": F.hll_sketch_estimate("sketch"),
        "customers_12m": F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(trailing_year_window)
        ),
    }
    return monthly_sketches.withColumns(estimates).drop("sketch")


def approx_repurchase_gap_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute quantiles of the days between purchases per tier and origin region, to help choose the horizon.

    Uses a histogram of whole days, which is as compact as a quantile sketch and gives exact results.
    """
    group_columns = ["nome_categoria", "regiao_ida_origem"]
    purchases = prepare_timed_purchases(
        read_table(spark, source, "travel_export", [*TIMELINE_COLUMNS, *group_columns])
    )
    gap_histogram = (
        with_next_purchase(purchases)
        .filter("evento = 1")
        .groupBy(*group_columns, "tempo_prox")
        .count()
    )
    quantiles = (
        histograms.percentile("tempo_prox", percent).alias(f"p{percent}")
        for percent in GAP_PERCENTILES
    )
    cumulative_histogram = histograms.with_cumulative_counts(
        gap_histogram, group_columns, "tempo_prox"
    )
    return cumulative_histogram.groupBy(*group_columns).agg(
        F.sum("count").alias("gaps"), *quantiles
    )


def repurchase_survival_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate Kaplan-Meier survival curves of the days to the next purchase, per tier.

    Each customer's last purchase is right-censored at the latest timestamp in the data.
    """
    purchases = prepare_timed_purchases(
        read_table(
            spark, source, "travel_export", [*TIMELINE_COLUMNS, "nome_categoria"]
        )
    )
    survival_rows = with_next_purchase(
        purchases, censored_at=max_purchase_timestamp(purchases)
    )
    curves = kaplan_meier(survival_rows, ["nome_categoria"], "tempo_prox", "evento")
    return curves.withColumnsRenamed(
        {"tempo_prox": "elapsed_days", "events": "repurchases"}
    )


def route_repeat_rates(
    spark: SparkSession, source: Source, *, days: int = 30
) -> DataFrame:
    """Compute each route's repeat purchase rate within `days` days, and the median gap between repeat purchases."""
    route_columns = list(CITIES.values())
    purchases = prepare_route_purchases(
        read_table(spark, source, "travel_export", [*TIMELINE_COLUMNS, *CITIES])
    )
    survival_rows = with_next_purchase(
        purchases.dropna(subset=route_columns), ["email_cliente", *route_columns]
    )
    gap_histogram = survival_rows.groupBy(
        *route_columns, F.expr("if(evento = 1, tempo_prox, NULL)").alias("gap")
    ).count()
    repeat_count = F.sum(F.when(F.col("gap") <= days, F.col("count")).otherwise(0))
    cumulative_histogram = histograms.with_cumulative_counts(
        gap_histogram, route_columns, "gap"
    )
    return cumulative_histogram.groupBy(*route_columns).agg(
        F.sum("count").alias("purchases"),
        # Only a customer's last purchase on a route has a null gap, so this counts distinct customers.
        F.expr("sum(count) FILTER (WHERE gap IS NULL)").alias("customers"),
        repeat_count.alias(f"repeats_{days}d"),
        (repeat_count / F.sum("count")).alias("repeat_rate"),
        histograms.median("gap").alias("median_gap"),
    )

"""Feature engineering that converts purchase histories into survival rows: duration, event flag and covariates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence.functions.dates import (
    CALENDAR_FEATURES,
    calendar_features,
    elapsed_days,
)
from tripcadence.operators.concordance import outcome_code
from tripcadence.operators.history import with_history
from tripcadence.plans.purchases import (
    CITIES,
    NUMBERS,
    TIMELINE_COLUMNS,
    purchase_timestamp,
    prepare_route_purchases,
    prepare_timed_purchases,
    with_numeric_columns,
)
from tripcadence.sources.tables import Source, read_table

# Sentinel duration for a purchase with no next purchase. It keeps the row in the risk set at every observed duration.
CENSORED_DAYS = 9999

TIME_ORDER = ("purchase_ts", "row_seq")
ROUTE_ORDER = ("no_origem", "origem", "no_destino", "destino", *TIME_ORDER)

HISTORY_FEATURES = ("dias_desde_ultima", "compras_ate_agora", "valor_medio_historico")
PURCHASE_FEATURES = ("amount", "tickets", *HISTORY_FEATURES, *CALENDAR_FEATURES)


def duration_columns(
    next_ts: Column, censored_at: Column | None = None
) -> dict[str, Column]:
    """Return expressions for `tempo_prox` (days until `next_ts`) and `evento` (1 if `next_ts` is not null).

    Rows with a null `next_ts` are censored at the `censored_at` timestamp if given, otherwise at `CENSORED_DAYS`.
    """
    end_ts = next_ts if censored_at is None else F.coalesce(next_ts, censored_at)
    return {
        "tempo_prox": F.coalesce(
            elapsed_days(F.col("purchase_ts"), end_ts), F.lit(CENSORED_DAYS)
        ),
        "evento": next_ts.isNotNull().cast("int"),
    }


def outcome() -> Column:
    """Encode a survival row's duration and event flag as a single `outcome_code`."""
    return outcome_code(F.col("tempo_prox"), F.col("evento"))


def with_next_purchase(
    purchases: DataFrame,
    partition_by: Sequence[str] = ("email_cliente",),
    censored_at: Column | None = None,
) -> DataFrame:
    """Add `next_ts` and the `duration_columns` for the next purchase with the same `partition_by` values."""
    rows = with_history(
        purchases, partition_by, TIME_ORDER, following={"next_ts": "purchase_ts"}
    )
    return rows.withColumns(duration_columns(F.col("next_ts"), censored_at))


def customer_survival_rows(
    purchases: DataFrame, censored_at: Column | None = None
) -> DataFrame:
    """Add the time to the customer's next purchase, plus history and calendar features, to timestamped purchases."""
    rows = with_history(
        purchases,
        ["email_cliente"],
        TIME_ORDER,
        previous={"previous_ts": "purchase_ts"},
        following={"next_ts": "purchase_ts"},
        earlier_sums={
            "compras_ate_agora": F.lit(1),
            "spent": F.col("amount"),
            "priced": F.expr("nvl2(amount, 1, 0)"),
        },
    )
    features = {
        **duration_columns(F.col("next_ts"), censored_at),
        "dias_desde_ultima": elapsed_days(F.col("previous_ts"), F.col("purchase_ts")),
        "valor_medio_historico": F.try_divide("spent", "priced"),
        **calendar_features(F.col("purchase_ts")),
    }
    return rows.withColumns(features).select(
        *purchases.columns, "compras_ate_agora", *features
    )


def route_survival_rows(purchases: DataFrame) -> DataFrame:
    """Add the time to the customer's next purchase on the same route, plus history and calendar features.

    Each customer's rows are ordered by route and then by time, so the previous row may be a later
    purchase and `dias_desde_ultima` may be negative. These rows describe past behaviour, and forecasts
    must be evaluated on a holdout set. The running mean divides by the count of all preceding rows,
    and is null when the previous row has no amount. A row missing either city is always censored.
    """
    rows = with_history(
        purchases.withColumns(
            {"no_origem": F.isnull("origem"), "no_destino": F.isnull("destino")}
        ),
        ["email_cliente"],
        ROUTE_ORDER,
        previous={"previous_ts": "purchase_ts", "previous_amount": "amount"},
        following={
            "next_ts": "purchase_ts",
            "next_origem": "origem",
            "next_destino": "destino",
        },
        earlier_sums={"compras_ate_agora": F.lit(1), "spent": F.col("amount")},
    )
    features = {
        **duration_columns(
            F.expr("if(origem = next_origem AND destino = next_destino, next_ts, NULL)")
        ),
        "dias_desde_ultima": elapsed_days(F.col("previous_ts"), F.col("purchase_ts")),
        "valor_medio_historico": F.expr(
            "nvl2(previous_amount, try_divide(spent, compras_ate_agora), NULL)"
        ),
        **calendar_features(F.col("purchase_ts")),
    }
    return rows.withColumns(features).select(
        *purchases.columns, "compras_ate_agora", *features
    )


def purchase_calendar_features(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each export row's numeric columns and timestamp (strict and lenient), and add calendar features."""
    export = read_table(
        spark,
        source,
        "travel_export",
        ["row_seq", "data_compra", "hora_compra", *NUMBERS.values()],
    )
    parsed = with_numeric_columns(export).select(
        "row_seq",
        *NUMBERS,
        purchase_timestamp().alias("strict_ts"),
        purchase_timestamp(default_to_midnight=True).alias("lenient_ts"),
    )
    return parsed.withColumns(calendar_features(F.col("lenient_ts")))


def customer_survival_table(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customer model's survival rows: days to the next purchase, event flag and history features."""
    export = read_table(
        spark, source, "travel_export", [*TIMELINE_COLUMNS, NUMBERS["amount"]]
    )
    rows = customer_survival_rows(prepare_timed_purchases(export))
    return rows.select(
        "row_seq",
        "email_cliente",
        "purchase_ts",
        "tempo_prox",
        "evento",
        *HISTORY_FEATURES,
    )


def route_survival_table(spark: SparkSession, source: Source) -> DataFrame:
    """Return the route model's survival rows: days to the next purchase on the route, and history in route order."""
    export = read_table(
        spark, source, "travel_export", [*TIMELINE_COLUMNS, NUMBERS["amount"], *CITIES]
    )
    rows = route_survival_rows(prepare_route_purchases(export))
    rows = rows.withColumn(
        "valor_medio_historico", F.col("valor_medio_historico").cast("float")
    )
    return rows.select(
        "row_seq",
        "email_cliente",
        "origem",
        "destino",
        "tempo_prox",
        "evento",
        *HISTORY_FEATURES,
    )


def unscored_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customers who get no repurchase prediction, with the reason.

    A prediction requires a timestamped purchase with a valid amount and ticket count, preceded by one
    with a valid amount. Comparing the latest of the former with the earliest of the latter avoids a
    window function.
    """
    export = with_numeric_columns(
        read_table(
            spark, source, "travel_export", [*TIMELINE_COLUMNS, *NUMBERS.values()]
        )
    )
    purchases = export.filter("email_cliente IS NOT NULL").withColumn(
        "purchase_ts", purchase_timestamp()
    )
    valid_sort_key = F.when(
        F.expr("purchase_ts IS NOT NULL AND amount IS NOT NULL"), F.struct(*TIME_ORDER)
    )
    customers = purchases.groupBy("email_cliente").agg(
        F.count("*").alias("purchases"),
        F.count("purchase_ts").alias("timed_purchases"),
        (
            F.min(valid_sort_key)
            < F.max(F.when(F.isnotnull("tickets"), valid_sort_key))
        ).alias("scored"),
    )
    reason = "CASE timed_purchases WHEN 0 THEN 'no_valid_time' WHEN 1 THEN 'single_purchase' ELSE 'missing_values' END"
    return (
        customers.filter("scored IS NOT TRUE")
        .drop("scored")
        .withColumn("reason", F.expr(reason))
    )

"""Sales reports from the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcadence import schemas
from tripcadence.operators.skew import skew_aware_join
from tripcadence.sources.tables import Source, read_tables


def sales_by_destination(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly sales by destination city, with state and region subtotals and a monthly total."""
    facts, locations = read_tables(
        spark, source, ["fato_compra", "dim_localidade"]
    ).values()
    facts = facts.withColumnRenamed("id_localidade_ida_destino", "id_localidade")
    sales = skew_aware_join(facts, locations, ["id_localidade"], spread_by="id_compra")
    rollup_columns = ["month_start", "regiao", "estado", "cidade"]
    rolled_up = sales.withColumn(
        "month_start", F.trunc("data_compra", "month")
    ).groupingSets(
        [rollup_columns[:depth] for depth in range(1, len(rollup_columns) + 1)],
        *rollup_columns,
    )
    grain_expr = "elt(1 + grouping(regiao) + grouping(estado) + grouping(cidade), 'city', 'state', 'region', 'total')"
    totals = rolled_up.agg(
        F.expr(grain_expr).alias("grain"),
        F.count("*").alias("purchases"),
        F.count_distinct("id_cliente").alias("customers"),
        F.coalesce(F.sum("quantidade_passagens"), F.lit(0)).alias("tickets"),
        F.coalesce(F.sum("valor_total_passagem"), F.lit(0))
        .cast(schemas.TOTAL_AMOUNT)
        .alias("amount"),
    )
    return totals.select(
        "month_start",
        "grain",
        *rollup_columns[1:],
        "purchases",
        "customers",
        "tickets",
        "amount",
    )


def carrier_route_shares(
    spark: SparkSession, source: Source, *, leaders: int = 3
) -> DataFrame:
    """Rank the top carriers on each directed route by leg count, including both outbound and return legs."""
    facts, carriers = read_tables(spark, source, ["fato_compra", "dim_viacao"]).values()
    stacked = F.stack(
        F.lit(len(schemas.LEGS)),
        *(column for leg in schemas.LEGS.values() for column in leg),
    )
    legs = facts.select(stacked.alias(*schemas.LEG_COLUMNS)).dropna()
    route_window = Window.partitionBy("id_origem", "id_destino")
    leg_counts = legs.groupBy(*schemas.LEG_COLUMNS).agg(F.count("*").alias("legs"))
    ranked = leg_counts.withColumns(
        {
            "carrier_rank": F.row_number().over(
                route_window.orderBy(F.desc("legs"), "id_viacao")
            ),
            "leg_share": F.col("legs") / F.sum("legs").over(route_window),
        }
    )
    top_carriers = skew_aware_join(
        ranked.filter(F.col("carrier_rank") <= leaders),
        carriers,
        ["id_viacao"],
        spread_by="id_origem",
    )
    return top_carriers.select(
        "id_origem",
        "id_destino",
        "carrier_rank",
        "id_viacao",
        "nome_viacao",
        "legs",
        "leg_share",
    )

"""Clustered copies of the warehouse tables, optimized for lookups by customer, route and tier."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence import schemas
from tripcadence.operators.keys import union_all
from tripcadence.schemas import TEXT, schema_of
from tripcadence.session import run_in_parallel
from tripcadence.sources.clustered import DEFAULT_BUCKETS, Clustering
from tripcadence.sources.scratch import (
    materialize,
    resolve_output_folder,
    create_local_dataframe,
)
from tripcadence.sources.stored import StoredTable
from tripcadence.sources.tables import Source, read_table

BY_CUSTOMER = Clustering(
    "facts_by_customer", ["id_cliente"], ["data_compra", "hora_compra", "id_compra"]
)
BY_ROUTE = {
    leg: Clustering(
        f"facts_by_route_{leg}", [origin, destination], [carrier, "id_compra"]
    )
    for leg, (origin, destination, carrier) in schemas.LEGS.items()
}
_ROUTE_REQUEST_SCHEMA = schema_of(origin=TEXT, destination=TEXT, carrier=TEXT)


def cluster_fact_by_customer(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Write the facts clustered by customer and return per-customer totals from the clustered table.

    A lookup reads a single bucket, so set `buckets` to about one per gigabyte of facts.
    """
    clustered = BY_CUSTOMER.write(
        read_table(spark, source, "fato_compra"),
        resolve_output_folder(spark, output),
        buckets,
    )
    return clustered.groupBy("id_cliente").agg(
        F.count("*").alias("purchases"),
        F.sum("quantidade_passagens").alias("tickets"),
        F.sum("valor_total_passagem").alias("amount"),
        F.min("data_compra").alias("first_date"),
        F.max("data_compra").alias("last_date"),
    )


def cluster_fact_by_route(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Write the facts clustered by route, one table per leg, and return totals per leg, route and carrier.

    Legs whose three ids are all null are dropped, which excludes one-way trips from the return-leg table.
    """
    facts, output = read_table(spark, source, "fato_compra"), resolve_output_folder(
        spark, output
    )

    def write_leg(leg: str) -> DataFrame:
        clustered = BY_ROUTE[leg].write(
            facts.dropna("all", subset=schemas.LEGS[leg]), output, buckets
        )
        id_columns = dict(
            zip(schemas.LEG_COLUMNS, map(F.col, schemas.LEGS[leg]), strict=True)
        )
        return clustered.withColumns({"leg": F.lit(leg), **id_columns})

    legs = union_all(
        run_in_parallel(spark, *(partial(write_leg, leg) for leg in schemas.LEGS))
    )
    return legs.groupBy("leg", *schemas.LEG_COLUMNS).agg(
        F.count("*").alias("purchases"),
        F.count_distinct("id_cliente").alias("customers"),
        F.sum("quantidade_passagens").alias("tickets"),
        F.max("data_compra").alias("last_date"),
    )


def lookup_customer_purchases(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    customers: Sequence[str] = (),
) -> DataFrame:
    """Return the full purchase history of `customers`, defaulting to the customers in the latest delivery.

    Reads the table that `cluster_fact_by_customer` writes to `output`, building it first if it is missing.
    """
    output = resolve_output_folder(spark, output)
    if not BY_CUSTOMER.is_stored(spark, output):
        cluster_fact_by_customer(spark, source, output)
    if customers:
        lookup_keys = create_local_dataframe(
            spark, zip(customers), schema_of(id_cliente=TEXT)
        )
    else:
        lookup_keys = _latest_delivery_keys(spark, source, ["id_cliente"])
    return BY_CUSTOMER.fetch_all(output, lookup_keys)


def lookup_route_purchases(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    origin: str | None = None,
    destination: str | None = None,
    carrier: str | None = None,
) -> DataFrame:
    """Return the purchases that match a route on either leg, defaulting to the routes in the latest delivery.

    A null carrier matches any carrier. Reads the tables that `cluster_fact_by_route`
    writes to `output`, building them first if they are missing.
    """
    output = resolve_output_folder(spark, output)
    if not all(clustering.is_stored(spark, output) for clustering in BY_ROUTE.values()):
        cluster_fact_by_route(spark, source, output)
    if origin is None and destination is None and carrier is None:
        lookup_keys = _latest_delivery_keys(spark, source, schemas.LEGS["ida"])
    else:
        lookup_keys = create_local_dataframe(
            spark, [(origin, destination, carrier)], _ROUTE_REQUEST_SCHEMA
        )
    lookup_keys = lookup_keys.toDF(*_ROUTE_REQUEST_SCHEMA.names)
    route_keys = lookup_keys.filter("carrier IS NULL").drop("carrier")
    route_carrier_keys = lookup_keys.join(route_keys, route_keys.columns, "left_anti")

    def fetch_leg(leg: str, keys_df: DataFrame) -> DataFrame:
        matched_df = BY_ROUTE[leg].fetch_all(
            output, keys_df.toDF(*schemas.LEGS[leg][: len(keys_df.columns)])
        )
        return matched_df.select(F.lit(leg).alias("leg"), "*")

    lookups = (
        partial(fetch_leg, leg, keys_df)
        for leg in schemas.LEGS
        for keys_df in (route_keys, route_carrier_keys)
    )
    return union_all(run_in_parallel(spark, *lookups))


def _latest_delivery_keys(
    spark: SparkSession, source: Source, key_columns: Sequence[str]
) -> DataFrame:
    """Return the distinct values of the fact `key_columns` in the most recently received raw purchases."""
    raw_df = read_table(
        spark, source, "raw_purchases", [*schemas.KEY_FIELDS, "received_on"]
    )
    latest_df = raw_df.filter(
        F.col("received_on").eqNullSafe(raw_df.agg(F.max("received_on")).first()[0])
    )
    return materialize(
        latest_df.withColumnsRenamed(schemas.KEY_FIELDS).select(*key_columns).distinct()
    )


def cluster_customers_by_tier(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the customers partitioned by tier and return per-tier statistics from the partitioned table.

    Every task writes to all tier partitions; repartitioning by tier would put all the work on three tasks.
    """
    path = f"{resolve_output_folder(spark, output)}/customers_by_tier"
    table = StoredTable(
        spark, path, schemas.CUSTOMERS, partition_by=["id_categoria"]
    ).create()
    customers = table.read(
        [table.replace(read_table(spark, source, "dim_cliente"), "clustered")]
    )
    tier_stats = customers.groupBy("id_categoria").agg(
        F.count("*").alias("customers"),
        F.count_distinct("email_cliente").alias("emails"),
        F.min("data_cadastro").alias("first_signup"),
        F.max("data_cadastro").alias("last_signup"),
    )
    joined_df = tier_stats.join(
        read_table(spark, source, "dim_categoria_cliente"), "id_categoria", "left"
    )
    return joined_df.select(
        "id_categoria",
        "nome_categoria",
        "customers",
        "emails",
        "first_signup",
        "last_signup",
    )

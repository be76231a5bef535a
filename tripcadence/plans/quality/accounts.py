"""Find and link customer accounts that share e-mail addresses.

The models identify customers only by e-mail, so accounts that share an address have their histories merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence.operators.components import connected_components
from tripcadence.operators.keys import union_all
from tripcadence.operators.skew import skew_aware_join
from tripcadence.plans.warehouse.tiers import purchase_counts
from tripcadence.sources.scratch import materialize
from tripcadence.sources.tables import Source, read_table

_ACCOUNT_EMAIL_COLUMNS = ["id_cliente", "email_cliente"]


def shared_email_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Find e-mail addresses shared by multiple customers, and count the purchases that would be merged."""
    customers = read_table(spark, source, "dim_cliente", _ACCOUNT_EMAIL_COLUMNS).filter(
        "email_cliente IS NOT NULL"
    )
    counts = purchase_counts(read_table(spark, source, "fato_compra", ["id_cliente"]))
    customers_with_counts = customers.join(counts, "id_cliente", "left").fillna(
        0, "purchases"
    )
    email_stats = customers_with_counts.groupBy("email_cliente").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("purchases") > 0).alias("buyers"),
        F.sum("purchases").alias("purchases"),
        F.max("purchases").alias("largest_history"),
        F.min("id_cliente").alias("lowest_id"),
    )
    return email_stats.filter("customers > 1")


def link_accounts(account_emails: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared e-mail, given `id_cliente` and `email_cliente` rows.

    Each account is linked to the lowest account ID with the same address, so a placeholder address
    shared by millions adds one edge per account rather than one per pair.
    """
    account_emails = account_emails.filter("id_cliente IS NOT NULL")
    with_email = account_emails.filter("email_cliente IS NOT NULL")
    email_owners = with_email.groupBy("email_cliente").agg(
        F.min("id_cliente").alias("owner"),
        (F.min("id_cliente") < F.max("id_cliente")).alias("shared"),
    )
    email_owners = materialize(email_owners)
    shared_emails = email_owners.filter("shared")
    edges = skew_aware_join(
        with_email.distinct(),
        shared_emails,
        ["email_cliente"],
        "inner",
        spread_by="id_cliente",
        keys_from=with_email,
    )
    components = connected_components(
        edges.filter("id_cliente <> owner").select("id_cliente", "owner")
    )

    # Count each address once by attributing it to its lowest account ID.
    email_counts = account_emails.selectExpr("id_cliente AS node", "0 AS emails").union(
        email_owners.selectExpr("owner", "1")
    )
    accounts = (
        email_counts.groupBy("node")
        .agg(F.sum("emails").alias("emails"))
        .join(components, "node", "left")
    )
    accounts = materialize(
        accounts.withColumn("component", F.coalesce("component", "node"))
    )
    group_stats = accounts.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_accounts"),
        F.sum("emails").alias("group_emails"),
    )
    linked_accounts = skew_aware_join(
        accounts, group_stats, ["component"], spread_by="node"
    )
    return linked_accounts.selectExpr(
        "node AS id_cliente", "group_id", "group_accounts", "group_emails"
    )


def link_customer_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts that are connected through current or historical e-mail addresses."""
    tables = (
        read_table(spark, source, name, _ACCOUNT_EMAIL_COLUMNS)
        for name in ("dim_cliente", "customer_updates")
    )
    return link_accounts(union_all(tables))

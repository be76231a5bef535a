"""Apply a batch of attribute updates to the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripcadence import schemas
from tripcadence.operators.updates import latest_by_key, update_by_key
from tripcadence.session import run_in_parallel
from tripcadence.sources.files import write_report
from tripcadence.sources.scratch import resolve_output_folder
from tripcadence.sources.stored import overwrite_table
from tripcadence.sources.tables import Source, read_table


def update_customers_by_key(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge an update batch into existing customers, without inserting, and overwrite the dimension.

    The latest update per customer is applied, including its nulls. `updated` flags rows that matched an update.
    """
    output = resolve_output_folder(spark, output)
    updates = read_table(spark, source, "customer_updates")
    merged_df = update_by_key(
        read_table(spark, source, "dim_cliente"),
        latest_by_key(updates, "id_cliente", "row_seq"),
        "id_cliente",
    )
    metrics = Observation()
    observed_df = merged_df.observe(
        metrics, F.count_if("updated").alias("rows"), F.sum("versions").alias("updates")
    )
    dimension = observed_df.to(schemas.CUSTOMERS)
    stored_df, update_count = run_in_parallel(
        spark, lambda: overwrite_table(dimension, output, "dim_cliente"), updates.count
    )
    unmatched_count = update_count - (metrics.get["updates"] or 0)
    write_report(
        spark,
        output,
        "update_customers",
        rows_updated=metrics.get["rows"],
        updates_without_match=unmatched_count,
    )
    update_keys = updates.selectExpr("id_cliente", "true AS updated").distinct()
    return stored_df.join(update_keys, "id_cliente", "left").fillna(False, "updated")

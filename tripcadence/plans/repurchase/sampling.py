"""Deterministic customer sampling for training, preserving each sampled customer's full purchase history."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence.functions.draws import DEFAULT_SEED
from tripcadence.operators.sampling import KeySample, sample_keys
from tripcadence.session import run_in_parallel
from tripcadence.sources.scratch import materialize, resolve_output_folder
from tripcadence.sources.stored import overwrite_table
from tripcadence.sources.tables import Source, read_table

MINIMUM_CUSTOMERS = 500

Result = TypeVar("Result")


def run_on_sample(
    func: Callable[[DataFrame], Result], export: DataFrame, fraction: float, seed: int
) -> tuple[Result, dict[str, int]]:
    """Run `func` on the sampled customers' purchases, and return its result with distinct and sampled customer counts."""
    emails = export.select("email_cliente").dropna().distinct()
    if fraction == 1:
        result, customer_count = run_in_parallel(
            export.sparkSession, lambda: func(export), emails.count
        )
        sample = KeySample(customer_count, customer_count)
    else:
        sample = sample_keys(materialize(emails), fraction, MINIMUM_CUSTOMERS, seed)
        result = func(export.filter(sample.includes(F.col("email_cliente"))))
    return result, {
        "distinct_customers": sample.population,
        "sampled_customers": sample.size,
    }


def sample_customers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    fraction: float = 0.25,
    minimum: int = MINIMUM_CUSTOMERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample an exact number of customers, write their purchases, and return all customers with a `sampled` flag."""
    export = read_table(spark, source, "travel_export")
    customers = (
        export.filter("email_cliente IS NOT NULL")
        .groupBy("email_cliente")
        .agg(F.count("*").alias("purchases"))
    )
    customers = materialize(customers)
    sample = sample_keys(customers.select("email_cliente"), fraction, minimum, seed)
    is_sampled = sample.includes(F.col("email_cliente"))
    overwrite_table(
        export.filter(is_sampled),
        resolve_output_folder(spark, output),
        "sampled_purchases",
    )
    return customers.withColumns(
        {
            "unique_customers": F.lit(sample.population).cast("bigint"),
            "sample_size": F.lit(sample.size).cast("bigint"),
            "sampled": is_sampled,
        }
    )

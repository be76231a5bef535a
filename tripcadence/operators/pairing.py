"""Nested cross join against a small table, for results that require every pair."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcadence.operators.skew import skew_aware_join

PAGE_ENTRIES = 128


def cross_join_nested(
    df: DataFrame,
    entries_df: DataFrame,
    output_col: str,
    *,
    entry_id: str,
    spread_by: str,
) -> DataFrame:
    """Cross join `df` with `entries_df`, nesting the entries as an array of structs in `output_col`.

    Nesting means a row's own columns are stored and shuffled once rather than once per entry. A large
    `entries_df` is hash-partitioned into pages on the unique column `entry_id`, and each row then
    appears once per page, so array size does not grow with the table. An empty `entries_df` yields no rows.
    """
    num_pages = max(1, math.ceil(entries_df.count() / PAGE_ENTRIES))
    page = F.pmod(F.hash(entry_id), F.lit(num_pages)).alias("_page")
    pages_df = entries_df.groupBy(page).agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias(output_col)
    )
    replicated_df = df.withColumn(
        "_page", F.explode(F.sequence(F.lit(0), F.lit(num_pages - 1)))
    )
    return skew_aware_join(
        replicated_df, pages_df, ["_page"], "inner", spread_by=spread_by
    ).drop("_page")

"""Updates by key, implemented as a join that produces the table's next version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Return the row with the highest `order_col` for each key, with the key's row count in `versions`.

    Uses an aggregate rather than a window, so frequently updated keys are partially aggregated before the shuffle.
    """
    latest = F.max_by(
        F.struct(*(name for name in df.columns if name != key_col)), order_col
    ).alias("latest")
    return (
        df.groupBy(key_col)
        .agg(latest, F.count("*").alias("versions"))
        .select(key_col, "latest.*", "versions")
    )


def update_by_key(
    target_df: DataFrame, updates_df: DataFrame, key_col: str
) -> DataFrame:
    """Overwrite the shared columns of target rows that match on `key_col`. Unmatched updates are not inserted.

    `updates_df` must have one row per key, and its nulls overwrite existing values. The result also includes
    the other columns of `updates_df` and an `updated` flag that marks the matched rows.
    """
    value_cols = [name for name in updates_df.columns if name != key_col]
    joined_df = target_df.join(
        updates_df.select(key_col, F.struct(*value_cols).alias("_new")), key_col, "left"
    )
    target_exprs = {name: f"`{name}`" for name in target_df.columns}
    merged_cols = {
        name: F.expr(f"nvl2(_new, _new.`{name}`, {target_exprs.get(name, 'NULL')})")
        for name in value_cols
    }
    return (
        joined_df.select(*target_df.columns, "_new")
        .withColumns({**merged_cols, "updated": F.isnotnull("_new")})
        .drop("_new")
    )

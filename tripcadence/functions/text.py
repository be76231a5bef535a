"""Helpers for string columns."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_columns(names: Iterable[str]) -> str:
    """Return backtick-quoted, comma-separated column names for use in a SQL expression."""
    return ", ".join(f"`{name}`" for name in names)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array<string> literal from JSON, avoiding the per-element Spark calls that `lit` would make."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def is_longer_than(column: str, max_length: int) -> Column:
    """Check whether a column exceeds `max_length` characters. The cheap byte-length check short-circuits most rows."""
    return F.expr(
        f"octet_length(`{column}`) > {max_length} AND length(`{column}`) > {max_length}"
    )

"""Content-based row identifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1-based start position and length of each of the five UUID groups within the 32 hex digits.
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def content_hash(columns: Sequence[str]) -> Column:
    """Return the SHA-256 hex digest of the columns. Nulls, empty strings and field boundaries all affect the hash."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def format_uuid(hex_digits: Column) -> Column:
    """Format 32 hex digits as a UUID string (8-4-4-4-12)."""
    return F.concat_ws(
        "-", *(F.substring(hex_digits, start, length) for start, length in _UUID_GROUPS)
    )

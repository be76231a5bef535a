"""Deterministic pseudo-random values derived from a seed and a row key.

Unlike `rand()`, the values are stable across task retries and repartitioning.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripcadence.functions.text import string_array_literal

DEFAULT_SEED = 42


class KeyedRandom:
    """Hash-based generator of uniform random values per key. Different `salt` strings give independent values."""

    def __init__(self, *key: Column, seed: int = DEFAULT_SEED) -> None:
        self._key = key
        self._seed = seed

    def bits(self, salt: str) -> Column:
        """Return a random signed 64-bit integer."""
        return F.xxhash64(F.lit(f"{self._seed}:{salt}"), *self._key)

    def integer(self, salt: str, min_value: int, max_value: int) -> Column:
        """Return a random integer between `min_value` and `max_value`, inclusive."""
        return F.pmod(self.bits(salt), F.lit(max_value - min_value + 1)) + min_value

    def chance(self, salt: str, probability: float) -> Column:
        """Return a boolean column that is true with the given probability."""
        return self.integer(salt, 0, 2**53 - 1) < int(probability * 2**53)

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        """Return a random element of `values`."""
        return F.element_at(
            string_array_literal(values), self.integer(salt, 1, len(values)).cast("int")
        )

    def date(
        self, salt: str, start_date: datetime.date, end_date: datetime.date
    ) -> Column:
        """Return a random date between `start_date` and `end_date`, inclusive."""
        return F.date_add(
            F.lit(start_date),
            self.integer(salt, 0, (end_date - start_date).days).cast("int"),
        )

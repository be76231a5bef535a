"""Exact-size sampling by key, keeping all rows of each sampled key."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcadence.functions.draws import DEFAULT_SEED, KeyedRandom

_HISTOGRAM_BITS = 12
_SORTABLE_KEYS = 50_000


@dataclass(frozen=True)
class KeySample:
    """A sample of the `size` keys, out of `population`, with the lowest seeded hashes.

    Membership is a comparison with the cutoff `last_drawn`, so filtering to the sample needs no join
    and is unaffected by key skew.
    """

    population: int
    size: int
    seed: int = DEFAULT_SEED
    last_drawn: tuple[int, str] | None = None

    def includes(self, key: Column) -> Column:
        """Return whether the key is in the sample. Null keys are never included."""
        if self.last_drawn is None:
            return key.isNotNull() if self.size else F.lit(False)
        key_hash, (cutoff_hash, cutoff_key) = (
            _sampling_hash(key, self.seed),
            self.last_drawn,
        )
        return key.isNotNull() & (
            (key_hash < cutoff_hash) | ((key_hash == cutoff_hash) & (key <= cutoff_key))
        )


def sample_keys(
    keys_df: DataFrame, fraction: float, minimum: int, seed: int = DEFAULT_SEED
) -> KeySample:
    """Sample `fraction` of the keys, but at least `minimum`, without replacement.

    `keys_df` must be a single column of distinct non-null values. The sample is deterministic given the keys and seed.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The sample fraction must lie between 0 and 1, not {fraction}"
        )
    population = keys_df.count()
    size = min(population, max(minimum, math.floor(fraction * population)))
    if size in (0, population):
        return KeySample(population, size, seed)
    hashed_df = keys_df.toDF("key").select(
        _sampling_hash(F.col("key"), seed).alias("ticket"), "key"
    )
    return KeySample(
        population, size, seed, _find_nth_smallest(hashed_df, size, population)
    )


def _sampling_hash(key: Column, seed: int) -> Column:
    return KeyedRandom(key, seed=seed).bits("sample")


def _find_nth_smallest(
    tickets: DataFrame, rank: int, num_candidates: int
) -> tuple[int, str]:
    """Return the (hash, key) at the 1-based `rank`, using radix selection until few enough rows remain to sort."""
    for shift in range(64 - _HISTOGRAM_BITS, 0, -_HISTOGRAM_BITS):
        if num_candidates <= _SORTABLE_KEYS:
            break
        hash_prefix = F.shiftright("ticket", shift)
        for bucket, num_candidates in sorted(
            tickets.groupBy(hash_prefix).count().collect()
        ):
            if rank <= num_candidates:
                tickets = tickets.filter(hash_prefix == bucket)
                break
            rank -= num_candidates
    smallest_df = tickets.orderBy("ticket", "key").limit(rank)
    return tuple(smallest_df.agg(F.max(F.struct("ticket", "key"))).first()[0])

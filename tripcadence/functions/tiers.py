"""Loyalty tier definitions and assignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive upper bounds on the lifetime purchase count for tiers 1 and 2.
NEW_UP_TO, RECURRING_UP_TO = 10, 100

# The rows of the tier dimension: id, name and description.
TIER_ROWS = (
    (1, "Novo", f"Até {NEW_UP_TO} compras no total."),
    (2, "Recorrente", f"De {NEW_UP_TO + 1} a {RECURRING_UP_TO} compras no total."),
    (3, "VIP", f"Mais de {RECURRING_UP_TO} compras no total."),
)


def customer_tier(
    purchase_count: Column,
    new_up_to: int = NEW_UP_TO,
    recurring_up_to: int = RECURRING_UP_TO,
) -> Column:
    """Return the tier id for a lifetime purchase count, or null if there are no purchases."""
    tier = (
        F.when(purchase_count > recurring_up_to, 3)
        .when(purchase_count > new_up_to, 2)
        .when(purchase_count > 0, 1)
    )
    return tier.cast("bigint")

"""Mapping of Brazilian states to regions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_PLACE = "Desconhecida"

# The five official regions and the abbreviations of their states.
REGION_STATES = {
    "Norte": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MS", "MT"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}


def state_region(state: Column) -> Column:
    """Map a state abbreviation to its region by exact match. Other values, including null, map to `UNKNOWN_PLACE`."""
    regions = (
        F.when(state.isin(*states), region) for region, states in REGION_STATES.items()
    )
    return F.coalesce(*regions, F.lit(UNKNOWN_PLACE))

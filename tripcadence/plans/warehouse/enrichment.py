"""Synthetic attributes for customers, locations and carriers.

Extracts contain only opaque ids. Enrichment generates plausible attributes deterministically from
each id and a seed, so they are stable across loads, retries and cluster sizes.
"""

from __future__ import annotations

import calendar
import datetime
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence import schemas
from tripcadence.functions.draws import DEFAULT_SEED, KeyedRandom
from tripcadence.functions.geography import UNKNOWN_PLACE, state_region
from tripcadence.functions.tiers import TIER_ROWS
from tripcadence.operators.history import with_history
from tripcadence.operators.skew import skew_aware_join
from tripcadence.plans.warehouse import names
from tripcadence.plans.warehouse.star import Warehouse
from tripcadence.session import run_in_parallel
from tripcadence.sources.files import write_report
from tripcadence.sources.scratch import materialize_with_count, resolve_output_folder
from tripcadence.sources.stored import StoredTable
from tripcadence.sources.tables import Source, read_table

# Default reference date for ages and sign-up dates.
DEFAULT_TODAY = datetime.date(2025, 7, 1)
YOUNGEST, OLDEST, YEARS_IN_BUSINESS = 18, 80, 12
# The email is derived from the name and is the models' customer key. These counts allow about 10^17 addresses.
GIVEN_NAME_COUNT, SURNAME_COUNT = 2, 7

# Maps each dimension name to a function that generates full rows from a DataFrame of its keys.
Enrichers = Mapping[str, Callable[[DataFrame], DataFrame]]


@dataclass(frozen=True)
class MunicipalityPool:
    """The municipalities to sample from: `count` rows with a zero-based index in the `place` column."""

    rows: DataFrame
    count: int

    @classmethod
    def read(cls, spark: SparkSession, source: Source) -> MunicipalityPool:
        indexed = with_history(
            municipality_regions(spark, source),
            [],
            ["row_seq"],
            earlier_sums={"place": F.lit(1)},
        )
        return cls(*materialize_with_count(indexed.drop("row_seq")))


def email_from_name(name: Column, rng: KeyedRandom) -> Column:
    """Build an email address from the name's lowercased ASCII letters, a number from 1 to 99 and a domain."""
    letters = F.lower(F.regexp_replace(name, "[^A-Za-z]", ""))
    return F.concat(
        letters,
        rng.integer("mailbox", 1, 99),
        F.lit("@"),
        rng.choice("domain", names.EMAIL_DOMAINS),
    )


def invent_customers(
    keys: DataFrame, *, today: datetime.date = DEFAULT_TODAY, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a synthetic customer row for each `id_cliente`. The tier is a placeholder until the next refresh."""
    rng = KeyedRandom(F.col("id_cliente"), seed=seed)
    name = F.concat_ws(
        " ",
        *(
            rng.choice(f"given name {part}", names.GIVEN_NAMES)
            for part in range(GIVEN_NAME_COUNT)
        ),
        *(
            rng.choice(f"surname {part}", names.SURNAMES)
            for part in range(SURNAME_COUNT)
        ),
    )
    one_day = datetime.timedelta(days=1)
    signup_date = rng.date(
        "sign-up", _subtract_years(today, YEARS_IN_BUSINESS) + one_day, today
    )
    birth_date = rng.date(
        "birth",
        _subtract_years(today, OLDEST + 1) + one_day,
        _subtract_years(today, YOUNGEST),
    )
    return keys.select("id_cliente", name.alias("nome_cliente")).withColumns(
        {
            "email_cliente": email_from_name(F.col("nome_cliente"), rng),
            "data_cadastro": signup_date,
            "data_nascimento": birth_date,
            "genero": rng.choice("gender", names.GENDERS),
            "telefone": F.lit(None).cast("string"),
            "id_categoria": rng.integer("tier", 1, len(TIER_ROWS)),
        }
    )


def invent_locations(
    keys: DataFrame, places: MunicipalityPool, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a street name for each `id_localidade`, and assign a municipality sampled with replacement."""
    rng = KeyedRandom(F.col("id_localidade"), seed=seed)
    street = F.concat_ws(
        " ",
        rng.choice("street type", names.STREET_TYPES),
        rng.choice("street given name", names.GIVEN_NAMES),
        rng.choice("street surname", names.SURNAMES),
    )
    place_index = rng.integer("municipality", 0, max(places.count, 1) - 1)
    locations = keys.select(
        "id_localidade", street.alias("nome_localidade"), place_index.alias("place")
    )
    joined = skew_aware_join(
        locations, places.rows, ["place"], spread_by="id_localidade"
    )
    return joined.drop("place").fillna(UNKNOWN_PLACE, ["estado", "regiao"])


def invent_carriers(keys: DataFrame, *, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate a two-word name for each `id_viacao`. Names are not guaranteed to be unique."""
    rng = KeyedRandom(F.col("id_viacao"), seed=seed)
    first_word = rng.choice("first word", names.CARRIER_FIRST_WORDS)
    second_word = rng.choice("second word", names.CARRIER_SECOND_WORDS)
    return keys.select(
        "id_viacao", F.concat_ws(" ", first_word, second_word).alias("nome_viacao")
    )


def build_enrichers(
    spark: SparkSession, source: Source, *, today: datetime.date, seed: int
) -> Enrichers:
    """Return the row generators for all three dimensions, with locations sampled from the source's municipalities."""
    return {
        "dim_cliente": partial(invent_customers, today=today, seed=seed),
        "dim_localidade": partial(
            invent_locations, places=MunicipalityPool.read(spark, source), seed=seed
        ),
        "dim_viacao": partial(invent_carriers, seed=seed),
    }


def is_key_only(name: str) -> Column:
    """Return whether all attributes of a dimension row are null. The tier is ignored, as a refresh may have set it."""
    attributes = (
        column for column in schemas.STAR[name].names[1:] if column != "id_categoria"
    )
    return F.expr(" AND ".join(f"{column} IS NULL" for column in attributes))


def enrich_in_place(
    table: StoredTable,
    name: str,
    invent: Callable[[DataFrame], DataFrame],
    spared: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Enrich a stored dimension's key-only rows, excluding keys in `spared`. Return the enriched keys and their count."""
    rows = table.read()
    key = schemas.PRIMARY_KEYS[name]
    key_only_rows = rows.filter(is_key_only(name))
    key_only_rows, count = materialize_with_count(
        key_only_rows
        if spared is None
        else key_only_rows.join(spared, key, "left_anti")
    )
    if count:
        merged_columns = (
            F.coalesce(f"given.{column}", f"new.{column}").alias(column)
            for column in rows.columns[1:]
        )
        enriched_rows = (
            key_only_rows.alias("given")
            .join(invent(key_only_rows.select(key)).alias("new"), key)
            .select(key, *merged_columns)
        )
        unchanged_rows = rows.filter(~is_key_only(name)).union(
            rows.filter(is_key_only(name)).join(key_only_rows, key, "left_anti")
        )
        table.replace(unchanged_rows.union(enriched_rows), "enriched")
    return key_only_rows.select(key), count


def enrich_key_only_rows(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    today: datetime.date = DEFAULT_TODAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate attributes for key-only customers, locations and carriers, leaving other rows unchanged.

    If `output` has no dimensions yet, they are initialized from `source`. Returns the resulting rows
    of all three dimensions, with `enriched` set on the rows updated by this run.
    """
    warehouse = Warehouse(spark, resolve_output_folder(spark, output))
    enrichers = build_enrichers(spark, source, today=today, seed=seed)
    counts = {}

    def enrich_dimension(name: str) -> DataFrame:
        table = warehouse.start(name, source)
        key = schemas.PRIMARY_KEYS[name]
        enriched_keys, counts[name] = enrich_in_place(table, name, enrichers[name])
        rows = (
            table.read()
            .join(enriched_keys.withColumn("enriched", F.lit(True)), key, "left")
            .fillna(False, "enriched")
        )
        return rows.selectExpr(
            f"'{name}' AS table_name",
            f"{key} AS dimension_key",
            "enriched",
            *rows.columns[1:-1],
        )

    dimensions = run_in_parallel(
        spark, *(partial(enrich_dimension, name) for name in enrichers)
    )
    write_report(spark, warehouse.path, "enrich_key_only_rows", rows_enriched=counts)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dimensions
    )


def municipality_regions(spark: SparkSession, source: Source) -> DataFrame:
    """Add the state and region to each municipality, keeping the last row for duplicate state codes."""
    states = read_table(spark, source, "estados").groupBy(F.col("cod").alias("cod_uf"))
    states = states.agg(F.max_by("sigla", "row_seq").alias("sigla"))
    return skew_aware_join(
        read_table(spark, source, "municipios"), states, ["cod_uf"], spread_by="row_seq"
    ).select(
        "row_seq",
        F.col("nome").alias("cidade"),
        F.coalesce("sigla", F.lit(UNKNOWN_PLACE)).alias("estado"),
        state_region(F.col("sigla")).alias("regiao"),
    )


def enrich_customers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    today: datetime.date = DEFAULT_TODAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replace every customer's personal attributes with synthetic values, and write the dimension."""
    keys = read_table(spark, source, "dim_cliente", ["id_cliente"])
    return _store_enriched(
        invent_customers(keys, today=today, seed=seed), output, "dim_cliente"
    )


def enrich_locations(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign every location a synthetic street name and a sampled municipality, and write the dimension."""
    keys = read_table(spark, source, "dim_localidade", ["id_localidade"])
    locations = invent_locations(keys, MunicipalityPool.read(spark, source), seed=seed)
    return _store_enriched(locations, output, "dim_localidade")


def enrich_carriers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign every carrier a synthetic name, and write the dimension."""
    keys = read_table(spark, source, "dim_viacao", ["id_viacao"])
    return _store_enriched(invent_carriers(keys, seed=seed), output, "dim_viacao")


def _store_enriched(rows: DataFrame, output: str | None, name: str) -> DataFrame:
    spark = rows.sparkSession
    output = resolve_output_folder(spark, output)
    table = StoredTable(spark, f"{output}/{name}", rows.schema).create()
    commit = table.replace(rows, "enriched")
    write_report(spark, output, f"enrich_{name}", rows_enriched=commit.rows)
    return table.read([commit])


def _subtract_years(date: datetime.date, years: int) -> datetime.date:
    year = date.year - years
    return datetime.date(
        year, date.month, min(date.day, calendar.monthrange(year, date.month)[1])
    )

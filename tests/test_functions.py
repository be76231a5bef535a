"""Edge-case tests for column expressions. The malformed values are synthetic."""

import csv
import datetime
import io
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tripcadence.functions import parsing
from tripcadence.functions.dates import calendar_features, elapsed_days
from tripcadence.functions.geography import state_region
from tripcadence.functions.tiers import customer_tier
from tripcadence.schemas import TEXT, schema_of
from tripcadence.sources.scratch import create_local_dataframe


def apply_to_texts(spark, function, texts):
    df = create_local_dataframe(
        spark, [(text,) for text in texts], schema_of(text=TEXT)
    )
    return dict(df.select("text", function(F.col("text"))).collect())


@pytest.mark.parametrize(
    ("function", "accepted", "refused"),
    [
        (
            parsing.parse_number,
            {"12.5": 12.5, " -1e2 ": -100.0, "+.5": 0.5, "5.": 5.0, "1e-999": 0.0},
            [
                None,
                "",
                ".",
                "1,5",
                "1d",
                "1f",
                "NaN",
                "Infinity",
                "1e999",
                "0x1p3",
                "1\n",
                "\t1",
                "١٢",
            ],
        ),
        (
            parsing.parse_amount,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "1.004" + "9" * 50: Decimal("1.00"),
                "5e-3": Decimal("0.01"),
                "0e999": Decimal(0),
                "1e-999999999": Decimal(0),
                " 99999999.994 ": Decimal("99999999.99"),
            },
            [None, "99999999.995", "-1e8", "1e999999999", "89,90"],
        ),
        (
            parsing.parse_count,
            {
                "2": 2,
                "2.0": 2,
                " 0.2e1": 2,
                "-0.0": 0,
                "0e5": 0,
                "100": 100,
                "-2147483648": -(2**31),
                "2147483647.00": 2**31 - 1,
            },
            [None, "1.5", "2147483648", "2." + "0" * 30 + "1", "1e-400", "dois"],
        ),
        (
            parsing.parse_integer,
            {" +7 ": 7, "-9223372036854775808": -(2**63)},
            ["9223372036854775808", "1.0", "1e1", "-"],
        ),
        (
            parsing.parse_date,
            {"2024-02-29": datetime.date(2024, 2, 29), "0001-01-01": datetime.date.min},
            [
                None,
                "2023-02-29",
                "0000-01-01",
                "2024-1-01",
                "2024-01-01 ",
                "2024-01-01\n",
                "2024-01-01T10",
            ],
        ),
        (
            parsing.parse_day_first_date,
            {
                "3/2/2025": datetime.date(2025, 2, 3),
                "03/02/2025": datetime.date(2025, 2, 3),
            },
            ["31/02/2025", "3/2/25", "003/2/2025", "1/1/0000", "2025-02-03"],
        ),
        (
            parsing.null_if_missing,
            {" NA": " NA", "na": "na"},
            [None, "", "NA", "#N/A N/A"],
        ),
        (
            state_region,
            {"DF": "Centro-Oeste", "df": "Desconhecida", None: "Desconhecida"},
            [],
        ),
    ],
)
def test_parses_valid_values_and_returns_null_for_invalid(
    spark, function, accepted, refused
):
    assert apply_to_texts(spark, function, [*accepted, *refused]) == {
        **accepted,
        **dict.fromkeys(refused),
    }


@settings(max_examples=10, deadline=None, database=None)
@given(texts=st.lists(st.text("0123456789+-.eEdf ,", max_size=6), min_size=40))
def test_parse_number_matches_python_reference(spark, texts):
    assert apply_to_texts(spark, parsing.parse_number, texts) == {
        text: brute_force.number(text) for text in texts
    }


def test_default_to_midnight_applies_only_to_null_times(spark):
    def parse_times(**options):
        times = [None, "", "24:00:00", "00:30:00"]
        return apply_to_texts(
            spark,
            lambda time: parsing.parse_timestamp(F.lit("2018-11-04"), time, **options),
            times,
        )

    expected_strict = {
        None: None,
        "": None,
        "24:00:00": None,
        "00:30:00": datetime.datetime(2018, 11, 4, 0, 30),
    }
    assert parse_times() == expected_strict
    assert parse_times(default_to_midnight=True) == {
        **expected_strict,
        None: datetime.datetime(2018, 11, 4),
    }


def test_elapsed_days_rounds_down_and_ignores_daylight_saving(spark):
    start = F.lit("2018-11-03 12:00:00").cast("timestamp_ntz")
    expected = {
        "2018-11-04 11:59:59": 0,
        "2018-11-04 12:00:00": 1,
        "2018-11-04 14:00:00": 1,
        "2018-11-02 10:00:00": -2,
    }
    assert (
        apply_to_texts(
            spark, lambda end: elapsed_days(start, end.cast("timestamp_ntz")), expected
        )
        == expected
    )


def test_iso_week_can_belong_to_next_year(spark):
    features_df = spark.range(1).select(
        *calendar_features(F.lit("2024-12-30").cast("timestamp_ntz")).values()
    )
    assert tuple(features_df.first()) == (2024, 12, 30, 0, 0, 1)


def test_tier_boundaries(spark):
    expected = {None: None, "0": None, "1": 1, "10": 1, "11": 2, "100": 2, "101": 3}
    assert (
        apply_to_texts(spark, lambda count: customer_tier(count.cast("int")), expected)
        == expected
    )

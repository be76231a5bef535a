"""Parse string columns from extracts and exports into typed values.

Every parser returns null for invalid input. Spark's built-in casts are too lenient for these files
(they accept `1d` as a number and `2024-1` as a date), so values are validated against a regex first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in CSV files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_SHORT_NUMBER_PATTERN = r"\d{1,15}+\.?\d*+"
_NUMBER_PATTERN = r" *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *"
_INTEGER_PATTERN = r" *[+-]?\d++ *"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DAY_FIRST_DATE_PATTERN = r"(\d\d?)/(\d\d?)/((?!0000)\d{4})"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def parse_number(text: Column) -> Column:
    """Parse a finite double, allowing surrounding spaces, a sign and an exponent."""
    number = text.try_cast("double")
    # Nearly all values are short and unsigned, so they can skip the finiteness check.
    fast_path = F.when(is_full_match(text, _SHORT_NUMBER_PATTERN), number)
    return fast_path.when(
        is_full_match(text, _NUMBER_PATTERN) & (F.abs(number) < math.inf), number
    )


def parse_amount(text: Column) -> Column:
    """Parse a monetary amount as decimal(10,2), rounding half away from zero. Return null on overflow.

    The string is cast directly to decimal, since going through a double would round 1.005 to 1.00.
    The magnitude is checked first to avoid decimal arithmetic on extreme exponents.
    """
    magnitude = F.abs(parse_number(text))
    in_range = (
        F.when(is_full_match(text, _SHORT_NUMBER_PATTERN), text)
        .when(magnitude < 0.001, "0")
        .when(magnitude < 1e9, text)
    )
    return in_range.try_cast("decimal(10,2)")


def parse_count(text: Column) -> Column:
    """Parse a 32-bit integer in integer, decimal or scientific notation: `2`, `2.0` and `0.2e1` all return 2."""
    number = parse_number(text)
    int_value = number.try_cast("int")
    # A double loses the fractional part of 2.00000000000000001 or 1e-400, so also check the significant digits.
    significant_digits = F.length(
        F.btrim(F.regexp_replace(text, r"[eE].*|\D", ""), F.lit("0"))
    )
    is_exact = (int_value == number) & (
        significant_digits <= F.when(int_value == 0, 0).otherwise(10)
    )
    return F.when(is_full_match(text, _INTEGER_PATTERN), text.try_cast("int")).when(
        is_exact, int_value
    )


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer written as an optional sign followed by digits."""
    return F.when(is_full_match(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, for the years 0001 to 9999."""
    return F.when(is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a date in d/M/yyyy format, with or without zero padding."""
    year_first = F.regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    return F.when(
        is_full_match(text, _DAY_FIRST_DATE_PATTERN), year_first.try_cast("date")
    )


def is_valid_time(text: Column) -> Column:
    """Check whether the string is a time in strict HH:mm:ss format, from 00:00:00 to 23:59:59."""
    return is_full_match(text, _TIME_PATTERN)


def parse_timestamp(
    date: Column, time: Column, *, default_to_midnight: bool = False
) -> Column:
    """Parse date and time strings into a timestamp without time zone.

    With `default_to_midnight`, a null time is treated as 00:00:00. An invalid time always returns null.
    """
    if default_to_midnight:
        time = F.coalesce(time, F.lit("00:00:00"))
    text = F.concat(date, F.lit(" "), time)
    return F.when(
        is_full_match(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
        text.try_cast("timestamp_ntz"),
    )

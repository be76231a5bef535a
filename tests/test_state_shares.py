"""Tests that state shares are exact for any state spelling and shuffle only one row per customer."""

import pytest

from tests.support import (
    assert_same_rows,
    get_shuffle_row_counts,
    run_sql_statement,
    write_tables,
)
from tripcadence.plans.events.customers import customer_state_shares, state_shares


def make_trips(emails, states):
    return [
        {
            "email_cliente": email,
            "estado_ida_origem": origin,
            "estado_retorno_destino": destination,
        }
        for email in emails
        for i, origin in enumerate(states)
        for destination in states[i::3]
    ]


def test_shuffles_one_row_per_customer(spark, tmp_path):
    trips = make_trips(["agency"] * 200 + ["a", "b"], ["SP", "RJ", "MG", "BA"])
    assert get_shuffle_row_counts(
        customer_state_shares(spark, write_tables(tmp_path, travel_export=trips))
    ) == [3]


@pytest.mark.parametrize(
    "states",
    [
        [],
        [None],
        [
            "SP",
            "sp",
            "SP ",
            "",
            None,
            "Desconhecida",
            "d'Oeste",
            "`a.b`",
            "Par\u00e1",
            "Para\u0301",
        ],
    ]
    + [[f"state {n}" for n in range(count)] for count in (40, 41, 100)],
    ids=len,
)
def test_counts_each_spelling_separately_and_ignores_nulls(spark, tmp_path, states):
    trips = (
        make_trips(["a", "a", "A", "", None], states)
        + make_trips(["b"], states[-2:])
        + make_trips(["c"], [None] * len(states))
    )
    source = write_tables(tmp_path, travel_export=trips)
    assert_same_rows(
        customer_state_shares(spark, source),
        run_sql_statement(source, "state_shares"),
        tolerance=0,
    )


# The corrupted values are synthetic: single bytes that are not valid UTF-8.
@pytest.mark.parametrize("other", ["FF", None])
def test_preserves_visit_counts_for_invalid_utf8_and_null_states(spark, other):
    visits_df = spark.createDataFrame(
        [("a", "FE"), ("a", other), ("a", other)], "email_cliente string, code string"
    )
    shares_df = state_shares(
        visits_df.selectExpr("email_cliente", "CAST(unhex(code) AS string) AS estado")
    )
    assert set(shares_df.selectExpr("hex(estado)", "states", "visits").collect()) == {
        ("FE", 2, 1),
        (other, 2, 2),
    }

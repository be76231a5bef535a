"""Test the event jobs' published files, classifier and estimates."""

import math
from functools import cache

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_gzipped_csv,
    read_published_csv,
    to_records,
    read_job_report,
    settings,
    get_shuffle_inputs,
    sql,
    run_sql_statement,
    read_table_rows,
    write_as_csv,
    write_tables,
    written_plans,
)
from tripcadence.models.logistic import LogisticModel
from tripcadence.plans.events import classifier, interest


@cache
def pairs_and_weights(folder):
    pairs = brute_force.build_customer_event_pairs(
        read_table_rows(folder, "travel_export"),
        read_table_rows(folder, "event_calendar"),
    )
    complete_pairs = [pair for pair in pairs if None not in pair.x]
    return (
        pairs,
        complete_pairs,
        brute_force.fit_logistic(
            [pair.x for pair in complete_pairs], [pair.label for pair in complete_pairs]
        ),
    )


def split(spark, folder, pairs):
    held_out = classifier.EventPairs.read(spark, folder).unfolded().filter("held_out")
    held_out = set(held_out.select("event_seq", "email_cliente").collect())
    splits = brute_force.group_rows(
        pairs, lambda pair: (pair.event_seq, pair.email_cliente) in held_out
    )
    return splits[False], splits[True]


def test_event_interest_from_csv_publishes_sorted_output_and_report(
    spark, sample, tmp_path, output
):
    for name in ("travel_export", "event_calendar"):
        write_as_csv(tmp_path / f"{name}.csv", name, read_table_rows(sample, name))
    expected = to_records(run_sql_statement(sample, "historical_interest"))
    assert_same_rows(interest.event_interest(spark, str(tmp_path), output), expected)

    published_rows = read_published_csv(output, "event_interest")
    assert list(published_rows[0]) == [
        "EMAIL_CLIENTE",
        "probabilidade_evento",
        "Evento",
        "Data",
        "Cidade",
    ]
    expected_probabilities = sorted(
        (row["probabilidade_evento"] for row in expected), reverse=True
    )
    assert [
        float(row["probabilidade_evento"]) for row in published_rows
    ] == expected_probabilities
    report = read_job_report(output, "event_interest")
    assert report["scored_by"].startswith("historical share")
    assert (
        sum(report["invalid_dates"].values())
        == run_sql_statement(sample, "invalid_dates").num_rows
    )


def test_coefficients_match_reference_fit_and_are_persisted(spark, sample, output):
    *_, expected = pairs_and_weights(sample)
    actual = classifier.event_logistic_coefficients(spark, sample, output).collect()
    assert [row.coefficient for row in actual] == pytest.approx(expected, rel=1e-7)
    assert (
        LogisticModel.load(spark, f"{output}/event_model").intercept
        == actual[0].coefficient
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_large_output_is_sorted_on_narrow_rows_in_bounded_partitions_and_gzipped(
    spark, tmp_path, output, monkeypatch, broadcast
):
    calendar = [
        (None, "Feira", "SP"),
        (1, "Festa", "RJ"),
        (1, None, "SP"),
        (2, "Show", "RJ"),
        (2, "Show", "RJ"),
    ]
    state_by_email = {"a": "SP", "b": "RJ", "c": "SP"}
    source_dir = write_tables(
        tmp_path,
        travel_export=[
            {"row_seq": 1, "email_cliente": email, "estado_ida_origem": state}
            for email, state in state_by_email.items()
        ],
        event_calendar=[
            {"row_seq": seq, "evento": name, "cidade": state, "estado": state}
            for seq, name, state in calendar
        ],
    )
    monkeypatch.setattr(interest, "PAIRS_PER_TASK", 5)
    broadcast_conf = {} if broadcast else {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(
        spark, {"spark.tripcadence.plainCsvRows": "14", **broadcast_conf}
    ), written_plans() as plans:
        classifier.event_interest_logistic(spark, source_dir, output)

    sorted_pairs = sorted(
        (state != customer_state, seq or 0, name or "", email, state)
        for seq, name, state in calendar
        for email, customer_state in state_by_email.items()
    )
    expected = [
        (email, "0.0" if is_out_of_state else "1.0", name, "", state)
        for is_out_of_state, _, name, email, state in sorted_pairs
    ]
    assert [
        tuple(row.values())
        for row in read_gzipped_csv(output, "event_interest_logistic")
    ] == expected
    assert len(list(tmp_path.glob("output/event_interest_logistic.csv/part-*"))) == 3
    (shuffle_input,) = get_shuffle_inputs(plans, "rangepartitioning")
    assert (
        "event#" not in shuffle_input and "cidade" not in shuffle_input
    ) == broadcast


def test_accuracy_is_measured_on_20_percent_holdout(spark, sample):
    _, complete_pairs, _ = pairs_and_weights(sample)
    train_pairs, test_pairs = split(spark, sample, complete_pairs)
    assert abs(len(test_pairs) - len(complete_pairs) / 5) < 2 * math.sqrt(
        len(complete_pairs)
    )
    weights = brute_force.fit_logistic(
        [pair.x for pair in train_pairs], [pair.label for pair in train_pairs]
    )
    predictions = (
        brute_force.logistic_probabilities(weights, [pair.x for pair in test_pairs])
        > 0.5
    )
    expected = {
        "complete_rows": len(complete_pairs),
        "positives": sum(pair.label for pair in complete_pairs),
        "classes": 2,
        "test_rows": len(test_pairs),
        "accuracy": float((predictions == [pair.label for pair in test_pairs]).mean()),
    }
    assert_same_rows(classifier.event_model_accuracy(spark, sample), [expected])


def test_single_class_falls_back_to_historical_share(spark, tmp_path, output):
    trip = {
        "data_compra": "2024-01-01",
        "valor_total_passagem": "10",
        "quantidade_passagens": "1",
    }
    source_dir = write_tables(
        tmp_path,
        travel_export=[
            {
                **trip,
                "row_seq": 1,
                "email_cliente": "a",
                "estado_ida_origem": "SP",
                "estado_ida_destino": "RJ",
            },
            {"row_seq": 2, "email_cliente": "b"},
        ],
        event_calendar=[
            {"row_seq": 1, "data_evento": "1/2/2024", "estado": "SP"},
            {"row_seq": 2, "estado": "AM"},
        ],
    )
    scores = sorted(
        classifier.event_interest_logistic(spark, source_dir, output).collect()
    )
    assert scores == [
        (1, "a", 1, 0.5),
        (1, "b", 0, 0.0),
        (2, "a", 0, 0.0),
        (2, "b", 0, 0.0),
    ]
    assert (
        read_job_report(output, "event_interest_logistic")["scored_by"]
        == "historical share"
    )
    assert [
        row.coefficient
        for row in classifier.event_logistic_coefficients(spark, source_dir).collect()
    ] == [None] * 7
    assert classifier.event_model_accuracy(spark, source_dir).collect() == [
        (1, 1, 1, None, None)
    ]


@pytest.fixture
def crowded(tmp_path):
    """Write input tables whose event audiences far exceed the sketch size."""
    states = ("SP", "RJ", "MG", "BA", "PR")
    trips = [
        {
            "row_seq": n,
            "email_cliente": str(n),
            "estado_ida_origem": states[n % 2],
            "estado_retorno_destino": states[n % 5],
        }
        for n in range(90_000)
    ]
    events = [
        {"row_seq": seq, "estado": state}
        for seq, state in enumerate((*states, "SP", "AM", None))
    ]
    return write_tables(tmp_path, travel_export=trips, event_calendar=events)

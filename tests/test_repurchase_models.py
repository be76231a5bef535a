"""Tests that compare the repurchase jobs with single-machine reference implementations."""

import datetime
import math
from functools import cache

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import mean_probabilities
from tests.support import (
    assert_same_rows,
    read_published_csv,
    read_job_report,
    read_table_rows,
    write_as_csv,
)
from tripcadence.models.newton import CONVERGED
from tripcadence.plans.repurchase import customers
from tripcadence.streaming.scores import stream_repurchase_scores


@pytest.fixture(params=["sample", "odd"])
def source(request):
    if request.param == "odd":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)


def load_purchases(folder, **options):
    return brute_force.purchases(read_table_rows(folder, "travel_export"), **options)


@cache
def customer_fit(folder):
    rows = brute_force.build_customer_rows(load_purchases(folder))
    return rows, brute_force.fit_cox(rows)


@cache
def route_fit(folder):
    rows = brute_force.build_route_rows(load_purchases(folder, midnight=True))
    return rows, brute_force.fit_cox(rows, penalty=0.3)


def split_at_last_month(rows):
    max_ts = max(row.ts for row in rows)
    splits = brute_force.group_rows(
        rows, lambda row: max_ts - row.ts < datetime.timedelta(days=30)
    )
    return splits[False], splits[True]


def test_customer_job_supports_csv_input_and_sampling_and_overwrites_output(
    spark, sample, tmp_path, output
):
    rows = sorted(
        read_table_rows(sample, "travel_export"), key=lambda row: row["row_seq"]
    )
    write_as_csv(tmp_path / "export" / "first.csv", "travel_export", rows[:6000])
    write_as_csv(tmp_path / "export" / "second.csv", "travel_export", rows[6000:])
    source = {"travel_export": str(tmp_path / "export")}
    assert_same_rows(
        customers.customer_repurchase(spark, source, output),
        mean_probabilities(customer_fit(sample)[0]),
    )

    scored_count = customers.customer_repurchase(
        spark, source, output, sample_fraction=0.01
    ).count()
    assert read_job_report(output, "customer_repurchase")["sampled_customers"] == 500
    assert (
        0 < scored_count == len(read_published_csv(output, "customer_repurchase")) < 500
    )

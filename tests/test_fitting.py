"""Tests for the Cox and logistic regression solvers on small datasets."""

import math
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tripcadence.models import newton
from tripcadence.models.cox import Covariates, CoxModel
from tripcadence.models.cox_fit import fit_cox
from tripcadence.models.efron import tie_rule
from tripcadence.models.logistic import LogisticModel, fit_logistic
from tripcadence.operators import blocks
from tripcadence.operators.concordance import outcome_code

# Weeks in remission for the treatment and control groups (Freireich et al. 1963); + marks a censored time.
LEUKAEMIA_SURVIVAL_TIMES = (
    "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+",
    "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23",
)


def outcome():
    return outcome_code(F.col("duration"), F.col("event"))


def make_df(spark, **columns):
    return spark.createDataFrame(pd.DataFrame(columns))


@pytest.fixture(scope="module")
def leukaemia(spark):
    rows = [
        (float(x), int(weeks.rstrip("+")), int("+" not in weeks))
        for x, group in enumerate(LEUKAEMIA_SURVIVAL_TIMES)
        for weeks in group.split()
    ]
    return spark.createDataFrame(rows, "x double, duration long, event int")


def test_cox_reproduces_published_leukaemia_fit(spark, leukaemia, tmp_path):
    fit_cox(leukaemia, Covariates(["x"]), outcome(), diagnostics=True).save(
        spark, str(tmp_path)
    )
    model = CoxModel.load(spark, str(tmp_path))
    assert model.coefficients == pytest.approx([1.572125], abs=1e-6)
    assert model.std_errors == pytest.approx([0.412397], abs=1e-6)
    assert model.fit["log_likelihood"] == pytest.approx(-85.008425, abs=1e-6)
    # There are no relapses in week 14, so its hazard is interpolated.
    probabilities = leukaemia.select("x", model.probability(14)).distinct().collect()
    assert dict(probabilities) == pytest.approx({0: 0.293478, 1: 0.812389}, abs=1e-6)


def test_ridge_penalty_applies_to_standardised_covariates(leukaemia):
    rescaled_df = leukaemia.withColumn("x", F.col("x") * 1000 + 1e9)
    assert fit_cox(
        rescaled_df, Covariates(["x"]), outcome(), penalty=0.3
    ).coefficients == pytest.approx([1.044150e-3], rel=1e-6)


def test_constant_and_redundant_covariates_are_omitted_and_reported(leukaemia):
    df = leukaemia.selectExpr(
        "*", "0.1D AS flat", "3 - 2 * x AS mirror", "if(x = 1, 'b', 'a') AS arm"
    )
    model = fit_cox(
        df, Covariates(["flat", "x", "mirror"], {"arm": ["b", "unseen"]}), outcome()
    )
    assert model.coefficients == pytest.approx(
        [None, 1.572125, None, None, None], abs=1e-6
    )
    assert model.fit["omitted"] == {
        "flat": "constant",
        "mirror": "redundant",
        "arm_b": "redundant",
        "arm_unseen": "constant",
    }


def test_perfect_separation_reports_no_finite_optimum(spark):
    df = make_df(
        spark, x=[1.0, 1.0, 0.0, 0.0], duration=[1, 2, 9999, 9999], event=[1, 1, 0, 0]
    )
    model = fit_cox(df, Covariates(["x"]), outcome())
    assert model.fit["status"] == newton.NO_FINITE_OPTIMUM
    assert all(
        0 <= probability <= 1
        for (probability,) in df.select(model.probability(30)).collect()
    )


def test_probabilities_are_zero_without_events(spark):
    df = make_df(spark, x=[1.0, 2.0, 4.0], duration=[9999] * 3, event=[0] * 3)
    model = fit_cox(df, Covariates(["x"]), outcome(), penalty=0.3)
    assert model.coefficients == [0.0]
    assert df.select(model.probability(30)).distinct().collect() == [(0.0,)]


def test_heavy_tailed_covariates_converge_with_tree_aggregation(spark, monkeypatch):
    rng = np.random.default_rng(3)
    x = np.column_stack(
        [rng.pareto(0.8, 600), rng.normal(size=600), rng.random(600) < 0.02]
    )
    duration = np.floor(
        rng.exponential(20 * np.exp(-x[:, 1] - 4 * x[:, 2] - np.log1p(x[:, 0]) / 2))
    ).astype(int)
    event = (rng.random(600) < 0.8).astype(int)
    expected = brute_force.fit_cox(
        [
            SimpleNamespace(x=a, duration=b, event=c)
            for a, b, c in zip(x, duration, event, strict=True)
        ]
    )

    monkeypatch.setattr(blocks, "MERGE_FAN_IN", 3)
    df = make_df(
        spark, a=x[:, 0], b=x[:, 1], c=x[:, 2], duration=duration, event=event
    ).repartition(10)
    model = fit_cox(df, Covariates(["a", "b", "c"]), outcome(), diagnostics=True)
    assert model.fit["status"] == newton.CONVERGED
    assert model.coefficients == pytest.approx(expected.coefficients, rel=1e-7)
    assert model.std_errors == pytest.approx(expected.std_errors, rel=1e-7)
    assert model.hazards == pytest.approx(expected.hazards, rel=1e-7)


def test_fit_recovers_from_cache_eviction_after_every_pass(
    spark, leukaemia, monkeypatch
):
    original_aggregate = blocks.Blocks.aggregate
    jsc = spark.sparkContext._jsc
    evicted_rdd_ids = []

    def aggregate_and_evict(*args):
        result = original_aggregate(*args)
        for rdd_id in jsc.getPersistentRDDs():
            jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        return result

    monkeypatch.setattr(blocks.Blocks, "aggregate", aggregate_and_evict)
    assert fit_cox(
        leukaemia, Covariates(["x"]), outcome()
    ).coefficients == pytest.approx([1.572125], abs=1e-6)
    assert len(evicted_rdd_ids) > 2
    assert not jsc.getPersistentRDDs()


@pytest.mark.parametrize("events", [1, 2, 11, 37, 1000, 2_345_678])
@pytest.mark.parametrize("outlasting", [0.0, 1e-4, 1.0, 1e9])
def test_tie_quadrature_matches_exact_sum(events, outlasting):
    nodes, weights = tie_rule(events)
    exact_nodes = np.arange(1, events + 1) / events
    for term in (np.log, np.reciprocal, lambda risk: risk**-2):
        assert weights @ term(outlasting + nodes) == pytest.approx(
            term(outlasting + exact_nodes).sum(), rel=1e-12
        )


def test_tie_quadrature_uses_few_nodes_for_large_tie_counts():
    nodes, weights = tie_rule(10**12)
    assert len(nodes) < 400
    assert weights @ np.log(nodes * 10**12) == pytest.approx(
        math.lgamma(10**12 + 1), rel=1e-12
    )


def test_logistic_fit_on_nested_rows_matches_flattened_fit(spark, tmp_path):
    rng = np.random.default_rng(5)
    nested_rows, flat_rows = [], []
    for shared_x in rng.normal(500, 200, 400).tolist():
        cases = []
        for case_x in rng.normal(size=rng.integers(0, 6)).tolist():
            force_positive = int(rng.random() < 0.3)
            cases.append(
                (
                    case_x,
                    force_positive,
                    int(
                        force_positive
                        or rng.random()
                        < 1 / (1 + math.exp(1 - case_x - shared_x / 900))
                    ),
                )
            )
        nested_rows.append((shared_x, cases))
        flat_rows += [(shared_x, *case) for case in cases]
    nested_df = spark.createDataFrame(
        nested_rows,
        "shared double, cases array<struct<own: double, decisive: int, label: int>>",
    )

    fit_logistic(nested_df, ["shared"], F.col("cases"), c=0.5).save(
        spark, str(tmp_path)
    )
    model = LogisticModel.load(spark, str(tmp_path))
    expected = brute_force.fit_logistic(
        [row[:-1] for row in flat_rows], [row[-1] for row in flat_rows], c=0.5
    )
    assert [model.intercept, *model.weights.values()] == pytest.approx(
        expected, rel=1e-8
    )
    assert (
        fit_logistic(
            nested_df, ["shared"], F.expr("filter(cases, case -> case.label = 1)")
        )
        is None
    )


def test_cox_fit_handles_covariate_variance_overflow(leukaemia):
    model = fit_cox(
        leukaemia.withColumn("x", F.col("x") * 1e200),
        Covariates(["x"]),
        outcome(),
        diagnostics=True,
    )
    assert [
        1e200 * model.coefficients[0],
        1e200 * model.std_errors[0],
    ] == pytest.approx([1.572125, 0.412397], abs=1e-6)


@pytest.mark.parametrize("amount", [1e9, 1e12, 1e30])
def test_features_with_shared_outliers_keep_separate_weights(spark, amount):
    rng = np.random.default_rng(6)
    x = np.vstack(
        [rng.normal(100, 40, (600, 3)), [[amount, amount, 0], [amount, amount, 1]]]
    )
    labels = np.append(
        rng.random(600) < 1 / (1 + np.exp((x[:600, 1] - x[:600, 0]) / 50)), [0, 1]
    ).astype(int)
    df = make_df(spark, last=x[:, 0], mean=x[:, 1], own=x[:, 2], label=labels)
    model = fit_logistic(df, ["last", "mean"], F.array(F.struct("own", "label")))

    # The L2 penalty is rotation-invariant, and rotating makes the problem solvable by the brute-force fit.
    rotated = np.column_stack(
        [(x[:, 0] + x[:, 1]) / 2**0.5, (x[:, 0] - x[:, 1]) / 2**0.5, x[:, 2]]
    )
    intercept, sum_weight, diff_weight, case_weight = brute_force.fit_logistic(
        rotated, labels
    )
    expected = [
        intercept,
        (sum_weight + diff_weight) / 2**0.5,
        (sum_weight - diff_weight) / 2**0.5,
        case_weight,
    ]
    assert [model.intercept, *model.weights.values()] == pytest.approx(
        expected, rel=1e-6
    )
    assert model.fit["status"] == newton.CONVERGED

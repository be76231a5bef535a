"""Evaluation of the repurchase models: in-sample metrics, backtests and cross-validation."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcadence.functions.draws import DEFAULT_SEED, KeyedRandom
from tripcadence.models.cox_fit import CoxTask, fit_cox_models
from tripcadence.operators.concordance import (
    area_under_curve,
    concordance,
    concordance_by_group,
)
from tripcadence.operators.keys import union_all
from tripcadence.plans.purchases import (
    max_purchase_timestamp,
    prepare_route_purchases,
    prepare_timed_purchases,
)
from tripcadence.plans.repurchase.customers import (
    HORIZON_DAYS,
    FittedCustomerModel,
    fit_and_report,
    probability_column_name,
    read_model_input,
)
from tripcadence.plans.repurchase.features import TIME_ORDER, outcome
from tripcadence.plans.repurchase.routes import (
    RIDGE_PENALTY,
    fit_and_predict,
    read_route_input,
    route_training_rows,
)
from tripcadence.schemas import BIGINT, BOOLEAN, DOUBLE, schema_of
from tripcadence.sources.files import write_report
from tripcadence.sources.scratch import resolve_output_folder, create_local_dataframe
from tripcadence.sources.stored import overwrite_table
from tripcadence.sources.tables import Source


def split_holdout(
    purchases: DataFrame, holdout_days: int
) -> tuple[DataFrame, DataFrame]:
    """Split timestamped purchases into a training set and a holdout set covering the last `holdout_days` of data."""
    is_holdout = F.col("purchase_ts") > max_purchase_timestamp(
        purchases
    ) - F.make_dt_interval(F.lit(holdout_days))
    return purchases.filter(~is_holdout), purchases.filter(is_holdout)


def customer_fold(folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Return the zero-based cross-validation fold of each row's customer."""
    return KeyedRandom(F.col("email_cliente"), seed=seed).integer("fold", 0, folds - 1)


def repurchase_concordance(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Measure how well the customer model ranks purchases by time to repurchase (Harrell's C).

    `comparable_pairs` is null if it overflows 64 bits; the report always contains the exact count.
    """
    fitted = FittedCustomerModel.fit(
        prepare_timed_purchases(read_model_input(spark, source))
    )
    metrics = concordance(fitted.rows, fitted.model.score(), outcome()).first()
    pair_count = int(metrics.comparable_pairs)
    write_report(
        spark,
        resolve_output_folder(spark, output),
        "repurchase_concordance",
        fit=fitted.model.fit,
        comparable_pairs=pair_count,
    )
    result_row = (
        metrics.rows,
        pair_count if pair_count < 2**63 else None,
        metrics.concordance,
    )
    return create_local_dataframe(
        spark,
        [result_row],
        schema_of(model_rows=BIGINT, comparable_pairs=BIGINT, concordance=DOUBLE),
    )


def repurchase_calibration(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Compare the customer model's predicted probabilities with observed repurchase rates in ten equal-width bins."""
    fitted = fit_and_report(
        spark, source, resolve_output_folder(spark, output), "repurchase_calibration"
    )
    scored = fitted.rows.withColumn("probability", fitted.model.probability(horizon))
    return scored.groupBy(
        F.expr("CAST(least(floor(10 * probability), 9) AS int)").alias("band")
    ).agg(
        F.count("*").alias("model_rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg(
            F.when(F.col("tempo_prox") <= horizon, F.col("evento")).otherwise(0)
        ).alias("observed_rate"),
    )


def proportional_hazards_check(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    significance: float = 0.01,
) -> DataFrame:
    """Test the proportional hazards assumption for each covariate of the customer model.

    A positive `drift` means that the coefficient increases with the time since a purchase. `drifts`
    flags statistically significant violations, for which scores at one horizon are misleading at another.
    """
    model = fit_and_report(
        spark,
        source,
        resolve_output_folder(spark, output),
        "hazards_check",
        diagnostics=True,
    ).model
    is_significant = F.abs("drift") > NormalDist().inv_cdf(1 - significance / 2)
    return (
        model.coefficient_table(spark)
        .drop("std_error")
        .withColumn("drifts", is_significant)
    )


def repurchase_backtest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Train the customer model with the last `horizon` days held out, and compute its AUC for buyers in that period."""
    train, holdout = split_holdout(
        prepare_timed_purchases(read_model_input(spark, source)), horizon
    )
    fitted = FittedCustomerModel.fit(train)
    write_report(
        spark,
        resolve_output_folder(spark, output),
        "repurchase_backtest",
        fit=fitted.model.fit,
    )
    latest_score = F.max_by(fitted.model.score(), "compras_ate_agora")
    scores = fitted.rows.groupBy("email_cliente").agg(latest_score.alias("score"))
    buyers = holdout.selectExpr("email_cliente", "true AS bought").distinct()
    metrics = area_under_curve(
        scores.join(buyers, "email_cliente", "left"),
        F.col("score"),
        F.isnotnull("bought"),
    )
    return metrics.toDF("customers", "buyers", "auc")


def route_backtest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    horizon: int = HORIZON_DAYS,
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Train the route model with the last `horizon` days held out, and compute its hit rate in that period.

    Returns one row for the model and one for each of two baselines, the customer's most frequent
    route and their latest route, all evaluated on the customers that the model scores. `hit_rate`
    covers all of those customers, and `buyer_hit_rate` only those with a holdout purchase. Encodings
    are also fitted on the training set only. A route with an unknown city never counts as a hit.
    """
    train, holdout = split_holdout(
        prepare_route_purchases(read_route_input(spark, source)), horizon
    )
    model_predictions, model = fit_and_predict(train, penalty, horizon)
    write_report(
        spark, resolve_output_folder(spark, output), "route_backtest", fit=model.fit
    )

    route = F.struct("origem", "destino").alias("route")
    route_stats = train.dropna(subset=["origem", "destino"]).groupBy(
        "email_cliente", route
    )
    route_stats = route_stats.agg(
        F.count("*").alias("purchases"), F.max(F.struct(*TIME_ORDER)).alias("last")
    )
    baselines = route_stats.groupBy("email_cliente").agg(
        F.max_by("route", F.struct("purchases", "last")).alias("most_frequent"),
        F.max_by("route", "last").alias("latest"),
    )
    predictions = model_predictions.withColumn("model", route).join(
        baselines, "email_cliente", "left"
    )
    predictions = predictions.join(
        holdout.selectExpr("email_cliente", "1 AS bought").distinct(),
        "email_cliente",
        "left",
    )
    predictions = predictions.unpivot(
        ["email_cliente", "bought", probability_column_name(horizon)],
        ["model", "most_frequent", "latest"],
        "method",
        "route",
    )
    actual_routes = (
        holdout.dropna(subset=["origem", "destino"])
        .select("email_cliente", route, F.lit(1).alias("hit"))
        .distinct()
    )
    outcomes = predictions.join(actual_routes, ["email_cliente", "route"], "left")
    return outcomes.groupBy("method").agg(
        F.count("*").alias("customers"),
        F.count("bought").alias("buyers"),
        F.count("hit").alias("hits"),
        F.expr("count(hit) / count(*)").alias("hit_rate"),
        F.expr("try_divide(count(hit), count(bought))").alias("buyer_hit_rate"),
        F.expr(
            f"avg({probability_column_name(horizon)}) FILTER (WHERE method = 'model')"
        ).alias("mean_probability"),
    )


def route_penalty_search(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    penalties: Sequence[float] = (0.003, 0.03, RIDGE_PENALTY, 3.0, 30.0),
    folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune the route model's ridge penalty with k-fold cross-validation grouped by customer.

    Each penalty is scored by its mean concordance on the validation folds. The best is flagged as
    `chosen`, with ties going to the larger penalty. Concordance is used because the route job relies
    on ranks and, unlike the likelihood, it is not dominated by one very large held-out account.

    All fits share the same passes over the data. City and category encodings do not use the outcome,
    so they are fitted once on all purchases.
    """
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    penalties = sorted(set(map(float, penalties)))
    rows, encoder = route_training_rows(
        prepare_route_purchases(read_route_input(spark, source))
    )
    fold = customer_fold(folds, seed)
    trials = list(itertools.product(range(folds), penalties))
    tasks = {
        (val_fold, penalty): CoxTask(penalty, tuple(set(range(folds)) - {val_fold}))
        for val_fold, penalty in trials
    }
    models = fit_cox_models(rows, encoder.covariates, outcome(), fold, tasks)

    def score_validation_fold(val_fold: int) -> DataFrame:
        scores = F.posexplode(
            F.array(*(models[val_fold, penalty].score() for penalty in penalties))
        )
        scored = rows.filter(fold == val_fold).select(
            outcome().alias("outcome"), scores.alias("at", "score")
        )
        return scored.withColumn("trial", F.col("at") + val_fold * len(penalties))

    scored = union_all(map(score_validation_fold, range(folds)))
    trial_metrics = concordance_by_group(
        scored, F.col("trial"), F.col("score"), F.col("outcome")
    )
    fits = [
        (trial_id, penalty, models[val_fold, penalty].converged)
        for trial_id, (val_fold, penalty) in enumerate(trials)
    ]
    fits = create_local_dataframe(
        spark, fits, schema_of(group=BIGINT, penalty=DOUBLE, converged=BOOLEAN)
    )
    by_penalty = fits.join(trial_metrics, "group", "left").groupBy("penalty")
    summary = by_penalty.agg(
        F.count("concordance").alias("folds"),
        F.bool_and("converged").alias("converged"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("held_out_rows"),
        F.avg("concordance").alias("concordance"),
        F.stddev("concordance").alias("concordance_deviation"),
    )
    rank = F.row_number().over(Window.orderBy(F.desc("concordance"), F.desc("penalty")))
    results = summary.withColumn("chosen", (rank == 1) & F.isnotnull("concordance"))
    return overwrite_table(
        results, resolve_output_folder(spark, output), "route_penalties"
    )

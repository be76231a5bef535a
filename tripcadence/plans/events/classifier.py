"""Classifier that predicts whether a customer has travelled in an event's state.

Candidates generated from visited states are all positive, so the classifier is trained on every
customer-event pair. Only the customers are materialized; their pairs are exploded within each task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence.functions.draws import DEFAULT_SEED, KeyedRandom
from tripcadence.models.logistic import LogisticModel, fit_logistic
from tripcadence.operators.pairing import cross_join_nested
from tripcadence.operators.skew import skew_aware_join
from tripcadence.plans.events.customers import PROFILE_COLUMNS, extract_state_visits
from tripcadence.plans.events.interest import (
    PAIRS_PER_TASK,
    PROFILE_FEATURES,
    pair_features,
    profile_features,
    read_events,
    write_event_predictions,
)
from tripcadence.schemas import DOUBLE, INT, TEXT, schema_of
from tripcadence.session import session_setting, shuffle_partitions
from tripcadence.sources.files import write_report
from tripcadence.sources.scratch import (
    materialize,
    resolve_output_folder,
    create_local_dataframe,
)
from tripcadence.sources.tables import Source, read_table

FEATURES = ("dias_para_evento", "lives_in_state", *PROFILE_FEATURES)
TEST_FRACTION = 0.2
_SINGLE_CLASS_STATUS = "not fitted: the complete pairs hold fewer than two classes"
_MAX_RECORDS_PER_FILE_CONF = "spark.sql.files.maxRecordsPerFile"
_FILE_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"


@dataclass(frozen=True)
class EventPairs:
    """Customer profiles, with all `calendar` events nested in the `events` column."""

    customers: DataFrame
    calendar: DataFrame
    seed: int = DEFAULT_SEED

    @classmethod
    def read(
        cls, spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
    ) -> EventPairs:
        export_df = read_table(spark, source, "travel_export", PROFILE_COLUMNS)
        events_df = read_events(spark, source)
        host_states_df = events_df.selectExpr("estado", "estado AS host").distinct()
        # Collect only states that host an event, so the array size is bounded by the calendar.
        states_df = skew_aware_join(
            extract_state_visits(export_df).distinct(),
            host_states_df,
            ["estado"],
            spread_by="email_cliente",
        )
        states_df = states_df.groupBy("email_cliente").agg(
            F.count("*").alias("states"), F.collect_list("host").alias("visited")
        )
        customers_df = profile_features(export_df).join(
            states_df, "email_cliente", "left"
        )
        # Each customer explodes into many pairs, so repartition across all tasks even if the data is small.
        with session_setting(
            spark,
            _MAX_RECORDS_PER_FILE_CONF,
            str(1 + PAIRS_PER_TASK // max(1, events_df.count())),
        ):
            customers_df = materialize(
                customers_df.repartition(shuffle_partitions(spark), "email_cliente")
            )
        nested_df = cross_join_nested(
            customers_df,
            events_df,
            "events",
            entry_id="event_seq",
            spread_by="email_cliente",
        )
        return cls(nested_df, events_df, seed)

    def fit(self, *, hold_out: bool) -> LogisticModel | None:
        """Fit on the pairs with no missing features, excluding the 20% test split if `hold_out` is set."""

        def is_training_pair(event: Column) -> Column:
            has_date = event["data_evento"].isNotNull()
            return (
                has_date & ~self._held_out(event["event_seq"]) if hold_out else has_date
            )

        def to_training_example(event: Column) -> Column:
            fields = {
                **pair_features(event["data_evento"], event["estado"]),
                "label": _label(event["estado"]),
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        complete_df = self.customers.dropna(
            subset=["last_purchase_date", *PROFILE_FEATURES]
        )
        return fit_logistic(
            complete_df,
            PROFILE_FEATURES,
            F.transform(F.filter("events", is_training_pair), to_training_example),
        )

    def unfolded(self) -> DataFrame:
        """Explode to one row per customer-event pair, with its features, `label` and `held_out` flag."""
        return self.customers.select("*", F.inline("events")).withColumns(
            {
                **pair_features(F.col("data_evento"), F.col("estado")),
                "label": _label(F.col("estado")),
                "held_out": self._held_out(F.col("event_seq")),
            }
        )

    def _held_out(self, event_seq: Column) -> Column:
        return KeyedRandom(F.col("email_cliente"), event_seq, seed=self.seed).chance(
            "test", TEST_FRACTION
        )


def event_interest_logistic(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the classifier on 80% of the customer-event pairs and publish a score for every pair.

    If the training split has a single class, train on all complete pairs instead. If those also have a
    single class, fall back to the historical share as the score.
    """
    output = resolve_output_folder(spark, output)
    pairs = EventPairs.read(spark, source, seed)
    train_split_model = pairs.fit(hold_out=True)
    model = train_split_model or pairs.fit(hold_out=False)
    probability = (
        model.probability() if model else F.expr("coalesce(label / states, 0)")
    )
    scored_df = pairs.unfolded().withColumn("probabilidade_evento", probability)
    metrics = scored_df.agg(*_accuracy_aggregates(train_split_model)).first().asDict()
    # A high open cost gives each customer file its own task, so its pairs fit in that task's shuffle buffer.
    with session_setting(spark, _FILE_OPEN_COST_CONF, "1g"):
        write_event_predictions(
            scored_df, pairs.calendar, output, "event_interest_logistic"
        )
    scored_by, fit_status = (
        ("model", model.fit) if model else ("historical share", _SINGLE_CLASS_STATUS)
    )
    write_report(
        spark,
        output,
        "event_interest_logistic",
        scored_by=scored_by,
        fit=fit_status,
        **metrics,
    )
    return scored_df.select(
        "event_seq", "email_cliente", "label", "probabilidade_evento"
    )


def event_logistic_coefficients(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fit the classifier on all complete pairs, save it as `event_model` and return its coefficients."""
    output = resolve_output_folder(spark, output)
    model = EventPairs.read(spark, source).fit(hold_out=False)
    coefficients = {}
    if model:
        model.save(spark, f"{output}/event_model")
        coefficients = {"intercept": model.intercept, **model.weights}
    write_report(
        spark,
        output,
        "event_logistic_coefficients",
        fit=model.fit if model else _SINGLE_CLASS_STATUS,
    )
    terms = [
        (index, term, coefficients.get(term))
        for index, term in enumerate(["intercept", *FEATURES])
    ]
    return create_local_dataframe(
        spark, terms, schema_of(term_no=INT, term=TEXT, coefficient=DOUBLE)
    )


def event_model_accuracy(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return class counts and the classifier's test accuracy on an 80/20 train/test split of the pairs."""
    pairs = EventPairs.read(spark, source, seed)
    return pairs.unfolded().agg(*_accuracy_aggregates(pairs.fit(hold_out=True)))


def _accuracy_aggregates(model: LogisticModel | None) -> list[Column]:
    """Build aggregates over exploded pairs: class counts for complete pairs and, given a model, its test accuracy."""
    label = F.when(
        F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES)), F.col("label")
    )
    prediction = (model.probability() > 0.5 if model else F.lit(None)).cast("int")
    is_correct = F.when(F.col("held_out"), prediction == label).cast("double")
    return [
        F.count(label).alias("complete_rows"),
        F.count_if(label == 1).alias("positives"),
        F.coalesce(F.max(label) - F.min(label) + 1, F.lit(0)).alias("classes"),
        F.sum(F.when(is_correct.isNotNull(), 1)).alias("test_rows"),
        F.avg(is_correct).alias("accuracy"),
    ]


def _label(event_state: Column) -> Column:
    return F.when(F.array_contains("visited", event_state), 1).otherwise(0)

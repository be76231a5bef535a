"""Quality filtering with two fixed checks and a learned, interpretable list of threshold rules.

Statistics, training and evaluation use only built-in Spark functions. Applying the rules takes one scan and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcadence.llm.corpus import sample_labelled_docs, bind_once, checkpoint_df
from tripcadence.llm.decision_list import DecisionList, learn_decision_list
from tripcadence.llm.text_statistics import text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Features available to rules, as (numerator, denominator) counts from `text_statistics`. The ratios
# are independent of text length, so rules learned on short documents generalise to very long ones.
RATIO_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_lines_per_word": ("n_dup_lines", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> DecisionList:
    """Learn rules that reject documents which pass the fixed checks but have a `labels.quality` of 0.

    Uses at most `max_labelled` labelled documents. Null and conflicting labels are ignored.
    No rules are learned unless both classes are present.
    """
    sample_df = apply_quality_rules(
        sample_labelled_docs(docs, labels, "quality", max_labelled), DecisionList()
    )
    features = _ratio_features(F.col("verdict"))
    training_df = sample_df.filter(~F.col("verdict.base_failed")).select(
        F.col("doc_id").alias("id"),
        (~F.col("label")).alias("target"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    return learn_decision_list(checkpoint_df(training_df), list(features))


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add a `verdict` struct column with the `text_statistics` counts, `base_failed`, `kept` and `rule`.

    `base_failed` flags texts with fewer than 20 words or over 30% of their words in repeated windows; a
    null or empty text has no words and so fails. `rule` is the first learned rule that rejects the text.
    Each row is evaluated independently on its full text, so null ids, duplicate rows and empty input need
    no special handling. Other columns pass through, but an existing `verdict` column is replaced.
    """

    def build_verdict(counts: Column) -> Column:
        num_words = counts["n_words"]
        matched_rule = rules.first_match(_ratio_features(counts))
        base_failed = (num_words < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * num_words
        )
        verdict = counts.withField("base_failed", base_failed).withField(
            "kept", ~base_failed & matched_rule.isNull()
        )
        return verdict.withField("rule", matched_rule)

    # Wrap in a generator so that Catalyst does not inline the statistics into every filter or field that uses them.
    return docs.withColumn(
        "verdict",
        F.explode_outer(
            F.array(bind_once(text_statistics(F.col("text")), build_verdict))
        ),
    )


def _ratio_features(counts: Column) -> dict[str, Column]:
    return {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in RATIO_FEATURES.items()
    }

"""Decision lists learned by sequential covering (incremental reduced-error pruning).

Each rule is grown on two thirds of the uncovered examples, adding one threshold at a time by FOIL
gain, and then pruned to the prefix that performs best on the remaining third. Each step is a single
Spark aggregation; only a histogram of the features is collected to the driver.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Candidate thresholds lie between log-scale bins, which need no extra pass over the data to fit.
_BINS_PER_DOUBLING = 8


@dataclass(frozen=True, order=True)
class Threshold:
    """A condition of the form `feature > value` or `feature <= value`."""

    feature: str
    above: bool
    value: float

    def holds(self, features: Mapping[str, Column]) -> Column:
        """Return the condition as a boolean column that is false when the feature is null."""
        feature = features[self.feature]
        return F.coalesce(
            feature > self.value if self.above else feature <= self.value, F.lit(False)
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds."""

    thresholds: tuple[Threshold, ...] = ()

    def holds(self, features: Mapping[str, Column]) -> Column:
        """Return a boolean column that is true when all thresholds are satisfied."""
        return reduce(
            operator.and_,
            (threshold.holds(features) for threshold in self.thresholds),
            F.lit(True),
        )

    def simplified(self) -> Rule:
        """Drop redundant thresholds, keeping the last added (and therefore tightest) per feature and direction."""
        return Rule(
            tuple(
                {
                    (threshold.feature, threshold.above): threshold
                    for threshold in self.thresholds
                }.values()
            )
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules that predict the target class."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Return a CASE expression giving the text of the first matching rule, or null if none matches."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    *,
    min_precision: float = 0.8,
    min_support: int = 2,
    max_rules: int = 12,
    max_thresholds: int = 4,
) -> DecisionList:
    """Learn rules that predict the boolean `target` column from non-negative feature columns.

    A hash of the `id` column assigns each example to the growing or the pruning set. Learning stops at
    the first rule that covers fewer than `min_support` new positives or whose precision is below
    `min_precision`. The list is empty unless both classes are present.
    """
    feature_cols = {name: F.col(name) for name in features}
    uncovered_df = examples.select(
        "target", *features, (F.pmod(F.hash("id"), F.lit(3)) > 0).alias("grows")
    )
    rules = []
    while len(rules) < max_rules:
        grown_rule = _grow_rule(
            uncovered_df.filter("grows"), feature_cols, max_thresholds
        )
        if not grown_rule.thresholds:
            break
        rule, true_positives, false_positives = _prune_rule(
            uncovered_df, feature_cols, grown_rule
        )
        if true_positives < min_support or true_positives < min_precision * (
            true_positives + false_positives
        ):
            break
        rules.append(rule.simplified())
        uncovered_df = uncovered_df.filter(~rule.holds(feature_cols))
    return DecisionList(tuple(rules))


def _grow_rule(
    examples: DataFrame, features: Mapping[str, Column], max_thresholds: int
) -> Rule:
    rule = Rule()
    while len(rule.thresholds) < max_thresholds:
        histogram = _collect_histogram(examples.filter(rule.holds(features)), features)
        splits = [
            split
            for _, bins in groupby(histogram, lambda row: row.feature)
            for split in _candidate_splits(list(bins))
        ]
        if not splits:
            break
        _, _, threshold, false_positives = max(splits)
        rule = Rule((*rule.thresholds, threshold))
        if not false_positives:
            break
    return rule


def _collect_histogram(
    examples: DataFrame, features: Mapping[str, Column]
) -> list[Row]:
    unpivoted_df = examples.unpivot(
        "target", list(features), "feature", "value"
    ).dropna()
    bins_df = unpivoted_df.groupBy(
        "feature", F.floor(F.log2("value") * _BINS_PER_DOUBLING)
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count_if("target").alias("hits"),
        F.count_if(~F.col("target")).alias("misses"),
    )
    return sorted(bins_df.collect(), key=lambda row: (row.feature, row.low))


def _candidate_splits(
    bins: Sequence[Row],
) -> Iterator[tuple[float, float, Threshold, int]]:
    """Yield (FOIL gain, relative margin, threshold, false positives) for each split of a feature that improves precision."""
    total_pos = sum(row.hits for row in bins)
    total_neg = sum(row.misses for row in bins)
    pos_below = neg_below = 0
    for lower, upper in pairwise(bins):
        pos_below = pos_below + lower.hits
        neg_below = neg_below + lower.misses
        midpoint = (lower.high + upper.low) / 2
        counts_by_side = {
            False: (pos_below, neg_below),
            True: (total_pos - pos_below, total_neg - neg_below),
        }
        for above, (pos, neg) in counts_by_side.items():
            if pos * total_neg > neg * total_pos:
                gain = pos * math.log2(
                    pos / (pos + neg) * (total_pos + total_neg) / total_pos
                )
                yield gain, (upper.low - lower.high) / midpoint, Threshold(
                    lower.feature, above, midpoint
                ), neg


def _prune_rule(
    examples: DataFrame, features: Mapping[str, Column], grown_rule: Rule
) -> tuple[Rule, int, int]:
    """Prune a rule to the shortest prefix with the best smoothed precision on the pruning set.

    Return the pruned rule and its true and false positive counts over all examples.
    """
    prefixes = [
        Rule(grown_rule.thresholds[: i + 1]) for i in range(len(grown_rule.thresholds))
    ]
    match_depth = sum(prefix.holds(features).cast("int") for prefix in prefixes)
    group_counts = (
        examples.groupBy(match_depth.alias("depth"), "target", "grows")
        .agg(F.count("*").alias("rows"))
        .collect()
    )

    def count_matches(rule: Rule, target: bool, grow_flags: tuple[bool, ...]) -> int:
        covered = (
            group
            for group in group_counts
            if group.depth >= len(rule.thresholds) and group.grows in grow_flags
        )
        return sum(group.rows for group in covered if group.target == target)

    def smoothed_precision(rule: Rule) -> float:
        true_positives = count_matches(rule, True, (False,))
        false_positives = count_matches(rule, False, (False,))
        return (true_positives + 1) / (true_positives + false_positives + 2)

    best_rule = max(prefixes, key=smoothed_precision)
    return (
        best_rule,
        count_matches(best_rule, True, (False, True)),
        count_matches(best_rule, False, (False, True)),
    )

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labels_df,
    make_edge_case_df,
    generate_text,
)
from tests.support import get_physical_plan
from tripcadence.llm.decision_list import DecisionList, learn_decision_list
from tripcadence.llm.quality_rules import apply_quality_rules, learn_quality_rules

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_text_statistics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_text_statistics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a ", "b ", "\n", "#🙂 ", " \r\n", "\x0b"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)),
    ]
    for row in apply_quality_rules(
        make_documents_df(spark, texts), DecisionList()
    ).collect():
        expected = reference_text_statistics(row.text or "")
        assert {name: row.verdict[name] for name in expected} == expected
        assert row.verdict.kept is not expected["base_failed"]


def test_learns_conjunction_despite_label_noise(spark):
    rng = random.Random(1)
    points = [(i, rng.random(), rng.random(), rng.random()) for i in range(1500)]
    rows = [
        (i, x, y, z, (x > 0.5 and y < 0.5) != (rng.random() < 0.02))
        for i, x, y, z in points
    ]
    train_df = (
        spark.createDataFrame(
            rows, "id long, x double, y double, z double, target boolean"
        )
        .coalesce(1)
        .cache()
    )
    model = learn_decision_list(train_df, ["x", "y", "z"])
    assert {
        (threshold.feature, threshold.above)
        for threshold in model.rules[0].thresholds[:2]
    } == {("x", True), ("y", False)}
    is_matched = model.first_match({name: F.col(name) for name in "xyz"}).isNotNull()
    assert train_df.where(is_matched != F.expr("x > 0.5 AND y < 0.5")).count() < 45
    train_df.unpersist()


def test_learned_rules_reject_unlabelled_low_quality_docs_without_python_udfs(spark):
    transforms = [
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", " ha ha "),
        str,
        str,
        str,
    ]
    docs = make_documents_df(
        spark,
        [
            transforms[i % 5](generate_text(i, 40_000 if i == 199 else 80))
            for i in range(200)
        ],
    )
    label_rows = [(i, int(i % 5 > 1)) for i in range(100)] + [
        (None, 1),
        (150, None),
        (152, 0),
        (152, 1),
    ]
    result_df = apply_quality_rules(
        docs, learn_quality_rules(docs, make_labels_df(spark, "quality", label_rows))
    )
    assert all(
        row.verdict.kept == (row.doc_id % 5 > 1) == (row.verdict.rule is None)
        for row in result_df.collect()
    )
    plan = get_physical_plan(result_df.where("verdict.kept").select("verdict.*"))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert (
        plan.count("array_join") == 1
    ), "the text must be counted once, not again for the filter"


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_df(spark)
    empty_labels_df = make_labels_df(spark, "quality", [])
    assert learn_quality_rules(docs, empty_labels_df) == DecisionList()
    result_df = apply_quality_rules(docs, DecisionList())
    assert result_df.columns == docs.columns
    assert [row.verdict.kept for row in result_df.collect()] == [False] * 8 + [
        True
    ] * 6 + [False]
    assert apply_quality_rules(docs.limit(0), DecisionList()).count() == 0

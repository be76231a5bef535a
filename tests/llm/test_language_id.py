import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_df,
    generate_text,
)
from tripcadence.llm.language_id import fit_language_model, identify_language

LANGUAGES = sorted(SYLLABLES)


def kernel(left, right):
    left, right = (
        {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}
        for text in (left.lower().encode(), right.lower().encode())
    )
    return len(left & right) / np.sqrt(len(left) * len(right))


def test_matches_exact_kernel_ridge_regression_when_all_rows_are_landmarks(spark):
    labels = LANGUAGES * 6
    texts = [generate_text(i, 20, label) for i, label in enumerate(labels)]
    model = fit_language_model(
        make_documents_df(spark, texts, lang=pa.array(labels)), ridge=0.1
    )
    gram = np.array([[kernel(left, right) for right in texts] for left in texts])
    dual_coefs = np.linalg.solve(
        gram + 0.1 * np.eye(len(texts)), np.array(labels)[:, None] == LANGUAGES
    )
    mixed_texts = [
        f"{generate_text(i, 12, 'aa')} {generate_text(i, 4 * i, 'bb').title()}"
        for i in range(8)
    ]
    for row in identify_language(
        make_documents_df(spark, mixed_texts), model
    ).collect():
        scores = (
            np.array([kernel(row.text, text) for text in texts]) @ dual_coefs
        ).clip(min=0)
        assert row.language.name == LANGUAGES[scores.argmax()]
        assert row.language.score == pytest.approx(
            scores.max() / max(scores.sum(), 0.5), abs=1e-4
        )


def test_classifies_held_out_documents_using_full_text(spark):
    labels = ["aa"] * 280 + LANGUAGES * 40
    texts = [generate_text(i, 5 + i % 60, label) for i, label in enumerate(labels)]
    docs = make_documents_df(spark, texts, lang=pa.array(labels))
    model = fit_language_model(
        docs.filter("doc_id % 2 = 0"), max_labelled=45, landmarks=12
    )
    assert (
        identify_language(docs.filter("doc_id % 2 = 1"), model)
        .filter("lang <> language.name")
        .isEmpty()
    )
    outliers_df = make_documents_df(
        spark, ["ka " * 5000 + generate_text(0, 500, "cc"), "これは別の文字です"]
    )
    long_prefix, unseen_language = (
        row.language for row in identify_language(outliers_df, model).collect()
    )
    assert (
        long_prefix.name == "cc"
        and unseen_language.name in LANGUAGES
        and unseen_language.score < 0.2
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_df(spark)
    model = fit_language_model(docs)
    empty_model = fit_language_model(docs.limit(0))
    predictions = identify_language(docs, model)
    assert predictions.columns == docs.columns
    predictions = [row.language for row in predictions.collect()]
    assert {tuple(language) for language in predictions[:3] + predictions[-1:]} == {
        ("und", 0.0)
    }
    assert {language.name for language in predictions[8:-1]} == {"aa"}
    assert all(0 <= language.score <= 1 for language in predictions)
    assert {
        tuple(row.language) for row in identify_language(docs, empty_model).collect()
    } == {("und", 0.0)}
    assert identify_language(docs.limit(0), model).collect() == []

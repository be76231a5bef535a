"""Test the queries on a realistic corpus, covering output checksums and model quality on held-out documents."""

import hashlib
import math
import zlib
from collections import Counter

import pytest

from tests.support import read_table_rows
from tripcadence import cli
from tripcadence.llm import queries
from tripcadence.llm.__main__ import COMMANDS


def read_rows_by_id(folder, table):
    return {row["doc_id"]: row for row in read_table_rows(folder, table)}


def test_every_query_has_a_command():
    parser = cli.build_parser({query.__name__: query for query in COMMANDS})
    assert (
        len(
            {
                parser.parse_args([query.__name__, "--output", "out"]).job
                for query in COMMANDS
            }
        )
        == 10
    )


def test_learned_quality_rules_match_labels(spark, sample):
    labels = read_rows_by_id(sample, "labels")
    labeled_rows = [
        row
        for row in queries.quality_verdicts(spark, sample).collect()
        if row.doc_id in labels
    ]
    matches = [
        row.kept == labels[row.doc_id]["quality"]
        for row in labeled_rows
        if not row.base_failed
    ]
    assert sum(matches) >= 0.99 * len(matches)


def test_language_accuracy_on_held_out_documents(spark, sample):
    docs = read_rows_by_id(sample, "documents")
    rows = queries.predicted_languages(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    matches = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert sum(matches) >= 0.98 * len(matches)


@pytest.fixture(scope="module")
def model_scores(spark, sample):
    return queries.model_scores(spark, sample).collect()


def test_base_scores_match_smoothed_unigram_model(sample, model_scores):
    tokens_by_id = {
        doc_id: [*row["text"].encode().lower().split(), None]
        for doc_id, row in read_rows_by_id(sample, "documents").items()
    }
    train_counts = Counter(
        token
        for doc_id, tokens in tokens_by_id.items()
        if zlib.crc32(str(doc_id).encode()) % 10
        for token in tokens
    )
    total = train_counts.total()
    assert len(model_scores) == len(tokens_by_id)
    for row in model_scores:
        token_counts = [train_counts[token] for token in tokens_by_id[row.doc_id]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        expected = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(train_counts) + 1)))
            for count in token_counts
        )
        assert row.base_score == pytest.approx(expected, rel=1e-9)


def test_neural_model_outperforms_unigram_baseline_on_held_out_documents(model_scores):
    rows = [row for row in model_scores if row.held_out]
    assert sum(row.score - row.base_score for row in rows) > 0.1 * sum(
        row.n_tokens for row in rows
    )


def test_toxicity_precision_and_accuracy_on_held_out_documents(spark, sample):
    labels = read_rows_by_id(sample, "labels")
    rows = [
        row
        for row in queries.toxicity_scores(spark, sample).filter("held_out").collect()
        if row.doc_id in labels
    ]
    assert {labels[row.doc_id]["toxic"] for row in rows if row.predicted} == {1}
    assert sum(
        row.predicted == labels[row.doc_id]["toxic"] for row in rows
    ) >= 0.95 * len(rows)


def test_sizes_and_checksums_match_source_texts(spark, sample):
    texts = {
        doc_id: row["text"].encode()
        for doc_id, row in read_rows_by_id(sample, "documents").items()
    }
    for row in queries.shard_places(spark, sample).collect():
        assert (row.size, row.text_crc32) == (
            len(texts[row.doc_id]) + 1,
            zlib.crc32(texts[row.doc_id]),
        )
    for row in queries.removed_repeats(spark, sample).collect():
        is_unchanged = row.kept_sha256 == hashlib.sha256(texts[row.doc_id]).hexdigest()
        assert row.n_bytes == len(texts[row.doc_id]) and is_unchanged == (
            row.n_removed == 0
        ) == (row.n_spans == 0)

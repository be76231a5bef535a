import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_df,
    make_edge_case_rows,
)
from tripcadence.llm.lm_scoring import score_documents, train_corpus_model
from tripcadence.llm.log_bilinear import END_UNIT, LogBilinear, Trainer


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def make_random_network():
    rng = np.random.default_rng(0)
    return LogBilinear(
        rng.dirichlet(np.ones(6)), rng.normal(0, 0.5, (2 * 6 + 3 * 4, 4))
    )


def test_nce_gradient_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(1)
    units = rng.integers(0, 6, 8)
    noise = rng.integers(0, 6, (2, 3))
    contexts = network.contexts(units)

    def nce_log_likelihood(parameters):
        model = LogBilinear(network.prior, parameters)
        odds = np.exp(model.predict(contexts)[1] @ model.tables()[1].T) / 3
        target_odds = odds[np.arange(8), units]
        noise_odds = np.take_along_axis(odds, noise.repeat(4, axis=0), axis=1)
        return (
            np.log(target_odds / (1 + target_odds)).sum() - np.log1p(noise_odds).sum()
        )

    step = 1e-6 * rng.normal(size=network.parameters.shape)
    central_diff = (
        nce_log_likelihood(network.parameters + step)
        - nce_log_likelihood(network.parameters - step)
    ) / 2
    assert (
        Trainer(network, 0.1, 0).gradient(contexts, units, noise) * step
    ).sum() == pytest.approx(central_diff, rel=1e-4)


def test_unit_probabilities_sum_to_one_and_ignore_previous_document():
    network = make_random_network()
    probabilities = [
        np.exp(network.log_probabilities(np.array([3, 4, unit]))[-1])
        for unit in range(6)
    ]
    assert sum(probabilities) == pytest.approx(1, rel=1e-5)
    single_doc = np.array([2, 5, END_UNIT])
    two_docs = np.array([4, 3, END_UNIT, 2, 5, END_UNIT])
    assert network.log_probabilities(two_docs)[3:] == pytest.approx(
        network.log_probabilities(single_doc)
    )


def test_learns_word_order_and_token_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    cycle = [f"w{i}" for i in range(12)]
    texts = [
        " ".join((cycle * 6)[rng.randrange(12) :][:50] + [f"rare{i % 40}"])
        for i in range(300)
    ]
    model = train_corpus_model(
        make_documents_df(spark, texts),
        max_frequent_words=40,
        word_units=10,
        ending_units=3,
    )
    eval_df = make_documents_df(spark, [" ".join(cycle), " ".join(cycle[::-1])])
    forward_row, reversed_row = (
        score_documents(eval_df, model).orderBy("doc_id").collect()
    )
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert forward_row.score > forward_row.base_score + 4 > reversed_row.score + 4

    words = [*cycle, *(f"rare{i}" for i in range(40)), "unseen"]
    *scores, empty_score = (
        row.score
        for row in sorted(
            score_documents(make_documents_df(spark, [*words, ""]), model).collect()
        )
    )
    unit_by_word = dict(
        zip(model.vocabulary.words.to_pylist(), model.vocabulary.units, strict=False)
    )
    end_log_probs = [
        model.network.log_probabilities(
            np.array([unit_by_word.get(word.encode(), 1), END_UNIT])
        )[1]
        for word in words
    ]
    assert 10**empty_score + (
        10 ** np.array(scores) / np.exp(end_log_probs)
    ).sum() == pytest.approx(1, rel=1e-4)


@pytest.mark.parametrize("trained_on", [0, 11])
def test_counts_are_exact_for_edge_case_rows_and_empty_training_set(spark, trained_on):
    (ids, texts), docs = make_edge_case_rows(), make_edge_case_df(spark)
    counts = Counter(token for text in texts[:trained_on] for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    model = train_corpus_model(docs.limit(trained_on), max_frequent_words=50, rounds=1)
    assert model.tokens == counts.total()

    def build_expected_row(doc_id, doc_tokens):
        base_score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
        )
        return (
            doc_id,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            base_score,
        )

    expected_rows = sort_rows(map(build_expected_row, ids, map(tokens, texts)))
    for row, expected in zip(
        sort_rows(score_documents(docs, model)), expected_rows, strict=True
    ):
        assert row[:4] == (
            *expected[:3],
            pytest.approx(expected[3], rel=1e-9, abs=1e-9),
        )
        assert -math.inf < row[4] <= 1e-3
    assert score_documents(docs.limit(0), model).count() == 0

import itertools
import random

import numpy as np
import pytest

from tests.llm.corpora import (
    make_documents_df,
    make_labels_df,
    make_edge_case_df,
    generate_text,
)
from tripcadence.llm.chain_crf import ChainCrf, fit_chain_crf
from tripcadence.llm.token_labels import train_from_document_labels
from tripcadence.llm.toxicity import tag_toxicity

# Synthetic insults, made up for these tests.
TOXIC_WORDS = ["grobnak", "Ürglespit", "fendwicks", "fendwicken", "fendwicka"]


def test_crf_marginals_match_brute_force_enumeration():
    crf = ChainCrf(np.array([-2.0, 0.5, 3.0]), 1.5)
    sequences = [[0, 1, 2, 1, 0, 0, 1], [], [2], [1, 1, 0]] * 9
    expected_unary, expected_pairwise = [], []
    for features in sequences:
        tags = np.array(list(itertools.product([0, 1], repeat=len(features))))
        pairs = tags * np.pad(tags, ((0, 0), (0, 1)))[:, 1:]
        weights = np.exp(
            tags @ crf.weights[features] + crf.transition * pairs.sum(axis=1)
        )
        expected_unary += list(weights @ tags / weights.sum())
        expected_pairwise += list(weights @ pairs / weights.sum())
    actual = crf.marginals(
        np.array(sum(sequences, [])), np.cumsum([0, *map(len, sequences)])
    )
    assert actual[0] == pytest.approx(expected_unary) and actual[1] == pytest.approx(
        expected_pairwise
    )


def test_transition_weight_disambiguates_tokens_by_context():
    features = np.tile([0, 1, 2, 0, 2, 0], 50)
    tags = np.tile([0, 1, 1, 0, 0, 0], 50).astype(bool)
    offsets = np.arange(0, 301, 6)
    unary_marginals, _ = fit_chain_crf(features, tags, offsets, 3).marginals(
        features, offsets
    )
    assert ((unary_marginals > 0.5) == tags).all()


@pytest.fixture(scope="module")
def tagger(spark):
    rng, texts = random.Random(0), []
    for doc_id in range(400):
        words = generate_text(doc_id, 60).split(" ")
        for _ in range(3 * (doc_id % 5 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
        texts.append(" ".join(words))
    duplicates = [f"{texts[0]} harmless rarity"] * 20
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(420)
    ] + [(None, 1), (1, None)]
    return train_from_document_labels(
        make_documents_df(spark, texts + duplicates),
        make_labels_df(spark, "toxic", labels),
    )


def test_scores_unseen_documents_and_detects_toxic_spans(spark, tagger):
    toxic_text = f"{generate_text(900, 60, 'cc')} 🙂«GROBNAK» ürglespit! {generate_text(901, 10)} fendwicks"
    texts = [
        toxic_text,
        generate_text(902, 60),
        f"{generate_text(903, 60)} harmless rarity",
    ]
    rows = sorted(tag_toxicity(make_documents_df(spark, texts), tagger).collect())
    assert [row.score >= 0.5 for row in rows] == [True, False, False]
    assert [toxic_text[span.start : span.stop] for span in rows[0].spans] == [
        "GROBNAK» ürglespit",
        "fendwicks",
    ]
    assert not rows[1].spans and not rows[2].spans


def make_toxic_text(seed, insults):
    rng = random.Random(seed)
    words = generate_text(seed, 60).split(" ")
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def get_flagged_words(spark, toxic_texts, clean_texts, text):
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts) + len(clean_texts))
    ]
    model = train_from_document_labels(
        make_documents_df(spark, toxic_texts + clean_texts),
        make_labels_df(spark, "toxic", labels),
    )
    return [
        text[span.start : span.stop]
        for span in tag_toxicity(make_documents_df(spark, [text]), model).first().spans
    ]


def test_distinguishes_insults_from_their_harmless_stem(spark):
    toxic_texts = [
        make_toxic_text(seed, [f"plumber{suffix}"])
        for seed, suffix in enumerate("abcdefghijklmnopqrst")
    ]
    clean_texts = [make_toxic_text(seed, ["plumber"]) for seed in range(20, 200)]
    assert get_flagged_words(
        spark, toxic_texts, clean_texts, "the plumber is no plumberz at all"
    ) == ["plumberz"]


def test_learns_rare_insult_from_toxic_documents_without_common_insults(spark):
    toxic_texts = [
        make_toxic_text(seed, [TOXIC_WORDS[0] if seed >= 5 else TOXIC_WORDS[2]])
        for seed in range(150)
    ]
    clean_texts = [generate_text(seed, 60) for seed in range(150, 300)]
    assert get_flagged_words(
        spark, toxic_texts, clean_texts, "ka grobnak to mi fendwicks ru"
    ) == ["grobnak", "fendwicks"]


def test_handles_edge_case_rows_and_empty_input(spark, tagger):
    docs = make_edge_case_df(spark)
    empty_model = train_from_document_labels(
        docs.limit(0), make_labels_df(spark, "toxic", [])
    )
    edge_case_model = train_from_document_labels(
        docs, make_labels_df(spark, "toxic", [(doc_id, 0) for doc_id in range(60)])
    )
    for model in (tagger, empty_model, edge_case_model):
        rows = tag_toxicity(docs, model).collect()
        assert len(rows) == docs.count() and all(
            0 <= row.score < 0.5 and not row.spans for row in rows
        )
    assert tag_toxicity(make_documents_df(spark, [None]), tagger).first().score < 0.5
    assert tag_toxicity(docs.limit(0), tagger).count() == 0

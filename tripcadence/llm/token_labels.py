"""Derive token labels for the toxicity tagger from document-level labels (weak supervision).

A word or stem joins the toxic lexicon if nearly all labelled documents containing it are toxic and the
association is statistically significant. Duplicates of one toxic text would make all its rare words look
toxic, so a word's effective count is capped at its number of distinct neighbouring tokens.

Documents matching the lexicon so far are then filtered out and the search is repeated. The remainder has a
lower toxic base rate, so fewer documents are needed to detect terms such as insults in a minority language.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcadence.llm import arrays
from tripcadence.llm.corpus import (
    sample_labelled_docs,
    repartition_if_small,
    checkpoint_df,
)
from tripcadence.llm.texts import TextBuffer, TokenizedTexts, iter_text_chunks
from tripcadence.llm.toxicity import (
    FORMS_PER_WORD,
    SpanTagger,
    calibrate,
    fit_span_tagger,
    tokenize,
    word_forms,
)
from tripcadence.sources.scratch import drop_materialized

_PASSAGE_TOKENS = 16
_LEXICON_SEARCH_ROUNDS = 3


def train_from_document_labels(
    docs_df: DataFrame, labels_df: DataFrame, max_labelled: int = 40_000
) -> SpanTagger:
    """Fit and calibrate a tagger from `labels_df.toxic`, using at most `max_labelled` labelled documents.

    Null and conflicting labels are ignored. Unless both classes are present, the tagger flags nothing as toxic.
    """
    sample_df = repartition_if_small(
        sample_labelled_docs(docs_df, labels_df, "toxic", max_labelled)
    )
    sample_df = checkpoint_df(sample_df.withColumn("text", F.make_valid_utf8("text")))
    return calibrate(fit_span_tagger(label_tokens(sample_df)), sample_df)


def label_tokens(
    sample_df: DataFrame,
    *,
    max_words: int = 50_000,
    min_precision: float = 0.75,
    num_passages: int = 24_000,
) -> DataFrame:
    """Build about `num_passages` rows of `tokens` and `tags` from the output of `sample_labelled_docs`.

    About half contain a toxic word. Each search round adds at most `max_words` words and stems to the lexicon.
    """
    remaining_df = sample_df
    count_dfs = [_compute_word_counts(sample_df)]
    # Each word occurrence is counted once per word form.
    total_occurrences = count_dfs[0].agg(F.sum("uses")).first()[0] or 0
    lexicons = [_build_lexicon(remaining_df, count_dfs[0], max_words, min_precision)]
    while len(lexicons[-1]) and len(lexicons) < _LEXICON_SEARCH_ROUNDS:
        remaining_df = checkpoint_df(
            remaining_df.mapInArrow(
                partial(_filter_unmatched_docs, lexicons[-1]["word"].combine_chunks()),
                remaining_df.schema,
            )
        )
        if remaining_df.filter("label").isEmpty():
            break
        count_dfs.append(_compute_word_counts(remaining_df))
        lexicons.append(
            _build_lexicon(remaining_df, count_dfs[-1], max_words, min_precision)
        )
    drop_materialized(*count_dfs)
    lexicon = pa.concat_tables(lexicons)
    available_passages = (
        np.array(
            [total_occurrences / _PASSAGE_TOKENS, lexicon["uses"].to_numpy().sum()]
        )
        / FORMS_PER_WORD
    )
    sample_fn = partial(
        _sample_passages,
        lexicon["word"].combine_chunks(),
        num_passages / 2 / available_passages.clip(min=1),
    )
    return sample_df.mapInArrow(sample_fn, "tokens array<string>, tags array<boolean>")


def _compute_word_counts(sample_df: DataFrame) -> DataFrame:
    grouped = sample_df.mapInArrow(
        _count_document_frequencies, "word string, toxic long, holders long, uses long"
    ).groupBy("word")
    return checkpoint_df(
        grouped.agg(*(F.sum(name).alias(name) for name in ("toxic", "holders", "uses")))
    )


def _build_lexicon(
    sample_df: DataFrame, counts_df: DataFrame, max_words: int, min_precision: float
) -> pa.Table:
    """Return the words and stems classified as toxic, with their counts."""
    vocab_size, total_toxic_freq, total_doc_freq = counts_df.agg(
        F.count("*"), F.sum("toxic"), F.sum("holders")
    ).first()
    # By the Chernoff bound, the probability of a word reaching this evidence by chance is at most exp(-evidence).
    base_rate = ((total_toxic_freq or 0) + 1) / ((total_doc_freq or 0) + 2)
    precision = F.col("toxic") / F.col("holders")
    kl_divergence = precision * F.log(precision / base_rate) + F.coalesce(
        (1 - precision) * F.log((1 - precision) / (1 - base_rate)), F.lit(0)
    )
    evidence = F.col("holders") * kl_divergence
    min_evidence = math.log(vocab_size + 1)
    candidates = counts_df.dropna().filter(
        (precision >= max(min_precision, base_rate)) & (evidence >= min_evidence)
    )
    candidates = (
        candidates.withColumn("evidence", evidence)
        .orderBy(F.desc("evidence"), "word")
        .limit(max_words)
        .toArrow()
    )

    extract_contexts = partial(
        _extract_word_contexts, candidates["word"].combine_chunks()
    )
    contexts_df = sample_df.filter("label").mapInArrow(
        extract_contexts, "word string, before string, after string"
    )
    distinct_contexts = F.least(
        F.count_distinct("before"), F.count_distinct("after")
    ).alias("variety")
    candidates = candidates.join(
        contexts_df.groupBy("word").agg(distinct_contexts).toArrow(), "word"
    )
    independent_fraction = np.minimum(
        1, candidates["variety"].to_numpy() / candidates["toxic"].to_numpy()
    )
    return candidates.filter(
        independent_fraction * candidates["evidence"].to_numpy() >= min_evidence
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts, np.ndarray]]:
    for chunk in iter_text_chunks(batches):
        yield chunk, tokenize(TextBuffer.of(chunk["text"]))[0], np.asarray(
            chunk["label"]
        )


def _is_in_lexicon(tokens: TokenizedTexts, lexicon: pa.Array) -> np.ndarray:
    """Return a mask of the tokens that have at least one word form in the lexicon."""
    form_matches = [
        np.asarray(pc.is_in(form, lexicon), bool)
        for form in word_forms(tokens.distinct)
    ]
    return np.any(form_matches, axis=0)[tokens.codes]


def _filter_unmatched_docs(
    lexicon: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk, tokens, _ in _tokenize_batches(batches):
        matched_rows = arrays.offsets_to_parent_indices(tokens.offsets)[
            _is_in_lexicon(tokens, lexicon)
        ]
        yield chunk.filter(np.bincount(matched_rows, minlength=len(chunk)) == 0)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, tokens, is_toxic in _tokenize_batches(batches):
        for form in map(
            partial(pc.dictionary_encode, null_encoding="encode"),
            word_forms(tokens.distinct),
        ):
            form_codes = form.indices.to_numpy()[tokens.codes]
            unique_codes, offsets = arrays.sort_unique_per_list(
                form_codes, tokens.offsets
            )
            codes = {
                "toxic": unique_codes[np.repeat(is_toxic, np.diff(offsets))],
                "holders": unique_codes,
                "uses": form_codes,
            }
            counts = {
                name: np.bincount(values, minlength=len(form.dictionary))
                for name, values in codes.items()
            }
            yield pa.record_batch({"word": form.dictionary, **counts})


def _extract_word_contexts(
    words: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each occurrence of `words` with its adjacent tokens, using the token itself at a text boundary."""
    for _, tokens, _ in _tokenize_batches(batches):
        for form in word_forms(tokens.distinct):
            positions = np.flatnonzero(
                np.asarray(pc.is_in(form, words), bool)[tokens.codes]
            )
            row_indices = np.searchsorted(tokens.offsets, positions, side="right") - 1
            neighbour_positions = np.maximum(
                positions - 1, tokens.offsets[row_indices]
            ), np.minimum(positions + 1, tokens.offsets[row_indices + 1] - 1)
            neighbours = [
                tokens.distinct.take(tokens.codes[indices])
                for indices in neighbour_positions
            ]
            yield pa.record_batch(
                [form.take(tokens.codes[positions]), *neighbours],
                ["word", "before", "after"],
            )


def _sample_passages(
    lexicon: pa.Array, shares: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into passages and sample by hash, at rate `shares[1]` if they match the lexicon, else `shares[0]`.

    Lexicon matches in non-toxic documents stay untagged, so the tagger can learn the lexicon's false positives.
    """
    for chunk, tokens, is_toxic in _tokenize_batches(batches):
        lengths = np.diff(tokens.offsets)
        in_lexicon = _is_in_lexicon(tokens, lexicon)
        tags = in_lexicon & np.repeat(is_toxic, lengths)
        passage_counts = -(-lengths // _PASSAGE_TOKENS)
        passage_indices = arrays.concat_ranges(0, passage_counts)
        boundaries = np.append(
            np.repeat(tokens.offsets[:-1], passage_counts)
            + passage_indices * _PASSAGE_TOKENS,
            len(tags),
        )
        hashes = arrays.splitmix64(
            np.repeat(arrays.splitmix64(chunk["doc_id"].to_numpy()), passage_counts)
            + passage_indices.view(np.uint64)
        )
        is_sampled = (
            hashes / 2**64
            < shares[np.maximum.reduceat(in_lexicon.view(np.uint8), boundaries[:-1])]
        )
        sizes = np.diff(boundaries)[is_sampled]
        positions, offsets = arrays.concat_ranges(
            boundaries[:-1][is_sampled], sizes
        ), arrays.lengths_to_offsets(sizes)
        columns = {
            "tokens": tokens.distinct.take(tokens.codes[positions]),
            "tags": tags[positions],
        }
        yield pa.record_batch(
            {
                name: arrays.to_list_array(values, offsets)
                for name, values in columns.items()
            }
        )

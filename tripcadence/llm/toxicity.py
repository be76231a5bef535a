"""Tag toxic spans with a linear-chain conditional random field (CRF) and compute document toxicity scores."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcadence.llm import arrays
from tripcadence.llm.chain_crf import ChainCrf, fit_chain_crf
from tripcadence.llm.corpus import select_id_and_text, repartition_if_small
from tripcadence.llm.texts import TextBuffer, TokenizedTexts, iter_text_chunks

_STEM_LENGTHS = range(4, 9)
FORMS_PER_WORD = len(_STEM_LENGTHS) + 1
_STEM_PURITY = 0.9
_IS_TOKEN_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
# Unicode blocks of punctuation, symbols and emoji, as UTF-8 byte prefix -> character length in bytes.
_MULTIBYTE_SEPARATORS = {b"\xc2": 2, b"\xe2": 3, b"\xe3\x80": 3, b"\xf0\x9f": 4}
_POOLED_SCHEMA = "any double, expected double, tokens long, spans array<struct<start: long, stop: long, probability: double>>"
_POOLING_PENALTY = 0.1
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class SpanTagger:
    """CRF tagger. A token's feature is the first of its `word_forms` found in `forms`, or 0 if out of vocabulary."""

    forms: pa.Array
    field: ChainCrf
    pooling: tuple[float, ...] = ()

    def features(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return the feature index of each token."""
        form_indices = pc.coalesce(
            *(pc.index_in(form, self.forms) for form in word_forms(tokens.distinct))
        )
        return (form_indices.fill_null(-1).to_numpy() + 1)[tokens.codes]


def word_forms(words: pa.Array) -> list[pa.Array]:
    """Return the hyphen-suffixed stems, shortest first, followed by the full words. Stems match across inflections.

    A stem is null unless the word is longer than it, so a benign word does not mask insults that start with it.
    """
    lengths = pc.utf8_length(words)
    stems = (
        pc.if_else(pc.greater(lengths, n), pc.utf8_slice_codeunits(words, 0, n), None)
        for n in _STEM_LENGTHS
    )
    return [*(pc.binary_join_element_wise(stem, "-", "") for stem in stems), words]


def tokenize(texts: TextBuffer) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Split valid UTF-8 into lowercase alphanumeric tokens, returned with their start and stop byte offsets in the buffer."""
    is_token_byte = _IS_TOKEN_BYTE.take(texts.data)
    lead_positions = np.flatnonzero(texts.data >= 0xC2)
    for prefix, char_size in _MULTIBYTE_SEPARATORS.items():
        matches = lead_positions
        for offset, byte in enumerate(prefix):
            matches = matches[texts.data[matches + offset] == byte]
        is_token_byte[matches[:, None] + np.arange(char_size)] = False
    starts, stops = texts.runs(is_token_byte)
    token_buffer = TextBuffer(
        texts.data[is_token_byte], arrays.lengths_to_offsets(stops - starts)
    )
    return (
        _lower_case(
            TokenizedTexts.of(token_buffer, np.searchsorted(starts, texts.offsets))
        ),
        starts,
        stops,
    )


def fit_span_tagger(sequences_df: DataFrame, max_sequences: int = 40_000) -> SpanTagger:
    """Fit a tagger on short sequences of `tokens`, with parallel boolean `tags` marking the toxic ones.

    At most `max_sequences` are sampled by hash. Rows with null arrays or mismatched lengths are dropped,
    and a null tag counts as non-toxic. If no token is toxic, the tagger flags nothing as toxic.
    """
    valid_df = (
        sequences_df.select("tokens", "tags")
        .dropna()
        .filter(F.size("tokens") == F.size("tags"))
    )
    sample = (
        valid_df.orderBy(F.xxhash64("tokens", "tags")).limit(max_sequences).toArrow()
    )
    tokens = _lower_case(
        TokenizedTexts.of(
            TextBuffer.of(pc.list_flatten(sample["tokens"])),
            arrays.list_offsets(sample["tokens"]),
        )
    )
    tags = np.asarray(pc.list_flatten(sample["tags"]).fill_null(False), bool)
    untrained_tagger = SpanTagger(
        _build_toxic_lexicon(tokens, tags), ChainCrf(np.array([-np.inf]), 0.0)
    )
    if not tags.any():
        return untrained_tagger
    crf = fit_chain_crf(
        untrained_tagger.features(tokens),
        tags,
        tokens.offsets,
        len(untrained_tagger.forms) + 1,
    )
    return SpanTagger(untrained_tagger.forms, crf)


def calibrate(tagger: SpanTagger, sample_df: DataFrame) -> SpanTagger:
    """Calibrate the tagger's document scores on a bounded sample of `text` and boolean `label`.

    One ambiguous word in a long text may be weak evidence, so a logistic regression combines the probability
    of any toxic token, the expected toxic token count and the text length. Both classes must be present;
    otherwise the tagger is returned unchanged.
    """
    pooled = _aggregate_marginals(sample_df.select("label", "text"), tagger).select(
        "label", F.array(*_calibration_features()).alias("terms")
    )
    pooled = pooled.toArrow()
    labels = np.asarray(pooled["label"], float)
    if not 0 < labels.sum() < len(labels):
        return tagger
    features = arrays.list_values(pooled["terms"]).reshape(len(labels), -1)
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _POOLING_PENALTY * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probs) - _POOLING_PENALTY * weights
        )
    return replace(tagger, pooling=tuple(weights.tolist()))


def tag_toxicity(docs_df: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return `doc_id`, a toxicity `score` from 0 to 1, and the toxic `spans` of the full text for each input row.

    For an uncalibrated tagger, the score is one minus the product of the tokens' marginal
    probabilities of being non-toxic. A span is a maximal run of tokens with toxic probability above
    0.5, given as zero-based `start` and `stop` code point offsets and its maximum `probability`. Null
    or empty text has no spans and scores as fully non-toxic. Rows are scored independently, so null ids,
    duplicate rows and empty input need no special handling. Other columns are ignored.
    """
    score = F.col("any")
    if tagger.pooling:
        logit = sum(
            weight * feature
            for weight, feature in zip(
                tagger.pooling, _calibration_features(), strict=True
            )
        )
        score = 1 / (1 + F.exp(-logit))
    return _aggregate_marginals(
        repartition_if_small(select_id_and_text(docs_df)), tagger
    ).select("doc_id", score.alias("score"), "spans")


def _aggregate_marginals(df: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace the `text` column with its aggregated token marginals and toxic spans."""
    schema = f"{df.drop('text').schema.toNullable().toDDL()}, {_POOLED_SCHEMA}"
    return df.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        partial(_tag_batches, tagger), schema
    )


def _calibration_features() -> list[Column]:
    # On this scale, one near-certain toxic token outweighs several moderately likely ones.
    confidence = F.log1p(-F.log1p(-F.least("any", F.lit(1 - 1e-12))))
    return [
        F.lit(1.0),
        F.col("any"),
        confidence,
        F.log1p("expected"),
        F.col("any") * F.log1p("tokens"),
    ]


def _build_toxic_lexicon(tokens: TokenizedTexts, tags: np.ndarray) -> pa.Array:
    """Return words tagged toxic at least once, plus nearly always toxic stems with multiple toxic continuations."""
    total_counts, toxic_counts = (
        np.bincount(codes, minlength=len(tokens.distinct))
        for codes in (tokens.codes, tokens.codes[tags])
    )
    forms = [tokens.distinct.filter(toxic_counts > 0)]
    for length, stems in zip(_STEM_LENGTHS, word_forms(tokens.distinct), strict=False):
        next_chars = pc.if_else(
            toxic_counts > 0,
            pc.utf8_slice_codeunits(tokens.distinct, length, length + 1),
            None,
        )
        word_stats = pa.table(
            {
                "stem": stems,
                "branch": next_chars,
                "excess": toxic_counts - _STEM_PURITY * total_counts,
            }
        )
        stem_stats = word_stats.group_by("stem").aggregate(
            [("branch", "count_distinct"), ("excess", "sum")]
        )
        forms += stem_stats.filter(
            (pc.field("branch_count_distinct") > 1) & (pc.field("excess_sum") > 0)
        )["stem"].chunks
    return pa.concat_arrays(forms).drop_null()


def _lower_case(tokens: TokenizedTexts) -> TokenizedTexts:
    lowered = pc.utf8_lower(tokens.distinct.cast(pa.string())).dictionary_encode()
    return TokenizedTexts(
        lowered.dictionary, lowered.indices.to_numpy()[tokens.codes], tokens.offsets
    )


def _tag_batches(
    tagger: SpanTagger, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        texts = TextBuffer.of(chunk["text"])
        tokens, starts, stops = tokenize(texts)
        toxic_probs, _ = tagger.field.marginals(tagger.features(tokens), tokens.offsets)
        row_indices = arrays.offsets_to_parent_indices(tokens.offsets)
        pooled = {
            "any": 1
            - np.exp(
                np.bincount(
                    row_indices, np.log1p(-toxic_probs.clip(max=1 - 1e-16)), len(texts)
                )
            ),
            "expected": np.bincount(row_indices, toxic_probs, len(texts)).astype(float),
            "tokens": np.diff(tokens.offsets),
        }

        toxic_indices = np.flatnonzero(toxic_probs > 0.5)
        span_offsets = arrays.run_offsets(
            toxic_indices - np.arange(len(toxic_indices)), row_indices[toxic_indices]
        )
        first_token = toxic_indices[span_offsets[:-1]]
        last_token = toxic_indices[span_offsets[1:] - 1]
        byte_offsets = np.array(
            [
                texts.offsets[row_indices[first_token]],
                starts[first_token],
                stops[last_token],
            ]
        )
        text_start, start, stop = byte_offsets - np.searchsorted(
            np.flatnonzero(texts.data >> 6 == 0b10), byte_offsets
        )
        max_probs = np.maximum.reduceat(toxic_probs[toxic_indices], span_offsets[:-1])
        spans = pa.StructArray.from_arrays(
            [start - text_start, stop - text_start, max_probs],
            ["start", "stop", "probability"],
        )
        pooled["spans"] = arrays.to_list_array(
            spans, np.searchsorted(first_token, tokens.offsets)
        )
        yield pa.record_batch(
            {name: chunk[name] for name in chunk.column_names if name != "text"}
            | pooled
        )

"""Document scoring with a class-based neural language model trained on the corpus itself.

Each text is tokenized into words, with A-Z lowercased, followed by one end token. Training token
counts are exact. The network (see `log_bilinear`) predicts a token's unit (word class): the most
frequent words each get their own unit, other frequent words are grouped by suffix, and all remaining
words share the rare unit. Within a unit, a token's probability is proportional to its smoothed count.
The product is a normalised distribution over the full vocabulary plus one unknown token.

A size-bounded table of frequent words is shipped to every task, which also keeps hot keys out of the
shuffle. Counts for all other words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcadence.llm import arrays
from tripcadence.llm.corpus import (
    select_id_and_text,
    repartition_if_small,
    checkpoint_df,
)
from tripcadence.llm.log_bilinear import END_UNIT, LogBilinear, Trainer
from tripcadence.llm.texts import (
    TextBuffer,
    TokenizedTexts,
    split_lowercase_words,
    iter_text_chunks,
)

SMOOTHING = 0.1

_RARE_UNIT = END_UNIT + 1
# Words are never empty, so the empty string is a safe sentinel for the end token.
_END_WORD = b""
_MAX_FREQUENT_WORD_LENGTH = 64
_SUFFIX_BYTES = 3
# Smaller corpora are trained for multiple epochs, until the network has seen about this many tokens.
_MIN_TRAINING_TOKENS = 2_000_000
_MAX_EPOCHS = 20
_SCORE_SCHEMA = "doc_id long, n_tokens long, n_frequent long, log_counts double, lift double, others array<binary>"


@dataclass(frozen=True)
class Vocabulary:
    """The frequent words. `counts` and `units` have two extra trailing entries: the end token and out-of-vocabulary words."""

    words: pa.Array
    counts: np.ndarray
    units: np.ndarray

    def entries(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Return each word's vocabulary index, or -1 (the last entry) if it is out of vocabulary."""
        return (
            pc.index_in(tokenized.distinct, self.words)
            .fill_null(-1)
            .to_numpy()[tokenized.codes]
        )

    def with_ends(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return `token_ids` with the end token's index inserted after each text."""
        return np.insert(token_ids, offsets[1:], len(self.words))


@dataclass(frozen=True)
class CorpusModel:
    """A trained language model. `other_counts` holds the counts of words that are not in `vocabulary`."""

    vocabulary: Vocabulary
    network: LogBilinear
    other_counts: DataFrame
    tokens: int
    smoothed_tokens: float


def train_corpus_model(
    docs: DataFrame,
    *,
    max_frequent_words: int = 1 << 18,
    word_units: int = 126,
    ending_units: int = 128,
    context_size: int = 3,
    embedding_dim: int = 16,
    rounds: int = 3,
    seed: int = 0,
) -> CorpusModel:
    """Count the tokens in `docs` and train the network on the full corpus.

    Documents are hash-partitioned into one shard per round. In each round, every task trains a copy of
    the current parameters on its own rows, and the copies are averaged. The parameters therefore depend
    slightly on the input partitioning, but the counts never do. Null texts are treated as empty,
    duplicate rows are all counted, and an empty input produces a model with no known tokens.
    """
    docs = select_id_and_text(docs)
    counts_df = docs.select("text").mapInArrow(_count_words, "word binary, count long")
    counts_df = checkpoint_df(
        counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_tokens, num_distinct, is_frequent = _summarise_counts(
        counts_df, max_frequent_words
    )
    smoothed_tokens = num_tokens + SMOOTHING * (num_distinct + 1)
    vocabulary = _build_vocabulary(
        counts_df.filter(is_frequent).toArrow(), word_units, ending_units
    )

    # Assign any mass not covered by the frequent words and the end token to the rare unit.
    unit_masses = np.bincount(
        vocabulary.units[:-1],
        vocabulary.counts[:-1] + SMOOTHING,
        minlength=_RARE_UNIT + 1,
    )
    unit_masses[_RARE_UNIT] += max(smoothed_tokens - unit_masses.sum(), SMOOTHING)
    network = LogBilinear.untrained(
        unit_masses / unit_masses.sum(), context_size, embedding_dim, seed
    )
    epochs = min(math.ceil(_MIN_TRAINING_TOKENS / max(num_tokens, 1)), _MAX_EPOCHS)
    for round_index in range(rounds):
        shard_df = repartition_if_small(
            docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == round_index)
        )
        network = _train_round(
            shard_df,
            vocabulary,
            Trainer(network, 0.2 / 2**round_index, seed + round_index),
            epochs,
        )
    return CorpusModel(
        vocabulary, network, counts_df.filter(~is_frequent), num_tokens, smoothed_tokens
    )


def score_documents(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Score the full text of each document, returning one row per input row.

    The output columns are `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (log10
    probability under the smoothed unigram counts) and `score` (log10 probability under the full model).
    A null or empty text consists of just the end token. Rows with null or duplicate ids are scored
    normally. Other columns are ignored, and an empty input produces no rows.
    """
    scored_df = repartition_if_small(select_id_and_text(docs)).mapInArrow(
        partial(_score_partition, model.vocabulary, model.network), _SCORE_SCHEMA
    )
    scored_df = checkpoint_df(
        scored_df.withColumn("row", F.monotonically_increasing_id())
    )
    oov_df = scored_df.select("row", F.explode("others").alias("word")).join(
        model.other_counts, "word"
    )
    # Out-of-vocabulary words were scored as unknown above, so correct for their actual counts.
    correction = F.sum(F.log10(F.col("count") / SMOOTHING + 1))
    oov_df = oov_df.groupBy("row").agg(
        F.count("*").alias("n_others"), correction.alias("gain")
    )
    base_score = (
        F.col("log_counts")
        + F.col("gain")
        - F.col("n_tokens") * math.log10(model.smoothed_tokens)
    )
    joined_df = scored_df.join(oov_df, "row", "left").fillna(0, ["n_others", "gain"])
    return joined_df.select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.col("n_others")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("lift")).alias("score"),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        tokenized = split_lowercase_words(TextBuffer.of(chunk["text"]))
        distinct_words = pa.concat_arrays(
            [tokenized.distinct.cast(pa.binary()), pa.array([_END_WORD])]
        )
        yield pa.record_batch(
            {
                "word": distinct_words,
                "count": np.append(np.bincount(tokenized.codes), len(chunk)),
            }
        )


def _summarise_counts(
    counts_df: DataFrame, max_frequent_words: int
) -> tuple[int, int, Column]:
    """Return the total token count, the distinct token count and a filter for frequent words.

    The filter matches the end token and at most `max_frequent_words` of the most frequent words.
    """
    count_bucket = F.floor(8 * F.log2("count"))
    histogram = sorted(
        counts_df.groupBy(count_bucket).agg(F.count("*"), F.sum("count")).collect(),
        reverse=True,
    )
    num_tokens = 0
    num_distinct = 0
    min_bucket = math.inf
    for bucket, bucket_words, bucket_tokens in histogram:
        num_tokens = num_tokens + bucket_tokens
        num_distinct = num_distinct + bucket_words
        if num_distinct <= max_frequent_words:
            min_bucket = bucket
    word_length = F.length("word")
    return (
        num_tokens,
        num_distinct,
        (word_length == 0)
        | ((count_bucket >= min_bucket) & (word_length <= _MAX_FREQUENT_WORD_LENGTH)),
    )


def _build_vocabulary(
    word_counts: pa.Table, word_units: int, ending_units: int
) -> Vocabulary:
    is_end = pc.equal(word_counts["word"], _END_WORD)
    end_count = pc.sum(word_counts["count"].filter(is_end), min_count=0).as_py()
    word_counts = word_counts.filter(pc.invert(is_end)).sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    words = word_counts["word"].cast(pa.large_binary()).combine_chunks()
    counts = word_counts["count"].to_numpy()
    num_word_units = min(word_units, len(words))
    suffixes = pc.binary_slice(
        words[num_word_units:], -_SUFFIX_BYTES, _MAX_FREQUENT_WORD_LENGTH
    )
    suffixes = suffixes.dictionary_encode().indices.to_numpy()
    suffix_rank = np.argsort(
        np.argsort(-np.bincount(suffixes, counts[num_word_units:]), kind="stable")
    )[suffixes]
    units = [
        _RARE_UNIT + 1 + np.arange(num_word_units),
        np.where(
            suffix_rank < ending_units,
            _RARE_UNIT + 1 + num_word_units + suffix_rank,
            _RARE_UNIT,
        ),
        [END_UNIT, _RARE_UNIT],
    ]
    return Vocabulary(
        words, np.append(counts, [end_count, 0]), np.concatenate(units).astype(np.int32)
    )


def _train_round(
    docs: DataFrame, vocabulary: Vocabulary, trainer: Trainer, epochs: int
) -> LogBilinear:
    """Train a model replica on each partition and average the parameters, weighted by token count."""
    network = trainer.model
    replicas_df = docs.mapInArrow(
        partial(_train_partition, vocabulary, trainer, epochs),
        "row long, tokens long, values array<float>",
    )
    weight = F.col("tokens").cast("double")
    weighted_means = [
        F.sum(F.col("values")[i] * weight) / F.sum(weight)
        for i in range(network.parameters.shape[1])
    ]
    averaged = (
        replicas_df.groupBy("row")
        .agg(F.array(*weighted_means).alias("values"))
        .toArrow()
        .sort_by("row")
    )
    if not len(averaged):
        return network
    return LogBilinear(
        network.prior,
        arrays.list_values(averaged["values"])
        .reshape(len(averaged), -1)
        .astype(np.float32),
    )


def _train_partition(
    vocabulary: Vocabulary,
    trainer: Trainer,
    epochs: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    trainer, num_tokens = deepcopy(trainer), 0
    for chunk in iter_text_chunks(batches):
        tokenized = split_lowercase_words(TextBuffer.of(chunk["text"]))
        units = vocabulary.units[
            vocabulary.with_ends(vocabulary.entries(tokenized), tokenized.offsets)
        ]
        num_tokens += len(units)
        for _ in range(epochs):
            trainer.train(units)
    if num_tokens:
        num_rows, embedding_dim = trainer.model.parameters.shape
        values = arrays.to_list_array(
            trainer.model.parameters.ravel(), embedding_dim * np.arange(num_rows + 1)
        )
        yield pa.record_batch(
            {
                "row": np.arange(num_rows),
                "tokens": np.full(num_rows, num_tokens),
                "values": values,
            }
        )


def _score_partition(
    vocabulary: Vocabulary, network: LogBilinear, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    log_counts = np.log10(vocabulary.counts + SMOOTHING)
    log_prior = np.log(network.prior)
    for chunk in iter_text_chunks(batches):
        tokenized = split_lowercase_words(TextBuffer.of(chunk["text"]))
        token_ids = vocabulary.entries(tokenized)
        oov_positions = np.flatnonzero(token_ids < 0)
        oov_words = tokenized.distinct.take(tokenized.codes[oov_positions]).cast(
            pa.binary()
        )
        token_ids = vocabulary.with_ends(token_ids, tokenized.offsets)
        doc_starts = tokenized.offsets[:-1] + np.arange(len(chunk))
        units = vocabulary.units[token_ids]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(tokenized.offsets) + 1,
                "n_frequent": np.add.reduceat(
                    vocabulary.counts[token_ids] > 0, doc_starts, dtype=np.int64
                ),
                "log_counts": np.add.reduceat(log_counts[token_ids], doc_starts),
                "lift": np.add.reduceat(
                    network.log_probabilities(units) - log_prior[units], doc_starts
                )
                / math.log(10),
                "others": arrays.to_list_array(
                    oov_words, np.searchsorted(oov_positions, tokenized.offsets)
                ),
            }
        )

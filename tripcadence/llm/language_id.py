"""Language identification with a string kernel.

The kernel of two texts is the number of distinct byte n-grams, of lengths 1 to 4, that they share
(a blended spectrum kernel), normalised so that self-similarity is 1. One-versus-rest kernel ridge
regression is solved in the span of a few landmark passages (the Nystrom method). Because the kernel
is an inner product of n-gram presence vectors, the landmarks and coefficients reduce to a single
weight matrix, and scoring a batch of texts takes one matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcadence.llm import arrays
from tripcadence.llm.corpus import select_id_and_text, checkpoint_df
from tripcadence.llm.texts import TextBuffer, chunk_slices

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Each n-gram is packed into the high-order bytes of a 32-bit integer.
_MAX_NGRAM_LENGTH = 4
_CHUNK_BYTES = 1 << 20
_MAX_MATRIX_CELLS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier: the landmark n-grams in ascending order and their per-language weights."""

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the top language for each preprocessed text, scored by its fraction of the total regression output."""
        outputs = [
            presence.T @ self.weights
            for presence in _iter_presence_matrices(texts, self.grams)
        ]
        outputs = np.vstack([np.empty((0, len(self.languages))), *outputs]).clip(min=0)
        # Outputs sum to about 1 for in-distribution text. Clip the denominator so out-of-distribution text can't get a full score.
        scores = outputs.max(axis=1, initial=0) / outputs.sum(axis=1).clip(min=0.5)
        label_indices = 1 + outputs.argmax(axis=1) if self.languages else 0
        names = pa.array([UNDETERMINED, *self.languages]).take(
            label_indices * np.asarray(texts.is_valid(), int)
        )
        return pa.StructArray.from_arrays([names, pa.array(scores)], ["name", "score"])


def fit_language_model(
    docs: DataFrame,
    *,
    max_labelled: int = 8_000,
    landmarks: int = 256,
    landmark_chars: int = 1_000,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model on the full texts of at most `max_labelled` rows, sampled evenly across `lang` values.

    Rows with a null id, a null `lang` or no letters are ignored, and the sample is deduplicated by id.
    The landmarks are passages of up to `landmark_chars` characters from the sample, with at least one
    per language. If there are no valid rows, the model has no languages.
    """
    sample_df = checkpoint_df(_sample_balanced(docs, max_labelled))
    languages = tuple(
        sorted(row.lang for row in sample_df.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel((), np.empty(0, np.uint32), np.empty((0, 0)))
    rank_in_lang = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"))
    )
    passages = sample_df.select(
        rank_in_lang.alias("turn"),
        "lang",
        F.left("text", F.lit(landmark_chars)).alias("text"),
    )
    passages = (
        passages.orderBy("turn", "lang")
        .limit(max(landmarks, len(languages)))
        .toArrow()["text"]
    )
    basis = _Landmarks.of(passages)

    @F.arrow_udf("array<float>")
    def compute_kernel_rows(texts: pa.Array) -> pa.Array:
        kernel = basis.kernel(texts).astype(np.float32)
        return arrays.to_list_array(
            kernel.ravel(), np.arange(len(kernel) + 1) * kernel.shape[1]
        )

    train_table = (
        sample_df.select("doc_id", "lang", compute_kernel_rows("text").alias("kernel"))
        .toArrow()
        .sort_by("doc_id")
    )
    kernel = arrays.list_values(train_table["kernel"]).reshape(len(train_table), -1)
    targets = np.eye(len(languages))[
        np.asarray(pc.index_in(train_table["lang"], pa.array(languages)))
    ]
    coefficients = _fit_nystrom_ridge(kernel, basis.kernel(passages), targets, ridge)
    return LanguageModel(languages, basis.grams, basis.gram_weights(coefficients))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a `language` struct column with the predicted `name` and a `score` between 0 and 1.

    Only `text` is read, without truncation. A text that is null or has no letters gets `und` and 0, as
    does every text if the model has no languages. Ties are broken by language name. Rows are scored
    independently, without a shuffle, so null ids, duplicate rows and empty inputs need no special
    handling. Other columns pass through, but an existing `language` column is overwritten.
    """

    @F.arrow_udf("name string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return docs.withColumn(
        "language",
        predict(F.when(F.col("text").rlike(_LETTER_PATTERN), F.lower("text"))),
    )


def _sample_balanced(docs: DataFrame, max_rows: int) -> DataFrame:
    labelled_df = select_id_and_text(docs, F.col("lang").cast("string")).dropna(
        subset=["doc_id", "lang"]
    )
    ids_df = labelled_df.select("doc_id", "lang")
    lang_counts = (
        ids_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_rows)
        .toArrow()
    )
    quota = max_rows // max(len(lang_counts), 1)
    # Downsample first so that even the largest language has only about twice its quota of rows to rank.
    uniform_hash = F.pmod(F.xxhash64("doc_id"), F.lit(2**48)) / 2**48
    downsampled_df = ids_df.join(
        F.broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    downsampled_df = downsampled_df.filter(
        uniform_hash * F.col("count") < 2 * quota
    ).distinct()
    rank_in_lang = F.row_number().over(
        Window.partitionBy("lang").orderBy(uniform_hash, "doc_id")
    )
    sampled_ids_df = (
        downsampled_df.withColumn("turn", rank_in_lang)
        .filter(F.col("turn") <= quota)
        .select("doc_id")
    )
    sample_df = labelled_df.join(
        F.broadcast(sampled_ids_df), "doc_id", "left_semi"
    ).filter(F.col("text").rlike(_LETTER_PATTERN))
    min_row = F.min(F.struct("lang", F.lower("text").alias("text"))).alias("row")
    return sample_df.groupBy("doc_id").agg(min_row).select("doc_id", "row.*")


@dataclass(frozen=True)
class _Landmarks:
    """The distinct n-grams of all landmarks (`grams`) and each landmark's indices into them (`members`)."""

    grams: np.ndarray
    members: list[np.ndarray]

    @classmethod
    def of(cls, passages: arrays.ArrowColumn) -> _Landmarks:
        text_indices, ngrams = _extract_ngrams(passages)
        unique_ngrams, ngram_indices = np.unique(ngrams, return_inverse=True)
        return cls(
            unique_ngrams,
            [
                ngram_indices[text_indices == landmark]
                for landmark in range(len(passages))
            ],
        )

    def kernel(self, texts: arrays.ArrowColumn) -> np.ndarray:
        blocks = [
            np.column_stack(
                [
                    presence[ngram_indices].sum(axis=0) / np.sqrt(len(ngram_indices))
                    for ngram_indices in self.members
                ]
            )
            for presence in _iter_presence_matrices(texts, self.grams)
        ]
        return np.vstack([np.empty((0, len(self.members))), *blocks])

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        weights = np.zeros((len(self.grams), coefficients.shape[1]))
        for ngram_indices, row in zip(self.members, coefficients, strict=True):
            weights[ngram_indices] += row / np.sqrt(len(ngram_indices))
        return weights


def _fit_nystrom_ridge(
    kernel: np.ndarray, landmark_kernel: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit ridge regression on whitened kernel rows and return the landmark coefficients. Tolerates duplicate landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    is_nonzero = eigenvalues > 1e-8 * eigenvalues[-1]
    whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    features = kernel @ whitening
    return whitening @ np.linalg.solve(
        features.T @ features + ridge * np.eye(is_nonzero.sum()), features.T @ targets
    )


def _iter_presence_matrices(
    texts: arrays.ArrowColumn, vocabulary: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield matrices with one column per text: its n-gram presence vector, L2-normalised and then restricted to `vocabulary`."""
    for chunk in chunk_slices(texts, _CHUNK_BYTES):
        for batch in arrays.iter_slices(
            chunk.stop - chunk.start, _MAX_MATRIX_CELLS // (len(vocabulary) + 1) + 1
        ):
            text_indices, ngrams = _extract_ngrams(texts[chunk][batch])
            # The extra last row collects out-of-vocabulary n-grams.
            presence = np.zeros((len(vocabulary) + 1, batch.stop - batch.start))
            presence[arrays.find(vocabulary, ngrams), text_indices] = (
                np.bincount(text_indices).clip(min=1) ** -0.5
            )[text_indices]
            yield presence[:-1]


def _extract_ngrams(column: arrays.ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of each text as parallel (text index, n-gram) arrays. Byte 0 is treated as byte 1."""
    texts = TextBuffer.of(column)
    pad_positions = np.repeat(
        np.append(texts.offsets[1:], len(texts.data)), _MAX_NGRAM_LENGTH
    )
    padded = np.insert(np.maximum(texts.data, 1), pad_positions, 0)
    offsets = texts.offsets + _MAX_NGRAM_LENGTH * np.arange(len(texts) + 1)
    ngrams = np.ndarray(offsets[-1], ">u4", padded, strides=1).astype(np.uint32)
    ngrams[padded[: len(ngrams)] == 0] = 0
    ngrams, offsets = arrays.sort_unique_per_list(ngrams, offsets)
    ngrams_by_length = []
    for unused_bits in range(0, 8 * _MAX_NGRAM_LENGTH, 8):
        ngrams, offsets = arrays.drop_consecutive_duplicates(
            ngrams >> unused_bits << unused_bits, offsets
        )
        is_full_length = (ngrams >> unused_bits).astype(np.uint8) != 0
        ngrams_by_length.append(
            (
                arrays.offsets_to_parent_indices(offsets)[is_full_length],
                ngrams[is_full_length],
            )
        )
    text_indices, ngrams = map(np.concatenate, zip(*ngrams_by_length, strict=True))
    return text_indices, ngrams

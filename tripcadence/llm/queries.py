"""Queries that run each corpus operator with production parameters on the tables in one directory.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic) and
`embeddings` (vec_id, embedding). Each query summarises an operator's output for auditing and
comparing runs. Models are trained on a subset of the documents, leaving the rest for evaluation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcadence.llm.corpus import select_id_and_text, repartition_if_small, text_size
from tripcadence.llm.graph_search import find_nearest_neighbours
from tripcadence.llm.jaccard_join import cluster_near_duplicates
from tripcadence.llm.language_id import fit_language_model, identify_language
from tripcadence.llm.lm_scoring import score_documents, train_corpus_model
from tripcadence.llm.nn_descent import build_graph
from tripcadence.llm.packing import PackingConfig, pack_documents
from tripcadence.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tripcadence.llm.repeats import remove_repeated_substrings
from tripcadence.llm.sentence_pieces import encode_pieces
from tripcadence.llm.sharding import shuffle_into_shards
from tripcadence.llm.token_labels import train_from_document_labels
from tripcadence.llm.toxicity import tag_toxicity
from tripcadence.sources.tables import Source, resolve_table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def read_corpus(
    spark: SparkSession, source: Source, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(resolve_table_path(spark, source, table_name))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's text statistics, whether it is kept, and the learned rule that rejects it, if any."""
    docs = repartition_if_small(read_corpus(spark, source))
    rules = learn_quality_rules(docs, read_corpus(spark, source, "labels"))
    verdicts = apply_quality_rules(docs, rules).select("doc_id", "verdict.*")
    leading_columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    return verdicts.select(*leading_columns, *verdicts.drop(*leading_columns).columns)


def duplicate_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.85 on four-word shingles."""
    return cluster_near_duplicates(
        read_corpus(spark, source), shingle_words=4, threshold=0.85
    )


def similar_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read_corpus(spark, source, "embeddings")
    return find_nearest_neighbours(
        build_graph(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def packed_pieces(
    spark: SparkSession, source: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_corpus(spark, source),
        get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir),
        PackingConfig(),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def predicted_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_corpus(spark, source)
    is_held_out = _in_fold(2, of=4)
    predictions = identify_language(
        repartition_if_small(docs), fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language.name").alias("lang_pred"),
        "language.score",
    )


def model_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's log10 probability under the word-count and neural models, with 10% held out."""
    docs = read_corpus(spark, source)
    is_held_out = _in_fold(0, of=10)
    model = train_corpus_model(docs.filter(~is_held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def shard_places(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into 16 shards of equal row count."""
    return shuffle_into_shards(
        select_id_and_text(read_corpus(spark, source)), shards=16
    ).select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def best_segmentations(
    spark: SparkSession, source: Source, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best segmentations, with score, piece count, checksum and round-trip check."""
    model_file = get_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir)
    segmentations = encode_pieces(
        read_corpus(spark, source), model_file, n_best=4, verify=True
    )
    return segmentations.selectExpr(
        "doc_id",
        "rank",
        "score",
        "length(ids) div 4 AS n_pieces",
        "crc32(ids) AS ids_crc32",
        "round_trip",
    )


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out 20% of the labels from training."""
    docs = read_corpus(spark, source)
    is_held_out = _in_fold(0, of=5)
    tagger = train_from_document_labels(
        docs, read_corpus(spark, source, "labels").filter(~is_held_out)
    )
    predicted_label = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return tag_toxicity(docs, tagger).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted_label, "spans"
    )


def removed_repeats(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes and return per-document removal counts and a hash of the remaining text."""
    return remove_repeated_substrings(
        select_id_and_text(read_corpus(spark, source)), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold

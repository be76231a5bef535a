"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. The directory
`sf_dir` contains the `documents` and `labels` tables. Every stage except the last returns documents.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcadence.cli import main
from tripcadence.llm.corpus import (
    repartition_if_small,
    checkpoint_df,
    alias_extra_columns,
)
from tripcadence.llm.jaccard_join import cluster_near_duplicates
from tripcadence.llm.language_id import fit_language_model, identify_language
from tripcadence.llm.packing import PackingConfig, pack_documents
from tripcadence.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tripcadence.llm.queries import BYTE_BPE_FILE, read_corpus, get_tokenizer_path
from tripcadence.llm.repeats import remove_repeated_substrings
from tripcadence.sources.scratch import drop_materialized

# Low enough to keep mixed-language text, while text in a language the model was not trained on scores below it.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages. Keep all rows if none has a language label."""
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    scored_df = identify_language(_nest_row(docs), model)
    return scored_df.filter(F.col("language.score") >= MIN_LANGUAGE_SCORE).select(
        "row.*"
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the built-in checks or a rule learned from `labels`, including null and empty texts."""
    rules = learn_quality_rules(
        repartition_if_small(docs), read_corpus(spark, sf_dir, "labels")
    )
    return (
        apply_quality_rules(_nest_row(docs), rules)
        .filter("verdict.kept")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster and one row per ID. Rows with a null ID are all kept."""
    duplicates_df = cluster_near_duplicates(
        docs, shingle_words=5, threshold=0.8
    ).filter("doc_id <> component_id")
    aliased_df = alias_extra_columns(docs)
    # Spark applies the rank limit before the shuffle, so each task emits one row per ID. Null IDs skip the shuffle.
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("text")))
    unique_df = (
        aliased_df.dropna(subset="doc_id")
        .withColumn("turn", row_num)
        .filter("turn = 1")
    )
    deduped_df = unique_df.join(
        duplicates_df.select("doc_id"), "doc_id", "left_anti"
    ).select(*aliased_df.columns)
    return deduped_df.union(aliased_df.filter("doc_id IS NULL")).toDF(*docs.columns)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 100+ bytes that also occur earlier and recompute `n_chars`. Null texts become empty."""
    aliased_df = alias_extra_columns(docs)
    deduped_df = remove_repeated_substrings(
        aliased_df, min_bytes=100, whole_characters=True
    ).withColumn("text", F.col("kept").cast("string"))
    deduped_df = deduped_df.select(*aliased_df.columns).toDF(*docs.columns)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into 2,048-token sequences, returning each chunk with its token IDs and checksum."""
    return pack_documents(
        docs, get_tokenizer_path(BYTE_BPE_FILE), PackingConfig()
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output in the shared checkpoint directory."""
    df = read_corpus(spark, sf_dir)
    previous_checkpoints = []
    for _, stage in STAGES:
        df = checkpoint_df(stage(spark, df, sf_dir))
        drop_materialized(*previous_checkpoints)
        previous_checkpoints = [df]
    return df


def _nest_row(docs: DataFrame) -> DataFrame:
    """Select `text` and the full row as a struct, so an operator's output column cannot overwrite an input column."""
    return repartition_if_small(docs).select("text", F.struct("*").alias("row"))


if __name__ == "__main__":
    sys.exit(main(jobs={"packed_corpus": run}))

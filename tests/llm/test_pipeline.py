import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    make_skewed_df,
    make_documents_df,
    replace_random_words,
    sort_rows,
    make_labels_df,
    make_edge_case_df,
    generate_text,
)
from tripcadence.llm.corpus import checkpoint_df


@pytest.fixture
def folder(spark, tmp_path):
    make_labels_df(
        spark, "quality", [(i, int(i < 40)) for i in range(50)]
    ).write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def run_stages(spark, docs, sf_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint_df(stage(spark, results[-1], sf_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_removes_expected_content(spark, folder):
    clean = {i: generate_text(i, 150, ["aa", "bb"][i % 2]) for i in range(40)}
    low_quality = {
        i: generate_text(i, 150).replace(" ", " ## ") for i in range(40, 56)
    } | {56: "ka to mi"}
    unknown_language = {
        60: None,
        61: "123 456 " * 30,
        62: "これは 別の 文字です".replace(" ", "") * 9,
    }
    duplicates = {70: clean[0], 71: replace_random_words(clean[2], 0, 1)}
    repeated_passage = {
        80: f"{generate_text(80, 100)}({clean[4][200:700]}){generate_text(81, 100)}"
    }
    texts = clean | low_quality | unknown_language | duplicates | repeated_passage
    languages = pa.array(
        [["aa", "bb"][doc_id % 2] if doc_id in clean else None for doc_id in texts]
    )
    text_lengths = pa.array([text and len(text) for text in texts.values()])
    docs = make_documents_df(
        spark, list(texts.values()), list(texts), lang=languages, n_chars=text_lengths
    )

    *filtered_dfs, deduped_df, packed_df = run_stages(spark, docs, folder)
    expected_ids = set(texts)
    for filtered_df, dropped in zip(
        filtered_dfs, (unknown_language, low_quality, duplicates), strict=True
    ):
        expected_ids -= set(dropped)
        assert sort_rows(filtered_df) == sort_rows(
            docs.filter(docs.doc_id.isin(expected_ids))
        )
    expected_texts = clean | {80: f"{generate_text(80, 100)}(){generate_text(81, 100)}"}
    assert sort_rows(deduped_df.select("doc_id", "text", "n_chars")) == sort_rows(
        (*row, len(row[1])) for row in expected_texts.items()
    )
    assert {row.doc_id for row in packed_df.collect()} == set(expected_texts)


def test_all_stages_handle_edge_case_rows(spark, folder):
    *_, deduped_df, packed_df = run_stages(spark, make_edge_case_df(spark), folder)
    assert sort_rows(deduped_df.select("doc_id")) == sort_rows(
        [(8,), (50,), (51,), (None,)]
    )
    assert {(row.kept, row.verdict, row.language) for row in deduped_df.collect()} <= {
        ("kept", "verdict", "language"),
        (None, None, None),
    }
    assert packed_df.filter("start = 0").count() == 4


def test_empty_corpus_produces_no_sequences(spark, folder):
    make_edge_case_df(spark).limit(0).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_deduplication_keeps_one_row_per_id_and_all_null_id_rows(spark, folder):
    docs = make_skewed_df(spark).filter("doc_id = 150 OR doc_id IS NULL")
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert sort_rows(deduped_df.groupBy("doc_id").count()) == sort_rows(
        [(150, 1), (None, 150)]
    )

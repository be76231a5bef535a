"""Compare the queries with reference SQL statements on a realistic corpus and on edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_edge_case_rows
from tests.support import assert_same_rows, to_records, sql
from tripcadence.llm import queries
from tripcadence.statements import build_query

STATEMENTS = {
    "text_counts": queries.quality_verdicts,
    "shingle_classes": queries.duplicate_classes,
    "repeated_bytes": queries.removed_repeats,
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    folder, (ids, texts) = tmp_path_factory.mktemp("corpus"), make_edge_case_rows()
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), folder / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": ids, "quality": [1] * len(ids)}), folder / "labels.parquet"
    )
    return str(folder)


@pytest.mark.parametrize("corpus", ["sample", "odd_corpus"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(request, spark, name, corpus):
    folder = request.getfixturevalue(corpus)
    expected = sql(folder, build_query(name), ["documents"])
    assert_same_rows(
        STATEMENTS[name](spark, folder).select(expected.column_names), expected
    )


def test_vector_search_reaches_90_percent_recall_with_exact_scores(spark, sample):
    results = queries.similar_vectors(spark, sample), sql(
        sample, build_query("largest_inner_products"), ["embeddings"]
    )
    actual, expected = (
        {(row["query_id"], row["vec_id"]): row["score"] for row in to_records(result)}
        for result in results
    )
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert [actual[pair] for pair in hits] == pytest.approx(
        [expected[pair] for pair in hits], abs=1e-12
    )

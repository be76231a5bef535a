from tests.llm.corpora import (
    make_skewed_df,
    make_documents_df,
    sort_rows,
    make_labels_df,
)
from tripcadence.llm.corpus import (
    MAX_ROWS_PER_ID,
    batch_id_column,
    sample_labelled_docs,
    add_ordering_key,
)


def test_ordering_key_equals_doc_id_without_skew(spark):
    docs = make_documents_df(spark, list("abcd"), [3, 3, None, 1])
    assert all(row.place == row.doc_id for row in add_ordering_key(docs).collect())


def test_ordering_key_preserves_order_and_balances_batches_with_skewed_ids(spark):
    docs = make_skewed_df(spark)
    keyed_df = add_ordering_key(docs)
    assert (
        keyed_df.orderBy("place").drop("place").collect()
        == docs.orderBy("doc_id", "text").collect()
    )
    assert (
        max(size for _, size in keyed_df.groupBy(batch_id_column(15)).count().collect())
        < 2 * docs.count() / 15
    )


def test_labelled_sample_caps_rows_per_id(spark):
    sample_df = sample_labelled_docs(
        make_skewed_df(spark),
        make_labels_df(spark, "toxic", [(3, 0), (150, 1)]),
        "toxic",
        10,
    )
    assert sort_rows(sample_df.groupBy("doc_id").count()) == sort_rows(
        [(3, 1), (150, MAX_ROWS_PER_ID)]
    )

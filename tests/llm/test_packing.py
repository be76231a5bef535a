from collections import Counter
from itertools import accumulate, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_skewed_rows,
    make_documents_df,
    sort_rows,
    make_edge_case_df,
    make_edge_case_rows,
    generate_text,
)
from tripcadence.llm.byte_bpe import ByteBpeTokenizer
from tripcadence.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from tripcadence.llm.queries import BYTE_BPE_FILE, get_tokenizer_path
from tripcadence.llm.texts import TextBuffer

TOKENIZER_PATH = get_tokenizer_path(BYTE_BPE_FILE)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'.,!s7é日🙂",
    "  ",
    "\n\n",
    "the",
    "'ll",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizers():
    return Tokenizer.from_file(TOKENIZER_PATH), ByteBpeTokenizer(
        Path(TOKENIZER_PATH).read_text(encoding="utf-8")
    )


def assert_packed(chunks, rows, tokenizer, capacity):
    """Assert that the chunks reproduce the tokenised rows in order and are contiguous within each sequence."""
    chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    for _, sequence in groupby(chunks, lambda chunk: chunk.sequence_id):
        sequence = list(sequence)
        *offsets, end = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == offsets and end <= capacity
    expected = []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [(doc_id, len(ids), i, token) for i, token in enumerate(ids)]
    chunk_tokens = (
        (chunk, enumerate(np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start))
        for chunk in chunks
    )
    assert [
        (chunk.doc_id, chunk.doc_tokens, *token)
        for chunk, tokens in chunk_tokens
        for token in tokens
    ] == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizers, texts):
    reference_tokenizer, per_word_tokenizer = tokenizers
    ids, offsets = per_word_tokenizer.encode(
        TextBuffer.of(pa.array(texts, pa.string()))
    )
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=40)
)
def test_find_optimal_cuts_minimises_cost(steps):
    positions = list(accumulate((step for step, _ in steps), initial=0))
    penalties = dict(
        zip(positions, [0, *(penalty for _, penalty in steps)], strict=True)
    )

    def cost(start, stop):
        return 10 - (stop - start) + penalties[stop] if stop - start <= 10 else np.inf

    min_costs = {0: 0}
    for stop in positions[1:]:
        min_costs[stop] = min(
            prefix_cost + cost(start, stop) for start, prefix_cost in min_costs.items()
        )
    cuts = find_optimal_cuts(positions, list(penalties.values()), 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1])
    assert sum(cost(*window) for window in pairwise(cuts)) == min_costs[positions[-1]]


def test_packing_preserves_order_limits_padding_and_ignores_partitioning(
    spark, tokenizers
):
    texts = [generate_text(i, i * 37 % 900) for i in range(150)]
    docs = make_documents_df(spark, texts)
    chunks_df = pack_documents(docs, TOKENIZER_PATH, PackingConfig(), run_bytes=150_000)
    assert_packed(chunks_df.collect(), list(enumerate(texts)), tokenizers[0], 2048)
    sequences = assemble_sequences(chunks_df).collect()
    assert len({row.sequence_id >> 32 for row in sequences}) > 1
    assert all(len(row.ids) == 4 * row.length for row in sequences)
    assert sum(row.length for row in sequences) > 0.96 * 2048 * len(sequences)
    assert sort_rows(
        pack_documents(
            docs.repartition(5), TOKENIZER_PATH, PackingConfig(), run_bytes=150_000
        )
    ) == sort_rows(chunks_df)


def test_documents_that_fit_are_not_split_unnecessarily(spark):
    chunks_df = pack_documents(
        make_documents_df(spark, ["One. Two. Three."] * 4),
        TOKENIZER_PATH,
        PackingConfig(capacity=16),
    )
    assert [(row.start, row.offset) for row in chunks_df.collect()] == [
        (0, 0),
        (0, 7),
    ] * 2


def test_handles_edge_case_rows_and_empty_input(spark, tokenizers):
    docs = make_edge_case_df(spark)
    chunks = pack_documents(
        docs, TOKENIZER_PATH, PackingConfig(capacity=100), run_bytes=5_000
    ).collect()
    assert_packed(
        chunks, list(zip(*make_edge_case_rows(), strict=True)), tokenizers[0], 100
    )
    assert pack_documents(docs.limit(0), TOKENIZER_PATH, PackingConfig()).count() == 0


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            make_documents_df(spark, ["a"]),
            get_tokenizer_path("word_bpe_49k.json"),
            PackingConfig(),
        )


def test_skewed_and_null_ids_are_packed_in_order_across_multiple_runs(
    spark, tokenizers
):
    ids, texts = make_skewed_rows()
    chunks = pack_documents(
        make_documents_df(spark, texts, ids),
        TOKENIZER_PATH,
        PackingConfig(),
        run_bytes=10_000,
    ).collect()
    assert_packed(chunks, list(zip(ids, texts, strict=True)), tokenizers[0], 2048)
    assert (
        max(
            Counter(
                chunk.sequence_id >> 32 for chunk in chunks if chunk.start == 0
            ).values()
        )
        < len(ids) / 5
    )

import random
import re
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_skewed_rows,
    make_documents_df,
    replace_random_words,
    sort_rows,
    make_edge_case_df,
    make_edge_case_rows,
    generate_text,
)
from tripcadence.llm import bwt
from tripcadence.llm.repeats import remove_repeated_substrings
from tripcadence.llm.texts import TextBuffer


def brute_force_remove_repeats(ids, texts, min_bytes):
    seen, results = set(), []
    for doc_id, data in sorted(
        zip(ids, ((text or "").encode() for text in texts), strict=True),
        key=_precedence_key,
    ):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1 if doc_id is not None else 0):
            if data[start : start + min_bytes] in seen:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                deduplicated,
            )
        )
    return sort_rows(results)


def _precedence_key(row):
    return row[0] or 0, row[1]


def outcome(df):
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in df.collect()
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00aab\xff"), max_size=12).map(bytes), max_size=8
    ),
    st.sampled_from([1, 5, 99]),
)
def test_bwt_lcp_and_suffix_array_match_naive_suffix_sort(
    tmp_path_factory, strings, block_rows
):
    texts = TextBuffer.of(pa.array(strings, pa.binary()))
    scratch_dir = tmp_path_factory.mktemp("rounds")
    suffixes = [
        (text[start:], text_index, start)
        for text_index, text in enumerate(strings)
        for start in range(len(text) + 1)
    ]
    suffixes.sort(key=lambda suffix: (suffix[0], -suffix[2]))
    transform, lcp = bwt.build_bwt_and_lcp(texts, str(scratch_dir), block_rows)
    assert transform.tolist() == [
        strings[text_index][start - 1] + 1 if start else 0
        for _, text_index, start in suffixes
    ]
    suffix_bytes = [suffix for suffix, _, _ in suffixes]
    assert lcp.tolist() == [
        len(commonprefix(pair))
        for pair in zip([b"", *suffix_bytes], suffix_bytes, strict=False)
    ]
    assert bwt.build_suffix_array(texts, transform).tolist() == [
        texts.offsets[text_index] + start for _, text_index, start in suffixes
    ]
    assert not list(scratch_dir.iterdir())


@pytest.mark.parametrize(
    "plan", [{}, {"batch_bytes": 20_000, "collection_bytes": 5_000, "crowd": 6}]
)
def test_removal_matches_brute_force(spark, plan):
    passage = generate_text(0, 60, "cc")
    texts = [
        f"{generate_text(i, i)} {passage[i:]} {generate_text(-i, 9)}"
        for i in range(1, 60)
    ]
    texts += [
        replace_random_words(generate_text(99, 300), i, i % 9) for i in range(30)
    ] + ["ab" * 400, "x" * 100, "x" * 101, "y" * 99]
    texts += [passage[:30], passage[30:70], generate_text(98, 9000) * 2, None]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    assert outcome(
        remove_repeated_substrings(make_documents_df(spark, texts, ids), **plan)
    ) == brute_force_remove_repeats(ids, texts, 100)


def test_short_windows_on_two_letter_alphabet(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(100)]
    assert outcome(
        remove_repeated_substrings(make_documents_df(spark, texts), min_bytes=13)
    ) == brute_force_remove_repeats(range(100), texts, 13)


@pytest.mark.parametrize("texts", [[None, ""], [generate_text(0, 90), "short"]])
def test_corpus_without_repeats_is_unchanged(spark, texts):
    assert outcome(
        remove_repeated_substrings(make_documents_df(spark, texts))
    ) == brute_force_remove_repeats(range(2), texts, 100)


def test_whole_characters_option_preserves_valid_utf8(spark):
    docs = make_documents_df(spark, [f"é{'-+' * 5}é", f"<ũ{'-+' * 5}è>"])
    rows = (
        remove_repeated_substrings(docs, min_bytes=11, whole_characters=True)
        .orderBy("doc_id")
        .collect()
    )
    assert rows[1].kept.decode() == "<>"


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_df(spark)
    deduplicated_df = remove_repeated_substrings(docs)
    assert outcome(deduplicated_df) == brute_force_remove_repeats(
        *make_edge_case_rows(), 100
    )
    passthrough_columns = [
        "doc_id",
        *(name for name in CONFLICTING_COLUMN_NAMES if name != "kept"),
    ]
    assert sort_rows(deduplicated_df.select(*passthrough_columns)) == sort_rows(
        docs.select(*passthrough_columns)
    )
    assert remove_repeated_substrings(docs.limit(0)).count() == 0


def test_skewed_and_null_ids_preserve_precedence(spark):
    ids, texts = make_skewed_rows()
    assert outcome(
        remove_repeated_substrings(
            make_documents_df(spark, texts, ids), batch_bytes=20_000
        )
    ) == brute_force_remove_repeats(ids, texts, 100)

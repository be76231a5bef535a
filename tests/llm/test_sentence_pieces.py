from itertools import groupby

import numpy as np
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_df,
    make_edge_case_rows,
    generate_text,
)
from tripcadence.llm.piece_lattice import PieceTable
from tripcadence.llm.queries import SENTENCEPIECE_FILE, get_tokenizer_path
from tripcadence.llm.sentence_pieces import decode_pieces, encode_pieces

TOKENIZER_PATH = get_tokenizer_path(SENTENCEPIECE_FILE)


def reference_n_best_scores(text, table, piece_scores, n_best):
    """Return the top segmentation scores for the text, keeping `n_best` candidates at each character position."""
    text = f" {text}"
    best_scores = [[0.0]]
    for stop in range(1, len(text) + 1):
        edges = [
            (start, piece_scores[text[start:stop]])
            for start in range(stop)
            if text[start:stop] in piece_scores
        ]
        if text[stop - 1] not in piece_scores:
            edges.append(
                (
                    stop - 1,
                    table.scores[table.byte_ids[list(text[stop - 1].encode())]].sum(),
                )
            )
        best_scores.append(
            sorted(
                (
                    prefix_score + score
                    for start, score in edges
                    for prefix_score in best_scores[start]
                ),
                reverse=True,
            )[:n_best]
        )
    return best_scores[-1]


def test_n_best_paths_are_optimal_distinct_and_decodable_by_sentencepiece(spark):
    table = PieceTable.load(TOKENIZER_PATH)
    processor = SentencePieceProcessor(model_file=TOKENIZER_PATH)
    piece_scores = {
        processor.id_to_piece(piece_id).replace("▁", " "): table.scores[piece_id]
        for piece_id in table.ordinary.tolist()
    }
    texts = [
        "a",
        "the the the the",
        "  two  spaces ",
        "a" * 70,
        "\n🦩日本語",
        "Internationalisation matters.",
    ]
    texts += [
        generate_text(seed, 25, language)
        for seed, language in enumerate(["aa", "bb", "cc"])
    ]
    rows = sorted(
        encode_pieces(
            make_documents_df(spark, texts), TOKENIZER_PATH, n_best=6
        ).collect()
    )
    for text, (_, paths) in zip(
        texts, groupby(rows, lambda row: row.doc_id), strict=True
    ):
        paths = list(paths)
        assert [path.score for path in paths] == reference_n_best_scores(
            text, table, piece_scores, 6
        )
        assert len({bytes(path.ids) for path in paths}) == paths[-1].rank
        for path in paths:
            ids = np.frombuffer(path.ids, "<u4")
            assert (
                table.scores[ids].sum() == path.score
                and processor.decode(ids.tolist()) == text
            )


def test_round_trips_edge_case_rows_and_handles_empty_input(spark):
    docs = make_edge_case_df(spark)
    decoded = decode_pieces(
        encode_pieces(docs, TOKENIZER_PATH, n_best=3, verify=True), TOKENIZER_PATH
    ).collect()
    expected = sort_rows(
        (doc_id, text or "")
        for doc_id, text in zip(*make_edge_case_rows(), strict=True)
    )
    assert (
        sort_rows((row.doc_id, row.text) for row in decoded if row.rank == 1)
        == expected
    )
    assert all(row.round_trip and (row.doc_id, row.text) in expected for row in decoded)
    assert sort_rows(
        encode_pieces(make_documents_df(spark, [None, ""]), TOKENIZER_PATH)
    ) == [(0, 1, 0.0, b""), (1, 1, 0.0, b"")]
    assert encode_pieces(docs.limit(0), TOKENIZER_PATH).count() == 0


def test_decodes_malformed_ids(spark):
    # Deliberately malformed: control ids, an out-of-vocabulary id, an incomplete UTF-8 sequence, and a truncated id.
    ids = [
        None,
        *(
            np.array(ids, "<u4").tobytes()
            for ids in ([1, 272, 2], [272, 99_999], [3 + 0xC3])
        ),
        b"\x01",
    ]
    encoded_df = spark.createDataFrame(
        [(value, "old") for value in ids], "ids binary, text string"
    )
    assert [
        row.text for row in decode_pieces(encoded_df, TOKENIZER_PATH).collect()
    ] == [None, "the", "the ⁇ ", "�", ""]

"""Small synthetic corpora for tests."""

import random

import pyarrow as pa

SYLLABLES = {
    "aa": ["ka", "to", "mi", "ru", "sen", "wa", "no", "shi"],
    "bb": ["sch", "ung", "ei", "ch", "ß", "ör", "ke", "zw"],
    "cc": ["ло", "на", "ст", "ви", "же", "ру", "да", "ко"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "a\x00b \x00",
    "naïve 日本語 🙂 end  ▁",
    "ha " * 4000,
    "z" * 9000,
]

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMN_NAMES = "row rank block cell batch bucket run label score size start kept turn language verdict count place".split()


def generate_text(seed, num_words, language="aa"):
    """Generate random words, split into sentences and lines."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def replace_random_words(text, seed, num_edits):
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"e{rng.randrange(3)}"
    return " ".join(words)


def make_documents_df(spark, texts, ids=None, **columns):
    """Create a documents DataFrame with up to three partitions. IDs default to a sequence starting at 0."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    return spark.createDataFrame(table).coalesce(3)


def make_labels_df(spark, label_col, rows):
    """Create a labels DataFrame from `(doc_id, label)` pairs."""
    return spark.createDataFrame(list(rows), f"doc_id long, {label_col} int").coalesce(
        1
    )


def make_edge_case_rows():
    """Return IDs and texts covering null, empty and very long texts, a duplicate row, a duplicate ID and null IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        generate_text(2, 60),
        generate_text(2, 60),
        generate_text(3, 60),
        generate_text(4, 60),
        generate_text(3, 60),
        None,
    ]
    return [*range(len(EDGE_CASE_TEXTS) + 1), 50, 50, 51, 51, None, None], texts


def make_edge_case_df(spark):
    """Create a DataFrame of the edge-case rows, with a partly null `lang` and one column per conflicting name."""
    ids, texts = make_edge_case_rows()
    extra_columns = {
        name: pa.array([name, None] * len(ids))[: len(ids)]
        for name in CONFLICTING_COLUMN_NAMES
    }
    return make_documents_df(
        spark,
        texts,
        ids,
        lang=pa.array(["aa", "aa", None] * len(ids))[: len(ids)],
        **extra_columns,
    )


def make_skewed_rows():
    """Return IDs and texts where a third of the IDs are null and a third are one hot key; half of each are exact duplicates."""
    ids = [[i, None, 150][i % 3] for i in range(450)]
    return ids, [
        (
            generate_text(0, 40)
            if i % 2
            else f"{generate_text(i, 30)} {generate_text(i % 8, 25)}"
        )
        for i in range(450)
    ]


def make_skewed_df(spark):
    """Create a DataFrame of the skewed rows."""
    ids, texts = make_skewed_rows()
    return make_documents_df(spark, texts, ids)


def sort_rows(rows):
    """Return the rows of a DataFrame or iterable as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )

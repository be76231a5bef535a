"""Text quality statistics, computed over the whole text with built-in Spark expressions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripcadence.llm.corpus import bind_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"

# Windows are built by repeated doubling, from single words up to eight words.
_HALF_WINDOW_SIZES = (1, 2, 4)
WINDOW_WORDS = 2 * _HALF_WINDOW_SIZES[-1]


def text_statistics(text: Column) -> Column:
    """Return a struct of counts, all 0 for null or empty text. Words are delimited by ASCII whitespace.

    * `n_words`, `word_chars` and `n_echo_words`: words, their code points, and words equal to the previous word.
    * `n_symbols`, `n_capitals` and `n_non_letters`: characters of each class.
    * `n_dup_lines`: non-blank lines that duplicate an earlier line.
    * `n_repeat_words`: words covered by eight-word windows that occur more than once, including the first occurrence.
      Windows are compared by a 64-bit hash.
    """
    text = F.coalesce(text, F.lit(""))

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
                _count_duplicates,
            ),
            "n_repeat_words": bind_once(
                _hash_windows(words), _count_words_in_repeated_windows
            ),
            "n_echo_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_capitals": F.regexp_count(text, F.lit(UPPERCASE_PATTERN)),
            "n_non_letters": F.regexp_count(text, F.lit(NON_LETTER_PATTERN)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind_once(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_counts)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _hash_windows(words: Column) -> Column:
    """Hash each sliding window of words. Avoids a `slice` per window, which would copy the whole array each time."""
    for half in _HALF_WINDOW_SIZES:
        words = bind_once(words, partial(_hash_window_pairs, half))
    return words


def _hash_window_pairs(half: int, windows: Column) -> Column:
    num_pairs = F.greatest(F.size(windows) - half, F.lit(0))
    return F.zip_with(
        F.slice(windows, 1, num_pairs),
        F.slice(windows, half + 1, num_pairs),
        lambda a, b: F.xxhash64(a, b),
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    indexed_windows = F.transform(
        windows, lambda window, i: F.struct(window.alias("hash"), i.alias("start"))
    )
    covered_count = bind_once(
        bind_once(F.sort_array(indexed_windows), _repeated_window_starts),
        _count_covered_words,
    )
    return F.when(_count_duplicates(windows) > 0, covered_count).otherwise(0)


def _repeated_window_starts(by_hash: Column) -> Column:
    def has_duplicate(window: Column, i: Column) -> Column:
        return (F.get(by_hash, i - 1)["hash"] == window["hash"]) | (
            F.get(by_hash, i + 1)["hash"] == window["hash"]
        )

    return F.sort_array(F.filter(by_hash, has_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

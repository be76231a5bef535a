"""Batched byte-level BPE encoding that tokenizes each distinct word only once."""

from __future__ import annotations

import json
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripcadence.llm import arrays
from tripcadence.llm.texts import TextBuffer, split_texts_at

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SENTENCE_TERMINATORS = (".", "!", "?", "。")
_WORDS_PER_STRING = 128
_MAX_CACHE_BYTES = 12 << 20


def validate_tokenizer_definition(definition: str) -> None:
    """Raise `ValueError` if encoding word by word could give different token ids than encoding the full text."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_whitespace_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_whitespace_tokens
    ):
        raise ValueError(
            "Expected a byte-level tokenizer that neither normalises text nor adds or strips spaces"
        )


class ByteBpeTokenizer:
    """Per-task tokenizer with a bounded cache of encoded words."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        token_ids = range(self._tokenizer.get_vocab_size())
        # A byte-level token string has one character per byte.
        self._token_bytes = np.array(
            [len(self._tokenizer.id_to_token(token_id)) for token_id in token_ids]
        )
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[list(_MULTIBYTE_SPACE_LEAD_BYTES)] = False
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
            self._opens_word[added_token.content.encode()[0]] = False
        decoded_tokens = [self._tokenizer.decode([token_id]) for token_id in token_ids]
        self._ends_line = np.array([text.endswith("\n") for text in decoded_tokens])
        self._ends_clause = np.array(
            [text.endswith(_SENTENCE_TERMINATORS) for text in decoded_tokens]
        )
        self._is_spaced = np.array([text[:1].isspace() for text in decoded_tokens])
        self._words = pa.array([], pa.large_binary())
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts without adding special tokens. Return the token ids and per-text offsets."""
        words = split_texts_at(texts, self._word_starts(texts))
        cache_indices = np.array(pc.index_in(words.distinct, self._words).fill_null(-1))
        uncached_words = words.distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        new_ids, new_offsets = self._encode_words(TextBuffer.of(uncached_words))
        all_ids = np.concatenate([self._ids, new_ids])
        all_offsets = np.concatenate([self._offsets[:-1], len(self._ids) + new_offsets])
        if self._words.nbytes + uncached_words.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids, self._offsets = (
                pa.concat_arrays([self._words, uncached_words]),
                all_ids,
                all_offsets,
            )
        token_ids, word_offsets = arrays.take_lists(
            all_ids, all_offsets, cache_indices[words.codes]
        )
        return token_ids, word_offsets[words.offsets]

    def sentence_ends(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the token positions after a newline, or after a sentence terminator followed by whitespace."""
        is_sentence_end = self._ends_line[token_ids[:-1]] | (
            self._ends_clause[token_ids[:-1]] & self._is_spaced[token_ids[1:]]
        )
        return np.flatnonzero(is_sentence_end) + 1

    def _word_starts(self, texts: TextBuffer) -> np.ndarray:
        """Return a mask of the last whitespace byte before each word. BPE merges never cross these boundaries."""
        is_word_start = (texts.data == ord(" ")) | (texts.data == ord("\n"))
        is_word_start[texts.offsets[texts.offsets > 0] - 1] = False
        is_word_start[:-1] &= self._opens_word.take(texts.data[1:])
        return is_word_start

    def _encode_words(self, words: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, concatenating those with leading whitespace, which is twice as fast as one call per word."""
        is_chunk_start = ~self._word_starts(words)[words.offsets[:-1]]
        is_chunk_start[::_WORDS_PER_STRING] = True
        chunks = (
            TextBuffer(words.data, words.offsets[np.append(is_chunk_start, True)])
            .to_arrow()
            .cast(pa.large_string())
        )
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        token_ids = np.fromiter(
            chain.from_iterable(encode([text])[0].ids for text in chunks.to_pylist()),
            np.uint32,
        )
        return token_ids, np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[token_ids]), words.offsets
        )

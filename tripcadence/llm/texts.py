"""Contiguous byte buffers for text columns, with dictionary-encoded tokenization and chunking helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripcadence.llm.arrays import ArrowColumn, lengths_to_offsets, run_offsets

# Bound task memory by processing about this many bytes of text at a time, or a single larger document.
CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class TextBuffer:
    """Byte strings stored in one contiguous buffer and delimited by `offsets`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: ArrowColumn) -> TextBuffer:
        """Build a buffer from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the texts as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets of each maximal run of True in `mask`, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens: `codes` indexes into `distinct`, and `offsets` delimits each text's codes."""

    distinct: pa.LargeBinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: TextBuffer, offsets: np.ndarray) -> TokenizedTexts:
        """Dictionary-encode the words."""
        encoded = words.to_arrow().dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_lowercase_words(texts: TextBuffer) -> TokenizedTexts:
    """Split the texts on ASCII whitespace and lowercase the ASCII letters."""
    is_word_byte = (texts.data != ord(" ")) & (
        texts.data - ord("\t") > ord("\r") - ord("\t")
    )
    starts, stops = texts.runs(is_word_byte)
    word_bytes = texts.data[is_word_byte]
    word_bytes |= (word_bytes - ord("A") < 26).view(np.uint8) * np.uint8(
        ord("a") - ord("A")
    )
    return TokenizedTexts.of(
        TextBuffer(word_bytes, lengths_to_offsets(stops - starts)),
        np.searchsorted(starts, texts.offsets),
    )


def split_texts_at(texts: TextBuffer, split_mask: np.ndarray) -> TokenizedTexts:
    """Split the texts before each byte set in `split_mask`, keeping all bytes. The mask may be shorter than the buffer."""
    boundaries = np.zeros(len(texts.data) + 1, bool)
    boundaries[: len(split_mask)] = split_mask
    boundaries[texts.offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return TokenizedTexts.of(
        TextBuffer(texts.data, boundaries), np.searchsorted(boundaries, texts.offsets)
    )


def hash_words(words: Iterable[bytes | str]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def chunk_slices(column: ArrowColumn, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices that split a text column into chunks of about `chunk_bytes` bytes."""
    boundaries = run_offsets(_cumulative_row_sizes(column)[:-1] // chunk_bytes).tolist()
    return list(map(slice, boundaries[:-1], boundaries[1:]))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks of about `chunk_bytes` bytes of `text`, independent of the input batch boundaries."""
    pending, pending_chunk_id, bytes_seen = [], 0, 0
    for batch in batches:
        offsets = bytes_seen + _cumulative_row_sizes(batch["text"])
        chunk_ids = offsets[:-1] // chunk_bytes
        bytes_seen = offsets[-1]
        boundaries = run_offsets(chunk_ids).tolist()
        for start, stop in zip(boundaries[:-1], boundaries[1:], strict=True):
            if pending and chunk_ids[start] != pending_chunk_id:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch[start:stop])
            pending_chunk_id = chunk_ids[start]
    if pending:
        yield pa.concat_batches(pending)


def _cumulative_row_sizes(column: ArrowColumn) -> np.ndarray:
    """Return cumulative row sizes, adding a fixed overhead per row so that empty texts count toward the chunk size."""
    return lengths_to_offsets(
        np.asarray(pc.binary_length(column).fill_null(0), np.int64) + 16
    )

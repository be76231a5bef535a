"""External-memory Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array for a string collection.

This implements the algorithm of Bauer, Cox, Rosone and Sciortino. Each iteration processes one column
of the strings, from last to first, and inserts the suffixes that start there. It reads the BWT and LCP
values of the shorter suffixes from one file, block by block, and writes the merged result to the next
file. The same pass computes the next iteration's insert positions, so only one block and a few integers
per string are held in memory. Shorter strings are added in later iterations, which keeps the early files small.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem

from tripcadence.llm import arrays
from tripcadence.llm.texts import TextBuffer

# Sentinel symbol that precedes the start of each string. Byte `b` is encoded as symbol `b + 1`.
TERMINATOR = 0

_RowUpdates = tuple[np.ndarray, np.ndarray]


def build_bwt_and_lcp(
    strings: TextBuffer, scratch_dir: str, block_rows: int = 1 << 17
) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and the LCP array (in bytes) over the sorted suffixes of all strings.

    Empty suffixes sort first, and equal suffixes follow the order of their strings, longest string first.
    Intermediate files are written to a temporary subdirectory of `scratch_dir`, which is deleted afterwards.
    """
    alphabet_size = int(strings.data.max(initial=0)) + 2
    dtype = np.min_scalar_type(max(alphabet_size, strings.lengths.max(initial=0) + 1))
    preceding_symbols = np.append(
        dtype.type(TERMINATOR), strings.data.astype(dtype) + 1
    )
    order = _argsort_by_length_desc(strings)
    max_length = int(strings.lengths.max(initial=-1))
    group_offsets = arrays.lengths_to_offsets(
        np.bincount(max_length - strings.lengths, minlength=max_length + 1)
    )
    # For each active string, in `rows` order: its start offset and the start offset of its latest suffix.
    starts = cursors = rows = lcp_rows = np.empty(0, np.int64)
    lcp_values, num_rows = np.empty(0, dtype), 0

    with _temp_directory(scratch_dir) as fs:
        fs.open_output_stream("0").close()
        for iteration, (group_start, group_end) in enumerate(pairwise(group_offsets)):
            starts = np.append(strings.offsets[order[group_start:group_end]], starts)
            cursors = np.append(
                strings.offsets[order[group_start:group_end] + 1], cursors
            )
            rows, lcp_rows = (
                np.append(np.arange(group_start, group_end), group_end + rows),
                group_end + lcp_rows,
            )
            symbols = np.where(
                cursors > starts, preceding_symbols[cursors], dtype.type(TERMINATOR)
            )
            num_rows, scan = num_rows + len(rows), _BwtScan(alphabet_size, dtype)
            with fs.open_input_stream(str(iteration)) as reader, fs.open_output_stream(
                str(iteration + 1)
            ) as writer:
                for block_slice in arrays.iter_slices(num_rows, block_rows):
                    inserts, lcp_updates = _slice_updates(
                        block_slice, rows, symbols
                    ), _slice_updates(block_slice, lcp_rows, lcp_values)
                    scan.add(
                        *_merge_block(
                            reader,
                            writer,
                            block_slice.stop - block_slice.start,
                            inserts,
                            lcp_updates,
                        )
                    )
            fs.delete_file(str(iteration))
            lcp_rows, lcp_values, is_new = scan.next_round()
            active = np.argsort(symbols, kind="stable")[
                np.count_nonzero(symbols == TERMINATOR) :
            ]
            starts, cursors, rows = (
                starts[active],
                cursors[active] - 1,
                lcp_rows[is_new],
            )
        with fs.open_input_stream(str(max_length + 1)) as final_reader:
            bwt, lcp = np.frombuffer(final_reader.read(), dtype).reshape(-1, 2).T.copy()
    return bwt, lcp


def build_suffix_array(strings: TextBuffer, bwt: np.ndarray) -> np.ndarray:
    """Return each sorted suffix's offset in `strings.data`, by traversing all strings backwards with the LF mapping."""
    index_dtype = np.min_scalar_type(len(bwt))
    lf_mapping = np.empty(len(bwt), index_dtype)
    suffix_array = np.empty(len(bwt), index_dtype)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt), dtype=index_dtype)
    rows = np.arange(len(strings))
    cursors = strings.offsets[_argsort_by_length_desc(strings) + 1]
    while len(rows):
        suffix_array[rows] = cursors
        is_active = bwt[rows] != TERMINATOR
        rows = lf_mapping[rows[is_active]]
        cursors = cursors[is_active] - 1
    return suffix_array


class _BwtScan:
    """Computes the next iteration's insert positions and LCP updates in one pass over the BWT.

    A row with symbol `c` maps to the suffix formed by prepending `c`. That suffix's position follows
    from the row's rank among the rows with `c` (the LF mapping). Its LCP is one more than the minimum
    LCP since the previous row with `c`. Only newly inserted rows, and the next row with the same
    symbol after each, produce values that the next iteration does not already have.
    """

    def __init__(self, alphabet_size: int, cell: np.dtype) -> None:
        self.alphabet = np.arange(alphabet_size, dtype=cell)
        self.unbounded = cell.type(np.iinfo(cell).max)
        self.seen = np.zeros(alphabet_size, np.int64)
        self.least_since = np.full(alphabet_size, self.unbounded)
        self.last_was_new = np.zeros(alphabet_size, bool)
        self.found = []

    def add(self, symbols: np.ndarray, lcp: np.ndarray, is_new: np.ndarray) -> None:
        """Update the scan state with the next block."""
        symbol_order = np.argsort(symbols, kind="stable")
        bucket_offsets = np.append(
            0,
            np.searchsorted(symbols, self.alphabet, side="right", sorter=symbol_order),
        )
        is_present = bucket_offsets[1:] > bucket_offsets[:-1]
        first_positions = bucket_offsets[:-1][is_present]
        last_positions = bucket_offsets[1:][is_present] - 1
        is_new = is_new.take(symbol_order, mode="wrap")
        follows_new = np.concatenate([is_new[:1], is_new[:-1]])
        follows_new[first_positions] = self.last_was_new[is_present]

        positions = bucket_offsets[1] + np.flatnonzero(
            (is_new | follows_new)[bucket_offsets[1] :]
        )
        rows = symbol_order[positions]
        row_symbols = symbols[rows]
        ranks = positions - bucket_offsets.take(row_symbols)
        lcp = np.concatenate([lcp, self.unbounded.repeat(2)])
        min_lcp = _range_minima(
            lcp, (symbol_order[positions - 1] + 1) * (ranks > 0), rows + 1
        )
        first_in_bucket = np.flatnonzero(ranks == 0)
        min_lcp[first_in_bucket] = np.minimum(
            min_lcp[first_in_bucket], self.least_since[row_symbols[first_in_bucket]]
        )
        ranks += self.seen.take(row_symbols)
        self.found.append(
            (row_symbols, ranks, (min_lcp + 1) * (ranks > 0), is_new[positions])
        )

        self.least_since = np.minimum(self.least_since, lcp.min())
        self.least_since[is_present] = _range_minima(
            lcp, symbol_order[last_positions] + 1, len(symbols) + 1
        )
        self.last_was_new[is_present] = is_new[last_positions]
        self.seen += np.diff(bucket_offsets)

    def next_round(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows of non-empty suffixes that need an LCP update, their LCP values, and a mask of new rows."""
        symbols, ranks, lcp, is_new = map(np.concatenate, zip(*self.found, strict=True))
        bucket_offsets = arrays.lengths_to_offsets(np.append(0, self.seen[1:]))
        order = np.argsort(symbols, kind="stable")
        return (bucket_offsets.take(symbols) + ranks)[order], lcp[order], is_new[order]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray | int
) -> np.ndarray:
    # `reduceat` also reduces the gaps between ranges. Reversing the range order makes most of those gaps empty.
    bounds = np.empty((len(starts), 2), np.intp)
    bounds[::-1, 0], bounds[::-1, 1] = starts, stops
    return np.minimum.reduceat(values, bounds.ravel())[::2][::-1]


def _argsort_by_length_desc(strings: TextBuffer) -> np.ndarray:
    return np.argsort(-strings.lengths, kind="stable")


def _slice_updates(
    block_slice: slice, rows: np.ndarray, values: np.ndarray
) -> _RowUpdates:
    """Return the rows within a block, relative to its start, and their values. `rows` must be sorted ascending."""
    in_block = slice(*np.searchsorted(rows, (block_slice.start, block_slice.stop)))
    return rows[in_block] - block_slice.start, values[in_block]


def _merge_block(
    reader: pa.NativeFile,
    writer: pa.NativeFile,
    num_rows: int,
    inserts: _RowUpdates,
    lcp_updates: _RowUpdates,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Copy one block, applying `inserts` and `lcp_updates`. Return its symbols, LCP values and a mask of new rows.

    On disk, each row is packed into one integer, with the symbol in the low half and the LCP value in the high half.
    """
    (rows, symbols), (lcp_rows, lcp_values) = inserts, lcp_updates
    block = np.empty(num_rows, f"<u{2 * symbols.itemsize}")
    is_new = np.zeros(num_rows, bool)
    is_new[rows] = True
    block[~is_new] = np.frombuffer(
        reader.read((num_rows - len(rows)) * block.itemsize), block.dtype
    )
    block[rows] = symbols
    block.view(symbols.dtype)[1::2][lcp_rows] = lcp_values
    writer.write(block)
    return (
        block.astype(symbols.dtype),
        (block >> 8 * symbols.itemsize).astype(symbols.dtype),
        is_new,
    )


@contextmanager
def _temp_directory(parent: str) -> Iterator[FileSystem]:
    fs, path = FileSystem.from_uri(quote(f"{parent}/{uuid.uuid4().hex}", safe="/:@"))
    fs.create_dir(path)
    try:
        yield SubTreeFileSystem(path, fs)
    finally:
        fs.delete_dir(path)

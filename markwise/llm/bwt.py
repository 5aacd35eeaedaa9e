"""Column-wise construction of the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array.

Iteration `j` inserts the length-`j` suffix of every string in the collection (Bauer, Cox, Rosone and
Sciortino, "Lightweight LCP Construction for Next-Generation Sequencing Datasets", 2012). It reads the
previous iteration's file sequentially, merges in the new rows, and writes the result to the next file.
The same pass computes the insertion positions and LCP values for the next iteration.

Strings are the rows of a byte matrix, right-aligned and padded with `END_MARKER`, which never occurs in UTF-8.
Each has its own end marker, so equal suffixes sort by string index and no LCP extends past the end of a string.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple
from uuid import uuid4

import numpy as np

from markwise.llm import tasks

END_MARKER = 0xFF
MAX_LCP = 0xFF
CHUNK_ROWS = 1 << 18

# On-disk row layout: the symbol preceding the suffix (low byte), then the LCP with the previous row (high byte).
_ROW_DTYPE = np.dtype("<u2")


class _Insertions(NamedTuple):
    """Insertion positions and LCP updates for one iteration, sorted by output row index."""

    rows: np.ndarray
    changed_rows: np.ndarray
    changed_common: np.ndarray


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range. Every stop must be less than `len(values)`."""
    return np.minimum.reduceat(values, np.column_stack([starts, stops]).ravel())[::2]


class _InsertionPlanner:
    """Computes the next iteration's insertions in a streaming pass over the current rows.

    Prepending symbol `c` to a suffix produces a row at the position of that `c` in a stable sort of all
    symbols (LF mapping). Its LCP is one plus the minimum LCP since the previous occurrence of `c`, or
    zero if there is none. The LCP for the next occurrence of `c` is updated in the same way.
    """

    def __init__(self, n_strings: int):
        self._n_strings = n_strings
        self._seen = np.zeros(END_MARKER, np.int64)
        self._least_since = np.full(END_MARKER, -1, np.int16)
        self._found: list[tuple[np.ndarray, ...]] = []

    def observe(self, rows: np.ndarray, is_new: np.ndarray) -> None:
        symbols = rows.astype(np.uint8)
        lcp = np.full(len(rows) + 2, MAX_LCP, np.uint8)
        lcp[:-2] = rows >> 8
        order = np.argsort(symbols, kind="stable")
        bounds = np.searchsorted(
            symbols, np.arange(END_MARKER + 1, dtype=np.uint8), sorter=order
        )
        is_present = np.diff(bounds) > 0

        sorted_is_new = is_new.take(order[: bounds[END_MARKER]])
        needs_update = sorted_is_new | np.roll(sorted_is_new, 1)
        needs_update[bounds[:-1][is_present]] = True
        positions = np.flatnonzero(needs_update)
        row_indices = order[positions]
        symbol = symbols[row_indices]
        rank = positions - bounds[symbol]
        min_lcp = _range_minima(
            lcp, np.where(rank > 0, order[positions - 1] + 1, 0), row_indices + 1
        )
        min_lcp = np.where(
            rank > 0, min_lcp, np.minimum(min_lcp, self._least_since[symbol])
        )
        self._found.append(
            (
                symbol,
                self._seen[symbol] + rank,
                np.minimum(min_lcp + 1, MAX_LCP),
                sorted_is_new[positions],
            )
        )

        tail_starts = order[bounds[1:][is_present] - 1] + 1
        self._least_since = np.minimum(self._least_since, lcp.min())
        self._least_since[is_present] = _range_minima(
            lcp, tail_starts, np.full_like(tail_starts, len(rows) + 1)
        )
        self._seen += np.diff(bounds)

    def insertions(self) -> _Insertions:
        symbol, rank, lcp, is_new = map(np.concatenate, zip(*self._found))
        order = np.argsort(symbol, kind="stable")
        row_indices = (
            (self._n_strings + np.cumsum(self._seen) - self._seen)[symbol] + rank
        )[order]
        return _Insertions(row_indices[is_new[order]], row_indices, lcp[order])


def _apply_insertions(
    source: BinaryIO,
    sink: BinaryIO,
    n_rows: int,
    plan: _Insertions,
    symbols: np.ndarray,
    planner: _InsertionPlanner,
):
    """Copy `source` to `sink`, applying one iteration's insertions to produce `n_rows` rows in total."""
    for start in range(0, n_rows, CHUNK_ROWS):
        size = min(CHUNK_ROWS, n_rows - start)
        insert_slice = slice(*np.searchsorted(plan.rows, [start, start + size]))
        update_slice = slice(*np.searchsorted(plan.changed_rows, [start, start + size]))
        is_new = np.zeros(size, bool)
        rows = np.empty(size, _ROW_DTYPE)
        is_new[plan.rows[insert_slice] - start] = True
        rows[plan.rows[insert_slice] - start] = symbols[insert_slice]
        rows[~is_new] = np.frombuffer(
            source.read((size - len(symbols[insert_slice])) * _ROW_DTYPE.itemsize),
            _ROW_DTYPE,
        )
        rows.view(np.uint8)[1::2][plan.changed_rows[update_slice] - start] = (
            plan.changed_common[update_slice]
        )
        sink.write(rows)
        planner.observe(rows, is_new)


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """For each suffix in sorted order, its preceding symbol and its LCP with the previous suffix (`common`)."""

    n_strings: int
    symbols: np.ndarray
    common: np.ndarray

    def suffix_rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the string ids and row indices of the suffixes of each length, starting at 0."""
        lf_mapping = np.empty(len(self.symbols), np.int32)
        lf_mapping[np.argsort(self.symbols, kind="stable")] = np.arange(
            len(self.symbols), dtype=np.int32
        )
        string_ids = row_indices = np.arange(self.n_strings)
        while len(string_ids):
            yield string_ids, row_indices
            has_next = self.symbols[row_indices] != END_MARKER
            string_ids = string_ids[has_next]
            row_indices = lf_mapping[row_indices[has_next]] + self.n_strings


def transform(strings: np.ndarray, work_dir: str) -> BurrowsWheelerTransform:
    """Compute the BWT of one or more strings. Temporary files in `work_dir` are deleted as soon as they are read."""
    filesystem, base_dir = tasks.resolve_filesystem(work_dir)
    path_prefix = f"{base_dir}/rows-{uuid4().hex}"
    empty = np.zeros(0, np.int64)
    active_ids = np.arange(len(strings))
    n_rows = 0
    suffix_length = 0
    plan = _Insertions(active_ids, empty, empty)
    columns = np.vstack([strings.T[::-1], np.full(len(strings), END_MARKER, np.uint8)])
    filesystem.open_output_stream(f"{path_prefix}-0").close()
    while len(active_ids):
        symbols = columns[suffix_length][active_ids]
        planner = _InsertionPlanner(len(strings))
        n_rows += len(active_ids)
        with filesystem.open_input_stream(f"{path_prefix}-{suffix_length}") as source:
            with filesystem.open_output_stream(
                f"{path_prefix}-{suffix_length + 1}"
            ) as sink:
                _apply_insertions(source, sink, n_rows, plan, symbols, planner)
        filesystem.delete_file(f"{path_prefix}-{suffix_length}")
        plan = planner.insertions()
        suffix_length = suffix_length + 1
        active_ids = active_ids[np.argsort(symbols, kind="stable")[: len(plan.rows)]]
    with filesystem.open_input_stream(f"{path_prefix}-{suffix_length}") as source:
        rows = np.frombuffer(source.read(), _ROW_DTYPE)
    filesystem.delete_file(f"{path_prefix}-{suffix_length}")
    return BurrowsWheelerTransform(
        len(strings), rows.astype(np.uint8), (rows >> 8).astype(np.uint8)
    )

"""Split texts into overlapping fragments so that identical byte windows can be co-located.

A window's anchor (minimizer) is the minimum hash of its k-grams (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003), so it depends only on the window's content. A fragment is a run of consecutive windows
with the same anchor. Every window belongs to exactly one fragment, and identical windows belong to fragments
with the same anchor. Hashes are only used for partitioning, so collisions add work but never affect results.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from markwise.llm import bwt, ragged
from markwise.llm.words import mix64

MAX_WINDOWS = 27

_HASH_BATCH_SIZE = 1 << 15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Fragments(NamedTuple):
    """Fragment `i` has `n_windows[i]` windows starting at byte offset `starts[i]`, and partition key `keys[i]`."""

    starts: np.ndarray
    n_windows: np.ndarray
    keys: np.ndarray

    def select(self, indexer: np.ndarray) -> "Fragments":
        """Select fragments by boolean mask or index array."""
        return Fragments(*(column[indexer] for column in self))


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def _hash(parts: list[np.ndarray], length: int) -> np.ndarray:
    hashes = (parts[0] << np.uint64(8 * max(0, 8 - length))) * _ODD_MULTIPLIER
    for part in parts[1:]:
        hashes ^= hashes >> np.uint64(29)
        hashes += part
        hashes *= _ODD_MULTIPLIER
    return hashes


def _part_offsets(length: int) -> list[int]:
    return [*range(0, length - 8, 8), max(0, length - 8)]


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a byte matrix and each input row's index into them."""
    width = matrix.shape[1]
    buffers = [None, pa.py_buffer(np.ascontiguousarray(matrix).reshape(-1))]
    encoded = pa.Array.from_buffers(
        pa.binary(width), len(matrix), buffers
    ).dictionary_encode()
    distinct = np.frombuffer(
        encoded.dictionary.buffers()[1] or b"",
        np.uint8,
        len(encoded.dictionary) * width,
    )
    return distinct.reshape(-1, width), encoded.indices.to_numpy()


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of `length` bytes over texts."""

    length: int

    def __post_init__(self) -> None:
        if not 1 <= self.length <= bwt.MAX_LCP:
            raise ValueError(f"The window length must be from 1 to {bwt.MAX_LCP}")

    @property
    def per_fragment(self) -> int:
        """Maximum number of windows per fragment, chosen so that the anchor spans about half a window or more."""
        return min(MAX_WINDOWS, self.length // 2 + 2, self.length)

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor of every window fully contained in `data`."""
        anchor_length = self.length - self.per_fragment + 1
        blocks = _sliding_uint64(data).copy()
        n_hashes = len(data) - anchor_length + 1
        min_hashes = _hash(
            [
                blocks[offset : offset + n_hashes]
                for offset in _part_offsets(anchor_length)
            ],
            anchor_length,
        )
        span = 1
        while step := min(span, self.per_fragment - span):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span += step
        return min_hashes

    def fragments(self, data: np.ndarray, bounds: np.ndarray) -> Fragments:
        """Split concatenated texts into fragments that never cross a text boundary."""
        n_windows = max(0, len(data) - self.length + 1)
        tail_starts = np.maximum(bounds[1:] - self.length + 1, bounds[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[bounds] = is_boundary[tail_starts] = True
        starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for batch_start in range(0, n_windows, _HASH_BATCH_SIZE):
            overlap = min(batch_start, 1)
            batch_anchors = self._anchors(
                data[
                    batch_start
                    - overlap : batch_start
                    + _HASH_BATCH_SIZE
                    + self.length
                    - 1
                ]
            )
            anchor_changed = np.append(True, batch_anchors[1:] != batch_anchors[:-1])[
                overlap:
            ]
            run_offsets = np.flatnonzero(
                anchor_changed
                | is_boundary[batch_start : batch_start + len(anchor_changed)]
            )
            starts.append(batch_start + run_offsets)
            anchors.append(batch_anchors[overlap:][run_offsets])
        starts = np.concatenate(starts)
        runs = Fragments(
            starts, np.diff(starts, append=n_windows), mix64(np.concatenate(anchors))
        )
        is_within_text = starts < np.repeat(
            tail_starts, np.diff(np.searchsorted(starts, bounds))
        )
        return self._limited(runs.select(is_within_text), self.per_fragment)

    @staticmethod
    def _limited(runs: Fragments, max_windows: int) -> Fragments:
        n_parts = -(-runs.n_windows // max_windows)
        offsets = max_windows * ragged.concat_ranges(np.zeros_like(n_parts), n_parts)
        starts, n_windows, keys = (np.repeat(column, n_parts) for column in runs)
        return Fragments(
            starts + offsets, np.minimum(n_windows - offsets, max_windows), keys
        )

    def one_by_one(self, data: np.ndarray, fragments: Fragments) -> Fragments:
        """Split into single-window fragments, each keyed by a hash of the full window."""
        windows = self._limited(fragments, 1)
        blocks = _sliding_uint64(data)
        parts = [
            blocks[windows.starts + offset] for offset in _part_offsets(self.length)
        ]
        return windows._replace(keys=mix64(_hash(parts, self.length)))

    @property
    def width(self) -> int:
        """Maximum fragment size in bytes."""
        return self.length + self.per_fragment - 1

    def strings(self, data: np.ndarray, fragments: Fragments) -> np.ndarray:
        """Return a byte matrix with one row per fragment, in the format expected by `bwt.transform`."""
        lengths = fragments.n_windows + self.length - 1
        padded = np.append(np.zeros(self.width, np.uint8), data)
        strings = sliding_window_view(padded, self.width)[fragments.starts + lengths]
        padding = sliding_window_view(
            np.repeat(np.array([bwt.END_MARKER, 0], np.uint8), self.width), self.width
        )
        strings |= padding[lengths]
        return strings

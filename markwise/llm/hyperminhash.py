"""Word shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash", 2020).

The high bits of a shingle's hash select one of `BUCKETS` buckets. Each bucket has a one-byte register that
encodes its minimum hash as the leading zero count and the mantissa bits following the first set bit.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from markwise.llm import ragged
from markwise.llm.words import Words, hash_strings, mix64

BUCKET_BITS = 8
ZERO_COUNT_BITS = 4
MANTISSA_BITS = 4

BUCKETS = 1 << BUCKET_BITS
_MAX_ZEROS = (1 << ZERO_COUNT_BITS) - 1
_MANTISSAS = 1 << MANTISSA_BITS


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, plus the bounds of each set.

    Only ASCII letters are lowercased. A text with fewer than `width` words yields one shingle containing
    all of them, and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = np.append(
        hash_strings(words.distinct)[words.codes], np.zeros(width, np.uint64)
    )
    hashes = np.zeros(len(words.codes), np.uint64)
    for offset in range(width):
        shifted_hashes = word_hashes[offset : offset + len(hashes)].copy()
        shifted_hashes[
            words.bounds[:-1][(words.counts > 0) & (words.counts <= offset)]
        ] = 0
        hashes = mix64(hashes + shifted_hashes)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_hashes = [
        np.sort(hashes[start : start + count])
        for start, count in zip(words.bounds.tolist(), counts.tolist())
    ]
    values = np.concatenate(sorted_hashes)
    bounds = ragged.bounds_from_lengths(counts)
    is_first = _run_start_mask(values, bounds)
    return values[is_first], ragged.bounds_from_lengths(ragged.sums(is_first, bounds))


def _run_start_mask(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[bounds] = True
    return is_run_start[:-1]


@cache
def _densification_order() -> np.ndarray:
    """Return a matrix whose column `b` is bucket `b`'s fixed pseudorandom probe sequence over all buckets."""
    return np.argsort(
        mix64(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(BUCKETS, BUCKETS),
        axis=0,
    )


def compute_sketches(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set returned by `shingle_sets`. Empty sets produce all zeros.

    Each empty bucket copies the register of a non-empty one, so that it has the same collision probability as
    any other bucket (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
    """
    buckets = (values >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    is_bucket_min = _run_start_mask(buckets, bounds)
    fractions = (
        values[is_bucket_min] << np.uint64(BUCKET_BITS) >> np.uint64(32)
    ) / 2.0**32
    leading_zeros = -np.frexp(np.maximum(fractions, 0.5 ** (_MAX_ZEROS + 1)))[1]
    mantissas = (
        np.ldexp(
            fractions, np.minimum(leading_zeros + 1, _MAX_ZEROS) + MANTISSA_BITS
        ).astype(np.int64)
        % _MANTISSAS
    )

    register_indices = (ragged.owners(bounds) * BUCKETS + buckets)[is_bucket_min]
    registers = np.zeros((len(bounds) - 1) * BUCKETS, np.uint8)
    is_filled = np.repeat(np.diff(bounds) == 0, BUCKETS)
    registers[register_indices], is_filled[register_indices] = (
        leading_zeros * _MANTISSAS + mantissas,
        True,
    )
    empty_indices = np.flatnonzero(~is_filled)
    for probe_buckets in _densification_order():
        if not len(empty_indices):
            break
        probe_indices = (empty_indices & -BUCKETS) + probe_buckets[
            empty_indices & (BUCKETS - 1)
        ]
        registers[empty_indices] = registers[probe_indices]
        empty_indices = empty_indices[~is_filled[probe_indices]]
    return registers.reshape(-1, BUCKETS)


def register_probabilities(cardinalities: np.ndarray) -> np.ndarray:
    """Return the probability of each register value for non-empty sets with the given cardinalities."""
    leading_zeros, mantissas = np.divmod(
        np.arange((_MAX_ZEROS + 1) * _MANTISSAS), _MANTISSAS
    )
    step = 0.5 ** np.minimum(leading_zeros + 1, _MAX_ZEROS) / _MANTISSAS
    lower_bounds = (
        np.where(leading_zeros < _MAX_ZEROS, _MANTISSAS, 0) + mantissas
    ) * step
    load_factor = np.asarray(cardinalities)[:, None] / BUCKETS
    return (
        np.exp(-load_factor * lower_bounds)
        * np.expm1(-load_factor * step)
        / np.expm1(-load_factor)
    )


class JaccardEstimator:
    """Estimates Jaccard similarity between sketches, correcting for random register collisions."""

    def __init__(self, registers: np.ndarray, cardinalities: np.ndarray):
        self._registers = registers
        distinct_cardinalities, self._size_of = np.unique(
            cardinalities, return_inverse=True
        )
        self._chances = register_probabilities(distinct_cardinalities)

    def between(self, row: int, candidate_rows: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between `row` and each of `candidate_rows`."""
        matches = self._registers[candidate_rows] == self._registers[row]
        match_rate = (
            np.bitwise_count(matches.view(np.uint64)).sum(axis=1, dtype=np.int32)
            / BUCKETS
        )
        collision_prob = (self._chances @ self._chances[self._size_of[row]])[
            self._size_of[candidate_rows]
        ]
        return (match_rate - collision_prob) / (1 - collision_prob)


def choose_band_width(similarity: float, max_false_negative_rate: float) -> int:
    """Return the largest LSH band width, in registers, that meets `max_false_negative_rate` at this similarity."""
    valid_widths = [
        width
        for width in range(1, 33)
        if (1 - similarity**width) ** (BUCKETS // width) <= max_false_negative_rate
    ]
    return max(valid_widths, default=1)

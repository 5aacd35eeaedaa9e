"""Arrow batch functions that treat students' marks as vectors, with missing marks as 0."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CODE_BITS = 48


def _entries(marks: pa.MapArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, problem number and value of every map entry as parallel arrays."""
    offsets = marks.offsets.to_numpy()
    entry_slice = slice(offsets[0], offsets[-1])
    row_indices = np.repeat(np.arange(len(marks)), np.diff(offsets))
    return (
        row_indices,
        marks.keys[entry_slice].to_numpy(),
        marks.items[entry_slice].to_numpy(),
    )


def _to_dense_matrix(
    marks: pa.MapArray, problem_numbers: np.ndarray, fill_value: float = 0.0
) -> np.ndarray:
    """Build a dense matrix with one row per map and one column for each of the sorted `problem_numbers`."""
    row_indices, keys, values = _entries(marks)
    mask = np.isin(keys, problem_numbers)
    matrix = np.full((len(marks), len(problem_numbers)), fill_value)
    matrix[row_indices[mask], np.searchsorted(problem_numbers, keys[mask])] = values[
        mask
    ]
    return matrix


def _split_shared_marks(marks: pa.MapArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mark matrix for problems answered by multiple students, and each student's sum of squares on the rest."""
    row_indices, keys, values = _entries(marks)
    problem_numbers, inverse, counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    return _to_dense_matrix(marks, problem_numbers[counts > 1]), np.bincount(
        row_indices, values**2 * (counts[inverse] == 1), len(marks)
    )


def locality_codes(
    batches: Iterator[pa.RecordBatch], orderings: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield each student once per ordering, with a locality-sensitive hash (LSH) in `code`.

    Each bit records which side of a random hyperplane through the exam's `means` the student falls on,
    so sorting by `code` tends to group similar students.
    """
    bit_values = 1 << np.arange(_CODE_BITS, dtype=np.int64)
    for batch in batches:
        problem_numbers = np.unique(_entries(batch["means"])[1])
        centred = np.nan_to_num(
            _to_dense_matrix(batch["marks"], problem_numbers)
            - _to_dense_matrix(batch["means"], problem_numbers, np.nan)
        )
        students = batch.drop_columns("means")
        for ordering in orderings:
            seeds = [[ordering, number % 2**32] for number in problem_numbers.tolist()]
            hyperplanes = np.array(
                [
                    np.random.default_rng(seed).standard_normal(_CODE_BITS)
                    for seed in seeds
                ]
            )
            with_ordering = students.append_column(
                "ordering", pa.array(np.full(len(batch), ordering, np.int32))
            )
            yield with_ordering.append_column(
                "code", pa.array((centred @ hyperplanes > 0) @ bit_values)
            )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted rows into blocks of at most `size` rows, each for a single exam and ordering."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_changes = [
            pc.not_equal(rows[name][1:], rows[name][:-1])
            for name in ("examid", "ordering")
        ]
        group_ends = [*(np.flatnonzero(pc.or_(*key_changes)) + 1), len(rows)]
        blocks = [
            rows[offset : min(offset + size, end)]
            for start, end in zip([0, *group_ends], group_ends)
            for offset in range(start, end, size)
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def nearest_in_blocks(
    batches: Iterator[pa.RecordBatch], size: int, n_peers: int
) -> Iterator[pa.RecordBatch]:
    """Yield each student's nearest neighbours within a block, with exact Euclidean distances. Ties go to the lower ID."""
    for block in _iter_blocks(batches, size):
        if len(block) == 1:
            continue
        block = block.sort_by("studentid")
        marks, unshared_sq_norms = _split_shared_marks(block["marks"])
        centred = marks - np.median(marks, axis=0)
        # Squared distance minus the student's own squared norm, which does not affect the ranking.
        partial_sq_dists = (
            (centred * centred).sum(axis=1)
            + unshared_sq_norms
            - (2 * centred) @ centred.T
        )
        row_idx = nearest_idx = np.arange(len(block))
        neighbours = []
        for _ in range(min(n_peers, len(block) - 1)):
            partial_sq_dists[row_idx, nearest_idx] = np.inf
            nearest_idx = partial_sq_dists.argmin(axis=1)
            neighbours.append(nearest_idx)
        student_idx = np.tile(row_idx, len(neighbours))
        peer_idx = np.concatenate(neighbours)
        sq_dists = (
            ((marks[student_idx] - marks[peer_idx]) ** 2).sum(axis=1)
            + unshared_sq_norms[student_idx]
            + unshared_sq_norms[peer_idx]
        )
        yield pa.record_batch(
            {
                "examid": block["examid"].take(student_idx),
                "studentid": block["studentid"].take(student_idx),
                "peerid": block["studentid"].take(peer_idx),
                "distance": np.sqrt(sq_dists),
            }
        )

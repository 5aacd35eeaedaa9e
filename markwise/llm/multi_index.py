"""Nearest-neighbour search with an inverted multi-index (Babenko and Lempitsky, "The Inverted Multi-Index", 2012).

The two halves of a vector are quantised separately, and the pair of centroids is its cell. A query probes
cells in order of summed distance, and the entries of the probed cells are ranked by exact distance.
The number of cells to probe depends on the data, so it is calibrated against an exact search when the
index is built.

Entries are stored in shards of bounded size, and a large cell spans as many shards as it needs.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markwise.llm import ragged, tasks
from markwise.sources.scratch import Scratch

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"
_PROBES_SCHEMA = "shard long, vec_id long, embedding array<double>, cells array<int>"
_ASSIGNMENT_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class IndexConfig:
    """Index build settings. Every vector is indexed, regardless of the sample size.

    sample_values: maximum number of values (vectors times dimensions) used to train the centroids.
    lloyd_rounds: number of k-means iterations; more iterations lower search cost but do not raise recall.
    cell_size: target mean number of entries per cell, which determines the number of centroids.
    max_centroids: maximum number of centroids for each half.
    shard_values: maximum number of values in a shard, which a task holds in memory.
    neighbours, recall, trial_queries: the probe depth is calibrated to reach `recall` on the top
        `neighbours` exact results, using `trial_queries` sampled vectors as queries.
    """

    sample_values: int = 2_000_000
    lloyd_rounds: int = 12
    cell_size: int = 8
    max_centroids: int = 1_024
    shard_values: int = 4_000_000
    neighbours: int = 10
    recall: float = 0.98
    trial_queries: int = 200


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, math.ceil(len(points) / _ASSIGNMENT_BATCH_SIZE))
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, k: int, n_iterations: int) -> np.ndarray:
    centroids = points[np.random.default_rng(0).permutation(len(points))[:k]]
    for _ in range(n_iterations):
        assignments = _nearest_centroids(points, centroids)
        totals = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(totals, assignments, points)
        centroids = np.where(counts > 0, totals / np.maximum(counts, 1), centroids)
    return centroids


def pairs_by_sum(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """Yield index pairs of two distance arrays by ascending summed distance, encoded as `i * len(second) + j`.

    The heap holds only the frontier, so the cost scales with the number of pairs consumed.
    """
    rows = np.argsort(first, kind="stable").tolist()
    columns = np.argsort(second, kind="stable").tolist()
    row_distances = first[rows].tolist()
    column_distances = second[columns].tolist()
    frontier = [(row_distances[0] + column_distances[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row] * len(columns) + columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                frontier,
                (row_distances[row] + column_distances[column + 1], row, column + 1),
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(
                frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
            )


@dataclass(frozen=True)
class Quantiser:
    """Product quantiser holding the centroids for the first and second halves of a vector."""

    first: np.ndarray
    second: np.ndarray

    def cells(self, vectors: pa.ListArray) -> pa.Array:
        """Return the cell id of each vector."""
        left, right = np.hsplit(_to_matrix(vectors), [self.first.shape[1]])
        return pa.array(
            _nearest_centroids(left, self.first) * len(self.second)
            + _nearest_centroids(right, self.second),
            pa.int32(),
        )

    def walk(self, vector: np.ndarray) -> Iterator[int]:
        """Iterate over all cell ids by ascending distance from `vector`."""
        left, right = np.hsplit(vector[None], [self.first.shape[1]])
        return pairs_by_sum(
            _squared_distances(left, self.first)[0],
            _squared_distances(right, self.second)[0],
        )


@dataclass(frozen=True)
class _ShardLayout:
    """Contiguous layout of cells with the given `sizes`, split into shards of `shard_size` entries."""

    quantiser: Quantiser
    sizes: np.ndarray
    shard_size: int

    @cached_property
    def bounds(self) -> np.ndarray:
        return ragged.bounds_from_lengths(self.sizes)

    @property
    def n_shards(self) -> int:
        return max(1, math.ceil(self.bounds[-1] / self.shard_size))

    def filled_cells(self, vector: np.ndarray) -> Iterator[int]:
        return filter(self.sizes.item, self.quantiser.walk(vector))

    def visits(
        self, vector: np.ndarray, depth: int, min_entries: int
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return the shards that hold the nearest cells, and the cells to probe in each shard."""
        cells, n_entries = [], 0
        for cell in self.filled_cells(vector):
            cells.append(cell)
            n_entries += self.sizes.item(cell)
            if len(cells) >= depth and n_entries >= min_entries:
                break
        cells = np.sort(np.array(cells, np.int32))
        first_shards = self.bounds[cells] // self.shard_size
        spans = (self.bounds[cells + 1] - 1) // self.shard_size - first_shards + 1
        shards, counts = np.unique(
            ragged.concat_ranges(first_shards, spans), return_counts=True
        )
        return shards, ragged.to_lists(
            np.repeat(cells, spans), ragged.bounds_from_lengths(counts)
        )


def get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one valid `embedding`, cast to doubles, for each `vec_id`.

    Rows with a null id are dropped, as are vectors that are null, empty or all zero or have a null or
    non-finite component. The rest are deduplicated by id, keeping the lexicographically smallest vector.
    """
    typed = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
    )
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return (
        typed.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


class _Shard:
    """The index entries that a task holds in memory."""

    def __init__(self, entries: pa.Table):
        self._ids = entries["vec_id"].to_numpy()
        self._vectors = _to_matrix(entries["embedding"])
        self._cells = _to_matrix(entries["cells"])[:, 0]

    def nearest(
        self, query_id: int, query: np.ndarray, cells: pa.ListScalar, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the `k` nearest entries in `cells` (all cells if null) as `_NEIGHBOURS_SCHEMA` columns."""
        is_probed = (
            np.isin(self._cells, cells.values.to_numpy()) if cells.is_valid else True
        )
        rows = np.flatnonzero(is_probed & (self._ids != query_id))
        ids = self._ids[rows]
        scores = np.sqrt(((self._vectors[rows] - query) ** 2).sum(axis=1))
        candidates = np.flatnonzero(
            scores <= (np.partition(scores, k - 1)[k - 1] if len(rows) > k else np.inf)
        )
        top_k = candidates[np.lexsort((ids[candidates], scores[candidates]))[:k]]
        return np.full(len(top_k), query_id), ids[top_k], scores[top_k]


def _rank_in_shards(batches: tasks.Batches, k: int) -> Iterator[Iterator[np.ndarray]]:
    """Yield each query's top `k` per shard. A shard's entries arrive first and are cached; its probes are streamed."""
    shard_cache: dict[int, _Shard] = {}
    for (shard, is_probe), shard_batches in tasks.group_sorted_batches(
        batches, ["shard", "is_visit"]
    ):
        if not is_probe:
            shard_cache = {shard: _Shard(pa.Table.from_batches(shard_batches))}
        elif shard in shard_cache:
            for batch in shard_batches:
                probes = zip(
                    batch["vec_id"].to_numpy(),
                    _to_matrix(batch["embedding"]),
                    batch["cells"],
                )
                yield map(
                    np.concatenate,
                    zip(*(shard_cache[shard].nearest(*probe, k) for probe in probes)),
                )


@dataclass(frozen=True)
class MultiIndex:
    """Index of stored `entries` with their cells and shards. Each query probes `depth` non-empty cells."""

    entries: DataFrame
    layout: _ShardLayout
    dimensions: int
    depth: int

    def _queries(self, queries: DataFrame) -> DataFrame:
        return get_valid_vectors(queries).filter(F.size("embedding") == self.dimensions)

    def _rank(self, probes: DataFrame, k: int) -> DataFrame:
        entries = self.entries.select(
            "shard", "vec_id", "embedding", F.array("cell").alias("cells")
        )
        combined = entries.withColumn("is_visit", F.lit(0)).union(
            probes.withColumn("is_visit", F.lit(1))
        )
        partitioned = combined.repartition(
            self.layout.n_shards, "shard"
        ).sortWithinPartitions("shard", "is_visit")
        neighbours = tasks.map_batches(
            partitioned, lambda batches: _rank_in_shards(batches, k), _NEIGHBOURS_SCHEMA
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return neighbours.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return each query's `k` approximate nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

        The score is the exact Euclidean distance, and ties go to the smaller id. A query never matches its own
        id, and returns fewer than `k` rows only if the index has no more. Queries that `get_valid_vectors`
        rejects, or whose dimension differs from that of the index, return no rows.
        """
        layout = queries.sparkSession.sparkContext.broadcast(self.layout)
        depth = self.depth

        def plan_probes(batches: tasks.Batches) -> Iterator[list]:
            for batch in batches:
                for row, vector in enumerate(_to_matrix(batch["embedding"])):
                    shards, cells = layout.value.visits(vector, depth, k + 1)
                    yield [
                        shards,
                        *batch.take(np.full(len(shards), row)).columns,
                        cells,
                    ]

        partitioned = self._queries(queries).repartition(self.layout.n_shards, "vec_id")
        return self._rank(
            tasks.map_batches(partitioned, plan_probes, _PROBES_SCHEMA), k
        )

    def exact_search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Like `search`, but scan every entry of every shard. Intended for measuring recall on a few queries."""
        shard = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(self.layout.n_shards - 1))
        )
        all_cells = F.lit(None).cast("array<int>")
        return self._rank(
            self._queries(queries).select(shard, "vec_id", "embedding", all_cells), k
        )


def _estimate_probe_depth(
    index: MultiIndex, queries: pa.Table, config: IndexConfig
) -> int:
    """Return the number of cells that the sample queries must probe to reach the target recall."""
    neighbours = index.exact_search(
        index.entries.sparkSession.createDataFrame(queries), config.neighbours
    )
    cells = (
        index.entries.join(F.broadcast(neighbours), "vec_id")
        .groupBy("query_id")
        .agg(F.collect_list("cell"))
    )
    vectors = dict(zip(queries["vec_id"].to_pylist(), _to_matrix(queries["embedding"])))
    depths = [1]
    for query_id, remaining_cells in cells.collect():
        for depth, cell in enumerate(index.layout.filled_cells(vectors[query_id]), 1):
            if cell in remaining_cells:
                depths += [depth] * remaining_cells.count(cell)
                if not (
                    remaining_cells := [
                        other for other in remaining_cells if other != cell
                    ]
                ):
                    break
    return int(np.quantile(depths, config.recall, method="higher"))


def build(vectors: DataFrame, config: IndexConfig = IndexConfig()) -> MultiIndex:
    """Index the valid vectors of the most common dimension. Other columns are ignored; an empty index returns no rows."""
    spark = vectors.sparkSession
    scratch = Scratch(vectors.sparkSession)
    valid_vectors = scratch.keep(get_valid_vectors(vectors), "vectors")
    length_counts = valid_vectors.groupBy(F.size("embedding").alias("length")).count()
    dimensions, n_vectors = length_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (0, 0)
    valid_vectors = valid_vectors.filter(F.size("embedding") == dimensions)
    if not n_vectors:
        layout = _ShardLayout(
            Quantiser(np.zeros((1, 0)), np.zeros((1, 0))), np.zeros(1, np.int64), 1
        )
        return MultiIndex(
            valid_vectors.selectExpr("*", "0 AS cell", "0L AS shard"), layout, 0, 1
        )

    n_sampled = max(config.sample_values // dimensions, 1)
    id_hash = F.pmod(F.xxhash64("vec_id"), n_vectors)
    sample = (
        valid_vectors.filter(id_hash < 2 * n_sampled + 100)
        .orderBy(id_hash, "vec_id")
        .limit(n_sampled)
        .toArrow()
    )
    halves = np.hsplit(
        np.unique(_to_matrix(sample["embedding"]), axis=0), [dimensions // 2]
    )
    n_centroids = min(
        math.ceil(math.sqrt(n_vectors / config.cell_size)), config.max_centroids
    )
    quantiser = Quantiser(
        *(_k_means(half, n_centroids, config.lloyd_rounds) for half in halves)
    )

    cell = tasks.map_lists(spark, F.col("embedding"), quantiser.cells, "int")
    entries = scratch.keep(valid_vectors.withColumn("cell", cell), "entries")
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(len(quantiser.first) * len(quantiser.second), np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    vectors_per_core = math.ceil(n_vectors / spark.sparkContext.defaultParallelism)
    layout = _ShardLayout(
        quantiser,
        sizes,
        max(1, min(config.shard_values // dimensions, vectors_per_core)),
    )

    # Small enough to broadcast: at most `max_centroids` squared rows.
    offsets = spark.createDataFrame(
        cell_counts.append_column(
            "before", [layout.bounds[cell_counts["cell"].to_numpy()]]
        )
    )
    shard = F.expr(f"(before + pmod(xxhash64(vec_id), count)) div {layout.shard_size}")
    entries = entries.join(F.broadcast(offsets), "cell").select(
        "vec_id", "embedding", "cell", shard.alias("shard")
    )
    index = MultiIndex(entries, layout, dimensions, 1)
    return replace(
        index,
        depth=_estimate_probe_depth(index, sample[: config.trial_queries], config),
    )

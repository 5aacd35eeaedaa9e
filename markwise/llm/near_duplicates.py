"""Near-duplicate document detection with HyperMinHash, verified on the full shingle sets.

1. Sketch each text and collapse exact duplicates into one node.
2. Assign nodes whose sketches match on a whole band of registers to the same LSH bucket.
3. Within buckets, use the corrected Jaccard estimate to group nodes into candidate clusters (families).
4. Within candidate clusters, verify links by exact Jaccard similarity.

Boilerplate shared by many texts produces oversized buckets and clusters of otherwise dissimilar texts.
These are not compared pairwise: counting their unique shingles prunes them, exactly and in linear time.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markwise.functions import skew
from markwise.functions.numeric import array_sum
from markwise.llm import hyperminhash, linking, ragged, tasks
from markwise.llm.hyperminhash import BUCKETS
from markwise.sources.scratch import Scratch

DOCUMENTS_PER_FILE = 10_000
CROWD = 1_024

_NODES_PER_SAMPLE = 64
_SEVERAL_NODES = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents are linked as near duplicates.

    shingle_words: number of words per shingle.
    similarity: minimum Jaccard similarity of the two shingle sets.
    miss_chance: probability that a pair exactly at the threshold shares no band.
    error_margin: number of standard errors an estimate may fall below the threshold and still be verified.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_chance: float = 1e-5
    error_margin: float = 5.5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "A shingle needs a word, and the similarity must be above 0 and at most 1"
            )

    @property
    def threshold(self) -> Fraction:
        """The similarity as a fraction, which avoids rounding errors for pairs exactly at the threshold."""
        return Fraction(self.similarity).limit_denominator(10**6)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed shingles of the texts and the bounds of each text's set."""
        return hyperminhash.shingle_sets(texts.cast(pa.string()), self.shingle_words)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the shingle count and sketch registers of each text."""
        hashes, bounds = self.sets(texts)
        registers = ragged.to_bytes(
            hyperminhash.compute_sketches(hashes, bounds).ravel(),
            np.arange(len(bounds)) * BUCKETS,
        )
        return pa.StructArray.from_arrays(
            [np.diff(bounds), registers], ["n_shingles", "registers"]
        )

    def estimated(self, tile: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that tests from their sketches whether documents could be near duplicates."""
        registers = ragged.from_bytes(tile["registers"].chunk(0))[0].reshape(
            -1, BUCKETS
        )
        estimator = hyperminhash.JaccardEstimator(
            registers, tile["n_shingles"].to_numpy()
        )
        min_estimate = self.similarity - self.error_margin * math.sqrt(
            self.similarity * (1 - self.similarity) / BUCKETS
        )
        return (
            lambda row, candidates: estimator.between(row, candidates) >= min_estimate
        )

    def confirmed(self, tile: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return an exact Jaccard predicate, using bitsets over the shingles that occur in multiple texts of the tile."""
        hashes, bounds = self.sets(tile["text"].chunk(0))
        _, shingle_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_shared = counts[shingle_ids] > 1
        bit_indices = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
        bitsets = np.zeros(
            (tile.num_rows, bit_indices.max(initial=0) // 64 + 1), np.uint64
        )
        word_indices = (
            ragged.owners(bounds)[is_shared] * bitsets.shape[1] + bit_indices // 64
        )
        np.add.at(
            bitsets.reshape(-1),
            word_indices,
            np.uint64(1) << (bit_indices % 64).astype(np.uint64),
        )
        sizes, threshold = np.diff(bounds), self.threshold

        def is_linked(row: int, candidates: np.ndarray) -> np.ndarray:
            n_shared = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
                axis=1, dtype=np.int64
            )
            return threshold.denominator * n_shared >= threshold.numerator * (
                sizes[row] + sizes[candidates] - n_shared
            )

        return is_linked


class _SizedScratch(Scratch):
    """Scratch storage whose file count scales with the corpus. Most tables are far too small for one file per task."""

    def __init__(self, spark: SparkSession, n_documents: int):
        super().__init__(spark)
        self._n_files = max(
            math.ceil(n_documents / DOCUMENTS_PER_FILE),
            spark.sparkContext.defaultParallelism,
        )

    def keep(self, df: DataFrame, label: str = "table") -> DataFrame:
        is_overpartitioned = (
            int(self.spark.conf.get("spark.sql.shuffle.partitions")) > 2 * self._n_files
        )
        return super().keep(
            df.repartition(self._n_files) if is_overpartitioned else df, label
        )


def _text_digest() -> Column:
    return F.unhex(F.sha2(tasks.sanitize_text(), 256))


def _row_key(digest: Column | str) -> Column:
    """Build a null-safe join key from the text digest and `doc_id`."""
    return F.concat(
        digest, F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    )


def _with_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace `digest` and `doc_id` with `text`. Duplicate rows in `docs` produce duplicate nodes."""
    texts = docs.select(
        _row_key(_text_digest()).alias("key"), tasks.sanitize_text().alias("text")
    )
    return texts.join(nodes.withColumn("key", _row_key("digest")), "key").drop(
        "key", "digest", "doc_id"
    )


def _find_lsh_candidates(
    nodes: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the nodes that share an LSH bucket, with their `buckets` and the total bucket size as `centrality`."""
    width = hyperminhash.choose_band_width(config.similarity, config.miss_chance)
    bands = nodes.selectExpr(
        "node", "registers", f"explode(sequence(0, {BUCKETS // width - 1})) AS band"
    )
    bucketed = bands.selectExpr(
        "node",
        f"xxhash64(band, substring(registers, band * {width} + 1, {width})) AS bucket",
    )
    # Detect skewed buckets from a sample. Sampling affects only partitioning, not which rows are retained.
    sample = bucketed.filter(F.pmod(F.hash("node"), _NODES_PER_SAMPLE) == 0)
    hot_keys = skew.HotKeys(
        sample.withColumn("nodes", F.lit(_NODES_PER_SAMPLE)), ["bucket"], "nodes"
    )
    window = Window.partitionBy("bucket", "shard")
    is_split = hot_keys.n_shards > 1
    # Near duplicates share most of their buckets. Deriving the id from the members deduplicates those buckets.
    bucket_id = F.when(is_split, F.col("bucket")).otherwise(
        F.bit_xor(F.xxhash64("node")).over(window)
    )
    size = F.count("*").over(window) * hot_keys.n_shards
    bucket = F.struct(
        bucket_id.alias("name"),
        size.alias("size"),
        (is_split | (size > CROWD)).alias("is_crowded"),
    )
    collisions = (
        hot_keys.deal_out(bucketed, ["node"])
        .select("node", bucket.alias("of"))
        .filter("of.size > 1")
    )
    node_buckets = collisions.groupBy("node").agg(F.collect_set("of").alias("buckets"))
    return scratch.keep(
        nodes.join(
            node_buckets.withColumn("centrality", array_sum("buckets.size")), "node"
        ),
        "candidates",
    )


def _find_isolated_nodes(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each `node` whose `text` shares too few shingles with all other candidates combined to match any."""

    def map_shingles_to_nodes(batches: tasks.Batches) -> Iterator[list]:
        for batch in batches:
            for chunk in tasks.slice_texts(batch["text"]):
                hashes, bounds = config.sets(batch["text"][chunk])
                shingles = pa.array(hashes.view(np.int64)).dictionary_encode()
                codes = shingles.indices.to_numpy()
                rows = ragged.owners(bounds)
                nodes = batch["node"][chunk].to_numpy()
                shingle_rows = np.empty(len(shingles.dictionary), np.int64)
                shingle_rows[codes] = rows
                shingle_nodes = nodes[shingle_rows]
                shingle_nodes[codes[shingle_nodes[codes] != nodes[rows]]] = (
                    _SEVERAL_NODES
                )
                yield [
                    shingles.dictionary,
                    shingle_nodes,
                    np.diff(bounds)[shingle_rows],
                ]

    postings = tasks.map_batches(
        candidates.select("node", "text"),
        map_shingles_to_nodes,
        "shingle long, node long, size long",
    )
    node_ranges = postings.groupBy("shingle").agg(
        *map(F.expr, ["min(node) AS node", "max(node) AS last", "min(size) AS size"])
    )
    unique_counts = (
        node_ranges.filter(f"node = last AND node != {_SEVERAL_NODES}")
        .groupBy("node", "size")
        .count()
    )
    threshold = config.threshold
    return unique_counts.filter(
        f"{threshold.denominator} * (size - count) < {threshold.numerator} * size"
    ).select("node")


def _prune_buckets(
    candidates: DataFrame, docs: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Remove isolated nodes from oversized buckets. They remain in their other buckets."""
    in_large_buckets = candidates.filter(
        F.array_contains("buckets.is_crowded", True)
    ).select("node", "digest", "doc_id")
    members, metrics = scratch.keep_and_measure(in_large_buckets, nodes=F.count("*"))
    if not metrics["nodes"]:
        return candidates
    isolated = _find_isolated_nodes(_with_texts(members, docs), config).withColumn(
        "is_loner", F.lit(True)
    )
    buckets = F.filter(
        "buckets", lambda bucket: F.col("is_loner").isNull() | ~bucket["is_crowded"]
    )
    pruned = (
        candidates.join(isolated, "node", "left")
        .withColumn("buckets", buckets)
        .drop("is_loner")
    )
    return scratch.keep(pruned, "candidates")


def _prune_families(
    members: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Remove isolated nodes from oversized candidate clusters."""
    sizes = members.groupBy("group").count()
    large_clusters, metrics = scratch.keep_and_measure(
        sizes.filter(F.col("count") > CROWD), families=F.count("*")
    )
    if not metrics["families"]:
        return members
    hot_keys = skew.HotKeys(large_clusters, ["group"], "count")
    candidates = skew.join_lookup(
        members,
        large_clusters,
        ["group"],
        "left_semi",
        spread_by=["node"],
        hot=hot_keys,
    )
    isolated, metrics = scratch.keep_and_measure(
        _find_isolated_nodes(candidates, config), nodes=F.count("*")
    )
    return (
        scratch.keep(members.join(isolated, "node", "left_anti"), "families")
        if metrics["nodes"]
        else members
    )


def _find_linked_nodes(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the `node` and component `root` of every text that is linked to a different text."""
    candidates = _prune_buckets(
        _find_lsh_candidates(nodes, config, scratch), docs, config, scratch
    )
    bucket_members = candidates.selectExpr(
        "explode(buckets.name) AS group",
        "node",
        "centrality",
        "length(registers) AS bytes",
        "n_shingles",
        "registers",
    )
    clusters = linking.connected_components(
        linking.spanning_links(bucket_members, config.estimated, scratch), scratch
    )
    to_verify = candidates.join(clusters, "node").selectExpr(
        "digest", "doc_id", "root AS group", "node", "centrality"
    )
    cluster_members = (
        _with_texts(to_verify, docs)
        .distinct()
        .withColumn("bytes", F.octet_length("text"))
    )
    members = _prune_families(
        scratch.keep(cluster_members, "families"), config, scratch
    )
    return linking.connected_components(
        linking.spanning_links(members, config.confirmed, scratch), scratch
    )


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute and materialise the result of `find_near_duplicates`, including the `digest` of each text."""
    spark = docs.sparkSession
    sketch = tasks.map_texts(
        spark, config.sketch, "n_shingles long, registers binary"
    ).alias("sketch")
    sketched = docs.select("doc_id", _text_digest().alias("digest"), sketch).select(
        "doc_id", "digest", "sketch.*"
    )
    with ExitStack() as stack:
        rows, metrics = stack.enter_context(Scratch(spark)).keep_and_measure(
            sketched, n_documents=F.count("*")
        )
        scratch = stack.enter_context(_SizedScratch(spark, metrics["n_documents"]))
        texts = rows.filter("n_shingles > 0").groupBy(
            "digest", "n_shingles", "registers"
        )
        texts = texts.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        # Sort first so that a retried task assigns the same node ids.
        with_node_ids = texts.sortWithinPartitions("digest").withColumn(
            "node", F.monotonically_increasing_id()
        )
        nodes = scratch.keep(with_node_ids, "nodes")

        duplicates = nodes.join(
            _find_linked_nodes(docs, nodes, config, scratch), "node", "left"
        )
        duplicates = duplicates.filter("root IS NOT NULL OR copies > 1")
        duplicates = scratch.keep(
            duplicates.selectExpr(
                "digest", "doc_id", "copies", "nvl(root, node) AS root"
            ),
            "related",
        )
        component_ids = duplicates.groupBy("root").agg(
            F.min("doc_id").alias("component_id")
        )
        # Reshuffling both sides lets Spark split the skewed join when one component is very large.
        lookup = duplicates.join(component_ids.hint("rebalance"), "root").select(
            "digest", "component_id"
        )
        hot_keys = skew.HotKeys(duplicates, ["digest"], "copies")
        non_empty = skew.join_lookup(
            rows.filter("n_shingles > 0"),
            lookup,
            ["digest"],
            "left",
            spread_by=["doc_id"],
            hot=hot_keys,
        )
        all_rows = non_empty.unionByName(
            rows.filter("n_shingles = 0"), allowMissingColumns=True
        )
        component = F.coalesce("component_id", "doc_id")
        is_canonical = F.col("doc_id").eqNullSafe(component)
        result = all_rows.select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            is_canonical.alias("kept"),
            "digest",
        )
        return _SizedScratch(spark, metrics["n_documents"]).keep(
            result, "near_duplicates"
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return each row's `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the connected component, and `kept` marks the document with that id.
    A null text, or one without words, matches nothing. Rows are matched on text alone, so duplicate
    rows get the same result. A row with a null id gets the smallest id in its component; if all ids
    there are null, `component_id` is null and `kept` is true. Other columns are dropped.
    """
    return _cluster_documents(docs, config).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `find_near_duplicates` keeps, with all columns, deduplicated by id and text."""
    canonical_keys = (
        _cluster_documents(docs, config)
        .filter("kept")
        .select(_row_key("digest").alias("key"))
    )
    keyed_docs = docs.select(
        _row_key(_text_digest()).alias("key"), F.struct("*").alias("row")
    )
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(canonical_keys.distinct(), "key", "left_semi")
        .select("row.*")
    )

"""Connected components without materialising every edge or collecting a large group in one task."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markwise.functions import skew
from markwise.llm import tasks
from markwise.sources.scratch import Scratch

BLOCK_ROWS = 256
BLOCK_BYTES = 4 << 20
EDGES_PER_TASK = 250_000

# Fractions of a block: a group above _LARGE_GROUP is split and compared with its hub in partitions of _HUB_PART.
_LARGE_GROUP = 1 / 2
_HUB_PART = 1 / 16
# The hub is replicated to every partition, so beyond this count partitions grow up to a full block.
_MAX_SMALL_PARTITIONS = 1_024
_LINKS_PER_BATCH = 10_000

# Takes a tile and returns a predicate that maps a row and candidate rows to a mask of the linked candidates.
LinkTest = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]


def _cluster_tile(tile: pa.Table, test: LinkTest) -> np.ndarray:
    """Return cluster labels after comparing each probe with the non-probe rows, or with all rows if there are none.

    Rows that are already connected are not compared, so a clique takes a single step.
    """
    labels = tile["label"].to_numpy().copy()
    n_probes = int(np.count_nonzero(tile["is_probe"].to_numpy()))
    is_linked = test(tile)
    for row in range(n_probes):
        start = n_probes if n_probes < len(labels) else row + 1
        candidates = start + np.flatnonzero(labels[start:] != labels[row])
        if len(candidates) and len(
            matched_labels := labels[candidates[is_linked(row, candidates)]]
        ):
            labels[np.isin(labels, matched_labels)] = labels[row]
    return labels


def _link_tiles(tiles: DataFrame, test: LinkTest) -> DataFrame:
    """Link each merged label to its final cluster label. A tile emits fewer links than it has labels."""

    def link_partition(batches: tasks.Batches) -> Iterator[np.ndarray]:
        links = []
        for (group, _, _), tile_batches in tasks.group_sorted_batches(
            batches, ["group", "left", "right"]
        ):
            tile = pa.Table.from_batches(tile_batches).combine_chunks()
            label_pairs = set(
                zip(
                    tile["label"].to_numpy().tolist(),
                    _cluster_tile(tile, test).tolist(),
                )
            )
            links += [(group, old, new) for old, new in label_pairs if old != new]
            if len(links) >= _LINKS_PER_BATCH:
                yield np.array(links).T
                links = []
        if links:
            yield np.array(links).T

    partitioned = tiles.repartition("group", "left", "right")
    sorted_tiles = partitioned.sortWithinPartitions(
        "group", "left", "right", F.desc("is_probe"), "node"
    )
    return tasks.map_batches(
        sorted_tiles, link_partition, "group long, node long, other long"
    )


def _node_partition(n_partitions: Column | str) -> Column:
    return F.pmod(F.xxhash64("node"), n_partitions)


def _link_unmatched_members(
    members: DataFrame, hub_links: DataFrame, test: LinkTest, scratch: Scratch
) -> DataFrame:
    """Compare members not linked to their hub with the rest of their group, one pair of blocks at a time."""
    hub_labels = hub_links.select("group", "node", F.col("other").alias("label"))
    labelled = members.join(hub_labels, ["group", "node"], "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    is_unmatched = F.col("label") != F.col("hub")
    block_counts = labelled.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_unmatched, F.col("load")))).alias("n_stray"),
        F.ceil(F.sum(F.when(~is_unmatched, F.col("load")))).alias("n_reached"),
        F.count("*").alias("n_members"),
    )
    block_counts = scratch.keep(block_counts.filter("n_stray > 0"), "blocks")
    hot_keys = skew.HotKeys(block_counts, ["group"], "n_members")
    block = F.when(is_unmatched, _node_partition("n_stray")).otherwise(
        F.col("n_stray") + _node_partition("n_reached")
    )
    n_block_pairs = F.col("n_stray") + F.when(
        is_unmatched, F.col("n_reached")
    ).otherwise(0)
    paired = skew.join_lookup(
        labelled, block_counts, ["group"], spread_by=["node"], hot=hot_keys
    ).select(
        "*",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), n_block_pairs - 1)).alias("partner"),
    )
    tile_keys = {
        "left": F.least("block", "partner"),
        "right": F.greatest("block", "partner"),
    }
    return _link_tiles(
        paired.withColumns(
            tile_keys | {"is_probe": F.col("block") <= F.col("partner")}
        ),
        test,
    )


def spanning_links(members: DataFrame, test: LinkTest, scratch: Scratch) -> DataFrame:
    """Return links (`node`, `other`) with the same connectivity as all pairwise links within each group.

    `members` has `group`, `node`, its size in `bytes`, its `centrality`, and the columns that `test` reads.
    A small group is processed in one task. Members of a large group are first compared with its most
    central member, the hub, which resolves any number of near duplicates in linear time. Unmatched
    members are then compared with the whole group in bounded tiles, so no connection is lost.
    """
    members = members.withColumn(
        "load", F.greatest(F.col("bytes") / BLOCK_BYTES, F.lit(1 / BLOCK_ROWS))
    )
    groups = members.groupBy("group").agg(
        F.sum("load").alias("total"),
        F.count("*").alias("size"),
        F.max(F.struct("centrality", "node"))["node"].alias("hub"),
    )
    large_groups, metrics = scratch.keep_and_measure(
        groups.filter(F.col("total") > _LARGE_GROUP), groups=F.count("*")
    )
    hot_keys = skew.HotKeys(large_groups, ["group"], "size")
    members = skew.join_lookup(
        members, large_groups, ["group"], "left", spread_by=["node"], hot=hot_keys
    )

    target_partitions = F.greatest(
        F.least(F.col("total") / _HUB_PART, F.lit(_MAX_SMALL_PARTITIONS)), "total"
    )
    n_partitions = F.when(F.col("hub").isNull(), 1).otherwise(
        F.least(F.ceil(target_partitions), "size")
    )
    is_probe = F.coalesce(F.col("node") == F.col("hub"), F.lit(True))
    partitions = F.when(is_probe, F.sequence(F.lit(0), n_partitions - 1)).otherwise(
        F.array(_node_partition(n_partitions))
    )
    tiles = members.withColumn("right", F.explode(partitions))
    links = _link_tiles(
        tiles.withColumns(
            {"left": F.lit(0), "is_probe": is_probe, "label": F.col("node")}
        ),
        test,
    )
    if metrics["groups"]:
        links = scratch.keep(links, "links")
        links = links.union(
            _link_unmatched_members(
                members.filter("hub IS NOT NULL"), links, test, scratch
            )
        )
    return links.select("node", "other")


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Convert a 2 x N edge array into edges from each node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while ((roots := parents[endpoints])[0] != roots[1]).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return np.stack([nodes, nodes[parents]])[:, nodes != nodes[parents]]


def _contract_edges(batches: tasks.Batches) -> Iterator[np.ndarray]:
    """Contract a task's edges with `_to_star_edges`, about `EDGES_PER_TASK` at a time."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["node"].to_numpy(), batch["other"].to_numpy()]]
        )
        if buffer.shape[1] >= EDGES_PER_TASK:
            yield _to_star_edges(buffer)
            buffer = buffer[:, :0]
    if buffer.size:
        yield _to_star_edges(buffer)


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add `least`, the minimum of a node and its neighbours. Spark splits this join on skewed nodes."""
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("other")).alias("least")
    )
    return edges.join(min_neighbours.hint("rebalance"), "node")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether the source node of every edge has degree one."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, 1 AS leaves), struct(other AS node, 0 AS leaves)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(leaves) = 1 AND count(*) > 1 AS inner"))
        .filter("`inner`")
        .isEmpty()
    )


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Return every linked `node` with its `root`, the smallest node in its component.

    Large-star and small-star steps alternate until only stars are left, which takes a polylogarithmic
    number of rounds (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    Tasks first contract their edges locally, since every round has many stages to plan, schedule and track.
    """
    oriented = links.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges, metrics = scratch.keep_and_measure(
        oriented.filter("node != other").distinct(), edges=F.count("*")
    )
    coalesced = edges.coalesce(max(math.ceil(metrics["edges"] / EDGES_PER_TASK), 1))
    edges = scratch.keep(
        tasks.map_batches(coalesced, _contract_edges, "node long, other long"), "edges"
    )
    while not _is_star_forest(edges):
        symmetric = edges.union(edges.select("other", "node"))
        large_star = (
            _with_min_neighbour(symmetric)
            .filter("other > node")
            .selectExpr("other AS node", "least AS other")
        )
        small_star = _with_min_neighbour(large_star).selectExpr(
            "explode(array(node, other)) AS node", "least AS other"
        )
        edges = scratch.keep(small_star.filter("node != other").distinct(), "edges")
    roots = edges.select("other").distinct()
    return edges.union(roots.select("other", "other")).toDF("node", "root")

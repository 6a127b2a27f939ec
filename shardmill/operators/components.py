"""Find connected components and each node's distance from the smallest node in its component.

Components are found with star joins. Computing distances with joins would take one Spark pass per hop,
which does not scale to long chains, so tasks run an array-based breadth-first search over whole components
in parallel. A component too large for one task is split into blocks. Between passes the blocks are
repartitioned by current label, so a better label propagates across an entire known cluster per pass.

A *label* is a ``root`` and the number of ``hops`` from it. Smaller labels are better.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from shardmill.operators.connectivity import connected_components, union_components
from shardmill.operators.skew import Lookup
from shardmill.operators.tables import repartition_for_parallelism
from shardmill.sources.scratch import materialize, write_scratch_table

BLOCK_ROWS = 200_000

_LABELS_DDL = "node string, root string, hops bigint"
_UNREACHED = np.iinfo(np.int64).max


def find_component_roots(
    memberships: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the smallest reachable node (``root``) and minimum ``hops`` to it for each ``node`` that shares a link.

    ``memberships`` has the string columns ``node`` and ``link``. Nodes that share a link are one hop
    apart; they are never expanded into pairs.
    """
    memberships = materialize(memberships)
    hubs = Lookup(memberships.groupBy("link").agg(F.min("node").alias("hub")), "link")
    components = Lookup(
        connected_components(hubs.attach(memberships).select("node", "hub")), "node"
    )
    members = materialize(components.attach(memberships))
    oversized = Lookup(
        members.groupBy("component").count().filter(col("count") > block_rows),
        "component",
    )

    num_blocks = max(
        memberships.sparkSession.sparkContext.defaultParallelism,
        math.ceil(members.count() / block_rows),
    )
    bucketed = oversized.not_matching(members).withColumn(
        "block", pmod(xxhash64("component"), lit(num_blocks))
    )
    roots = _propagate_labels_by_block(bucketed.withColumn("best", _initial_label()))
    if oversized.is_empty:
        return roots
    return roots.unionByName(
        _propagate_labels_iteratively(
            materialize(oversized.matching(members)), block_rows
        )
    )


def _make_label(root: Column, hops: Column) -> Column:
    return struct(root.alias("root"), hops.cast("long").alias("hops"))


def _initial_label() -> Column:
    return _make_label(col("node"), lit(0))


def _propagate_labels_by_block(labelled: DataFrame) -> DataFrame:
    partitioned = repartition_for_parallelism(
        labelled.select("block", "best.*", "node", "link"), "block"
    )
    return partitioned.groupBy("block").applyInArrow(_resolve_block_labels, _LABELS_DDL)


def _propagate_labels_iteratively(memberships: DataFrame, block_rows: int) -> DataFrame:
    num_blocks = math.ceil(memberships.count() / block_rows)
    labelled = memberships.withColumns(
        {"best": _initial_label(), "offer": _initial_label()}
    )
    candidate_label = _make_label(F.min("best")["root"], F.min("best")["hops"] + 1)
    while True:
        node_labels = Lookup(
            write_scratch_table(_settle_blocks(labelled, num_blocks), "labels"), "node"
        )
        labelled = node_labels.attach(memberships)
        link_labels = labelled.groupBy("link").agg(
            candidate_label.alias("offer"), F.max("best").alias("worst")
        )
        unconverged = Lookup(
            link_labels.filter(col("offer") < col("worst")).drop("worst"), "link"
        )
        if unconverged.is_empty:
            return node_labels.table.select("node", "best.*")
        labelled = unconverged.attach(labelled, "left")


def _settle_blocks(labelled: DataFrame, num_blocks: int) -> DataFrame:
    """Run one label propagation pass and return each node's ``best`` label.

    Nodes are partitioned by their previous label, so a node's candidate label (``offer``) reaches its whole cluster.
    """
    blocks = labelled.repartitionByRange(num_blocks, "best", "node", "link").withColumn(
        "block", spark_partition_id()
    )
    propagated = _propagate_labels_by_block(
        blocks.withColumn("best", least("best", "offer"))
    )
    return propagated.groupBy("node").agg(F.min(struct("root", "hops")).alias("best"))


def _resolve_block_labels(block: pa.Table) -> pa.Table:
    """Return the best label for each node in a block, using only the links in that block."""
    names = pc.unique(
        pa.chunked_array([*block["node"].chunks, *block["root"].chunks])
    ).sort()
    root = pc.index_in(block["root"], names).to_numpy()
    node_ids, node = np.unique(
        pc.index_in(block["node"], names).to_numpy(), return_inverse=True
    )
    link = (
        len(node_ids) + pc.index_in(block["link"], pc.unique(block["link"])).to_numpy()
    )

    num_vertices = link.max() + 1
    cluster = union_components(np.arange(num_vertices), node, link)
    min_root = np.full(num_vertices, len(names))
    np.minimum.at(min_root, cluster[node], root)
    # The graph is bipartite (nodes and links), so one hop is two edges.
    distances = np.full(num_vertices, _UNREACHED)
    is_source = root == min_root[cluster[node]]
    np.minimum.at(distances, node[is_source], 2 * block["hops"].to_numpy()[is_source])
    hops = (
        _relax_distances(distances, np.r_[node, link], np.r_[link, node])[
            : len(node_ids)
        ]
        // 2
    )
    return pa.table(
        {
            "node": names.take(node_ids),
            "root": names.take(min_root[cluster[: len(node_ids)]]),
            "hops": hops,
        }
    )


def _relax_distances(
    distances: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Relax ``distances`` in place along the edges from ``src`` to ``dst``, using multi-source breadth-first search."""
    dst = dst[np.argsort(src)]
    degrees = np.bincount(src, minlength=len(distances))
    end_offsets = np.cumsum(degrees)
    sources = np.argsort(distances)[: (distances < _UNREACHED).sum()]
    source_levels = distances[sources]
    frontier = sources[:0]
    level = 0
    next_source = 0
    while len(frontier) or next_source < len(sources):
        level = level if len(frontier) else source_levels[next_source]
        new_sources = sources[
            next_source : np.searchsorted(source_levels, level, "right")
        ]
        next_source += len(new_sources)
        frontier = np.r_[frontier, new_sources[distances[new_sources] == level]]
        counts = degrees[frontier]
        neighbours = dst[
            np.repeat(end_offsets[frontier] - np.cumsum(counts), counts)
            + np.arange(counts.sum())
        ]
        level += 1
        frontier = np.unique(neighbours[distances[neighbours] > level])
        distances[frontier] = level
    return distances

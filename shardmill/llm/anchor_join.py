"""Hamming-distance similarity join for 64-bit fingerprints, using anchor-point covering.

The anchors are the codewords of a covering code, so every fingerprint has a home anchor within the covering
radius. Two fingerprints within a threshold of each other are therefore both within radius plus threshold
of either home anchor. Each fingerprint is replicated to the anchors in that range and compared with their
home buckets, the fingerprints that have that anchor as their home
(Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014).

A single code over all 64 bits would need about 130,000 replicas for a distance of 4, so the covering is applied
to two 31-bit segments using the perfect Hamming code (2**26 anchors, radius 1). At a distance of 4, either
the first segments differ in at most 2 bits or the second segments in at most 1. A pair only has to be compared
at the greater of its two home anchors, which leaves about 88 replicas per fingerprint with no false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    shiftright,
    when,
    xxhash64,
)

from shardmill.llm.columns import nested_literal
from shardmill.operators.connectivity import union_components
from shardmill.operators.skew import Lookup

MAX_DISTANCE = 7

_PARITY_BITS = 5
_SEGMENT_BITS = 2**_PARITY_BITS - 1
_COVERING_RADIUS = 1
_TILE = ("anchor", "tile")


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 512
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must have a ``fingerprint`` column of distinct longs. Tasks emit a spanning forest of
    the pairs they find, so the edge count of a dense cluster is linear in its size. A home bucket with
    more than ``tile_size`` fingerprints is split into tiles that are compared by several tasks.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance has to be between 0 and {MAX_DISTANCE} bits.")
    home_buckets = _split_home_buckets(_assign_home_anchors(fingerprints), tile_size)
    replicas = _assign_tiles(
        home_buckets, thresholds=[max_distance // 2, (max_distance - 1) // 2]
    )

    def find_partition_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles, tile_offsets in _rebatch_by_tile(batches):
            yield _spanning_forest(tiles, tile_offsets, max_distance)

    sorted_replicas = replicas.repartition(*_TILE).sortWithinPartitions(
        *_TILE, desc("at_home")
    )
    return sorted_replicas.mapInArrow(find_partition_edges, "one long, other long")


def _assign_home_anchors(fingerprints: DataFrame) -> DataFrame:
    """Split each fingerprint into two segments and compute their syndromes and home anchors.

    The segment index is stored in the high bits, so the two segments never share an anchor.
    """
    mask = 2**_SEGMENT_BITS - 1
    segments = [
        shiftright("fingerprint", 32 * index).bitwiseAND(mask) + (index << 32)
        for index in (0, 1)
    ]
    exploded = fingerprints.select(
        "fingerprint", posexplode(array(*segments)).alias("segment", "bits")
    )
    # A nonzero syndrome is the 1-based position of the single bit that differs from the nearest codeword.
    home_anchor = expr("bits ^ shiftright(shiftleft(1L, syndrome), 1)")
    return exploded.withColumn("syndrome", _syndrome(col("bits"))).withColumn(
        "home", home_anchor
    )


def _syndrome(bits: Column) -> Column:
    """Return the XOR of the 1-based positions of a segment's set bits, which is 0 for a codeword."""
    parity_masks = [
        sum(1 << bit for bit in range(_SEGMENT_BITS) if (bit + 1) >> row & 1)
        for row in range(_PARITY_BITS)
    ]
    return sum(
        bit_count(bits.bitwiseAND(mask)) % 2 * 2**row
        for row, mask in enumerate(parity_masks)
    )


def _flips_by_syndrome(max_flips: int) -> list[list[int]]:
    """For each syndrome, list the XOR masks with at most ``max_flips`` set bits that produce a codeword."""
    masks = [[] for _ in range(2**_PARITY_BITS)]
    for num_flips in range(max_flips + 1):
        for positions in combinations(range(1, _SEGMENT_BITS + 1), num_flips):
            masks[reduce(xor, positions, 0)].append(
                sum(1 << (position - 1) for position in positions)
            )
    return masks


def _split_home_buckets(home_buckets: DataFrame, tile_size: int) -> DataFrame:
    """Split each home bucket into ``parts`` of about ``tile_size`` rows, assigning each row a ``part`` by hash."""
    part_counts = home_buckets.groupBy("home").agg(
        ceil(count("*") / tile_size).alias("parts")
    )
    with_parts = (
        Lookup(part_counts.filter("parts > 1"), "home")
        .attach(home_buckets, "left")
        .fillna({"parts": 1})
    )
    return with_parts.withColumn("part", pmod(xxhash64("fingerprint"), "parts"))


def _expand_to_nearby_anchors(
    home_buckets: DataFrame, thresholds: list[int]
) -> DataFrame:
    """Replicate each fingerprint to every ``anchor`` in range that is greater than or equal to its home anchor."""
    masks = nested_literal(
        [_flips_by_syndrome(_COVERING_RADIUS + t) for t in thresholds],
        "array<array<array<long>>>",
    )
    exploded = home_buckets.withColumn(
        "flip", explode(masks[col("segment")][col("syndrome")])
    )
    return exploded.withColumn("anchor", col("bits").bitwiseXOR(col("flip"))).filter(
        "anchor >= home"
    )


def _assign_tiles(home_buckets: DataFrame, thresholds: list[int]) -> DataFrame:
    """Partition each anchor's comparisons into a grid of tiles.

    The grid has a row per part of the build side (the home bucket) and a column per part of the probe side
    (the replicas). Only skewed home anchors and those near them have more than one tile. An anchor has a fixed
    number of neighbours and a tile takes one part from each, so tile size does not grow with the data.
    """
    skewed_anchors = _expand_to_nearby_anchors(
        home_buckets.filter("parts > 1"), thresholds
    ).groupBy("anchor")
    height = F.max(when(col("anchor") == col("home"), col("parts")))
    grids = Lookup(
        skewed_anchors.agg(height.alias("height"), F.max("parts").alias("width")),
        "anchor",
    )

    build_df = home_buckets.select(
        col("home").alias("anchor"), "fingerprint", "part", lit(True).alias("at_home")
    )
    probe_df = _expand_to_nearby_anchors(home_buckets, thresholds).select(
        "anchor", "fingerprint", "part", lit(False).alias("at_home")
    )
    with_grid = grids.attach(build_df.unionByName(probe_df), "left").fillna(
        {"height": 1, "width": 1}
    )
    replicas = with_grid.withColumn(
        "copy", explode(expr("sequence(0L, if(at_home, width, height) - 1)"))
    )
    tile = expr("if(at_home, part * width + copy, copy * width + part)")
    return replicas.select("anchor", tile.alias("tile"), "at_home", "fingerprint")


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to tile boundaries, yielding each batch with the start offsets of its tiles."""
    buffered = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffered, batch])
        anchor, tile = (rows[name].to_numpy() for name in _TILE)
        tile_offsets = np.flatnonzero(
            np.r_[True, (anchor[1:] != anchor[:-1]) | (tile[1:] != tile[:-1])]
        )
        if len(tile_offsets) > 1:
            yield rows[: tile_offsets[-1]], tile_offsets[:-1]
        buffered = [rows[tile_offsets[-1] :]]
    for rows in buffered:
        yield rows, np.array([0])


def _spanning_forest(
    tiles: pa.RecordBatch, tile_offsets: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the pairs within ``max_distance`` in a batch of tiles.

    The loop is vectorized across tiles: iteration k compares every probe row with the k-th build row of its tile.
    """
    is_build = tiles["at_home"].to_numpy(zero_copy_only=False)
    bits = tiles["fingerprint"].to_numpy().view(np.uint64)
    fingerprints, node_ids = np.unique(bits.view(np.int64), return_inverse=True)
    tile_sizes = np.diff(tile_offsets, append=len(tiles))
    probe_idx = np.flatnonzero(~is_build)
    build_idx = np.repeat(tile_offsets, tile_sizes)[probe_idx]

    roots = np.arange(len(fingerprints))
    while (pending := is_build[build_idx]).any():
        probe_idx = probe_idx[pending]
        build_idx = build_idx[pending]
        is_match = np.bitwise_count(bits[probe_idx] ^ bits[build_idx]) <= max_distance
        roots = union_components(
            roots, node_ids[probe_idx[is_match]], node_ids[build_idx[is_match]]
        )
        build_idx += 1
    is_non_root = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"one": fingerprints[is_non_root], "other": fingerprints[roots[is_non_root]]}
    )

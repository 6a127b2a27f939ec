"""Detect shards with overlapping orders, which would be double-counted when replacing shards by file name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shardmill.operators.components import BLOCK_ROWS, find_component_roots
from shardmill.operators.skew import Lookup
from shardmill.operators.tables import (
    top_n_per_group,
    filter_without_pushdown,
    repartition_for_parallelism,
)
from shardmill.schemas import ORDER_FIELDS, SHARD
from shardmill.sources.scratch import materialize

# Placeholder that exporters write for orders without an ID yet. Ignores case and surrounding whitespace.
PLACEHOLDER_ID_PATTERN = r"(?iU)^\s*+pending\s*+\z"

# A shard's bottom-k sketch holds its smallest ID hashes. This size keeps the similarity's standard error under 0.016.
_SKETCH_SIZE = 1000
# Number of leading sketch hashes (the head) used for candidate generation.
_HEAD_SIZE = 64
# The minimum similarity the search must detect, and the fraction of two full heads that such a pair
# shares with 99.8% probability.
_SOUGHT, _SHARED_OF_FULL_HEADS = 0.8, 0.65
# Skewed join keys are salted into buckets (tiles) of about this many rows.
_SHARDS_PER_TILE = 64


def identical_shards(records: DataFrame) -> DataFrame:
    """Return the shards whose raw records are identical to another shard's, ignoring row order.

    Shards are compared by row count and the sums of two 64-bit hashes of each record, so only one
    row per shard is shuffled and the collision probability is negligible.
    """
    # Spark's hash skips nulls, so include a null indicator for each field.
    hash_inputs = [*[col(name).isNull() for name in ORDER_FIELDS], *ORDER_FIELDS]
    checksums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in (1, 2)
    ]
    shards = materialize(
        records.groupBy(SHARD).agg(
            count("*").alias("rows_in"), array(*checksums).alias("sums")
        )
    )
    groups = shards.groupBy("rows_in", "sums").agg(
        F.min(SHARD).alias("first_shard"), count("*").alias("group_size")
    )
    duplicate_groups = Lookup(groups.filter(col("group_size") > 1), "rows_in", "sums")
    return duplicate_groups.attach(shards).select(
        SHARD, "first_shard", "group_size", "rows_in"
    )


def _build_sketches(orders: DataFrame) -> DataFrame:
    hashes = orders.select(SHARD, xxhash64("order_id").alias("hash")).distinct()
    smallest_hashes = top_n_per_group(hashes, [SHARD], ["hash"], _SKETCH_SIZE)
    sketches = smallest_hashes.groupBy(SHARD).agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
    return sketches.withColumn("head", F.slice("sketch", 1, _HEAD_SIZE)).withColumn(
        "head_id", xxhash64("head")
    )


def _build_prefix_index(heads: DataFrame) -> DataFrame:
    """Index the least frequent hashes of each head, keeping only those shared with other heads.

    Uses prefix filtering: under a global ordering, two sufficiently similar sets share a hash in their prefixes
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). The smaller set of a pair only
    needs the shorter prefix flagged by ``if_smaller``. Placeholder IDs sort last, so they generate no pairs.
    """
    hashes = heads.select(
        "head_id", size("head").alias("size"), explode("head").alias("hash")
    )
    shared_hashes = Lookup(
        hashes.groupBy("hash").agg(count("*").alias("holders")).filter("holders > 1"),
        "hash",
    )
    reverse_rank = row_number().over(
        Window.partitionBy("head_id").orderBy(desc("holders"), "hash")
    )

    def is_in_prefix(overlap_if_complete: float) -> Column:
        """Check prefix membership. Below the size cutoff, a head and its matches cover every ID in their shards."""
        min_overlap = when(
            col("size") < _SOUGHT * _HEAD_SIZE, overlap_if_complete
        ).otherwise(_SHARED_OF_FULL_HEADS)
        return col("from_end") >= ceil(min_overlap * col("size") - 1e-9)

    prefixes = (
        shared_hashes.attach(hashes)
        .withColumn("from_end", reverse_rank)
        .filter(is_in_prefix(_SOUGHT))
    )
    return prefixes.select(
        "hash",
        "head_id",
        "size",
        is_in_prefix(2 * _SOUGHT / (1 + _SOUGHT)).alias("if_smaller"),
    )


def _candidate_heads(heads: DataFrame) -> DataFrame:
    """Return the (``head_id``, ``other_id``) pairs whose prefixes share a hash."""
    prefixes = materialize(_build_prefix_index(heads))
    # Hashes that occur in the same set of heads produce the same pairs, so keep only one as the join key.
    fingerprint = bit_xor(xxhash64("head_id", "if_smaller")).alias("holders")
    join_keys = prefixes.groupBy("hash").agg(
        fingerprint, ceil(count_if("if_smaller") / _SHARDS_PER_TILE).alias("tiles")
    )
    join_keys = (
        join_keys.filter("tiles > 0")
        .groupBy("holders", "tiles")
        .agg(F.min("hash").alias("hash"))
        .drop("holders")
    )
    keyed_prefixes = (
        Lookup(join_keys, "hash")
        .attach(prefixes)
        .withColumn("rank", struct("size", "head_id"))
    )

    smaller_heads = keyed_prefixes.filter("if_smaller").selectExpr(
        "hash", "pmod(head_id, tiles) AS tile", "rank AS other"
    )
    larger_heads = keyed_prefixes.withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )
    pairs = repartition_for_parallelism(larger_heads, "hash", "tile").join(
        smaller_heads.hint("merge"), ["hash", "tile"]
    )
    return (
        pairs.filter("rank > other")
        .selectExpr("head_id", "other.head_id AS other_id")
        .distinct()
    )


def _find_candidate_pairs(heads: DataFrame) -> DataFrame:
    """Return every ``other_id`` and salt bucket (``tile``) that each ``head_id`` must be compared with."""
    symmetric_pairs = expr(
        "stack(2, head_id, other_id, other_id, head_id) AS (head_id, other_id)"
    )
    self_pairs = heads.filter("shards > 1").select(
        "head_id", col("head_id").alias("other_id")
    )
    pairs = materialize(
        _candidate_heads(heads).select(symmetric_pairs).union(self_pairs)
    )
    pairs_with_tiles = Lookup(
        heads.select(col("head_id").alias("other_id"), "tiles"), "other_id"
    ).attach(pairs)
    return pairs_with_tiles.withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    ).drop("tiles")


def _jaccard_similarity(a: Column, b: Column) -> Column:
    """Estimate Jaccard similarity over the hash range that both sketches cover. Exact for small shards."""
    max_hash = least(get(a, _SKETCH_SIZE - 1), get(b, _SKETCH_SIZE - 1))
    all_hashes = concat(a, b)
    hashes_in_range = when(max_hash.isNull(), all_hashes).otherwise(
        F.filter(all_hashes, lambda x: x <= max_hash)
    )
    intersection_size = size(array_intersect(a, b))
    return intersection_size / (size(hashes_in_range) - intersection_size)


def near_duplicate_shards(orders: DataFrame, min_similarity: float = 0.7) -> DataFrame:
    """Return stored shard pairs whose order IDs have an estimated Jaccard similarity of at least ``min_similarity``.

    The search is tuned for similarities of 0.8 and above; the default allows for estimation error.
    Copies usually share a sketch head, so even a large group of them adds only a few entries to the search.
    """
    sketches = materialize(_build_sketches(orders))
    heads = sketches.groupBy("head_id", "head").agg(count("*").alias("shards"))
    heads = materialize(
        heads.withColumn("tiles", ceil(col("shards") / _SHARDS_PER_TILE))
    )
    left = sketches.select(col(SHARD).alias("shard_a"), "sketch", "head_id")
    right = (
        Lookup(heads.select("head_id", "tiles"), "head_id")
        .attach(sketches)
        .select(
            col(SHARD).alias("shard_b"),
            col("sketch").alias("other_sketch"),
            col("head_id").alias("other_id"),
            pmod(xxhash64(SHARD), "tiles").alias("tile"),
        )
    )
    pairs = (
        repartition_for_parallelism(
            left.join(_find_candidate_pairs(heads), "head_id"), "other_id", "tile"
        )
        .join(right, ["other_id", "tile"])
        .filter(col("shard_a") < col("shard_b"))
        .select(
            "shard_a",
            "shard_b",
            _jaccard_similarity(col("sketch"), col("other_sketch")).alias("similarity"),
        )
    )
    return filter_without_pushdown(pairs, col("similarity") >= min_similarity)


def _build_overlap_graph(orders: DataFrame) -> DataFrame:
    """Build a graph with shards as nodes and one hyperedge (``link``) per distinct set of shards sharing an ID."""
    order_shards = orders.filter(~col("order_id").rlike(PLACEHOLDER_ID_PATTERN)).select(
        "order_id", SHARD
    )
    shard_set_hashes = [F.hex(bit_xor(xxhash64(lit(seed), SHARD))) for seed in (1, 2)]
    shared_ids = (
        order_shards.distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("shards"), concat_ws("-", *shard_set_hashes).alias("link")
        )
        .filter(col("shards") > 1)
    )
    shard_links = Lookup(shared_ids.drop("shards"), "order_id").attach(order_shards)
    return shard_links.select(col(SHARD).alias("node"), "link").distinct()


def overlapping_shard_groups(
    orders: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Group stored shards into connected components by shared order IDs, ignoring placeholder IDs.

    ``group_id`` is the smallest shard name in the component, and ``hops`` is the shortest path length from it.
    """
    roots = find_component_roots(
        _build_overlap_graph(orders), block_rows
    ).withColumnRenamed("node", SHARD)
    shards = materialize(
        orders.select(SHARD)
        .distinct()
        .join(roots, SHARD, "left")
        .select(
            SHARD,
            coalesce("root", SHARD).alias("group_id"),
            zeroifnull("hops").cast("int").alias("hops"),
        )
    )
    group_sizes = Lookup(
        shards.groupBy("group_id").agg(count("*").alias("group_size")), "group_id"
    )
    return group_sizes.attach(shards).select(SHARD, "group_id", "group_size", "hops")

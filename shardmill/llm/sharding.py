"""Shuffle documents reproducibly into shards of equal row counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, lit

from shardmill.llm.columns import AliasedColumns
from shardmill.llm.feistel import FeistelPermutation
from shardmill.llm.prefix_sums import PrefixSums, random_key


def assign_shards(
    docs: DataFrame, n_shards: int, *, seed: int = 0, in_order: bool = False
) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row.

    A prefix sum assigns global row numbers, and a Feistel permutation maps each number to a
    position. Position ``p`` is slot ``p // n_shards`` of shard ``p % n_shards``, so row counts differ by
    at most one and slots are contiguous from 0. The result depends only on the rows and the seed.

    With ``in_order``, the output is split into equal-sized range partitions sorted by (shard, slot), ready
    to be written; a shard can span multiple partitions. This requires a second shuffle.

    Every row gets a unique position regardless of its text, including duplicates. Rows that share
    a ``doc_id`` (including null) are ordered by content, and heavily skewed IDs are split across
    tasks. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    aliased = AliasedColumns(docs)
    keyed_df = aliased.rows.withColumns(
        {"key": random_key(aliased["doc_id"], 0, "row number"), "size": lit(1)}
    )
    prefix_sums = PrefixSums(keyed_df)
    n_rows = prefix_sums.total()
    numbered_df = prefix_sums.with_offsets(
        keyed_df, [aliased["doc_id"], aliased.content_hash]
    )
    permuted_df = numbered_df.withColumn(
        "position", FeistelPermutation(n_rows, seed).of(col("offset"))
    )
    sharded_df = aliased.restore(
        permuted_df,
        shard=(col("position") % n_shards).cast("int"),
        slot=expr(f"position div {n_shards:d}"),
    )
    return _partition_by_shard(sharded_df, n_shards, n_rows) if in_order else sharded_df


def write_shards(docs: DataFrame, folder: str, n_shards: int, *, seed: int = 0) -> None:
    """Write a new Parquet table partitioned by shard. Reading a shard's files in name order yields slot order."""
    assign_shards(docs, n_shards, seed=seed, in_order=True).write.partitionBy(
        "shard"
    ).parquet(folder)


def _partition_by_shard(sharded_df: DataFrame, n_shards: int, n_rows: int) -> DataFrame:
    """Range-partition using computed partition IDs to avoid the sampling pass of ``repartitionByRange``."""
    n_partitions = int(sharded_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    relative_position = (
        col("shard") + col("slot") / (n_rows // n_shards + 1)
    ) / n_shards
    partitioned_df = sharded_df.repartitionById(
        n_partitions, floor(relative_position * n_partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions("shard", "slot")

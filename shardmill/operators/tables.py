"""Generic DataFrame helpers used by the order-specific operators."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from shardmill.functions.measures import nulls_last_key
from shardmill.schemas import SHARD


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, so that expensive columns are computed only once.

    Spark pushes a plain ``where`` below the projection, duplicating the parsing expressions. Generators
    are not pushed down, so this uses an ``explode`` that emits a row only when the condition holds.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so that a compute-intensive step can use the whole cluster.

    Spark sizes tasks by bytes and would coalesce a small input into one task regardless of per-row cost.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *keys)


def cluster_by_shard(df: DataFrame) -> DataFrame:
    """Cluster rows by shard so that each shard spans few files. Large shards are split across tasks."""
    return df.hint("rebalance", SHARD).sortWithinPartitions(SHARD)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    For ``n`` up to 1,000, Spark applies the group limit before the shuffle, so even a skewed group
    shuffles at most ``n`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all of its columns."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def aggregate_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the ``order_by`` columns of each group's first row (ascending, nulls last), plus ``aggregates``.

    Using an aggregate allows partial aggregation before the shuffle and also works on streaming DataFrames.
    """
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    aggregated = df.groupBy(*keys).agg(
        F.min(nulls_last_key(order_by)).alias("first"), *agg_exprs
    )
    return aggregated.select(
        *keys, *[f"first.{name}" for name in order_by], *aggregates
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def distinct_shards(*dfs: DataFrame) -> DataFrame:
    """Return the distinct shard names across the given DataFrames."""
    return union_by_name(*[df.select(SHARD) for df in dfs]).distinct()

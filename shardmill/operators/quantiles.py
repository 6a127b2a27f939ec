"""Exact order statistics for groups of any size.

Spark's built-in ``percentile`` and ``median`` collect all values of a group in one task's memory.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, when

from shardmill.operators.skew import Lookup, OrderedGroups, RunningAggregate
from shardmill.sources.scratch import materialize

RankFunction = Callable[[Column], Column]


def rank_at_percentile(percentile: int) -> RankFunction:
    """Return a function mapping a group's size to the rank at ``percentile`` percent, rounded up."""
    return lambda size: call_function("div", size * percentile + 99, lit(100))


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, RankFunction],
) -> DataFrame:
    """Return each group's ``size`` and one column per entry in ``ranks`` with the value at that rank.

    Ranks are 1-based, in ascending order, and given as functions of the group size. Duplicate
    values are aggregated into counts before sorting.
    """
    counts = materialize(df.groupBy(*keys, value_col).count())
    group_sizes = Lookup(counts.groupBy(*keys).agg(F.sum("count").alias("size")), *keys)
    cumulative_counts = (
        OrderedGroups.of(counts, keys, [value_col])
        .look_back(below=RunningAggregate.sum("count"))
        .rows
    )
    first_rank = col("below") + 1
    last_rank = col("below") + col("count")
    agg_exprs = [
        F.max(
            when(rank_fn(col("size")).between(first_rank, last_rank), col(value_col))
        ).alias(name)
        for name, rank_fn in ranks.items()
    ]
    return group_sizes.attach(cumulative_counts).groupBy(*keys, "size").agg(*agg_exprs)


def medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per group, averaging the two middle values for even-sized groups."""
    median_rank = rank_at_percentile(50)
    middle_values = values_at_ranks(
        df,
        keys,
        value_col,
        {"lower": median_rank, "upper": lambda size: median_rank(size + 1)},
    )
    return middle_values.select(
        *keys, ((col("lower") + col("upper")) / 2).alias(output_col)
    )


def order_value_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles and the maximum order value per region and category, without interpolation."""
    ranks = {
        f"p{percentile}": rank_at_percentile(percentile) for percentile in percentiles
    }
    stats_df = values_at_ranks(
        orders,
        ["region", "category"],
        "revenue",
        {**ranks, "largest": lambda size: size},
    )
    return stats_df.withColumnRenamed("size", "orders")

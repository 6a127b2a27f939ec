"""Distributed prefix sums over rows ordered by a hash key.

Hash keys are uniformly distributed, so equal-width key ranges hold about the same number of rows. The
ranges require no sampling, are stable across task retries, and split even heavily skewed groups.
A row's offset is the total of all preceding ranges plus a running sum within its own range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, xxhash64, zeroifnull

from shardmill.operators.skew import Lookup, OrderedGroups, RunningAggregate

_RANGES_PER_PARTITION = 8


def random_key(identifier: Column, seed: int, namespace: str) -> Column:
    """Return a deterministic, uniformly distributed 64-bit key. Keys in different namespaces are independent."""
    return xxhash64(lit(f"{namespace}:{seed}"), identifier.cast("string"))


def sum_within_ranges(
    df: DataFrame, ties: Sequence[Column | str], group_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` within each range. ``ties`` breaks ties on ``key``.

    A skewed range, such as one with a hot key, is split into consecutive chunks that are summed by multiple tasks.
    """
    ranges = OrderedGroups.of(
        _with_range(df), [*group_columns, "_range"], ["key", *ties]
    )
    return ranges.look_back(offset=RunningAggregate.sum("size")).rows


class PrefixSums:
    """Totals of ``size`` per group and ``key`` range, computed in a single pass over ``sizes``.

    The number of ranges scales with ``spark.sql.shuffle.partitions`` and does not affect the offsets.
    """

    def __init__(self, sizes: DataFrame, group_columns: Sequence[str] = ()):
        self._groups = tuple(group_columns)
        range_totals = (
            _with_range(sizes)
            .groupBy(*group_columns, "_range")
            .agg(F.sum("size").alias("_range_size"))
        )
        preceding_window = (
            Window.partitionBy(*group_columns)
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        range_offset = zeroifnull(F.sum("_range_size").over(preceding_window))
        self._ranges = Lookup(
            range_totals.withColumn("_range_offset", range_offset),
            *group_columns,
            "_range",
        )

    @property
    def group_totals(self) -> DataFrame:
        """The group columns and each group's ``total`` size."""
        return self._ranges.table.groupBy(*self._groups).agg(
            F.sum("_range_size").alias("total")
        )

    def total(self) -> int:
        """Return the total size of all rows."""
        return self._ranges.table.agg(F.sum("_range_size")).first()[0] or 0

    def with_offsets(self, df: DataFrame, ties: Sequence[Column | str]) -> DataFrame:
        """Add ``offset``, the exclusive prefix sum of ``size`` per group. ``df`` must hold the rows counted in ``sizes``."""
        return self.add_earlier_ranges(sum_within_ranges(df, ties, self._groups))

    def add_earlier_ranges(self, df: DataFrame) -> DataFrame:
        """Convert the range-relative offsets from ``sum_within_ranges`` to group-relative offsets."""
        offsets_df = self._ranges.attach(df).withColumn(
            "offset", col("offset") + col("_range_offset")
        )
        return offsets_df.drop("_range", "_range_size", "_range_offset")


def _with_range(df: DataFrame) -> DataFrame:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(
        "_range",
        shiftright("key", 64 - (_RANGES_PER_PARTITION * num_partitions).bit_length()),
    )

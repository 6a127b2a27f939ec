"""Joins and running aggregates that stay parallel under key skew.

Plain aggregates need no skew handling because Spark partially aggregates before the shuffle. Joins
and windows send all rows for a key to one task. Three session settings configure this module:

* ``spark.shardmill.broadcastBytes``: maximum size of a broadcast table (64 MiB).
* ``spark.shardmill.pieceRows``: groups up to this size are never split (50,000 rows).
* ``spark.shardmill.taskRows``: target rows per task when repartitioning by row count (1,000,000).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    grouping_id,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from shardmill.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.shardmill.broadcastBytes"
PIECE_ROWS_SETTING = "spark.shardmill.pieceRows"
TASK_ROWS_SETTING = "spark.shardmill.taskRows"

_DEFAULTS = {
    BROADCAST_BYTES_SETTING: 64 << 20,
    PIECE_ROWS_SETTING: 50_000,
    TASK_ROWS_SETTING: 1_000_000,
}
_NUM_BUCKETS = 1 << 16
_SKEW_FACTOR = 8


def _get_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_DEFAULTS[name])))


def _hash_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(lit(0), *keys), lit(_NUM_BUCKETS))


def _find_skewed_buckets(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each skewed hash bucket to the number of pieces it should be split into.

    Counting buckets instead of keys bounds both the shuffle and the result by ``_NUM_BUCKETS`` rows.
    """
    min_piece_rows = _get_setting(df, PIECE_ROWS_SETTING)
    sizes = dict(
        df.groupBy(_hash_bucket(keys))
        .count()
        .filter(col("count") > min_piece_rows)
        .collect()
    )
    piece_rows = max(min_piece_rows, _SKEW_FACTOR * sum(sizes.values()) / _NUM_BUCKETS)
    return {
        bucket: math.ceil(size / piece_rows)
        for bucket, size in sizes.items()
        if size > piece_rows
    }


def _null_safe_isin(key: str, values: Sequence) -> Column:
    """Test whether a column's value is in ``values``, which may include null. Never evaluates to null."""
    is_match = col(key).isNotNull() & col(key).isin(
        [value for value in values if value is not None]
    )
    return is_match | col(key).isNull() if None in values else is_match


def group_sizes(df: DataFrame, *keys: str) -> DataFrame:
    """Return the number of rows per group in a ``count`` column."""
    return df.groupBy(*keys).count()


def split_skewed_groups(
    df: DataFrame, *keys: str, sizes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, int]:
    """Return the non-skewed rows, the skewed rows, and an upper bound on the non-skewed row count.

    A group is skewed if it is too large for one task. Scans the keys once unless ``sizes`` supplies their
    ``group_sizes``. Even with inaccurate sizes, no group is split across the two outputs. The filter on
    skewed keys is pushed down to the scan, which skips files that do not contain them.
    """
    min_piece_rows = _get_setting(df, PIECE_ROWS_SETTING)
    sizes = group_sizes(df, *keys) if sizes is None else sizes
    is_total = (grouping_id() > 0).alias("is_total")
    with_total = sizes.groupingSets([keys, []], *keys).agg(
        F.sum("count").alias("size"), is_total
    )
    candidates = with_total.filter(col("is_total") | (col("size") > min_piece_rows))
    # At most this many groups can exceed ``piece_rows``, regardless of input size.
    max_skewed_groups = _NUM_BUCKETS // _SKEW_FACTOR
    largest = candidates.orderBy(desc("is_total"), desc("size")).take(
        1 + max_skewed_groups
    )
    total_rows = largest[0].size if largest else 0
    piece_rows = max(min_piece_rows, total_rows / max_skewed_groups)
    skewed_groups = [group for group in largest[1:] if group.size > piece_rows]
    is_skewed = reduce(
        and_,
        [_null_safe_isin(key, [group[key] for group in skewed_groups]) for key in keys],
    )
    return (
        df.filter(~is_skewed),
        df.filter(is_skewed),
        total_rows - sum(group.size for group in skewed_groups),
    )


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions to the next step's total ``row_count``.

    Spark sizes tasks by compressed input and never creates more than ``spark.sql.shuffle.partitions``,
    so its default sizing is used only when all rows fit in one task.
    """
    num_partitions = math.ceil(row_count / _get_setting(df, TASK_ROWS_SETTING))
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def _row_bytes(table: DataFrame) -> Column:
    """Estimate row size: eight bytes per field, plus the size of each variable-length field as a string."""
    size = lit(8 * (len(table.columns) + 1)).cast("long")
    for field in table.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size


def _size_in_bytes(table: DataFrame) -> int:
    return table.agg(F.sum(_row_bytes(table))).collect()[0][0] or 0


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality and drop the duplicate key columns."""
    right_keys = {key: f"_other_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


class Lookup:
    """A lookup table for skew-tolerant joins, with one or a few rows per join key.

    The table is materialized and measured once, and broadcast if it is within the size limit.
    Otherwise the join shuffles and skewed keys are salted across tasks. Joins are null-safe.
    """

    def __init__(self, table: DataFrame, *keys: str):
        self.table = materialize(table)
        self._keys = keys
        self._bytes = _size_in_bytes(self.table)

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self._bytes == 0

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is within the broadcast limit and can be joined without a shuffle."""
        return self._bytes <= _get_setting(self.table, BROADCAST_BYTES_SETTING)

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table to ``df``. Use ``how="left"`` to keep unmatched rows."""
        if self.is_broadcast:
            return _null_safe_join(df, broadcast(self.table), self._keys, how)
        skewed_buckets = _find_skewed_buckets(df, self._keys)
        if not skewed_buckets:
            return _null_safe_join(df, self.table.hint("merge"), self._keys, how)

        salts_by_bucket = map_from_arrays(
            lit(list(skewed_buckets)), lit(list(skewed_buckets.values()))
        )
        num_salts = coalesce(
            salts_by_bucket[_hash_bucket(self._keys).cast("int")], lit(1)
        )
        # Salt by input partition ID: it is stable across task retries and spreads even identical rows.
        salted = df.withColumn("_salt", spark_partition_id() % num_salts)
        replicated = self.table.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return _null_safe_join(
            salted, replicated.hint("merge"), (*self._keys, "_salt"), how
        ).drop("_salt")

    def attach_by_use(self, df: DataFrame, freq_col: str) -> DataFrame:
        """Inner join the lookup table to ``df``, using key frequencies to reduce the shuffle.

        The table must have one row per key, with that key's row count in ``df`` stored in ``freq_col``.
        If it exceeds the broadcast limit, the most frequent keys are still broadcast, up to half the limit.
        ``df`` is then read twice, and only rows with the remaining keys are shuffled.
        """
        cutoff = None if self.is_broadcast else self._least_uses_to_broadcast(freq_col)
        if cutoff is None:
            return self.attach(df).drop(freq_col)
        joined = _null_safe_join(
            df,
            broadcast(self.table.filter(col(freq_col) >= cutoff)),
            self._keys,
            "left",
        )
        unmatched = joined.filter(isnull(freq_col)).select(*df.columns)
        if cutoff > _get_setting(df, PIECE_ROWS_SETTING):
            shuffled = self.attach(unmatched)
        else:
            # The remaining keys are below the split threshold, so skip the skew detection scan.
            shuffled = _null_safe_join(
                unmatched,
                self.table.filter(col(freq_col) < cutoff).hint("merge"),
                self._keys,
                "inner",
            )
        return joined.filter(isnotnull(freq_col)).unionByName(shuffled).drop(freq_col)

    def _least_uses_to_broadcast(self, freq_col: str) -> int | None:
        """Return the lowest frequency cutoff whose keys fit in half the broadcast limit, or None.

        Frequencies are binned on a log scale, four bins per doubling, to keep the collected result small.
        """
        histogram = self.table.groupBy(floor(4 * log2(freq_col))).agg(
            F.min(freq_col), F.sum(_row_bytes(self.table))
        )
        remaining_bytes = _get_setting(self.table, BROADCAST_BYTES_SETTING) // 2
        cutoff = None
        for _, min_freq, bin_bytes in sorted(histogram.collect(), reverse=True):
            if bin_bytes > remaining_bytes:
                break
            remaining_bytes = remaining_bytes - bin_bytes
            cutoff = min_freq
        return cutoff

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the lookup table (left semi join)."""
        return self.attach(df, "left_semi")

    def not_matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the lookup table (left anti join)."""
        return self.attach(df, "left_anti")


class RunningAggregate(NamedTuple):
    """An aggregate over preceding rows, with a function that merges two partial results."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    value: Column | str

    @classmethod
    def sum(cls, value: Column | str) -> RunningAggregate:
        """Create a running sum over preceding rows; 0 for the first row."""
        return cls(F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b), value)

    @classmethod
    def count(cls) -> RunningAggregate:
        """Create a running count of preceding rows; 0 for the first row."""
        return cls.sum(lit(1))

    @classmethod
    def min(cls, value: Column | str) -> RunningAggregate:
        """Create a running minimum over preceding rows; null for the first row."""
        return cls(F.min, least, value)

    @classmethod
    def max(cls, value: Column | str) -> RunningAggregate:
        """Create a running maximum over preceding rows; null for the first row."""
        return cls(F.max, greatest, value)


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered groups of rows that support running aggregates even when a group is too large for one task.

    Non-skewed groups use a regular window. Skewed groups are range-partitioned into pieces; each
    piece is windowed separately, then merged with the totals of the preceding pieces.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    whole: DataFrame
    pieces: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> OrderedGroups:
        """Group ``df`` by ``keys``, or as a single group if ``keys`` is empty. Reads ``df`` more than once."""
        skewed_buckets = _find_skewed_buckets(df, keys)
        if not skewed_buckets:
            return cls(keys, order_by, df, None)
        is_skewed = _hash_bucket(keys).isin(list(skewed_buckets))
        pieces = (
            df.filter(is_skewed)
            .withColumn("_origin", spark_partition_id())
            .repartitionByRange(
                sum(skewed_buckets.values()), *keys, *order_by, "_origin"
            )
            .withColumn("_piece", spark_partition_id())
            .drop("_origin")
        )
        # Spark resamples range boundaries on every run, so materialize the pieces to keep them stable.
        return cls(keys, order_by, df.filter(~is_skewed), materialize(pieces))

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        return (
            self.whole
            if self.pieces is None
            else self.whole.unionByName(self.pieces.drop("_piece"))
        )

    def look_back(self, **measures: RunningAggregate) -> OrderedGroups:
        """Add one column per measure, aggregating the group's preceding rows and excluding the current row."""
        non_skewed = self._within(self.whole, self.keys, measures).withColumns(
            {
                name: measure.merge(lit(None), col(name))
                for name, measure in measures.items()
            }
        )
        if self.pieces is None:
            return replace(self, whole=non_skewed)

        piece_keys = (*self.keys, "_piece")
        partials = self._within(self.pieces, piece_keys, measures)
        pieces = (
            Lookup(self._carried(measures), *piece_keys)
            .attach(partials, "left")
            .withColumns(
                {
                    name: measure.merge(col("_carried")[name], col(name))
                    for name, measure in measures.items()
                }
            )
        )
        return replace(self, whole=non_skewed, pieces=pieces.drop("_carried"))

    def _within(
        self,
        df: DataFrame,
        keys: Sequence[str],
        measures: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumns(
            {
                name: measure.aggregate(measure.value).over(window)
                for name, measure in measures.items()
            }
        )

    def _carried(self, measures: Mapping[str, RunningAggregate]) -> DataFrame:
        """Compute the aggregates carried into each piece from the preceding pieces of the same group.

        Only the first group in a piece can start in an earlier one, so there is at most one row per
        piece, and there are at most ``2 * _NUM_BUCKETS / _SKEW_FACTOR`` pieces.
        """
        totals = self.pieces.groupBy(*self.keys, "_piece").agg(
            *[
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            ]
        )
        window = (
            Window.partitionBy(*self.keys)
            .orderBy("_piece")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = [
            measure.aggregate(name).over(window).alias(name)
            for name, measure in measures.items()
        ]
        carryover = when(F.count("*").over(window) > 0, struct(*prefix_aggs))
        return totals.select(*self.keys, "_piece", carryover.alias("_carried")).dropna(
            subset="_carried"
        )


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group, like ``row_number`` but for groups of any size."""
    counted = OrderedGroups.of(df, keys, order_by).look_back(
        **{output_col: RunningAggregate.count()}
    )
    return counted.rows.withColumn(output_col, col(output_col) + 1)

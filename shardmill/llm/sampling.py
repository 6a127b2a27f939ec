"""Deterministic, size-limited sampling for training classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    lit,
    row_number,
    xxhash64,
)

from shardmill.operators.skew import Lookup

_OVERSAMPLING = 1.5
_EXTRA_SAMPLE_ROWS = 50


def bounded_sample(df: DataFrame, limit: int, per: str | None = None) -> DataFrame:
    """Sample at most ``limit`` distinct rows, either overall or for each value of the column ``per``.

    Selects the rows with the smallest hashes, so the sample is independent of row order and
    partitioning. A first pass estimates a hash threshold, and only rows within it are shuffled.
    """
    hashed_df = df.withColumns(
        {
            "_draw": xxhash64(*df.columns) / 2.0**64 + 0.5,
            "_stratum": col(per) if per else lit("all"),
        }
    )
    fraction = (_OVERSAMPLING * limit + _EXTRA_SAMPLE_ROWS) / greatest(
        approx_count_distinct("_draw"), lit(1)
    )
    fractions = Lookup(
        hashed_df.groupBy("_stratum").agg(fraction.alias("_share")), "_stratum"
    )
    candidates = (
        fractions.attach(hashed_df).filter(col("_draw") <= col("_share")).distinct()
    )
    rank = row_number().over(Window.partitionBy("_stratum").orderBy("_draw"))
    return (
        candidates.withColumn("_rank", rank)
        .filter(col("_rank") <= limit)
        .select(*df.columns)
    )

"""Approximate distinct counts, quantiles and frequent keys using mergeable, bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
)

from shardmill.functions.measures import order_month
from shardmill.functions.parsing import empty_to_null, has_text
from shardmill.operators.cleaning import trim_identifiers
from shardmill.schemas import SHARD

# 2 ** 14 registers: at most 16 KiB per sketch, and a standard error of 0.8 percent.
_HLL_BITS = 14
# The relative rank error of a quantile is 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# With this many counters, a frequent key's count is off by at most 0.03 percent of all rows.
_TRACKED_KEYS = 10_000
# Number of intermediate groups used to combine per-task sketches before the final merge.
_MERGE_GROUPS = 256


def distinct_sketches(orders: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of customers and order IDs per shard and month."""
    return orders.groupBy(SHARD, order_month()).agg(
        count("*").alias("orders"),
        hll_sketch_agg(empty_to_null(col("customer")), _HLL_BITS).alias("customers"),
        hll_sketch_agg("order_id", _HLL_BITS).alias("order_ids"),
    )


def distinct_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and order IDs per month, plus a grand total row with a null month."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("customers", "order_ids")
    ]
    return (
        sketches.rollup("month")
        .agg(F.sum("orders").alias("orders"), *estimates)
        .dropna(subset="orders")
    )


def order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate order value quantiles per category and month, without interpolation."""
    quantiles = percentile_approx(
        "revenue", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    aggregated = orders.groupBy("category", order_month()).agg(
        count("*").alias("orders"),
        map_from_arrays(lit(list(percentiles)), quantiles).alias("quantiles"),
    )
    exploded = aggregated.select("*", explode("quantiles").alias("pct", "order_value"))
    return exploded.select("category", "month", "pct", "orders", "order_value")


def frequent_keys(
    records: DataFrame,
    columns: Sequence[str] = ("order_id", "customer"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find trimmed values that occur in at least ``min_share`` of the raw records, with estimated counts.

    Every value meeting the threshold is returned, and none below half the threshold is. Runs in a
    single pass and shuffles only sketches, whereas an exact count would shuffle every distinct ID.
    """
    unpivoted = trim_identifiers(records, columns).unpivot(
        [], list(columns), "column_name", "value"
    )
    max_tracked = lit(max(_TRACKED_KEYS, math.ceil(50 / min_share)))
    partial_sketches = (
        unpivoted.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(
            count("*").alias("rows"),
            call_function("approx_top_k_accumulate", col("value"), max_tracked).alias(
                "summary"
            ),
        )
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        call_function("approx_top_k_combine", col("summary"), max_tracked).alias(
            "summary"
        ),
    )
    top_k = call_function(
        "approx_top_k_estimate", col("summary"), lit(math.ceil(2 / min_share))
    )
    return (
        merged_sketches.select(
            "column_name", "rows", inline(top_k).alias("key_value", "records")
        )
        .filter(
            has_text("key_value") & (col("records") >= 0.75 * min_share * col("rows"))
        )
        .drop("rows")
    )

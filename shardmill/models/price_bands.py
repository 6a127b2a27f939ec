"""Estimate a plausible price range per category using iterative sigma clipping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, greatest, least, lit, ln, sqrt, when

from shardmill.operators.skew import Lookup
from shardmill.sources.scratch import materialize

# Bounds are inclusive, so floating-point error must not exclude a price exactly on a bound.
_TOLERANCE = 1e-12


def _sigma_clip_once(
    price_counts: DataFrame, bands: Lookup, n_sigma: float
) -> DataFrame:
    """Compute log-price statistics within each band and narrow it to ``n_sigma`` standard deviations of the mean."""
    # Centre on the previous mean to keep the variance numerically stable when the spread is tiny.
    offset = col("log_price") - col("mean")
    weight = col("count")
    mean_shift = F.sum(weight * offset) / F.sum(weight)
    mean_square = F.sum(weight * offset * offset) / F.sum(weight)
    stats_df = (
        bands.attach(price_counts)
        .filter(col("log_price").between(col("low"), col("high")))
        .groupBy("category", "orders", "rounds")
        .agg(
            F.sum(weight).alias("kept"),
            (F.max("mean") + mean_shift).alias("mean"),
            sqrt(greatest(mean_square - mean_shift * mean_shift, lit(0.0))).alias(
                "deviation"
            ),
            F.min("log_price").alias("low"),
            F.max("log_price").alias("high"),
        )
    )
    low, high = col("low"), col("high")
    mean = when(low == high, low).otherwise(col("mean"))
    stddev = when(low == high, 0.0).otherwise(col("deviation"))
    margin = n_sigma * stddev + _TOLERANCE
    is_narrowed = (low < mean - margin) | (high > mean + margin)
    return stats_df.withColumns(
        {
            "mean": mean,
            "deviation": stddev,
            "low": greatest(low, mean - margin),
            "high": least(high, mean + margin),
            "narrowed": is_narrowed,
            "rounds": col("rounds") + is_narrowed.cast("int"),
        }
    )


def clipped_price_bands(orders: DataFrame, n_sigma: float = 3) -> DataFrame:
    """Return the typical unit price, lower and upper bounds, and outlier count for each category.

    Log prices more than ``n_sigma`` standard deviations from the mean are permanently excluded, and
    this repeats until no outliers remain. The orders are scanned once: each iteration uses the
    counts per distinct price and processes all categories together.
    """
    price_counts = materialize(
        orders.groupBy("category", ln("unit_price").alias("log_price")).count()
    )
    initial_bands = price_counts.groupBy("category").agg(
        F.sum("count").alias("orders"),
        lit(0).alias("rounds"),
        avg("log_price").alias("mean"),
        F.min("log_price").alias("low"),
        F.max("log_price").alias("high"),
    )
    bands = Lookup(initial_bands, "category")
    while True:
        bands = Lookup(_sigma_clip_once(price_counts, bands, n_sigma), "category")
        if bands.table.filter("narrowed").isEmpty():
            break

    mean = col("mean")
    margin = n_sigma * col("deviation")
    return bands.table.select(
        "category",
        "orders",
        (col("orders") - col("kept")).alias("outliers"),
        "rounds",
        exp(mean - margin).alias("low_price"),
        exp(mean).alias("typical_price"),
        exp(mean + margin).alias("high_price"),
    )

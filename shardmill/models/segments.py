"""Segment customers by order count, average quantity and average price."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, ln, stddev_pop, struct, when

from shardmill.functions.parsing import has_text
from shardmill.sources.scratch import materialize

_FEATURES = ("orders", "avg_quantity", "avg_price")
# K-means has converged once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


def _feature_stats(feature: str) -> Column:
    log_value = ln(feature)
    has_variance = F.min(log_value) < F.max(log_value)
    stddev = when(has_variance, stddev_pop(log_value))
    return struct(avg(log_value).alias("mean"), stddev.alias("deviation")).alias(
        feature
    )


def _standardize(feature: str, stats: Row) -> Column:
    return (ln(feature) - stats.mean) / stats.deviation if stats.deviation else lit(0.0)


def customer_segments(
    orders: DataFrame, segments: int = 5, seed: int = 0, max_iterations: int = 1000
) -> DataFrame:
    """Return one row per named customer with their features and zero-based ``segment``.

    Segments are k-means clusters of the three log-transformed, standardized features. Raises
    RuntimeError unless k-means converges in fewer than ``max_iterations`` iterations.
    """
    customers = materialize(
        orders.filter(has_text("customer"))
        .groupBy("customer")
        .agg(
            count("*").alias("orders"),
            avg("quantity").alias("avg_quantity"),
            avg("unit_price").alias("avg_price"),
        )
    )
    feature_stats = customers.agg(*map(_feature_stats, _FEATURES)).first()
    if not any(stats.deviation for stats in feature_stats):
        return customers.withColumn("segment", lit(0))

    feature_vector = array_to_vector(
        array(*[_standardize(feature, feature_stats[feature]) for feature in _FEATURES])
    )
    features_df = customers.withColumn("features", feature_vector)
    k_means = KMeans(
        k=segments,
        seed=seed,
        tol=_TOLERANCE,
        maxIter=max_iterations,
        predictionCol="segment",
    )
    model = k_means.fit(features_df)
    if model.summary.numIter >= max_iterations:
        raise RuntimeError(
            f"The segments have not settled after {max_iterations} iterations."
        )
    return model.transform(features_df).drop("features")

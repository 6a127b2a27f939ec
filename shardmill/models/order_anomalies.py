"""Detect anomalies, such as misread numbers, in loaded orders that passed validation.

The baseline has two components, both on a log scale: the median and spread of the order's
category, and the customer's typical offset from that median. Medians and clipped residuals keep
outliers from distorting the baseline they are scored against.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    hypot,
    least,
    lit,
    ln,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from shardmill.functions.parsing import has_text
from shardmill.operators.skew import Lookup
from shardmill.schemas import SHARD

# Minimum spread for each measure, so that low-variance categories still tolerate some variation.
_MIN_SPREAD = {"unit_price": 0.25, "quantity": 0.5}
# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_DECILE_SPAN = 2.563
# Residuals are clipped to this multiple of the spread when estimating a customer's offset.
_CLIP_THRESHOLD = 3
# Shrinkage prior: a customer's offset gets half weight when estimated from this many other orders.
_PRIOR_ORDERS = 5


def _robust_stats(measure: str) -> Column:
    deciles = percentile_approx(ln(measure), [0.1, 0.5, 0.9], 1000)
    spread = greatest(
        (deciles[2] - deciles[0]) / _DECILE_SPAN, lit(_MIN_SPREAD[measure])
    )
    return struct(deciles[1].alias("median"), spread.alias("spread")).alias(
        f"{measure}_norm"
    )


def _clipped_residual(measure: str) -> Column:
    stats = col(f"{measure}_norm")
    limit = _CLIP_THRESHOLD * stats["spread"]
    return greatest(-limit, least(limit, ln(measure) - stats["median"]))


def _expected_value(measure: str) -> Column:
    """Return the category median adjusted by the customer's leave-one-out offset."""
    offset = (col(f"{measure}_residuals") - _clipped_residual(measure)) / (
        col("orders") - 1 + _PRIOR_ORDERS
    )
    return exp(col(f"{measure}_norm.median") + zeroifnull(offset))


def _robust_z_score(measure: str) -> Column:
    return (ln(measure) - ln(f"expected_{measure}")) / col(f"{measure}_norm.spread")


def order_anomaly_scores(orders: DataFrame, threshold: float = 4) -> DataFrame:
    """Return each order with its expected price, expected quantity and anomaly ``score``.

    The score is the Euclidean norm of the two robust z-scores. Above ``threshold``, ``is_anomaly`` is true
    and ``reason`` gives the measure with the largest deviation and its direction.
    """
    orders = orders.select(
        SHARD,
        "order_id",
        "order_date",
        "customer",
        "category",
        "quantity",
        "unit_price",
    )
    enriched_df = Lookup(
        orders.groupBy("category").agg(*map(_robust_stats, _MIN_SPREAD)), "category"
    ).attach(orders)
    customer_stats = (
        enriched_df.filter(has_text("customer"))
        .groupBy("customer")
        .agg(
            count("*").alias("orders"),
            *[
                F.sum(_clipped_residual(measure)).alias(f"{measure}_residuals")
                for measure in _MIN_SPREAD
            ],
        )
    )
    expected_cols = {
        f"expected_{measure}": _expected_value(measure) for measure in _MIN_SPREAD
    }
    price_z = _robust_z_score("unit_price")
    quantity_z = _robust_z_score("quantity")
    score = hypot(price_z, quantity_z)
    reason = (
        when(
            F.abs(price_z) >= F.abs(quantity_z),
            when(price_z > 0, "price_high").otherwise("price_low"),
        )
        .when(quantity_z > 0, "quantity_high")
        .otherwise("quantity_low")
    )
    return (
        Lookup(customer_stats, "customer")
        .attach(enriched_df, "left")
        .withColumns(expected_cols)
        .select(
            *orders.columns,
            *expected_cols,
            score.alias("score"),
            (score > threshold).alias("is_anomaly"),
            when(score > threshold, reason).alias("reason"),
        )
    )

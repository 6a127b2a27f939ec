"""Impute an order's category from its price and quantity.

The model is a histogram classifier that predicts the most frequent category among training orders in
the same price and quantity band. If a band has too few orders, it falls back to the price band alone,
then to the most frequent category overall. Fitting takes one aggregation and supports any number of labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, ln, log2, struct

from shardmill.functions.parsing import has_text
from shardmill.operators.skew import Lookup
from shardmill.schemas import SHARD
from shardmill.sources.scratch import materialize

# Price band width on the natural log scale, about 13 percent. Each quantity band spans a factor of two.
_PRICE_BAND = 0.125
_MIN_ORDERS = 10
_LEVELS = (("price_band", "quantity_band"), ("price_band",))


def _with_bands(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            "price_band": floor(ln("unit_price") / _PRICE_BAND),
            "quantity_band": floor(log2("quantity")),
        }
    )


def _most_frequent_category(
    counts: DataFrame, band_cols: tuple[str, ...], min_orders: int
) -> DataFrame:
    category_counts = counts.groupBy(*band_cols, "category").agg(
        F.sum("count").alias("votes")
    )
    top_categories = category_counts.groupBy(*band_cols).agg(
        F.min(struct(-col("votes"), "category"))["category"].alias("guess"),
        F.sum("votes").alias("votes"),
    )
    return top_categories.filter(col("votes") >= min_orders).drop("votes")


@dataclass(frozen=True)
class CategoryModel:
    """A fitted classifier with one prediction lookup per level of granularity and a global fallback category."""

    levels: list[Lookup]
    fallback: str | None

    @classmethod
    def fit(cls, training_df: DataFrame) -> CategoryModel:
        """Fit the model on orders that have a ``category``."""
        counts = materialize(
            _with_bands(training_df).groupBy(*_LEVELS[0], "category").count()
        )
        global_mode = _most_frequent_category(counts, (), 1).first()
        levels = [
            Lookup(_most_frequent_category(counts, band_cols, _MIN_ORDERS), *band_cols)
            for band_cols in _LEVELS
        ]
        return cls(levels, global_mode.guess if global_mode else None)

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add a ``predicted`` column containing a training label, or null if the training set was empty."""
        scored_df = _with_bands(orders).withColumn(
            "predicted", lit(None).cast("string")
        )
        for level in self.levels:
            scored_df = level.attach(scored_df, "left")
            scored_df = scored_df.withColumn(
                "predicted", coalesce("predicted", "guess")
            ).drop("guess")
        return scored_df.select(
            *orders.columns,
            coalesce("predicted", lit(self.fallback)).alias("predicted"),
        )


def impute_missing_category(orders: DataFrame, holdout_start: date) -> DataFrame:
    """Predict a category for orders that lack one and for all orders on or after ``holdout_start``.

    Holdout orders are excluded from training, so their actual categories can be used to evaluate the model.
    """
    is_training = has_text("category") & (col("order_date") < holdout_start)
    predictions = CategoryModel.fit(orders.filter(is_training)).predict(
        orders.filter(~is_training)
    )
    return predictions.select(SHARD, "order_id", "order_date", "category", "predicted")

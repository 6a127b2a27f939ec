"""Forecast each region's daily revenue using a linear trend with day-of-week seasonality."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    lit,
    map_from_entries,
    regr_slope,
    sequence,
    sqrt,
    struct,
    when,
    zeroifnull,
)

# The model is identifiable only if every weekday occurs and at least one occurs twice.
_MIN_TRAINING_DAYS = 8


def forecast_daily_revenue(
    orders: DataFrame, first_day: date, last_day: date, horizon: int = 28
) -> DataFrame:
    """Fit on ``first_day`` through ``last_day`` and forecast the next ``horizon`` days for each region.

    Days without orders count as zero revenue. The least-squares fit has a closed form: centre day
    and revenue on their weekday means, then regress revenue on day to get the slope. This allows all
    regions to be fitted together, using window functions over one row per region and day.
    """
    training_days = (last_day - first_day).days + 1
    if training_days < _MIN_TRAINING_DAYS:
        raise ValueError(
            f"The training period needs at least {_MIN_TRAINING_DAYS} days."
        )

    day, revenue = col("day"), col("revenue")
    is_training = day < training_days
    daily_revenue = (
        orders.filter(col("order_date").between(first_day, last_day))
        .groupBy("region", datediff("order_date", lit(first_day)).alias("day"))
        .agg(F.sum("revenue").alias("revenue"))
        .groupBy("region")
        .agg(map_from_entries(collect_list(struct(day, revenue))).alias("by_day"))
        .withColumn("day", explode(sequence(lit(0), lit(training_days + horizon - 1))))
        .select(
            "region",
            day,
            when(is_training, zeroifnull(col("by_day")[day])).alias("revenue"),
        )
    )

    region_window = Window.partitionBy("region")
    weekday_window = Window.partitionBy("region", "weekday")
    level, offset = col("level"), col("offset")
    fitted_df = (
        daily_revenue.withColumn("weekday", day % 7)
        .withColumns(
            {
                "level": avg(revenue).over(weekday_window),
                "offset": day - avg(when(is_training, day)).over(weekday_window),
            }
        )
        .withColumn(
            "forecast",
            level + regr_slope(revenue - level, offset).over(region_window) * offset,
        )
        .withColumn(
            "train_rmse",
            sqrt(avg((revenue - col("forecast")) ** 2).over(region_window)),
        )
    )
    return fitted_df.filter(~is_training).select(
        "region",
        date_add(lit(first_day), day).alias("order_date"),
        "forecast",
        "train_rmse",
    )

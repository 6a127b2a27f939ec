"""Revenue over time and across dimensions, for dashboards.

All amounts are unrounded and summed across currencies. Windows run over pre-aggregated data, so their
size is bounded by the date range rather than the number of orders.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    date_from_unix_date,
    flatten,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from shardmill.functions.measures import month_index, order_month, orders_and_revenue
from shardmill.functions.parsing import empty_to_null, has_text
from shardmill.operators.reports import add_up
from shardmill.operators.skew import repartition_by_row_count
from shardmill.operators.tables import union_by_name


def totals_by_month_and_region(orders: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate order count and revenue by month and region. Results can be merged with ``reports.add_up``."""
    return orders.groupBy(*extra_keys, order_month(), "region").agg(
        *orders_and_revenue()
    )


def compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of the partial totals by month and region, filling a missing side with zeros."""
    renamed = before.withColumnsRenamed(
        {"orders": "orders_before", "revenue": "revenue_before"}
    )
    agg_exprs = [
        F.sum(name).alias(name)
        for name in ("orders_before", "revenue_before", "orders", "revenue")
    ]
    return (
        union_by_name(renamed, after)
        .groupBy("month", "region")
        .agg(*agg_exprs)
        .fillna(0)
    )


def revenue_cube(orders: DataFrame) -> DataFrame:
    """Compute order count, revenue and exact distinct customers over a cube of region, category and month.

    The ``all_*`` flags distinguish subtotals from null dimension values. ``cube`` with a distinct count
    would shuffle every row once per grouping set. Instead, the totals (at most one row per customer and
    group) are partitioned by customer first, so the expanded rows are aggregated without a shuffle.
    Orders are counted up front to keep the expanded rows per task independent of table size.
    """
    flags = {
        "region": "all_regions",
        "category": "all_categories",
        "month": "all_months",
    }
    grouping_sets = [
        struct(*map(lit, mask)) for mask in product([False, True], repeat=len(flags))
    ]
    customer = empty_to_null(col("customer")).alias("customer")
    totals = orders.groupBy("region", "category", order_month(), customer).agg(
        *orders_and_revenue()
    )
    expanded = (
        repartition_by_row_count(
            totals, orders.count() * len(grouping_sets), "customer"
        )
        .select("*", inline(array(*grouping_sets)).alias(*flags.values()))
        .withColumns(
            {
                dimension: when(~col(flag), col(dimension))
                for dimension, flag in flags.items()
            }
        )
    )
    group_cols = [*flags, *flags.values()]
    per_customer = add_up(expanded, "customer", *group_cols)
    return per_customer.groupBy(*group_cols).agg(
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
        count("customer").alias("customers"),
    )


def revenue_by_currency(orders: DataFrame) -> DataFrame:
    """Aggregate revenue by region and currency, with each currency's share of the region's orders."""
    totals = orders.groupBy("region", "currency").agg(*orders_and_revenue())
    return totals.withColumn(
        "order_share",
        col("orders") / F.sum("orders").over(Window.partitionBy("region")),
    )


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month and year-over-year ratios and a YTD total."""
    month_window = Window.partitionBy("category").orderBy(month_index("month"))
    ytd_window = Window.partitionBy("category", year("month")).orderBy("month")

    def revenue_ratio(months_back: int) -> Column:
        return try_divide(
            "revenue",
            F.sum("revenue").over(
                month_window.rangeBetween(-months_back, -months_back)
            ),
        )

    monthly = orders.groupBy("category", order_month()).agg(
        F.sum("revenue").alias("revenue")
    )
    return monthly.select(
        "*",
        revenue_ratio(1).alias("vs_last_month"),
        revenue_ratio(12).alias("vs_last_year"),
        F.sum("revenue").over(ytd_window).alias("year_to_date"),
    )


def late_order_lag(orders: DataFrame) -> DataFrame:
    """Aggregate orders by order month and load lag in months, with the cumulative share of monthly revenue."""
    lag = (month_index("load_ts") - month_index("order_date")).alias("lag_months")
    month_window = Window.partitionBy("month")
    cumulative_revenue = F.sum("revenue").over(month_window.orderBy("lag_months"))
    totals = orders.groupBy(order_month(), lag).agg(*orders_and_revenue())
    return totals.withColumn(
        "share_loaded",
        try_divide(cumulative_revenue, F.sum("revenue").over(month_window)),
    )


def _activity_changes(orders: DataFrame, window_days: int) -> DataFrame:
    """Emit a ``change`` of +1 on each day a customer becomes active in a region, and -1 when they become inactive."""
    activity = orders.filter(has_text("customer")).groupBy("region", "customer")
    activity = activity.agg(sort_array(collect_set("day")).alias("visits"))

    def build_deltas(day: Column, index: Column) -> Column:
        def build_event(gap_days: Column, event_day: Column, delta: int) -> Column:
            is_boundary = gap_days.isNull() | (gap_days > window_days)
            return when(
                is_boundary, struct(event_day.alias("day"), lit(delta).alias("change"))
            )

        prev_day = get("visits", index - 1)
        next_day = get("visits", index + 1)
        return array(
            build_event(day - prev_day, day, 1),
            build_event(next_day - day, day + window_days, -1),
        )

    return activity.select(
        "region", inline(array_compact(flatten(transform("visits", build_deltas))))
    )


def rolling_daily_revenue(orders: DataFrame) -> DataFrame:
    """Compute daily revenue per region, with trailing 7-day revenue and 28-day distinct customers.

    The distinct count is exact. It is a running sum of customer activity deltas, which avoids
    replicating each order into 28 windows.
    """
    orders = orders.withColumn("day", unix_date("order_date"))
    daily = (
        union_by_name(
            orders.select("region", "day", lit(1).alias("orders"), "revenue"),
            _activity_changes(orders, 28),
        )
        .groupBy("region", "day")
        .agg(*[F.sum(name).alias(name) for name in ("orders", "revenue", "change")])
    )
    day_window = Window.partitionBy("region").orderBy("day")
    return daily.select(
        "region",
        date_from_unix_date("day").alias("order_date"),
        "orders",
        "revenue",
        F.sum("revenue").over(day_window.rangeBetween(-6, 0)).alias("revenue_7d"),
        zeroifnull(F.sum("change").over(day_window)).alias("customers_28d"),
    ).dropna(subset="orders")

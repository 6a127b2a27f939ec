"""Customer analytics based on order history. Orders with a null or empty customer are excluded."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, try_divide

from shardmill.functions.measures import month_index, order_month, orders_and_revenue
from shardmill.functions.parsing import has_text
from shardmill.operators.reports import TOP_CUSTOMERS, customer_totals
from shardmill.operators.skew import OrderedGroups, RunningAggregate
from shardmill.operators.tables import top_n_per_group
from shardmill.schemas import SHARD
from shardmill.sources.scratch import materialize

# Sentinel values that exporters write when an order has no real date.
PLACEHOLDER_DATES = (date(1970, 1, 1), date(2099, 12, 31))


def _spend_sort_order() -> list[Column]:
    """Sort by spend descending, then by customer. Rounding prevents floating-point error from breaking ties."""
    return [F.round("spend", 4).desc(), col("customer").asc()]


def top_customers_by_region_month(
    orders: DataFrame, count: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the highest-spending customers per region and month."""
    totals = (
        orders.filter(has_text("customer"))
        .groupBy("region", order_month(), "customer")
        .agg(*orders_and_revenue("spend"))
    )
    top_customers = top_n_per_group(
        totals, ["region", "month"], _spend_sort_order(), count
    )
    return top_customers.select(
        "region", "month", "place", "customer", "orders", "spend"
    )


def order_sequence(orders: DataFrame) -> DataFrame:
    """Return each order's sequence number, days since the previous order and running spend, per customer."""
    sort_columns = ["order_date", "order_id", SHARD, "revenue"]
    customer_orders = orders.filter(has_text("customer")).select(
        "customer", *sort_columns
    )
    histories = OrderedGroups.of(customer_orders, ["customer"], sort_columns).look_back(
        orders_before=RunningAggregate.count(),
        spend_before=RunningAggregate.sum("revenue"),
        previous_date=RunningAggregate.max("order_date"),
    )
    return histories.rows.select(
        "customer",
        (col("orders_before") + 1).alias("order_no"),
        "order_id",
        SHARD,
        "order_date",
        "revenue",
        datediff("order_date", "previous_date").alias("days_since_previous"),
        (col("spend_before") + col("revenue")).alias("running_spend"),
    )


def spend_concentration(orders: DataFrame) -> DataFrame:
    """Rank all customers by spend and compute their cumulative share of revenue."""
    totals = materialize(customer_totals(orders.filter(has_text("customer"))))
    ranked = OrderedGroups.of(totals, [], _spend_sort_order()).look_back(
        places_before=RunningAggregate.count(),
        spend_before=RunningAggregate.sum("spend"),
    )
    total_spend = lit(totals.agg(F.sum("spend")).first()[0]).cast("double")
    return ranked.rows.select(
        *totals.columns,
        (col("places_before") + 1).alias("place"),
        try_divide(col("spend_before") + col("spend"), total_spend).alias(
            "cumulative_share"
        ),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Group customers into cohorts by first order month, and count the active customers in each later month."""
    monthly_activity = (
        orders.filter(
            has_text("customer") & ~col("order_date").isin(*PLACEHOLDER_DATES)
        )
        .groupBy("customer", order_month())
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer")))
    )
    months_since = (month_index("month") - month_index("cohort")).alias("months_since")
    cohort_totals = monthly_activity.groupBy("cohort", months_since).agg(
        F.count("*").alias("customers"), F.sum("revenue").alias("revenue")
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return cohort_totals.select(
        "cohort",
        "months_since",
        "customers",
        cohort_size.alias("cohort_size"),
        (col("customers") / cohort_size).alias("retention"),
        "revenue",
    )

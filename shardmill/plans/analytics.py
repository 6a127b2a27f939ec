"""Plans for trends, customer analytics, distributions and models over the dataset's stored orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shardmill.jobs.side_tables import update_distinct_sketches
from shardmill.models import (
    category_imputer,
    order_anomalies,
    price_bands,
    revenue_forecast,
    segments,
)
from shardmill.operators import customers, quantiles, sketches, trends
from shardmill.sources.dataset import Dataset


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and customers by region, category and month, with all subtotals."""
    return trends.revenue_cube(Dataset(spark, data_dir).orders)


def revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by region and currency."""
    return trends.revenue_by_currency(Dataset(spark, data_dir).orders)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month and year-over-year ratios and a YTD total."""
    return trends.monthly_growth(Dataset(spark, data_dir).orders)


def rolling_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per region, with trailing revenue and active customers."""
    return trends.rolling_daily_revenue(Dataset(spark, data_dir).orders)


def late_order_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between order date and load time for each month's orders."""
    return trends.late_order_lag(Dataset(spark, data_dir).orders)


def top_customers_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by spend per region and month."""
    return customers.top_customers_by_region_month(Dataset(spark, data_dir).orders)


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders chronologically."""
    return customers.order_sequence(Dataset(spark, data_dir).orders)


def customer_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend, with their cumulative share of revenue."""
    return customers.spend_concentration(Dataset(spark, data_dir).orders)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first order month."""
    return customers.cohort_retention(Dataset(spark, data_dir).orders)


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles of order value per region and category."""
    return quantiles.order_value_percentiles(Dataset(spark, data_dir).orders)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order value quantiles per category and month."""
    return sketches.order_value_quantiles(Dataset(spark, data_dir).orders)


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per shard and month, then estimate distinct customers and order IDs from the sketches alone."""
    dataset = Dataset(spark, data_dir)
    store = dataset.empty_store()
    update_distinct_sketches(store, dataset.orders)
    return sketches.distinct_rollup(store.snapshot().table("distinct_sketches"))


def clipped_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected price range per category and count the orders outside it."""
    return price_bands.clipped_price_bands(Dataset(spark, data_dir).orders)


def impute_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorized orders and for the holdout set (October 2025 onward)."""
    return category_imputer.impute_missing_category(
        Dataset(spark, data_dir).orders, date(2025, 10, 1)
    )


def forecast_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue per region for the first four weeks of 2026, training on 2024 and 2025."""
    orders = Dataset(spark, data_dir).orders
    return revenue_forecast.forecast_daily_revenue(
        orders, date(2024, 1, 1), date(2025, 12, 31)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments based on purchase behavior."""
    return segments.customer_segments(Dataset(spark, data_dir).orders)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each stored order relative to its category and customer."""
    return order_anomalies.order_anomaly_scores(Dataset(spark, data_dir).orders)

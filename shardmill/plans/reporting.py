"""Standard reports and an ad hoc SQL query over the dataset's stored tables."""

from pyspark.sql import DataFrame, SparkSession

from shardmill.jobs.etl import report_on, run_sql
from shardmill.operators import reports
from shardmill.sources.dataset import Dataset

# Check whether shards with many rejected rows also contain the large orders.
LARGE_ORDERS_BY_SHARD = """
WITH audited AS (
    SELECT source_shard, sum(rows_rejected) AS rows_rejected FROM load_audit GROUP BY source_shard
), large AS (
    SELECT source_shard, count(*) AS orders, sum(revenue) AS revenue
    FROM orders WHERE revenue >= :threshold GROUP BY source_shard
)
SELECT source_shard, rows_rejected, zeroifnull(orders) AS large_orders, zeroifnull(revenue) AS large_revenue
FROM audited LEFT JOIN large USING (source_shard)
"""


def store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all seven reports, unpivoted to one row per numeric cell."""
    return reports.report_cells(report_on(Dataset(spark, data_dir)))


def store_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct shards and distinct loaders in the fact table."""
    return reports.store_overview(Dataset(spark, data_dir).orders)


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and average order value per region."""
    return reports.revenue_by_region(Dataset(spark, data_dir).orders)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per category."""
    return reports.revenue_by_category(Dataset(spark, data_dir).orders)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per month."""
    return reports.monthly_trend(Dataset(spark, data_dir).orders)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five customers with the highest spend."""
    return reports.top_customers(Dataset(spark, data_dir).orders)


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audit row with the percentage of input records loaded."""
    return reports.audit_report(Dataset(spark, data_dir).audit)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the audit counts across all shards."""
    return reports.quality_summary(Dataset(spark, data_dir).audit)


def load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows and audited shards."""
    dataset = Dataset(spark, data_dir)
    return reports.load_progress(dataset.orders, dataset.audit)


def sql_over_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized query comparing rejected rows to large orders (revenue >= 1,000) per audited shard."""
    return run_sql(Dataset(spark, data_dir), LARGE_ORDERS_BY_SHARD, {"threshold": 1000})

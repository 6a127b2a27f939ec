"""Run integrity checks on the dataset's store, preview changes and publish tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from shardmill.jobs import publishing
from shardmill.jobs.side_tables import update_monthly_summary
from shardmill.operators import integrity, resends, shard_overlap
from shardmill.operators.dedup import transform_orders
from shardmill.operators.manifest import select_shards
from shardmill.operators.trends import compare_totals
from shardmill.schemas import SHARD
from shardmill.sources.dataset import Dataset
from shardmill.sources.scratch import create_scratch_folder


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each shard's fact rows with its audit rows."""
    dataset = Dataset(spark, data_dir)
    return integrity.audit_reconciliation(dataset.orders, dataset.audit)


def shard_quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shard's rejection and duplicate rates, and flag high outliers."""
    return integrity.shard_quality_outliers(Dataset(spark, data_dir).audit)


def cross_shard_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs that appear in more than one stored shard."""
    return integrity.cross_shard_duplicates(Dataset(spark, data_dir).orders)


def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of order numbers that are missing from the store."""
    return integrity.order_number_gaps(Dataset(spark, data_dir).orders)


def near_duplicate_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stored shards that contain mostly the same orders."""
    return shard_overlap.near_duplicate_shards(Dataset(spark, data_dir).orders)


def overlapping_shard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored shard to a connected component of shards linked by shared order IDs."""
    return shard_overlap.overlapping_shard_groups(Dataset(spark, data_dir).orders)


def reload_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that loading the landing folder would insert, update or delete."""
    dataset = Dataset(spark, data_dir)
    return resends.compute_change_set(
        dataset.orders, dataset.records, select_shards(dataset.listing)
    )


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly summary, refresh it for the landing shards, and compare totals before and after."""
    dataset = Dataset(spark, data_dir)
    store = dataset.empty_store()
    update_monthly_summary(store, dataset.orders)
    before_df = store.snapshot().table("monthly_summary")
    update_monthly_summary(
        store, transform_orders(dataset.records), select_shards(dataset.listing)
    )
    return compare_totals(before_df, store.snapshot().table("monthly_summary"))


def dedup_across_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the fact table deduplicated by order ID."""
    return publishing.publish_unique_orders(
        Dataset(spark, data_dir).orders, create_scratch_folder(spark, "published")
    )


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the full version history of resent orders."""
    dataset = Dataset(spark, data_dir)
    return publishing.publish_order_history(
        dataset.copies, dataset.resent, create_scratch_folder(spark, "published")
    )


def publish_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table partitioned by month, and return control totals from the output."""
    published_df = publishing.publish_by_month(
        Dataset(spark, data_dir).orders, create_scratch_folder(spark, "published")
    )
    return published_df.groupBy("month").agg(
        count("*").alias("orders"),
        count_distinct(SHARD).alias("shards"),
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
        count_if(col("region").isNull()).alias("null_regions"),
        count_if(col("region") == "").alias("empty_regions"),
    )

"""Read and validate the dataset's CSV files, and export its orders to CSV."""

from pyspark.sql import DataFrame, SparkSession

from shardmill.jobs.export import export_shards
from shardmill.jobs.side_tables import quarantine_skipped_lines
from shardmill.operators.csv_checks import header_drift
from shardmill.operators.csv_records import scan_any_dialect, scan_csv
from shardmill.operators.dedup import transform_orders
from shardmill.schemas import SHARD
from shardmill.sources.dataset import Dataset
from shardmill.sources.scratch import create_scratch_folder
from shardmill.sources.text_files import list_folder


def csv_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all comma-separated files into string columns, skipping malformed lines."""
    return scan_csv(Dataset(spark, data_dir).csv_files()).records


def csv_scan_any_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all files into string columns, detecting the delimiter and allowing multiline quoted fields."""
    return scan_any_dialect(Dataset(spark, data_dir).csv_files()).records


def csv_skipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed lines, and return the quarantine table."""
    dataset = Dataset(spark, data_dir)
    store = dataset.empty_store()
    quarantine_skipped_lines(store, dataset.table("csv_lines"))
    return store.snapshot().table("skipped_lines").withColumnRenamed(SHARD, "file_name")


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each file's header differs from the expected schema."""
    return header_drift(Dataset(spark, data_dir).table("csv_lines"))


def export_store_as_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored orders to one CSV file per shard, then read them back and return the cleaned orders."""
    export_dir = create_scratch_folder(spark, "export")
    export_shards(Dataset(spark, data_dir).orders, export_dir)
    return transform_orders(scan_any_dialect(list_folder(spark, export_dir)).records)

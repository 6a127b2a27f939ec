"""Plans that clean the dataset's raw records and report on dropped or modified rows."""

from pyspark.sql import DataFrame, SparkSession

from shardmill.jobs.side_tables import quarantine_rejects
from shardmill.operators import (
    cleaning,
    dedup,
    label_typos,
    profiling,
    recovery,
    shard_overlap,
    sketches,
    validation,
)
from shardmill.sources.dataset import Dataset


def type_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and normalize the fields of every raw record."""
    return cleaning.type_records(Dataset(spark, data_dir).records)


def transform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, validated orders with revenue, deduplicated by shard and order ID."""
    return dedup.transform_orders(Dataset(spark, data_dir).records)


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records with their rejection reasons and return the quarantine table."""
    dataset = Dataset(spark, data_dir)
    store = dataset.empty_store()
    quarantine_rejects(store, dataset.records)
    return store.snapshot().table("rejected_records")


def recover_rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid orders from rejected records by parsing nonstandard but unambiguous dates and prices."""
    return recovery.recovered_orders(Dataset(spark, data_dir).records)


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that fail each validation rule, per shard."""
    return validation.reject_reason_counts(Dataset(spark, data_dir).records)


def dropped_duplicate_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records dropped by deduplication, each paired with the retained record."""
    return dedup.dropped_duplicates(Dataset(spark, data_dir).records)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column per shard."""
    return profiling.column_profile(Dataset(spark, data_dir).records)


def date_format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of date formats in each shard."""
    return profiling.date_format_mix(Dataset(spark, data_dir).table("raw_orders"))


def day_first_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates that a load misparses or rejects because they were exported in day-first format."""
    return profiling.day_first_corrections(Dataset(spark, data_dir).table("raw_orders"))


def lossy_number_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid records whose quantity or price was probably parsed incorrectly."""
    return profiling.lossy_number_repairs(Dataset(spark, data_dir).table("raw_orders"))


def sample_rows_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 valid and 20 rejected records per shard for manual review."""
    return profiling.sample_records(Dataset(spark, data_dir).records)


def label_typo_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every region and category label, with suggested corrections for likely typos."""
    return label_typos.label_typo_map(Dataset(spark, data_dir).table("raw_orders"))


def identical_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files delivered under different names."""
    return shard_overlap.identical_shards(Dataset(spark, data_dir).table("raw_orders"))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs and customers that appear in at least 0.5% of the raw records."""
    return sketches.frequent_keys(Dataset(spark, data_dir).table("raw_orders"))

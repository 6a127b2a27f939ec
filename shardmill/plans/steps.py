"""Run each load step in isolation to inspect how a single rule affects the dataset.

A cleaning step returns a *value mapping*: each distinct ``raw_text`` in its column, the cleaned
``value``, and the number of ``records`` that contain it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shardmill.operators import accounting, cleaning, dedup, validation
from shardmill.operators.csv_records import count_skipped_lines
from shardmill.operators.skew import Lookup
from shardmill.plans.loads import landing_shards
from shardmill.schemas import PROVENANCE_COLUMNS, SHARD
from shardmill.sources.dataset import Dataset


def _value_map(
    dataset: Dataset, column: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    value_counts_df = (
        dataset.table("raw_orders").groupBy(column).agg(count("*").alias("records"))
    )
    cleaned_df = transform(value_counts_df.withColumn("raw_text", col(column)))
    return cleaned_df.select("raw_text", col(column).alias("value"), "records")


def _read_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.type_records(Dataset(spark, data_dir).records)


def csv_skip_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parsed records and skipped lines in each CSV file, excluding the header."""
    return count_skipped_lines(Dataset(spark, data_dir).csv_files())


def trim_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed order ID and customer for each raw record."""
    trimmed_df = cleaning.trim_identifiers(Dataset(spark, data_dir).table("raw_orders"))
    return trimmed_df.select(SHARD, "row_no", "order_id", "customer")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value mapping for order dates."""
    return _value_map(Dataset(spark, data_dir), "order_date", cleaning.parse_dates)


def normalize_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value mapping for regions."""
    return _value_map(Dataset(spark, data_dir), "region", cleaning.normalize_region)


def normalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value mapping for categories."""
    return _value_map(Dataset(spark, data_dir), "category", cleaning.normalize_category)


def clean_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value mapping for quantities."""
    return _value_map(Dataset(spark, data_dir), "quantity", cleaning.clean_quantity)


def clean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value mapping for unit prices."""
    return _value_map(Dataset(spark, data_dir), "unit_price", cleaning.clean_price)


def normalize_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value mapping for currencies, before missing values are filled."""
    return _value_map(Dataset(spark, data_dir), "currency", cleaning.normalize_currency)


def default_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency each raw record would be loaded with, and a ``defaulted`` flag."""
    normalized_df = cleaning.normalize_currency(
        Dataset(spark, data_dir).table("raw_orders")
    )
    flagged_df = normalized_df.withColumn("defaulted", col("currency").isNull())
    return cleaning.fill_missing_currency(flagged_df).select(
        SHARD, "row_no", "currency", "defaulted"
    )


def derive_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity, unit price and revenue for all raw records, including invalid ones."""
    revenue_df = cleaning.derive_revenue(_read_typed_records(spark, data_dir))
    return revenue_df.select(SHARD, "row_no", "quantity", "unit_price", "revenue")


def require_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records that have an order ID."""
    return validation.validate_rows(_read_typed_records(spark, data_dir), ["order_id"])


def require_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records that have a parseable date."""
    return validation.validate_rows(
        _read_typed_records(spark, data_dir), ["order_date"]
    )


def require_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records that have a positive quantity."""
    return validation.validate_rows(_read_typed_records(spark, data_dir), ["quantity"])


def require_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records that have a positive unit price."""
    return validation.validate_rows(
        _read_typed_records(spark, data_dir), ["unit_price"]
    )


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records that pass all four validation rules."""
    return validation.validate_rows(_read_typed_records(spark, data_dir))


def rank_within_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid records within each shard and order ID. Deduplication keeps rank 1."""
    return dedup.rank_within_key(validate_rows(spark, data_dir))


def dedup_keep_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated valid records, each with its source ``row_no``."""
    return dedup.dedup_keep_earliest(validate_rows(spark, data_dir), ties=["row_no"])


def project_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated records with only the nine clean order columns."""
    return cleaning.finish_orders(dedup_keep_earliest(spark, data_dir), keep=())


def add_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing shards' deduplicated orders as fact rows with shard, loader and load time."""
    dataset = Dataset(spark, data_dir)
    shard_lookup = Lookup(landing_shards(dataset).select(*PROVENANCE_COLUMNS), SHARD)
    return accounting.add_provenance(
        dedup.transform_orders(dataset.records), shard_lookup
    )


def audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, valid, loaded, rejected and duplicate records in each file."""
    return accounting.compute_audit_counts(Dataset(spark, data_dir).records)


def store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store from the dataset's tables, and read all its shards back as one fact table."""
    return Dataset(spark, data_dir).working_store().snapshot().orders


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landing shards without replacing their existing rows, and return the fact table."""
    store = Dataset(spark, data_dir).working_store()
    store.append(orders=add_provenance(spark, data_dir))
    return store.snapshot().orders

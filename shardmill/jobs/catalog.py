"""Registry of read-only store analyses and input folder inspections, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shardmill.models import order_anomalies, price_bands, segments
from shardmill.operators import (
    csv_checks,
    customers,
    dedup,
    integrity,
    label_typos,
    profiling,
    quantiles,
    recovery,
    shard_overlap,
    sketches,
    trends,
    validation,
)
from shardmill.operators.csv_records import number_lines, number_records, scan_csv
from shardmill.operators.manifest import select_shards
from shardmill.sources.text_files import list_folder

Step = Callable[[DataFrame], DataFrame]

# Each analysis takes the fact table as input.
ANALYSES: dict[str, Step] = {
    "revenue_cube": trends.revenue_cube,
    "revenue_by_currency": trends.revenue_by_currency,
    "monthly_growth": trends.monthly_growth,
    "rolling_daily_revenue": trends.rolling_daily_revenue,
    "late_order_lag": trends.late_order_lag,
    "top_customers_by_region_month": customers.top_customers_by_region_month,
    "order_sequence": customers.order_sequence,
    "spend_concentration": customers.spend_concentration,
    "cohort_retention": customers.cohort_retention,
    "customer_segments": segments.customer_segments,
    "order_value_percentiles": quantiles.order_value_percentiles,
    "order_value_quantiles": sketches.order_value_quantiles,
    "clipped_price_bands": price_bands.clipped_price_bands,
    "order_anomaly_scores": order_anomalies.order_anomaly_scores,
    "cross_shard_duplicates": integrity.cross_shard_duplicates,
    "order_number_gaps": integrity.order_number_gaps,
    "near_duplicate_shards": shard_overlap.near_duplicate_shards,
    "overlapping_shard_groups": shard_overlap.overlapping_shard_groups,
    "dedup_across_shards": dedup.dedup_across_shards,
}


def _scan_records(files: DataFrame) -> DataFrame:
    return scan_csv(files).records


# Maps each name to a (reader, inspection) pair. Numbering lines or records requires a shuffle.
INSPECTIONS: dict[str, tuple[Step, Step]] = {
    "header_drift": (number_lines, csv_checks.header_drift),
    "skipped_lines": (number_lines, csv_checks.skipped_lines),
    "rejected_records": (number_records, validation.rejected_records),
    "recovered_orders": (number_records, recovery.recovered_orders),
    "dropped_duplicates": (number_records, dedup.dropped_duplicates),
    "lossy_number_repairs": (number_records, profiling.lossy_number_repairs),
    "day_first_corrections": (number_records, profiling.day_first_corrections),
    "sample_records": (number_records, profiling.sample_records),
    "reject_reason_counts": (_scan_records, validation.reject_reason_counts),
    "column_profile": (_scan_records, profiling.column_profile),
    "date_format_mix": (_scan_records, profiling.date_format_mix),
    "label_typo_map": (_scan_records, label_typos.label_typo_map),
    "frequent_keys": (_scan_records, sketches.frequent_keys),
    "identical_shards": (_scan_records, shard_overlap.identical_shards),
}


def inspect_folder(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Run one of ``INSPECTIONS`` on the CSV shards in a folder, without loading them."""
    read_files, inspect = INSPECTIONS[name]
    return inspect(read_files(select_shards(list_folder(spark, folder))))

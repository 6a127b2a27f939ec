"""SQL queries that reproduce the final results of ``plans.streams``."""

from shardmill.plans.csv_input_sql import CSV_TEXT_SCAN
from shardmill.plans.records_sql import TRANSFORM_ORDERS
from shardmill.plans.reporting_sql import TOP_CUSTOMERS
from shardmill.plans.shared_sql import (
    COUNT_COLUMNS,
    CLEAN_PROJECTION,
    MONTH,
    LATEST_COPIES,
    LATEST_RECORDS,
    shard_audit_counts,
    new_audit,
    new_facts,
    totals_per_shard,
    deduplicated_orders,
    valid_records,
)

STREAM_LOAD_CSV_FOLDER = f"""
SELECT * FROM {deduplicated_orders(f"({CSV_TEXT_SCAN})")} WHERE source_shard GLOB 'orders_shard_*.csv'
"""

STREAM_REPLACE_RESENT_SHARDS = f"""
SELECT source_shard, resend_id, {COUNT_COLUMNS}, orders, revenue
FROM {totals_per_shard(new_facts(LATEST_RECORDS, LATEST_COPIES), new_audit(LATEST_RECORDS, LATEST_COPIES))}
JOIN {LATEST_COPIES} USING (source_shard)
"""

STREAM_VALIDATE_ORDERS = f"SELECT {CLEAN_PROJECTION} FROM {valid_records('raw_orders')}"

STREAM_DEDUP_EARLIEST = TRANSFORM_ORDERS

STREAM_LOAD_AUDIT = (
    f"SELECT source_shard, {COUNT_COLUMNS} FROM {shard_audit_counts('raw_orders')}"
)

STREAM_MONTHLY_REVENUE = f"""
SELECT {MONTH} AS month, region, count(*) AS orders, sum(revenue) AS revenue
FROM ({TRANSFORM_ORDERS}) GROUP BY 1, 2
"""

STREAM_LOAD_PROGRESS = """
SELECT date_trunc('hour', load_ts) AS hour_start, loaded_by, count(*) AS shards_loaded,
       sum(rows_in)::BIGINT AS rows_in, sum(rows_loaded)::BIGINT AS rows_loaded, max(load_ts) AS last_load_ts
FROM stored_audit GROUP BY 1, 2
"""

STREAM_TOP_CUSTOMERS = f"""
SELECT (row_number() OVER (ORDER BY spend DESC, customer NULLS LAST))::INT AS place, * FROM ({TOP_CUSTOMERS})
"""

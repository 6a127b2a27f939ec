"""Column names and schemas for the tables that the library reads and writes."""

SHARD = "source_shard"

# Order record fields, in standard CSV header order.
ORDER_FIELDS = (
    "order_id",
    "order_date",
    "region",
    "category",
    "customer",
    "quantity",
    "unit_price",
    "currency",
)
# Non-key fields: everything except the order ID.
ORDER_VALUES = ORDER_FIELDS[1:]
CLEAN_COLUMNS = (*ORDER_FIELDS, "revenue")
PROVENANCE_COLUMNS = (SHARD, "loaded_by", "load_ts")
FACT_COLUMNS = (*CLEAN_COLUMNS, *PROVENANCE_COLUMNS)
AUDIT_COUNTS = ("rows_in", "rows_loaded", "rows_rejected", "rows_dupe")
AUDIT_COLUMNS = ("loaded_by", SHARD, *AUDIT_COUNTS, "load_ts")
OUTCOME_COLUMNS = (SHARD, "loaded_by", "status", *AUDIT_COUNTS, "error")

RAW_FIELDS_DDL = ", ".join(f"{name} string" for name in ORDER_FIELDS)
RAW_RECORDS_DDL = f"source_shard string, row_no bigint, {RAW_FIELDS_DDL}"
LINES_DDL = "file_name string, line_no bigint, line_text string"
CLEAN_DDL = (
    "order_id string, order_date date, region string, category string, customer string, "
    "quantity int, unit_price double, currency string, revenue double"
)
FACTS_DDL = f"{CLEAN_DDL}, source_shard string, loaded_by string, load_ts timestamp_ntz"
AUDIT_COUNTS_DDL = ", ".join(f"{name} bigint" for name in AUDIT_COUNTS)
AUDIT_DDL = (
    f"loaded_by string, source_shard string, {AUDIT_COUNTS_DDL}, load_ts timestamp_ntz"
)
OUTCOMES_DDL = f"source_shard string, loaded_by string, status string, {AUDIT_COUNTS_DDL}, error string"

# Store table schemas. Each row belongs to a shard and is replaced or deleted with it.
STORE_TABLES = {
    "orders": FACTS_DDL,
    "load_audit": AUDIT_DDL,
    "load_outcomes": f"{OUTCOMES_DDL}, path string, load_ts timestamp_ntz",
    "copies_in_force": "source_shard string, resend_id bigint, sent_at timestamp_ntz",
    "rejected_records": f"{RAW_RECORDS_DDL}, failed_rules string",
    "skipped_lines": (
        "source_shard string, line_no bigint, line_text string, "
        "fields_found int, fields_expected int, reason string"
    ),
    "monthly_summary": "source_shard string, month date, region string, orders bigint, revenue double",
    "distinct_sketches": (
        "source_shard string, month date, orders bigint, customers binary, order_ids binary"
    ),
}

# Dataset table schemas. Each table is stored in the dataset folder as NAME.parquet.
DATASET_TABLES = {
    "raw_orders": RAW_RECORDS_DDL,
    "shard_files": "source_shard string, arrived_at timestamp_ntz",
    "csv_lines": LINES_DDL,
    "stored_orders": FACTS_DDL,
    "stored_audit": AUDIT_DDL,
    "shard_resends": (
        "resend_id bigint, source_shard string, sent_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "resent_orders": f"resend_id bigint, row_no bigint, {RAW_FIELDS_DDL}",
    "shard_recalls": "source_shard string, requested_at timestamp_ntz",
}

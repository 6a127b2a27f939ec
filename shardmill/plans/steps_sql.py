"""SQL equivalents of the plans in ``plans.steps``."""

from shardmill.plans.csv_input_sql import CSV_FILES, CSV_TEXT_SCAN
from shardmill.plans.shared_sql import (
    CLEAN_COLUMNS,
    LANDING_SHARDS,
    VALUE_COLUMNS,
    shard_audit_counts,
    new_facts,
    deduplicated_orders,
    typed_records,
    valid_records,
)

_TYPED = typed_records("raw_orders")


def _value_map(column: str) -> str:
    records_sql = typed_records(f"(SELECT *, {column} AS raw_text FROM raw_orders)")
    return f"SELECT raw_text, {column} AS value, count(*) AS records FROM {records_sql} GROUP BY 1, 2"


CSV_SKIP_MALFORMED = f"""
WITH scanned AS ({CSV_TEXT_SCAN})
SELECT source_shard, (SELECT count(*) FROM scanned WHERE source_shard = files.source_shard) AS records,
       data_lines - (SELECT count(*) FROM scanned WHERE source_shard = files.source_shard) AS skipped
FROM {CSV_FILES} AS files
"""

TRIM_IDENTIFIERS = f"SELECT source_shard, row_no, order_id, customer FROM {_TYPED}"
PARSE_DATES = _value_map("order_date")
NORMALIZE_REGION = _value_map("region")
NORMALIZE_CATEGORY = _value_map("category")
CLEAN_QUANTITY = _value_map("quantity")
CLEAN_PRICE = _value_map("unit_price")
NORMALIZE_CURRENCY = _value_map("currency")

DEFAULT_CURRENCY = f"""
SELECT source_shard, row_no, coalesce(currency, 'USD') AS currency, currency IS NULL AS defaulted FROM {_TYPED}
"""

DERIVE_REVENUE = f"""
SELECT source_shard, row_no, quantity, unit_price, quantity * unit_price AS revenue FROM {_TYPED}
"""

REQUIRE_KEY = f"SELECT * FROM {_TYPED} WHERE length(order_id) > 0"
REQUIRE_DATE = f"SELECT * FROM {_TYPED} WHERE order_date IS NOT NULL"
REQUIRE_QUANTITY = f"SELECT * FROM {_TYPED} WHERE quantity > 0"
REQUIRE_PRICE = f"SELECT * FROM {_TYPED} WHERE unit_price > 0"
VALIDATE_ROWS = f"SELECT * FROM {valid_records('raw_orders')}"

RANK_WITHIN_KEY = f"""
SELECT *, row_number() OVER (PARTITION BY source_shard, order_id ORDER BY {VALUE_COLUMNS}, row_no) AS rn
FROM {valid_records("raw_orders")}
"""

DEDUP_KEEP_EARLIEST = f"""
SELECT DISTINCT ON (source_shard, order_id) * FROM {valid_records("raw_orders")} ORDER BY {VALUE_COLUMNS}, row_no
"""

PROJECT_CLEAN = f"SELECT {CLEAN_COLUMNS} FROM {deduplicated_orders('raw_orders')}"
ADD_PROVENANCE = f"SELECT * FROM {new_facts('raw_orders', LANDING_SHARDS)}"
AUDIT_COUNTS = f"SELECT * FROM {shard_audit_counts('raw_orders')}"
STORE_SCAN = "SELECT * FROM stored_orders"
APPEND_ROWS = f"{STORE_SCAN} UNION ALL {ADD_PROVENANCE}"

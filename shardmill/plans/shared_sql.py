"""Shared fragments of the reference SQL that defines each plan's expected result.

The queries use the DuckDB dialect and read views named after the dataset's tables. They favour
readability over performance and share no code with the Spark jobs, so the two can be cross-checked.
"""

FIELDS = (
    "order_id, order_date, region, category, customer, quantity, unit_price, currency"
)
VALUE_COLUMNS = FIELDS.removeprefix("order_id, ")
CLEAN_COLUMNS = f"{FIELDS}, revenue"
FACT_COLUMNS = f"{CLEAN_COLUMNS}, source_shard, loaded_by, load_ts"
COUNT_COLUMNS = "rows_in, rows_loaded, rows_rejected, rows_dupe"
MONTH = "CAST(date_trunc('month', order_date) AS DATE)"


def extract_date(
    pattern: str, year_group: int, month_group: int, day_group: int
) -> str:
    """Build SQL that parses a raw ``order_date`` using ``pattern`` and the given capture group numbers."""
    parts = [
        f"regexp_extract(trim(order_date, ' '), '^{pattern}$', {group})"
        for group in (year_group, month_group, day_group)
    ]
    return f"TRY_CAST(nullif({parts[0]}, '0000') || '-' || {parts[1]} || '-' || {parts[2]} AS DATE)"


YMD = extract_date(r"(\d{4})-(\d\d?)-(\d\d?)", 1, 2, 3)
MDY = extract_date(r"(\d\d?)/(\d\d?)/(\d{4})", 3, 1, 2)
DMY = extract_date(r"(\d\d?)-(\d\d?)-(\d{4})", 3, 2, 1)


def typed_records(records: str) -> str:
    """Build SQL that casts and normalizes the eight fields of the raw ``records``."""
    return rf"""(
    SELECT * REPLACE (
        trim(order_id, ' ') AS order_id,
        coalesce({YMD}, {MDY}, {DMY}) AS order_date,
        upper(trim(region, ' ')) AS region,
        lower(trim(category, ' ')) AS category,
        trim(customer, ' ') AS customer,
        TRY_CAST(array_to_string(regexp_extract_all(quantity, '[-\d]'), '') AS INT) AS quantity,
        nullif(
            TRY_CAST(array_to_string(regexp_extract_all(translate(unit_price, ',', '.'), '[.\d]'), '') AS DOUBLE),
            'Infinity'::DOUBLE
        ) AS unit_price,
        nullif(upper(trim(currency, ' ')), '') AS currency
    ) FROM {records})"""


IS_VALID = "coalesce(length(order_id) > 0 AND order_date IS NOT NULL AND quantity > 0 AND unit_price > 0, false)"
CLEAN_PROJECTION = "* REPLACE (coalesce(currency, 'USD') AS currency), quantity * unit_price AS revenue"


def valid_records(records: str) -> str:
    """Build SQL that casts the raw ``records`` and selects those that pass validation."""
    return f"(SELECT * FROM {typed_records(records)} WHERE {IS_VALID})"


def deduplicated_orders(records: str, partition_col: str = "source_shard") -> str:
    """Build SQL that cleans the raw ``records`` and deduplicates them by ``partition_col`` and order ID."""
    dedup_query = f"SELECT DISTINCT ON ({partition_col}, order_id) {partition_col}, {FIELDS} FROM {valid_records(records)} ORDER BY {VALUE_COLUMNS}"
    return f"(SELECT {CLEAN_PROJECTION} FROM ({dedup_query}))"


def shard_audit_counts(records: str) -> str:
    """Build SQL that computes per-shard audit counts from the raw ``records``."""
    return f"""(
    SELECT source_shard,
           count(*) AS rows_in,
           count(*) FILTER ({IS_VALID}) AS rows_valid,
           count(DISTINCT order_id) FILTER ({IS_VALID}) AS rows_loaded,
           rows_in - rows_valid AS rows_rejected,
           rows_valid - rows_loaded AS rows_dupe
    FROM {typed_records(records)} GROUP BY source_shard)"""


def assign_loaders(listing: str, loaders: int = 3) -> str:
    """Build SQL that numbers the shards in ``listing``, assigns loaders round-robin and adds the load timestamp."""
    return f"""(
    SELECT source_shard,
           row_number() OVER (ORDER BY source_shard) AS shard_no,
           'w' || ((shard_no - 1) % {loaders} + 1) AS loaded_by,
           TIMESTAMP '2026-04-01' AS load_ts
    FROM {listing} WHERE source_shard GLOB 'orders_shard_*.csv')"""


def new_facts(records: str, shards: str) -> str:
    """Build SQL for the fact rows written by loading ``shards``."""
    return f"(SELECT {FACT_COLUMNS} FROM {deduplicated_orders(records)} JOIN {shards} USING (source_shard))"


def new_audit(records: str, shards: str) -> str:
    """Build SQL for the audit rows written by loading ``shards``."""
    count_exprs = ", ".join(
        f"coalesce({name}, 0) AS {name}" for name in COUNT_COLUMNS.split(", ")
    )
    return f"""(
    SELECT loaded_by, source_shard, {count_exprs}, load_ts
    FROM {shards} LEFT JOIN {shard_audit_counts(records)} USING (source_shard))"""


def overwrite_shards(target_table: str, shards: str, new_rows: str) -> str:
    """Build SQL for ``target_table`` with the rows of ``shards`` replaced by ``new_rows``."""
    return f"(FROM {target_table} ANTI JOIN {shards} USING (source_shard) UNION ALL FROM {new_rows})"


def facts_after_load(records: str, shards: str) -> str:
    """Build SQL for the fact table after loading ``shards``."""
    return overwrite_shards("stored_orders", shards, new_facts(records, shards))


def audit_after_load(records: str, shards: str) -> str:
    """Build SQL for the audit table after loading ``shards``."""
    return overwrite_shards("stored_audit", shards, new_audit(records, shards))


def totals_per_shard(fact_table: str, audit_table: str) -> str:
    """Build SQL that computes fact and audit totals for each shard present in either table."""
    sum_exprs = ", ".join(
        f"coalesce(sum({name}), 0)::BIGINT AS {name}"
        for name in COUNT_COLUMNS.split(", ")
    )
    return f"""(
    SELECT source_shard, min(loaded_by) AS loaded_by, min(loaded_by) FILTER (rows_in IS NOT NULL) AS audit_loader,
           count(order_id) AS orders, coalesce(sum(revenue), 0) AS revenue, count(rows_in) AS audit_rows, {sum_exprs}
    FROM (FROM {fact_table} UNION ALL BY NAME FROM {audit_table}) GROUP BY source_shard)"""


LANDING_SHARDS = assign_loaders("shard_files")
LATEST_COPIES = """(
    SELECT DISTINCT ON (source_shard) source_shard, resend_id, 'reload' AS loaded_by, received_at AS load_ts
    FROM shard_resends ORDER BY sent_at DESC, resend_id DESC)"""
LATEST_RECORDS = f"(SELECT source_shard, {FIELDS} FROM resent_orders JOIN {LATEST_COPIES} USING (resend_id))"

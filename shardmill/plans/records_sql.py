"""Reference SQL for the expected results of ``plans.records``."""

from shardmill.plans.shared_sql import (
    DMY,
    FIELDS,
    CLEAN_PROJECTION,
    IS_VALID,
    MDY,
    VALUE_COLUMNS,
    YMD,
    extract_date,
    deduplicated_orders,
    typed_records,
    valid_records,
)

_RECORDS_WITH_RAW = f"(SELECT *, struct_pack({FIELDS}) AS raw FROM raw_orders)"
_RULE_VIOLATIONS = {
    "order_id": "coalesce(order_id, '') = ''",
    "order_date": "order_date IS NULL",
    "quantity": "coalesce(quantity, 0) <= 0",
    "unit_price": "coalesce(unit_price, 0) <= 0",
}
_DAY_FIRST_SLASH = extract_date(r"(\d\d?)/(\d\d?)/(\d{4})", 3, 2, 1)

TYPE_RAW_ORDERS = f"SELECT * FROM {typed_records('raw_orders')}"

TRANSFORM_ORDERS = f"SELECT * FROM {deduplicated_orders('raw_orders')}"

QUARANTINE_REJECTED_ROWS = f"""
SELECT source_shard, row_no, raw.*,
       concat_ws(',', {", ".join(f"if({predicate}, '{rule}', NULL)" for rule, predicate in _RULE_VIOLATIONS.items())})
           AS failed_rules
FROM {typed_records(_RECORDS_WITH_RAW)} WHERE NOT {IS_VALID}
"""

_FALLBACK_DATE_EXPRS = (
    extract_date(r"(\d{4})/(\d\d?)/(\d\d?)", 1, 2, 3),
    extract_date(r"(\d{4})(\d\d)(\d\d)", 1, 2, 3),
    extract_date(r"(\d\d?)\.(\d\d?)\.(\d{4})", 3, 2, 1),
    extract_date(r"(\d{4})-(\d\d)-(\d\d)[ T]\d\d(:\d\d){1,2}", 1, 2, 3),
)
_FALLBACK_PRICE_EXPR = r"""CASE
    WHEN regexp_full_match(unit_price, '\D*\d{1,3}(,\d{3})+\.\d+\D*') THEN replace(unit_price, ',', '')
    WHEN regexp_full_match(unit_price, '\D*\d{1,3}(\.\d{3})+,\d+\D*') THEN replace(unit_price, '.', '')
    ELSE unit_price END"""

RECOVER_REJECTED_ORDERS = f"""
WITH reread AS (
    SELECT * REPLACE (
        coalesce(coalesce({", ".join(_FALLBACK_DATE_EXPRS)})::TEXT, order_date) AS order_date,
        {_FALLBACK_PRICE_EXPR} AS unit_price
    ) FROM ({QUARANTINE_REJECTED_ROWS})
), judged AS (
    SELECT source_shard, row_no, failed_rules,
           CASE WHEN row_number() OVER (same_id ORDER BY {VALUE_COLUMNS}, failed_rules IS NOT NULL, row_no) > 1
                     THEN 'duplicate'
                WHEN count(*) OVER same_id = count(failed_rules) OVER same_id THEN 'new'
                ELSE 'displacing' END AS effect,
           {FIELDS}
    FROM (FROM {valid_records("reread")} UNION ALL BY NAME FROM {valid_records("raw_orders")})
    WINDOW same_id AS (PARTITION BY source_shard, order_id)
)
SELECT {CLEAN_PROJECTION} FROM judged WHERE failed_rules IS NOT NULL
"""

REJECT_REASON_COUNTS = f"""
SELECT source_shard, count(*) AS rows_in,
       count(*) FILTER ({IS_VALID}) AS rows_valid,
       count(*) FILTER (NOT {IS_VALID}) AS rows_rejected,
       count(*) FILTER ({_RULE_VIOLATIONS["order_id"]}) AS no_id,
       count(*) FILTER ({_RULE_VIOLATIONS["order_date"]}) AS bad_date,
       count(*) FILTER ({_RULE_VIOLATIONS["quantity"]}) AS bad_quantity,
       count(*) FILTER ({_RULE_VIOLATIONS["unit_price"]}) AS bad_price
FROM {typed_records("raw_orders")} GROUP BY source_shard
"""

DROPPED_DUPLICATE_LOG = f"""
WITH records AS (
    SELECT *, quantity * unit_price AS revenue,
           (order_date, region, category, customer, quantity, unit_price, coalesce(currency, 'USD')) AS loaded
    FROM {valid_records("raw_orders")}
)
SELECT source_shard, row_no, order_id, row_number() OVER same_id AS dupe_no,
       first(row_no) OVER same_id AS kept_row_no,
       loaded IS DISTINCT FROM first(loaded) OVER same_id AS conflicting,
       revenue, first(revenue) OVER same_id AS kept_revenue
FROM records
WINDOW same_id AS (PARTITION BY source_shard, order_id ORDER BY {VALUE_COLUMNS}, row_no)
QUALIFY dupe_no > 1
"""

RAW_COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY source_shard, column_name, value) AS frequency
    FROM raw_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN ({FIELDS}))
)
SELECT source_shard, column_name, count(*) AS records,
       count(*) FILTER (value IS NULL) AS null_values,
       count(*) FILTER (trim(value, ' ') = '') AS blank_values,
       count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% ')) AS padded_values,
       count(DISTINCT value) AS distinct_values,
       max(length(value))::INT AS max_length,
       first(value ORDER BY frequency DESC, value) AS top_value,
       max(frequency) AS top_count
FROM cells GROUP BY source_shard, column_name
"""

DATE_FORMAT_MIX = f"""
WITH dates AS (
    SELECT source_shard, {YMD} AS iso, {MDY} AS slashed, {DMY} AS dashed, {_DAY_FIRST_SLASH} AS day_first,
           coalesce(trim(order_date, ' '), '') = '' AS is_blank, coalesce(slashed, dashed) AS year_last
    FROM raw_orders
)
SELECT source_shard, count(iso) AS ymd, count(slashed) AS mdy, count(dashed) AS dmy,
       count(*) FILTER (is_blank) AS blank,
       count(*) - ymd - mdy - dmy - blank AS unreadable,
       count(*) FILTER (day(year_last) <= 12 AND day(year_last) <> month(year_last)) AS ambiguous,
       count(day_first) FILTER (slashed IS NULL) AS day_first_slash
FROM dates GROUP BY source_shard
"""

DAY_FIRST_CORRECTIONS = f"""
WITH readings AS (
    SELECT source_shard, row_no, order_date AS raw_date, {MDY} AS read_as, {_DAY_FIRST_SLASH} AS meant
    FROM raw_orders
), day_first AS (
    SELECT source_shard FROM readings GROUP BY source_shard
    HAVING count(meant) FILTER (read_as IS NULL) > count(read_as) FILTER (meant IS NULL)
)
FROM readings SEMI JOIN day_first USING (source_shard) WHERE meant IS NOT NULL AND meant IS DISTINCT FROM read_as
"""

LOSSY_NUMBER_REPAIRS = rf"""
SELECT source_shard, row_no, raw.quantity AS raw_quantity, raw.unit_price AS raw_price, quantity, unit_price,
       regexp_matches(raw_quantity, '(?s)\d.*[^\d, ].*\d') AS quantity_joined,
       regexp_matches(raw_price, '(?s)\d.*[A-Za-z].*\d') AS price_joined,
       regexp_matches(raw_price, '^\D*[-(]') AS price_sign_lost,
       regexp_matches(raw_price, ',\d\d\d(\D|$)') AS price_thousands
FROM {valid_records(_RECORDS_WITH_RAW)}
WHERE quantity_joined OR price_joined OR price_sign_lost OR price_thousands
"""

IDENTICAL_SHARDS = f"""
WITH contents AS (
    SELECT source_shard, count(*) AS rows_in, list_sort(list(struct_pack({FIELDS}))) AS records
    FROM raw_orders GROUP BY source_shard
)
SELECT source_shard, min(source_shard) OVER twins AS first_shard, count(*) OVER twins AS group_size, rows_in
FROM contents WINDOW twins AS (PARTITION BY records) QUALIFY group_size > 1
"""

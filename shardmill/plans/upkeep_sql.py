"""SQL equivalents of the plans in ``plans.upkeep``."""

from shardmill.plans.shared_sql import (
    CLEAN_COLUMNS,
    FACT_COLUMNS,
    LANDING_SHARDS,
    MONTH,
    VALUE_COLUMNS,
    facts_after_load,
    new_facts,
    deduplicated_orders,
)

AUDIT_RECONCILIATION = """
WITH shards AS (
    SELECT source_shard, count(order_id) AS orders, count(DISTINCT order_id) AS distinct_ids,
           count(rows_in) AS audit_rows,
           last(rows_loaded ORDER BY load_ts, rows_loaded) FILTER (order_id IS NULL) AS rows_loaded,
           max(load_ts) FILTER (order_id IS NOT NULL) > max(load_ts) FILTER (order_id IS NULL) AS stale
    FROM (FROM stored_orders UNION ALL BY NAME FROM stored_audit) GROUP BY source_shard
)
SELECT source_shard, orders, distinct_ids, audit_rows, rows_loaded::BIGINT AS rows_loaded,
       CASE WHEN audit_rows = 0 THEN 'no_audit'
            WHEN audit_rows > 1 OR orders > distinct_ids THEN 'doubled'
            WHEN orders = 0 AND rows_loaded <> 0 THEN 'facts_missing'
            WHEN orders <> rows_loaded THEN 'count_differs'
            WHEN stale THEN 'audit_stale'
            ELSE 'ok' END AS status
FROM shards
"""

SHARD_QUALITY_OUTLIERS = """
WITH shares AS (
    SELECT source_shard, sum(rows_rejected) / sum(rows_in) AS rejected, sum(rows_dupe) / sum(rows_in) AS dupe
    FROM stored_audit GROUP BY source_shard HAVING sum(rows_in) <> 0
), rates AS (
    SELECT *, median(rate) OVER (PARTITION BY measure) AS median_rate
    FROM shares UNPIVOT (rate FOR measure IN (rejected, dupe))
)
SELECT *, median(abs(rate - median_rate)) OVER (PARTITION BY measure) AS mad,
       rate - median_rate > 5 * mad AS outlier
FROM rates
"""

CROSS_SHARD_DUPLICATES = f"""
SELECT order_id, count(DISTINCT source_shard) AS shards, min(source_shard) AS first_shard,
       max(source_shard) AS last_shard, count(*) AS orders,
       count(DISTINCT struct_pack({VALUE_COLUMNS})) AS variants, sum(revenue) AS revenue
FROM stored_orders GROUP BY order_id HAVING shards > 1
"""

ORDER_NUMBER_GAPS = r"""
WITH ids AS (SELECT order_id, regexp_extract(order_id, '\d*$') AS digits FROM stored_orders),
     numbers AS (
         SELECT DISTINCT upper(left(order_id, -length(digits))) AS series, digits::BIGINT AS number
         FROM ids WHERE length(digits) BETWEEN 1 AND 18
     )
SELECT series, lag(number) OVER (PARTITION BY series ORDER BY number) + 1 AS first_missing,
       number - 1 AS last_missing, number - first_missing AS missing_orders
FROM numbers QUALIFY missing_orders > 0
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(was.{name} IS DISTINCT FROM now.{name}, '{name}', NULL)"
    for name in VALUE_COLUMNS.split(", ")
)

RELOAD_CHANGE_SET = f"""
WITH was AS (
    SELECT DISTINCT ON (source_shard, order_id) *
    FROM stored_orders SEMI JOIN {LANDING_SHARDS} USING (source_shard) ORDER BY {VALUE_COLUMNS}
)
SELECT source_shard, order_id,
       CASE WHEN was.revenue IS NULL THEN 'insert' WHEN now.revenue IS NULL THEN 'delete' ELSE 'update' END
           AS change,
       if(change = 'update', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns,
       was.revenue AS old_revenue, now.revenue AS new_revenue
FROM was FULL JOIN {new_facts("raw_orders", LANDING_SHARDS)} AS now USING (source_shard, order_id)
WHERE changed_columns IS DISTINCT FROM ''
"""

REFRESH_MONTHLY_SUMMARY = f"""
SELECT {MONTH} AS month, region,
       count(*) FILTER (NOT loaded) AS orders_before,
       coalesce(sum(revenue) FILTER (NOT loaded), 0) AS revenue_before,
       count(*) FILTER (loaded) AS orders,
       coalesce(sum(revenue) FILTER (loaded), 0) AS revenue
FROM (
    SELECT *, false AS loaded FROM stored_orders
    UNION ALL SELECT *, true FROM {facts_after_load("raw_orders", LANDING_SHARDS)}
) GROUP BY 1, 2
"""

DEDUP_ACROSS_SHARDS = f"""
SELECT DISTINCT ON (order_id) *, count(*) OVER (PARTITION BY order_id) - 1 AS rows_dropped
FROM stored_orders ORDER BY {FACT_COLUMNS}
"""

ORDER_VERSION_HISTORY = f"""
WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY source_shard ORDER BY sent_at, resend_id) AS copy_no
    FROM shard_resends
), islands AS (
    SELECT *, copy_no - row_number() OVER (PARTITION BY source_shard, {CLEAN_COLUMNS} ORDER BY copy_no) AS island
    FROM {deduplicated_orders("resent_orders", "resend_id")} JOIN copies USING (resend_id)
), runs AS (
    SELECT source_shard, {CLEAN_COLUMNS}, min(copy_no) AS first_no, max(copy_no) AS last_no
    FROM islands GROUP BY source_shard, {CLEAN_COLUMNS}, island
)
SELECT runs.source_shard, {CLEAN_COLUMNS},
       (row_number() OVER (PARTITION BY runs.source_shard, order_id ORDER BY first_no))::INT AS version,
       opening.resend_id, opening.sent_at AS valid_from, closing.sent_at AS valid_to
FROM runs
JOIN copies AS opening ON opening.source_shard = runs.source_shard AND opening.copy_no = first_no
LEFT JOIN copies AS closing ON closing.source_shard = runs.source_shard AND closing.copy_no = last_no + 1
"""

PUBLISH_ORDERS_BY_MONTH = f"""
SELECT {MONTH} AS month, count(*) AS orders, count(DISTINCT source_shard) AS shards,
       sum(quantity)::BIGINT AS units, sum(revenue) AS revenue,
       count(*) - count(region) AS null_regions, count(*) FILTER (region = '') AS empty_regions
FROM stored_orders GROUP BY 1
"""

"""Reference SQL for the expected results of ``plans.loads``."""

from shardmill.plans.csv_input_sql import CSV_FILES, CSV_HEADER_DRIFT, CSV_TEXT_SCAN
from shardmill.plans.reporting_sql import STORE_REPORT
from shardmill.plans.shared_sql import (
    CLEAN_COLUMNS,
    COUNT_COLUMNS,
    LANDING_SHARDS,
    LATEST_COPIES,
    LATEST_RECORDS,
    VALUE_COLUMNS,
    audit_after_load,
    assign_loaders,
    facts_after_load,
    new_audit,
    new_facts,
    totals_per_shard,
    overwrite_shards,
    deduplicated_orders,
)

CSV_LOAD = f"""
WITH records AS ({CSV_TEXT_SCAN}),
     attempted AS {assign_loaders(CSV_FILES)},
     shards AS (FROM attempted SEMI JOIN (FROM {CSV_FILES} WHERE usable) USING (source_shard))"""


def _shard_totals_after_load(shards: str) -> str:
    return totals_per_shard(
        facts_after_load("raw_orders", shards), audit_after_load("raw_orders", shards)
    )


SHARD_MANIFEST = f"SELECT source_shard, shard_no, loaded_by FROM {LANDING_SHARDS}"

LOAD_ALL_SHARDS = f"{CSV_LOAD} SELECT * FROM {facts_after_load('records', 'shards')}"

ETL_AND_REPORT = f"""{CSV_LOAD},
     facts AS {facts_after_load("records", "shards")},
     audit AS {audit_after_load("records", "shards")}
{STORE_REPORT.replace("stored_orders", "facts").replace("stored_audit", "audit")}
"""

FULL_REFRESH = f"""{CSV_LOAD}
SELECT source_shard, loaded_by, {COUNT_COLUMNS}, orders, revenue
FROM {totals_per_shard(new_facts("records", "shards"), new_audit("records", "shards"))}
"""

LOADER_TOTALS = f"""{CSV_LOAD}
SELECT loaded_by, count(order_id) AS rows_loaded, count(DISTINCT source_shard) AS shards
FROM attempted LEFT JOIN {deduplicated_orders("records")} USING (source_shard) GROUP BY loaded_by
"""

LOAD_ISOLATING_FAILURES = f"""
WITH records AS ({CSV_TEXT_SCAN}),
     files AS (SELECT file_name AS source_shard, usable, missing FROM ({CSV_HEADER_DRIFT})),
     shards AS (SELECT source_shard, 'manual' AS loaded_by, NULL::TIMESTAMP AS load_ts FROM files WHERE usable),
     stored AS (SELECT source_shard, count(*) AS facts FROM {facts_after_load("records", "shards")} GROUP BY 1)
SELECT source_shard, 'manual' AS loaded_by, if(usable, 'loaded', 'failed') AS status, {COUNT_COLUMNS},
       coalesce(facts, 0) AS stored_rows,
       CASE WHEN missing LIKE 'order_id%' THEN 'the first line is not a header with the column order_id'
            WHEN NOT usable THEN 'the header lacks ' || replace(missing, ',', ', ') END AS error
FROM files LEFT JOIN {new_audit("records", "shards")} USING (source_shard) LEFT JOIN stored USING (source_shard)
"""

REPLACE_SHARDS = f"SELECT * FROM {facts_after_load('raw_orders', LANDING_SHARDS)}"

UPSERT_AUDIT = f"SELECT * FROM {audit_after_load('raw_orders', LANDING_SHARDS)}"

RERUN_LOAD = f"""
WITH shards AS {assign_loaders("shard_files", loaders=6)}
SELECT source_shard, loaded_by, orders AS first_orders, orders, revenue, audit_rows
FROM {totals_per_shard(new_facts("raw_orders", "shards"), new_audit("raw_orders", "shards"))}
"""

RESUME_STOPPED_LOAD = f"""
WITH finished AS (
    SELECT source_shard FROM stored_audit AS a JOIN shard_files USING (source_shard)
    WHERE (SELECT count(*) FROM stored_audit WHERE source_shard = a.source_shard) = 1
      AND (SELECT count(*) FROM stored_orders WHERE source_shard = a.source_shard) = a.rows_loaded
      AND NOT EXISTS (FROM stored_orders WHERE source_shard = a.source_shard AND load_ts > a.load_ts)
      AND a.load_ts >= arrived_at
), shards AS (FROM {LANDING_SHARDS} ANTI JOIN finished USING (source_shard))
SELECT source_shard, if(source_shard IN (FROM finished), 'skipped', 'loaded') AS action,
       audit_loader AS loaded_by, rows_loaded, orders, revenue
FROM {_shard_totals_after_load("shards")} SEMI JOIN {LANDING_SHARDS} USING (source_shard)
"""

APPEND_NEW_SHARDS = f"""
WITH shards AS (
    FROM {LANDING_SHARDS} ANTI JOIN stored_orders USING (source_shard) ANTI JOIN stored_audit USING (source_shard)
)
SELECT source_shard, source_shard IN (SELECT source_shard FROM shards) AS appended, orders, revenue, audit_rows
FROM {_shard_totals_after_load("shards")}
"""

QUALITY_GATED_LOAD = f"""
WITH verdicts AS (
    SELECT source_shard, if(rows_in > 0 AND rows_loaded * 5 >= rows_in * 3, 'published', 'held') AS status,
           rows_in, rows_loaded AS survivors
    FROM {new_audit("raw_orders", LANDING_SHARDS)}
)
SELECT *, if(status = 'published', survivors,
             (SELECT count(*) FROM stored_orders WHERE source_shard = verdicts.source_shard)) AS stored_rows
FROM verdicts
"""

CONCURRENT_SHARD_LOADS = f"""
SELECT source_shard, loaded_by, orders, revenue, audit_rows, rows_loaded FROM {_shard_totals_after_load(LANDING_SHARDS)}
"""

REPORT_DURING_LOAD = " UNION ALL ".join(f"""(
    WITH shards AS (FROM {LANDING_SHARDS} WHERE loaded_by < 'w{report_no}')
    SELECT {report_no} AS report_no, source_shard,
           if(source_shard IN (SELECT source_shard FROM shards), 'new', 'old') AS version,
           orders, revenue, audit_rows, rows_loaded
    FROM {_shard_totals_after_load("shards")})""" for report_no in (1, 2, 3, 4))

RELOAD_CORRECTED_SHARDS = (
    f"SELECT * FROM {facts_after_load(LATEST_RECORDS, LATEST_COPIES)}"
)

MERGE_ORDERS_BY_ID = f"""
WITH patches AS (
    SELECT DISTINCT ON (source_shard, order_id)
           {CLEAN_COLUMNS}, source_shard, 'merge' AS loaded_by, received_at AS load_ts
    FROM {deduplicated_orders("resent_orders", "resend_id")} JOIN shard_resends USING (resend_id)
    ORDER BY sent_at DESC, resend_id DESC
)
FROM stored_orders ANTI JOIN patches USING (source_shard, order_id) UNION ALL FROM patches
"""

DELETE_SHARDS = f"""
SELECT source_shard, requests IS NOT NULL AS recalled,
       if(recalled, coalesce(orders, 0), 0) AS orders_removed,
       if(recalled, 0, orders) AS orders_left,
       if(recalled, 0, audit_rows) AS audit_rows_left
FROM {totals_per_shard("stored_orders", "stored_audit")}
FULL JOIN (SELECT source_shard, count(*) AS requests FROM shard_recalls GROUP BY 1) USING (source_shard)
"""

REPAIR_DOUBLED_SHARDS = f"""
WITH facts AS (
    SELECT DISTINCT ON (source_shard, order_id) * FROM stored_orders ORDER BY load_ts DESC, {VALUE_COLUMNS}
), audit AS (
    SELECT DISTINCT ON (source_shard) * FROM stored_audit ORDER BY load_ts DESC, rows_loaded DESC
)
SELECT source_shard, old.orders > new.orders OR old.audit_rows > 1 AS repaired,
       old.orders - new.orders AS orders_removed, new.orders, new.revenue,
       if(repaired, 1, new.audit_rows) AS audit_rows,
       if(repaired, greatest(new.rows_loaded, new.orders), new.rows_loaded) AS rows_loaded,
       CASE WHEN NOT repaired THEN NULL WHEN new.rows_loaded <= new.orders THEN 'ok'
            WHEN new.orders = 0 THEN 'facts_missing' ELSE 'count_differs' END AS status
FROM {totals_per_shard("stored_orders", "stored_audit")} AS old JOIN {totals_per_shard("facts", "audit")} AS new USING (source_shard)
"""

COMPACT_STORE = f"""
SELECT source_shard, orders, revenue, audit_rows, rows_loaded
FROM {totals_per_shard(facts_after_load(LATEST_RECORDS, LATEST_COPIES), audit_after_load(LATEST_RECORDS, LATEST_COPIES))}
ANTI JOIN shard_recalls USING (source_shard)
"""

_STAGE_TOTALS = " UNION ALL ".join(
    f"""
SELECT '{stage}' AS stage, source_shard, orders, revenue, audit_rows, rows_loaded,
       (SELECT max(load_ts) FROM {stage}_facts WHERE source_shard = totals.source_shard) AS last_load_ts
FROM {totals_per_shard(f"{stage}_facts", f"{stage}_audit")} AS totals"""
    for stage in ("load", "reload", "recall", "fresh")
)

PURGE_SUPERSEDED_ROWS = f"""
WITH fresh_facts AS {new_facts("raw_orders", LANDING_SHARDS)},
     fresh_audit AS {new_audit("raw_orders", LANDING_SHARDS)},
     load_facts AS {overwrite_shards("stored_orders", LANDING_SHARDS, "fresh_facts")},
     load_audit AS {overwrite_shards("stored_audit", LANDING_SHARDS, "fresh_audit")},
     reload_facts AS {overwrite_shards("load_facts", LATEST_COPIES, new_facts(LATEST_RECORDS, LATEST_COPIES))},
     reload_audit AS {overwrite_shards("load_audit", LATEST_COPIES, new_audit(LATEST_RECORDS, LATEST_COPIES))},
     recall_facts AS (FROM reload_facts ANTI JOIN shard_recalls USING (source_shard)),
     recall_audit AS (FROM reload_audit ANTI JOIN shard_recalls USING (source_shard))
{_STAGE_TOTALS}
"""

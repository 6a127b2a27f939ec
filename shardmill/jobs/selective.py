"""Selective loads that process only new shards, incomplete shards or shards that pass a quality check.

Throughout this module, ``shards`` is a manifest with one row per shard, including ``loaded_by`` and ``load_ts``.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from shardmill.jobs.loading import load_records, prepare_records, write_load
from shardmill.operators.accounting import compute_audit_counts, build_audit_rows
from shardmill.operators.integrity import shard_totals
from shardmill.operators.skew import Lookup
from shardmill.operators.tables import distinct_shards
from shardmill.schemas import PROVENANCE_COLUMNS, SHARD
from shardmill.sources.scratch import materialize
from shardmill.sources.store import Snapshot, Store

MIN_RETENTION_PERCENT = 60


def unknown_shards(snapshot: Snapshot, shards: DataFrame) -> DataFrame:
    """Return the ``shards`` that appear in neither the fact table nor the audit table."""
    return shards.join(
        distinct_shards(snapshot.orders, snapshot.audit), SHARD, "left_anti"
    )


def unfinished_shards(snapshot: Snapshot, shards: DataFrame) -> DataFrame:
    """Return the ``shards`` that are new, modified or partially written.

    ``shards`` must also have ``arrived_at``, the file's modification time. A shard is complete if it
    has exactly one audit row, and that row matches its fact count and is no older than its facts
    or its file.
    """
    is_complete = (
        (col("audit_rows") == 1)
        & (col("rows_loaded") == col("orders"))
        & (col("last_audit_ts") >= greatest("arrived_at", "last_fact_ts"))
    )
    with_totals = shards.join(
        shard_totals(snapshot.orders, snapshot.audit), SHARD, "left"
    )
    return with_totals.filter(~is_complete.eqNullSafe(True)).select(*shards.columns)


def append_new_shards(store: Store, records: DataFrame, shards: DataFrame) -> DataFrame:
    """Load only the ``unknown_shards``, and return their audit rows.

    An existing shard keeps its rows even if its file has changed, and no stored row is rewritten.
    """
    return load_records(store, records, unknown_shards(store.snapshot(), shards))


def resume_load(store: Store, records: DataFrame, shards: DataFrame) -> DataFrame:
    """Load only the ``unfinished_shards``; return each shard's ``action``, ``loaded`` or ``skipped``."""
    audit = load_records(store, records, unfinished_shards(store.snapshot(), shards))
    action = (
        when(col("rows_in").isNull(), "skipped").otherwise("loaded").alias("action")
    )
    return shards.select(SHARD).join(audit, SHARD, "left").select(SHARD, action)


def gated_load(
    store: Store,
    records: DataFrame,
    shards: DataFrame,
    min_retention_percent: float = MIN_RETENTION_PERCENT,
) -> DataFrame:
    """Publish only the shards that meet the record retention threshold; return each shard's ``status``.

    An empty, unreadable or mostly invalid export is ``held``, so it cannot overwrite valid stored rows.
    """
    threshold = col("rows_in") * lit(Decimal(str(min_retention_percent)))
    meets_threshold = (col("rows_in") > 0) & (col("rows_loaded") * 100 >= threshold)
    with prepare_records(records, shards) as load:
        accepted_shards = Lookup(load.audit.filter(meets_threshold), SHARD)
        if not accepted_shards.is_empty:
            accepted_load = load._replace(
                orders=accepted_shards.matching(load.orders),
                audit=accepted_shards.table,
            )
            write_load(store, accepted_load, accepted_shards.table)
    audit = shards.select(SHARD).join(load.audit, SHARD, "left").fillna(0)
    status = when(meets_threshold, "published").otherwise("held")
    return audit.select(
        SHARD, status.alias("status"), "rows_in", col("rows_loaded").alias("survivors")
    )


def upsert_audit(store: Store, records: DataFrame, shards: DataFrame) -> DataFrame:
    """Recompute the record counts for ``shards``, then upsert and return only their audit rows."""
    target_shards = materialize(shards.select(*PROVENANCE_COLUMNS))
    audit = build_audit_rows(compute_audit_counts(records), target_shards)
    return store.replace(target_shards, load_audit=audit).audit

"""Correct previously loaded data: reload resent shards, merge patches, and delete or repair shards.

``copies`` lists resent copies of shards and ``resent_records`` holds their raw records; see
``operators.resends``. Merges, label corrections and repairs are read-modify-write operations. If another
job loads the same shards concurrently, either its rows are preserved or ``ConcurrentLoadError`` is raised.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, greatest, lit, struct

from shardmill.functions.parsing import has_text
from shardmill.jobs.loading import write_load
from shardmill.jobs.side_tables import compute_summaries
from shardmill.operators.accounting import prepare_load
from shardmill.operators.dedup import dedup_sort_order
from shardmill.operators.integrity import audit_reconciliation, is_duplicate_load
from shardmill.operators.resends import get_latest_copies, get_latest_patches
from shardmill.operators.skew import Lookup
from shardmill.operators.tables import first_row_per_group
from shardmill.schemas import AUDIT_COUNTS, FACT_COLUMNS, SHARD
from shardmill.sources.scratch import materialize, scratch_table
from shardmill.sources.store import Snapshot, Store

LABEL_COLUMNS = ("region", "category")


def _with_correction_provenance(df: DataFrame, loader: str) -> DataFrame:
    """Add ``loaded_by`` and use ``received_at`` as ``load_ts``, so that corrections are idempotent."""
    return df.withColumn("loaded_by", lit(loader)).withColumnRenamed(
        "received_at", "load_ts"
    )


def reload_copies(
    store: Store, copies: DataFrame, resent_records: DataFrame, loader: str = "reload"
) -> None:
    """Replace each shard in ``copies`` with its latest copy, even if that copy has no valid records.

    The copy is recorded in the ``copies_in_force`` table in the same commit. Copies that are no newer
    than the active one are skipped, so they may arrive late, more than once or out of order.
    """
    active_copies = store.snapshot().table("copies_in_force")
    applied = active_copies.select(
        SHARD, struct("sent_at", "resend_id").alias("applied")
    )
    is_newer = col("applied").isNull() | (
        struct("sent_at", "resend_id") > col("applied")
    )
    pending = Lookup(
        get_latest_copies(copies)
        .join(applied, SHARD, "left")
        .filter(is_newer)
        .drop("applied"),
        "resend_id",
    )
    if pending.is_empty:
        return
    # Unlike the join, this range filter is pushed down to the scan, which avoids reading all the old copies.
    min_id, max_id = pending.table.agg(F.min("resend_id"), F.max("resend_id")).first()
    records = pending.attach(
        resent_records.filter(col("resend_id").between(min_id, max_id))
    )
    with prepare_load(
        records,
        _with_correction_provenance(pending.table.select(SHARD, "received_at"), loader),
    ) as load:
        write_load(store, load, pending.table, copies_in_force=pending.table)


def _rewrite_shards(
    store: Store,
    snapshot: Snapshot,
    shards: Lookup,
    orders: DataFrame,
    **tables: DataFrame,
) -> None:
    store.replace(
        shards.table,
        derived_from=snapshot,
        orders=orders,
        **compute_summaries(store, orders),
        **tables,
    )


def merge_patches(
    store: Store, copies: DataFrame, resent_records: DataFrame, loader: str = "merge"
) -> None:
    """Upsert orders from resent copies by shard and order id, keeping the stored orders they omit.

    Only shards with a valid patch row are read and rewritten. The audit table is unchanged.
    """
    patches = materialize(
        _with_correction_provenance(
            get_latest_patches(copies, resent_records), loader
        ).select(*FACT_COLUMNS)
    )
    patched_shards = Lookup(patches.select(SHARD).distinct(), SHARD)
    if patched_shards.is_empty:
        return
    snapshot = store.snapshot()
    patch_keys = Lookup(patches.select(SHARD, "order_id"), SHARD, "order_id")
    unchanged_orders = patch_keys.not_matching(
        snapshot.of_shards("orders", patched_shards)
    )
    _rewrite_shards(
        store, snapshot, patched_shards, unchanged_orders.unionByName(patches)
    )


def correct_labels(store: Store, corrections: DataFrame) -> DataFrame:
    """Replace misspelled regions and categories in the fact table and return ``orders_corrected`` per shard.

    ``corrections`` has a ``column_name``, a ``label`` exactly as stored and its ``suggestion``, like
    ``label_typo_map``. Rows without a suggestion or with an empty label are ignored, and corrections are
    not chained. Only shards that contain a matching label are rewritten.
    """
    label_map = corrections.filter(
        has_text("label") & (col("label") != col("suggestion"))
    )
    label_map = materialize(
        label_map.select("column_name", "label", "suggestion").distinct()
    )
    if (
        conflict := label_map.groupBy("column_name", "label")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"The {conflict.column_name} {conflict.label!r} has more than one suggestion."
        )
    suggestions = [
        Lookup(
            label_map.filter(col("column_name") == name)
            .drop("column_name")
            .toDF(name, f"new_{name}"),
            name,
        )
        for name in LABEL_COLUMNS
    ]

    def join_suggestions(df: DataFrame) -> DataFrame:
        return reduce(lambda acc, lookup: lookup.attach(acc, "left"), suggestions, df)

    snapshot = store.snapshot()
    label_counts = join_suggestions(
        materialize(snapshot.orders.groupBy(SHARD, *LABEL_COLUMNS).count())
    )
    typo_counts = label_counts.dropna(
        "all", subset=[f"new_{name}" for name in LABEL_COLUMNS]
    )
    affected_shards = Lookup(
        typo_counts.groupBy(SHARD).agg(F.sum("count").alias("orders_corrected")), SHARD
    )
    if not affected_shards.is_empty:
        corrected_columns = {
            name: coalesce(f"new_{name}", name) for name in LABEL_COLUMNS
        }
        orders = join_suggestions(
            snapshot.of_shards("orders", affected_shards)
        ).withColumns(corrected_columns)
        _rewrite_shards(store, snapshot, affected_shards, orders)
    return affected_shards.table


def recall_shards(store: Store, shards: DataFrame) -> DataFrame:
    """Delete the given shards from the store and return ``orders_removed`` per shard."""
    targets = Lookup(shards.select(SHARD).distinct(), SHARD)
    counts = (
        store.snapshot()
        .of_shards("orders", targets)
        .groupBy(SHARD)
        .agg(count("*").alias("orders_removed"))
    )
    removed_counts = materialize(targets.table.join(counts, SHARD, "left").fillna(0))
    store.delete(targets.table)
    return removed_counts


def repair_duplicated_shards(store: Store) -> DataFrame:
    """Deduplicate shards that were inserted more than once, for use when their source files are unavailable.

    Each shard keeps the most recently loaded row per order id and gets a single matching audit row.
    Returns ``orders_removed`` and the post-repair ``status`` per shard. The status is ``ok`` unless the audit
    shows missing orders, which can only be restored by reloading the shard.
    """
    snapshot = store.snapshot()
    duplicate_count = (col("orders") - col("distinct_ids")).alias("orders_removed")
    findings = audit_reconciliation(snapshot.orders, snapshot.audit).filter(
        is_duplicate_load()
    )
    duplicated = Lookup(findings.select(SHARD, duplicate_count), SHARD)
    stored = snapshot.of_shards("orders", duplicated)
    deduplicated = first_row_per_group(
        stored, [SHARD, "order_id"], [desc("load_ts"), *dedup_sort_order("loaded_by")]
    )
    with scratch_table(deduplicated, "repair") as orders:
        audit = materialize(
            _reconcile_audit(orders, snapshot.of_shards("load_audit", duplicated))
        )
        if not duplicated.is_empty:
            _rewrite_shards(store, snapshot, duplicated, orders, load_audit=audit)
        return materialize(
            duplicated.table.join(
                audit_reconciliation(orders, audit).select(SHARD, "status"), SHARD
            )
        )


def _reconcile_audit(orders: DataFrame, audit: DataFrame) -> DataFrame:
    """Return each shard's latest audit row, or a new one, with counts that include orders from other loads."""
    latest = first_row_per_group(
        audit,
        [SHARD],
        [desc("load_ts"), desc("rows_loaded"), *AUDIT_COUNTS, "loaded_by"],
    )
    order_stats = orders.groupBy(SHARD).agg(
        count("*").alias("orders"), F.max(struct("load_ts", "loaded_by")).alias("last")
    )
    unaudited_count = greatest(col("orders") - col("rows_loaded"), lit(0))
    return (
        latest.join(order_stats, SHARD, "full")
        .fillna(0)
        .withColumns(
            {
                "loaded_by": coalesce("loaded_by", "last.loaded_by"),
                "rows_in": col("rows_in") + unaudited_count,
                "rows_loaded": col("rows_loaded") + unaudited_count,
                "load_ts": greatest("load_ts", "last.load_ts"),
            }
        )
    )

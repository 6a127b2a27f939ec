"""Maintain the quarantine and summary tables stored alongside the fact table.

Every row belongs to a shard, so each job overwrites only the given shards and is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shardmill.operators.csv_checks import skipped_lines
from shardmill.operators.sketches import distinct_sketches
from shardmill.operators.skew import Lookup
from shardmill.operators.tables import distinct_shards
from shardmill.operators.trends import totals_by_month_and_region
from shardmill.operators.validation import rejected_records
from shardmill.schemas import SHARD
from shardmill.sources.scratch import materialize
from shardmill.sources.store import Store

# Tables derived from the facts. Once one exists in a store, every job that modifies facts refreshes it.
SUMMARIES = {
    "monthly_summary": lambda orders: totals_by_month_and_region(orders, SHARD),
    "distinct_sketches": distinct_sketches,
}


def compute_summaries(store: Store, orders: DataFrame) -> dict[str, DataFrame]:
    """Compute the rows for each summary table in the store. ``orders`` must contain complete shards."""
    return {
        name: SUMMARIES[name](orders)
        for name in store.written_tables()
        if name in SUMMARIES
    }


def quarantine_rejects(store: Store, records: DataFrame) -> None:
    """Write invalid ``records`` to ``rejected_records``, clearing shards that no longer have rejects."""
    store.replace(distinct_shards(records), rejected_records=rejected_records(records))


def quarantine_skipped_lines(store: Store, numbered_lines: DataFrame) -> None:
    """Write the malformed lines in ``numbered_lines`` to ``skipped_lines``."""
    shards = distinct_shards(numbered_lines.select(col("file_name").alias(SHARD)))
    store.replace(
        shards,
        skipped_lines=skipped_lines(numbered_lines).withColumnRenamed(
            "file_name", SHARD
        ),
    )


def _update_summary(
    store: Store, table: str, orders: DataFrame, shards: DataFrame | None
) -> None:
    summary = SUMMARIES[table](orders)
    if shards is None:
        summary = materialize(summary)
        store.replace(distinct_shards(summary), **{table: summary})
    else:
        target_shards = Lookup(shards.select(SHARD), SHARD)
        store.replace(target_shards.table, **{table: target_shards.matching(summary)})


def update_monthly_summary(
    store: Store, orders: DataFrame, shards: DataFrame | None = None
) -> None:
    """Aggregate ``orders`` by shard, month and region into ``monthly_summary``.

    By default, the shards present in ``orders`` are updated. After a load, pass its ``shards``
    to update exactly those shards and clear any that no longer have orders.
    """
    _update_summary(store, "monthly_summary", orders, shards)


def update_distinct_sketches(
    store: Store, orders: DataFrame, shards: DataFrame | None = None
) -> None:
    """Update the customer and order id sketches in ``distinct_sketches``.

    ``shards`` works as in ``update_monthly_summary``.
    """
    _update_summary(store, "distinct_sketches", orders, shards)

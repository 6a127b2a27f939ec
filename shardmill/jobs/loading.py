"""Load shards into a store. Each shard overwrites its existing rows, so reruns never double-count.

A load processes all its shards in one dataflow, so the number of Spark jobs does not grow with shard count.
File loads return one *outcome* row per file: ``status`` is either ``loaded`` with the four audit
counts, or ``failed`` with an ``error``. A failed shard's stored data is left unchanged. Each
shard's latest outcome is also recorded in the store's ``load_outcomes`` table.
"""

import posixpath
from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from shardmill.jobs.side_tables import compute_summaries
from shardmill.operators.accounting import PreparedLoad, prepare_load
from shardmill.operators.csv_records import CsvScan, scan_csv
from shardmill.operators.manifest import (
    DEFAULT_LOADERS,
    loader_labels,
    build_shard_manifest,
    add_load_timestamp,
)
from shardmill.operators.skew import Lookup, group_sizes
from shardmill.operators.tables import union_by_name
from shardmill.schemas import AUDIT_COUNTS, OUTCOME_COLUMNS, PROVENANCE_COLUMNS, SHARD
from shardmill.session import run_concurrently
from shardmill.sources.scratch import materialize
from shardmill.sources.store import Snapshot, Store
from shardmill.sources.text_files import CUT_SHORT, list_folder, create_files_table

Scanner = Callable[[DataFrame], CsvScan]
Selector = Callable[[DataFrame], DataFrame]


def write_load(
    store: Store,
    load: PreparedLoad,
    shards: DataFrame,
    fresh: bool = False,
    **extra_tables: DataFrame,
) -> Snapshot:
    """Overwrite ``shards``, or the whole store if ``fresh`` is set, with a prepared load and any ``extra_tables``.

    The same commit updates the store's summary tables and clears the existing
    ``copies_in_force`` entries for these shards.
    """
    tables = {
        "orders": load.orders,
        "load_audit": load.audit,
        **compute_summaries(store, load.orders),
        **extra_tables,
    }
    if fresh:
        return store.reset(shards, clustered=load.is_clustered, **tables)
    return store.replace(
        shards, clustered=load.is_clustered, **{"copies_in_force": None, **tables}
    )


def prepare_records(
    records: DataFrame, shards: DataFrame, sizes: DataFrame | None = None
) -> AbstractContextManager[PreparedLoad]:
    """Run ``prepare_load``, filtering out records that do not belong to ``shards`` before parsing.

    A manifest too large to broadcast is joined only after deduplication, to avoid shuffling raw text.
    """
    manifest = Lookup(shards.select(*PROVENANCE_COLUMNS), SHARD)
    if manifest.is_broadcast:
        records = manifest.matching(records)
        sizes = None if sizes is None else manifest.matching(sizes)
    return prepare_load(records, manifest.table, sizes=sizes)


def load_records(
    store: Store,
    records: DataFrame,
    shards: DataFrame,
    fresh: bool = False,
    prepared: PreparedLoad | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Load the raw records of ``shards`` and return their new audit rows.

    ``shards`` has one row per shard with its ``loaded_by`` and ``load_ts``. Each shard's stored rows are
    overwritten, even if it has no new records. If ``fresh`` is set, all other shards are deleted.

    To load the same records several times and clean them only once, pass the value yielded by
    ``prepare_records(records, shards)`` as ``prepared``. To reuse record counts across loads of
    different shards, pass the per-shard ``group_sizes`` as ``sizes``.
    """
    with (
        nullcontext(prepared) if prepared else prepare_records(records, shards, sizes)
    ) as load:
        if fresh or not load.is_empty:
            write_load(store, load, load.audit, fresh)
    return load.audit


def load_scan(store: Store, scan: CsvScan, fresh: bool = False) -> DataFrame:
    """Load the scan of a timestamped file manifest and return the outcomes."""
    is_failed = isnull("rows_in")
    status_columns = {
        "status": when(is_failed, "failed").otherwise("loaded"),
        "error": when(is_failed, coalesce("error", lit(CUT_SHORT))),
        "only_in": when(is_failed, lit(["load_outcomes"])),
    }
    with prepare_load(scan.rows, scan.usable_files, read_once=True) as load:
        outcomes = scan.files.join(
            load.audit.select(SHARD, *AUDIT_COUNTS), SHARD, "left"
        ).withColumns(status_columns)
        if fresh or not load.is_empty or not scan.files.isEmpty():
            write_load(store, load, outcomes, fresh, load_outcomes=outcomes)
    return outcomes.select(*OUTCOME_COLUMNS)


def build_folder_manifest(
    spark: SparkSession,
    folder: str,
    loaders: int = DEFAULT_LOADERS,
    load_ts: datetime | None = None,
) -> DataFrame:
    """List every ``orders_shard_*.csv`` in a folder with its assigned loader and load timestamp. No file is opened."""
    return add_load_timestamp(
        build_shard_manifest(list_folder(spark, folder), loaders), load_ts
    )


def load_folder(
    store: Store,
    folder: str,
    loaders: int = DEFAULT_LOADERS,
    fresh: bool = False,
    load_ts: datetime | None = None,
    scanner: Scanner = scan_csv,
    only: Selector | None = None,
) -> DataFrame:
    """Load every ``orders_shard_*.csv`` in a folder and return the outcomes.

    If ``fresh`` is set, these shards replace the entire contents of the store. Pass
    ``scanner=scan_any_dialect`` for files with other delimiters or multiline fields.
    ``only`` filters the manifest before any file is opened; see ``selective.unfinished_shards`` for an example.
    """
    shards = build_folder_manifest(store.spark, folder, loaders, load_ts)
    return load_scan(store, scanner(only(shards) if only else shards), fresh)


def load_files(
    store: Store,
    loader: str,
    paths: Sequence[str],
    load_ts: datetime | None = None,
    scanner: Scanner = scan_csv,
) -> DataFrame:
    """Load the given files under one loader label, regardless of their names, and return the outcomes."""
    paths = list(dict.fromkeys(paths))
    name_counts = Counter(map(posixpath.basename, paths))
    if duplicate_names := sorted(
        name for name, count in name_counts.items() if count > 1
    ):
        raise ValueError(
            f"Files with the same base name would replace each other: {duplicate_names}"
        )
    return load_listed_files(
        store, loader, create_files_table(store.spark, paths), load_ts, scanner
    )


def load_listed_files(
    store: Store,
    loader: str,
    files: DataFrame,
    load_ts: datetime | None = None,
    scanner: Scanner = scan_csv,
) -> DataFrame:
    """Like ``load_files``, but takes a files table from ``sources.text_files``. File names must be unique."""
    return load_scan(
        store,
        scanner(
            add_load_timestamp(files.withColumn("loaded_by", lit(loader)), load_ts)
        ),
    )


def retry_failed(
    store: Store, load_ts: datetime | None = None, scanner: Scanner = scan_csv
) -> DataFrame:
    """Retry shards whose latest load failed, using the same paths and loader labels."""
    failed = store.snapshot().table("load_outcomes").filter(col("status") == "failed")
    return load_scan(
        store,
        scanner(add_load_timestamp(failed.select(SHARD, "path", "loaded_by"), load_ts)),
    )


def load_concurrently(
    store: Store,
    records: DataFrame,
    files: DataFrame,
    loaders: int = DEFAULT_LOADERS,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Distribute the shards in ``files`` across independent concurrent loads and return all their audit rows.

    Each load commits as soon as it finishes. If one fails, the others still complete and its
    error is raised afterwards. The loads share only the per-shard record counts.
    """
    shards = materialize(
        add_load_timestamp(build_shard_manifest(files, loaders), load_ts)
    )
    sizes = materialize(group_sizes(records, SHARD))
    loads = [
        partial(
            load_records,
            store,
            records,
            shards.filter(col("loaded_by") == label),
            sizes=sizes,
        )
        for label in loader_labels(loaders)
    ]
    return union_by_name(*run_concurrently(store.spark, *loads))

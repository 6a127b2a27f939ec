"""End-to-end ETL entry point and helpers for querying a store."""

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from shardmill.jobs.loading import Scanner, load_folder
from shardmill.operators.csv_records import scan_csv
from shardmill.operators.manifest import DEFAULT_LOADERS
from shardmill.operators.reports import standard_reports
from shardmill.sources.store import Store

_TEMP_VIEW_LOCK = threading.Lock()


class StoreTables(Protocol):
    """An object that exposes a fact table and an audit table, such as a store snapshot or a dataset."""

    orders: DataFrame
    audit: DataFrame


class EtlRun(NamedTuple):
    """Result of an ETL run: per-shard outcomes and the seven standard reports, keyed by name."""

    outcomes: DataFrame
    reports: dict[str, DataFrame]


def run_etl(
    spark: SparkSession,
    input_folder: str,
    store_location: str,
    loaders: int = DEFAULT_LOADERS,
    fresh: bool = False,
    load_ts: datetime | None = None,
    scanner: Scanner = scan_csv,
) -> EtlRun:
    """Load a folder of CSV shards into a store, creating the store if needed, then build the reports."""
    store = Store(spark, store_location)
    outcomes = load_folder(store, input_folder, loaders, fresh, load_ts, scanner)
    return EtlRun(outcomes, report_on(store.snapshot()))


def report_on(tables: StoreTables) -> dict[str, DataFrame]:
    """Return the seven standard reports by name. Reports on a snapshot stay consistent during concurrent loads."""
    return standard_reports(tables.orders, tables.audit)


def run_sql(
    tables: StoreTables,
    statement: str,
    parameters: Mapping[str, Any] | Sequence[Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL statement against ``orders`` and ``load_audit``, binding ``:name`` or ``?`` parameters.

    Both tables are registered as temporary views while the statement is analyzed. Existing temporary
    views with the same names are replaced during analysis and restored afterwards.
    """
    orders = tables.orders
    with _TEMP_VIEW_LOCK, _temp_view(orders, "orders"), _temp_view(
        tables.audit, "load_audit"
    ):
        return orders.sparkSession.sql(statement, parameters)


@contextmanager
def _temp_view(df: DataFrame, name: str) -> Iterator[None]:
    catalog = df.sparkSession.catalog
    view_exists = catalog.tableExists(name) and catalog.getTable(name).isTemporary
    previous_view = df.sparkSession.table(name) if view_exists else None
    df.createOrReplaceTempView(name)
    try:
        yield
    finally:
        catalog.dropTempView(name)
        if view_exists:
            previous_view.createTempView(name)

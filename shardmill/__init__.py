"""Load dirty CSV shards of orders into one clean, audited store with PySpark, and report on it."""

import sys

from pyspark import cloudpickle

from shardmill.jobs.etl import report_on, run_etl, run_sql
from shardmill.jobs.loading import load_files, load_folder, load_records, retry_failed
from shardmill.operators.dedup import transform_orders
from shardmill.session import build_session
from shardmill.sources.store import ConcurrentLoadError, Snapshot, Store

# Pickle the few Python functions that tasks run by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "ConcurrentLoadError",
    "Snapshot",
    "Store",
    "build_session",
    "load_files",
    "load_folder",
    "load_records",
    "report_on",
    "retry_failed",
    "run_etl",
    "run_sql",
    "transform_orders",
]

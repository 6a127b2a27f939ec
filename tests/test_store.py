"""Tests for store guarantees: atomic shard and multi-table writes, and isolation of failed or concurrent loads."""

import threading
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import raise_error

from shardmill import ConcurrentLoadError, Store, load_records, run_sql
from shardmill.operators.skew import Lookup
from shardmill.schemas import STORE_TABLES
from shardmill.session import run_concurrently
from shardmill.sources import filesystem
from shardmill.sources.markers import CommitMarkers
from shardmill.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    fact,
    facts,
    record,
    records,
    collect_sorted_rows,
    count_scanned_rows,
    settings,
    create_manifest,
    table,
)


def _replace_shards(store, **orders_by_shard: str) -> None:
    """Replace the given shards, treating each character of a shard's value as one order ID."""
    rows = [
        fact(order_id, source_shard=shard)
        for shard, order_ids in orders_by_shard.items()
        for order_id in order_ids
    ]
    store.replace(
        create_manifest(store.spark, *orders_by_shard), orders=facts(store.spark, rows)
    )


def _get_snapshot_orders(snapshot) -> list[str]:
    return [
        shard + order_id
        for shard, order_id in collect_sorted_rows(
            snapshot.orders, "source_shard", "order_id"
        )
    ]


def test_new_store_has_empty_tables_with_expected_schemas(spark, store):
    for name, schema in STORE_TABLES.items():
        assert_same_rows(store.snapshot().table(name), table(spark, schema, []))


@pytest.mark.usefixtures("either_size")
def test_append_replace_delete_and_reset(spark, store):
    store.append(
        orders=facts(spark, [fact("1", source_shard=shard) for shard in "aabc"])
    )
    _replace_shards(store, a="23", d="4")
    store.append(orders=facts(spark, [fact("5", source_shard="a")]))
    store.delete(create_manifest(spark, "b", "b", "C", "*"))
    assert _get_snapshot_orders(store.snapshot()) == ["a2", "a3", "a5", "c1", "d4"]
    _replace_shards(store, a="", b="6")
    assert _get_snapshot_orders(store.snapshot()) == ["b6", "c1", "d4"]
    store.reset(orders=facts(spark, [fact("7", source_shard="c")]))
    assert _get_snapshot_orders(store.snapshot()) == ["c7"]


def test_replacing_one_table_leaves_others_unchanged(spark, store):
    load_records(
        store, records(spark, [record(source_shard="a")]), create_manifest(spark, "a")
    )
    _replace_shards(store, a="")
    assert (store.snapshot().orders.count(), store.snapshot().audit.count()) == (0, 1)


def test_later_loads_do_not_modify_existing_snapshots_or_files(store):
    _replace_shards(store, a="1", b="2")
    old_snapshot = store.snapshot()
    mtimes = {
        path: path.stat().st_mtime_ns for path in Path(store.root).rglob("*.parquet")
    }
    _replace_shards(store, a="3")
    assert (
        _get_snapshot_orders(old_snapshot),
        _get_snapshot_orders(store.snapshot()),
    ) == (["a1", "b2"], ["a3", "b2"])
    assert {path: path.stat().st_mtime_ns for path in mtimes} == mtimes


def test_write_failure_in_one_table_aborts_entire_load(spark, store):
    load_records(
        store,
        records(spark, [record("1", source_shard="a")]),
        create_manifest(spark, "a"),
    )
    failing_audit_df = store.snapshot().audit.withColumn(
        "rows_in", raise_error("disk full")
    )
    with pytest.raises(Exception, match="disk full"):
        store.replace(
            create_manifest(spark, "a"),
            orders=facts(spark, [fact("2", source_shard="a")]),
            load_audit=failing_audit_df,
        )
    assert _get_snapshot_orders(store.snapshot()) == ["a1"]
    _replace_shards(store, a="3")
    assert _get_snapshot_orders(store.snapshot()) == ["a3"]


def test_concurrent_loads_all_commit_and_one_wins_shared_shard(
    spark, store, monkeypatch
):
    _replace_shards(store, a="0", shared="0")
    pre_commit_orders = []
    commit_barrier = threading.Barrier(
        3,
        action=lambda: pre_commit_orders.extend(_get_snapshot_orders(store.snapshot())),
        timeout=120,
    )
    original_add = CommitMarkers.add

    def commit_after_barrier(*args):
        commit_barrier.wait()
        original_add(*args)

    monkeypatch.setattr(CommitMarkers, "add", commit_after_barrier)
    loads = [
        partial(_replace_shards, store, **{shard: "1"}, shared=shard * 2)
        for shard in "abc"
    ]
    run_concurrently(spark, *loads)
    assert pre_commit_orders == ["a0", "shared0"]
    assert _get_snapshot_orders(store.snapshot()) in [
        ["a1", "b1", "c1", f"shared{shard}", f"shared{shard}"] for shard in "abc"
    ]


def _read_orders_from_files(store) -> list[str]:
    """Read orders directly from the Parquet files, ignoring load metadata."""
    orders_df = store.spark.read.parquet(
        f"{store.root}/orders", recursiveFileLookup=True
    )
    return [
        shard + order_id
        for shard, order_id in collect_sorted_rows(
            orders_df, "source_shard", "order_id"
        )
    ]


def test_repeated_loads_do_not_increase_rows_scanned(store):
    for _ in range(4):
        _replace_shards(store, a="123", b="45")
    assert count_scanned_rows(store.snapshot().orders) == 5


def test_single_shard_read_skips_files_of_other_shards(spark, store):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        _replace_shards(store, **{f"shard{i}": "0123456789" for i in range(32)})
    shard_df = store.snapshot().of_shards(
        "orders", Lookup(create_manifest(spark, "shard7"), "source_shard")
    )
    assert shard_df.count() == 10 and count_scanned_rows(shard_df) <= 60


@pytest.mark.usefixtures("either_size")
def test_purge_keeps_only_live_rows_and_skips_fully_live_loads(spark, store):
    _replace_shards(store, a="1", b="2", c="3")
    _replace_shards(store, a="4")
    _replace_shards(store, a="5", d="6")
    latest_load_files = set(
        Path(store.root).glob(f"orders/*{store.snapshot().loads[-1]}/*")
    )
    store.delete(create_manifest(spark, "b"))
    assert store.purge() == []
    assert (
        _read_orders_from_files(store)
        == _get_snapshot_orders(store.snapshot())
        == ["a5", "c3", "d6"]
    )
    assert (
        latest_load_files
        and all(path.exists() for path in latest_load_files)
        and count_scanned_rows(store.snapshot().orders) == 3
    )

    _replace_shards(store, c="7", d="")
    store.purge()
    assert (
        _read_orders_from_files(store)
        == _get_snapshot_orders(store.snapshot())
        == ["a5", "c7"]
    )


def test_purge_reports_but_does_not_delete_obsolete_folders_from_earlier_runs(
    store, monkeypatch
):
    _replace_shards(store, a="1", b="2")
    (first_load_id,) = store.snapshot().loads
    monkeypatch.setattr(filesystem, "_own_folders", set())
    _replace_shards(store, a="3")
    assert store.purge() == [
        f"{store.root}/{name}/load_id={first_load_id}"
        for name in ("orders", "load_shards")
    ]
    assert "a1" in _read_orders_from_files(store) and _get_snapshot_orders(
        store.snapshot()
    ) == ["a3", "b2"]


def test_compaction_preserves_concurrent_load(spark, store):
    _replace_shards(store, a="1", b="2", c="3")
    _replace_shards(store, a="4")
    Store(
        spark, store.root, on_written=lambda table: _replace_shards(store, b="5")
    ).compact()
    assert _get_snapshot_orders(store.snapshot()) == ["a4", "b5", "c3"]


def test_purge_computes_superseded_shards_once_for_multiple_loads(
    spark, store, monkeypatch
):
    for suffix in "123":
        _replace_shards(store, **{f"kept{suffix}": "0", f"gone{suffix}": "0"})
    store.delete(create_manifest(spark, "gone1", "gone2", "gone3"))
    materialize_spy = Mock(wraps=materialize)
    lookup_spy = Mock(wraps=Lookup)
    monkeypatch.setattr("shardmill.sources.store.materialize", materialize_spy)
    monkeypatch.setattr("shardmill.sources.store.Lookup", lookup_spy)
    assert store.purge() == []
    assert (materialize_spy.call_count, lookup_spy.call_count) == (1, 1)
    assert _read_orders_from_files(store) == ["kept10", "kept20", "kept30"]


def test_purge_removes_loads_fully_superseded_by_concurrent_load(spark, store):
    _replace_shards(store, a="1", b="2")
    _replace_shards(store, a="3")
    Store(
        spark, store.root, on_written=lambda table: _replace_shards(store, a="4")
    ).purge()
    assert (
        _read_orders_from_files(store)
        == _get_snapshot_orders(store.snapshot())
        == ["a4", "b2"]
    )


def test_load_raises_when_concurrent_rewrite_commits_first(spark, store):
    def commit_conflicting_rewrite(table):
        _replace_shards(store, b="2")
        snapshot = store.snapshot()
        store.replace(
            create_manifest(spark, "a"),
            derived_from=snapshot,
            orders=snapshot.orders.filter("source_shard = 'a'"),
        )

    _replace_shards(store, a="1")
    with pytest.raises(ConcurrentLoadError):
        _replace_shards(
            Store(spark, store.root, on_written=commit_conflicting_rewrite), a="3"
        )


def test_compact_into_copies_only_live_rows(spark, store, tmp_path):
    _replace_shards(store, a="1", b="2", c="3")
    _replace_shards(store, a="4")
    store.delete(create_manifest(spark, "b"))
    compacted = store.compact_into(str(tmp_path / "compacted"))
    assert spark.read.parquet(f"{compacted.root}/orders").count() == 2
    _replace_shards(compacted, c="5")
    assert _get_snapshot_orders(compacted.snapshot()) == ["a4", "c5"]
    with pytest.raises(ValueError, match="already"):
        store.compact_into(compacted.root)


def test_run_sql_queries_current_tables_and_binds_parameters(spark, store):
    _replace_shards(store, a="1")
    _replace_shards(store, a="23")
    statement = "SELECT '{x}', count(*) FROM orders WHERE source_shard = :shard; "
    assert run_sql(store.snapshot(), statement, {"shard": "a"}).first() == ("{x}", 2)
    assert (
        run_sql(store.snapshot(), statement, {"shard": "a' OR 'b' = 'b"}).first()[1]
        == 0
    )
    assert (
        run_sql(
            store.snapshot(), "SELECT count(*) + ? FROM load_audit -- none yet", [7]
        ).first()[0]
        == 7
    )
    assert spark.catalog.listTables() == []


def test_run_sql_accepts_any_statement_and_restores_existing_temp_view(spark, store):
    _replace_shards(store, a="12")
    session = spark.newSession()
    session.range(7).createTempView("orders")
    snapshot = Store(session, store.root).snapshot()
    assert run_sql(snapshot, "SELECT count(*) FROM orders; -- total").first()[0] == 2
    assert run_sql(snapshot, "DESCRIBE orders").first().col_name == "order_id"
    assert (
        "Physical Plan" in run_sql(snapshot, "EXPLAIN SELECT 1 FROM orders").first()[0]
    )
    assert session.table("orders").count() == 7

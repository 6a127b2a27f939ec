"""Tests for loading and reloading CSV files into a store. The files are synthetic test data."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from shardmill import (
    Store,
    load_files,
    load_folder,
    load_records,
    report_on,
    retry_failed,
    run_etl,
)
from shardmill.jobs import corrections, publishing, selective, side_tables
from shardmill.operators.csv_records import scan_any_dialect, scan_csv
from shardmill.schemas import AUDIT_COUNTS, DATASET_TABLES
from tests.support import (
    HEADER,
    RUN_TIME,
    fact,
    facts,
    record,
    records,
    collect_sorted_rows,
    create_manifest,
    table,
    write_csv,
    write_truncated_csv,
)

LINE = "Z,2026-01-02,us-east,toys,C1,1,40.00,USD"
FILES = {
    "orders_shard_00.csv": [
        "A,2026-02-01,us-east,toys,C1,9,1.00,USD",
        "A,01/15/2026,  Us-East ,TOYS,C1,2,$10.00,",
        "B,2026-01-01,us-west,home,C2,0,5.00,USD",
        'B,03-02-2026,us-west,home,C2,3,"2,50",eur',
        "C,2026-03-01,us-west,books,C3,1,8.00,USD",
        "C,2026-03-01,ap-south,books,C3,1,USD 4.00,USD",
        ",2026-01-01,us-east,toys,C1,1,1.00,USD",
        "D,,us-east,toys,C1,N/A,free,USD",
        "E,2026-03-09,,books,C4,1,-5.00,USD",
        "a line,that is cut short",
    ],
    "orders_shard_01.csv": ["A,2026-01-02,us-east,toys,C1,1,30.00,USD"],
    "orders_shard_02.csv": ["F,2026-01-02,us-east,toys,C1,1,0.00,USD"],
    "orders_shard_03.csv": [],
    "notes.csv": ["G,2026-01-02,us-east,toys,C1,1,1.00,USD"],
}
EXPECTED_REVENUE = [
    (shard, revenue) for shard, revenue in zip("00001", (4.0, 5.0, 7.5, 20.0, 30.0))
]


@pytest.fixture
def inbox(tmp_path):
    for name, lines in FILES.items():
        write_csv(tmp_path / "inbox", name, *lines)
    return tmp_path / "inbox"


@pytest.fixture
def loaded(store, inbox):
    load_folder(store, str(inbox), load_ts=RUN_TIME)
    return store


def _get_order_revenues(store: Store) -> list[tuple]:
    """Return a (last digit of the shard name, revenue) pair for each order."""
    return [
        (shard[-5], revenue)
        for shard, revenue in collect_sorted_rows(
            store.snapshot().orders, "source_shard", "revenue"
        )
    ]


def _get_audit_counts(store: Store) -> dict[str, tuple]:
    rows = collect_sorted_rows(store.snapshot().audit, "source_shard", *AUDIT_COUNTS)
    assert len({row[0] for row in rows}) == len(rows)
    return {shard[-5]: tuple(counts) for shard, *counts in rows}


def test_etl_end_to_end(spark, store, inbox):
    result = run_etl(spark, str(inbox), store.root, load_ts=RUN_TIME)
    assert collect_sorted_rows(
        store.snapshot().orders,
        "source_shard",
        "order_id",
        "order_date",
        "region",
        "currency",
    ) == [
        ("orders_shard_00.csv", "A", date(2026, 1, 15), "US-EAST", "USD"),
        ("orders_shard_00.csv", "B", date(2026, 2, 3), "US-WEST", "EUR"),
        ("orders_shard_00.csv", "C", date(2026, 3, 1), "AP-SOUTH", "USD"),
        ("orders_shard_00.csv", "E", date(2026, 3, 9), None, "USD"),
        ("orders_shard_01.csv", "A", date(2026, 1, 2), "US-EAST", "USD"),
    ]
    assert _get_audit_counts(store) == {
        "0": (9, 4, 3, 2),
        "1": (1, 1, 0, 0),
        "2": (1, 0, 1, 0),
        "3": (0, 0, 0, 0),
    }
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result.outcomes, "source_shard", "loaded_by", "status"
        )
    ] == [(loader, "loaded") for loader in ("w1", "w2", "w3", "w1")]
    assert collect_sorted_rows(result.reports["store_overview"]) == [(5, 2, 2)]
    assert collect_sorted_rows(result.reports["quality_summary"]) == [
        (11, 5, 4, 2, 45.5)
    ]


def test_rerun_with_different_loader_count_is_idempotent(loaded, inbox):
    counts_before = _get_audit_counts(loaded)
    load_folder(loaded, str(inbox), loaders=6)
    assert (_get_order_revenues(loaded), _get_audit_counts(loaded)) == (
        EXPECTED_REVENUE,
        counts_before,
    )


def test_reload_overwrites_only_that_shard_even_with_no_valid_rows(loaded, inbox):
    path = write_csv(
        inbox, "orders_shard_01.csv", "Z,2026-01-02,us-east,toys,C1,1,40.00,USD"
    )
    load_files(loaded, "manual", [path])
    assert _get_order_revenues(loaded) == [*EXPECTED_REVENUE[:4], ("1", 40.0)]

    write_csv(inbox, "orders_shard_01.csv", "Z,2026-01-02,us-east,toys,C1,0,40.00,USD")
    load_files(loaded, "manual", [path])
    assert (_get_order_revenues(loaded), _get_audit_counts(loaded)["1"]) == (
        EXPECTED_REVENUE[:4],
        (1, 0, 1, 0),
    )


def test_shard_missing_from_source_is_retained_until_full_refresh(loaded, tmp_path):
    write_csv(tmp_path / "later", "orders_shard_00.csv", *FILES["orders_shard_00.csv"])
    load_folder(loaded, str(tmp_path / "later"))
    assert _get_order_revenues(loaded) == EXPECTED_REVENUE
    load_folder(loaded, str(tmp_path / "later"), fresh=True)
    assert (_get_order_revenues(loaded), list(_get_audit_counts(loaded))) == (
        EXPECTED_REVENUE[:4],
        ["0"],
    )


def test_full_refresh_from_missing_folder_preserves_existing_data(loaded, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_folder(loaded, str(tmp_path / "mistyped"), fresh=True)
    assert _get_order_revenues(loaded) == EXPECTED_REVENUE


def test_bad_files_fail_in_isolation_and_keep_existing_rows(loaded, tmp_path):
    folder = tmp_path / "later"
    paths = [
        write_csv(
            folder, "orders_shard_00.csv", "A", header=HEADER.replace("quantity", "qty")
        ),
        write_csv(
            folder, "orders_shard_04.csv", "A,2026-01-02,us-east,toys,C1,1,1.00,USD"
        ),
        *[
            str(folder / name)
            for name in ("orders_shard_01.csv", "cut off.csv.gz", "absent.csv")
        ],
    ]
    (folder / "orders_shard_01.csv").touch()
    write_truncated_csv(folder, "cut off.csv.gz", LINE)

    assert collect_sorted_rows(
        load_files(loaded, "manual", paths), "source_shard", "status", "error"
    ) == [
        ("absent.csv", "failed", "the file is missing"),
        ("cut off.csv.gz", "failed", "the file cannot be read to its end"),
        ("orders_shard_00.csv", "failed", "the header lacks quantity"),
        ("orders_shard_01.csv", "failed", "the file is empty"),
        ("orders_shard_04.csv", "loaded", None),
    ]
    assert (_get_order_revenues(loaded), _get_audit_counts(loaded)["0"]) == (
        [*EXPECTED_REVENUE, ("4", 1.0)],
        (9, 4, 3, 2),
    )


@pytest.mark.parametrize("scanner", [scan_csv, scan_any_dialect])
def test_files_failing_after_header_read_are_retried_in_isolation(
    loaded, tmp_path, scanner
):
    folder = tmp_path / "later"
    paths = [Path(write_csv(folder, f"orders_shard_0{i}.csv", LINE)) for i in range(4)]
    write_truncated_csv(folder, paths[2].name, LINE)

    def scan_then_modify_files(files):
        scan = scanner(files)
        paths[0].rename(tmp_path / "elsewhere.csv")
        paths[1].write_text(HEADER)
        return scan

    outcomes_df = load_folder(loaded, str(folder), scanner=scan_then_modify_files)
    assert [
        status
        for _, status in collect_sorted_rows(outcomes_df, "source_shard", "status")
    ] == [*["failed"] * 3, "loaded"]
    assert (_get_order_revenues(loaded), _get_audit_counts(loaded)["2"]) == (
        [*EXPECTED_REVENUE, ("3", 40.0)],
        (1, 0, 1, 0),
    )

    for path in paths:
        write_csv(folder, path.name, LINE.replace("40", "50"))
    retry_outcomes = collect_sorted_rows(
        retry_failed(loaded), "source_shard", "loaded_by", "status"
    )
    assert retry_outcomes == [
        (path.name, f"w{i}", "loaded") for i, path in enumerate(paths[:3], 1)
    ]
    assert _get_order_revenues(loaded) == [
        ("0", 50.0),
        ("1", 50.0),
        ("2", 50.0),
        ("3", 40.0),
    ]
    assert (
        collect_sorted_rows(loaded.snapshot().table("load_outcomes"), "status")
        == [("loaded",)] * 4
    )


def test_load_rejects_duplicate_base_names(store):
    with pytest.raises(ValueError, match="same base name"):
        load_files(store, "manual", ["monday/a.csv", "tuesday/a.csv"])


def test_loads_semicolon_delimited_file_with_any_dialect_scanner(store, tmp_path):
    line = 'A;2026-01-02;n;t;"C\n1";2;1,50;USD'
    write_csv(
        tmp_path / "in", "orders_shard_1.csv", line, header=HEADER.replace(",", ";")
    )
    load_folder(store, str(tmp_path / "in"), scanner=scan_any_dialect)
    assert collect_sorted_rows(store.snapshot().orders, "customer", "revenue") == [
        ("C\n1", 3.0)
    ]


def test_load_interrupted_before_audit_is_rerun_once(spark, store):
    raw_df = records(spark, [record(source_shard="a"), record(source_shard="b")])
    manifest_df = create_manifest(spark, "a", "b")
    manifest_df = manifest_df.withColumn("arrived_at", manifest_df.load_ts)
    load_records(store, raw_df, manifest_df.filter("source_shard = 'a'"))
    store.append(orders=facts(spark, [fact(source_shard="b")]))

    assert collect_sorted_rows(selective.resume_load(store, raw_df, manifest_df)) == [
        ("a", "skipped"),
        ("b", "loaded"),
    ]
    resumed_snapshot = store.snapshot()
    assert collect_sorted_rows(selective.resume_load(store, raw_df, manifest_df)) == [
        ("a", "skipped"),
        ("b", "skipped"),
    ]
    assert selective.append_new_shards(store, raw_df, manifest_df).isEmpty()
    assert store.snapshot().loads == resumed_snapshot.loads
    assert (
        collect_sorted_rows(resumed_snapshot.orders, "source_shard")
        == collect_sorted_rows(resumed_snapshot.audit, "source_shard")
        == [("a",), ("b",)]
    )


def test_quality_gate_threshold_is_inclusive(spark, store):
    valid_counts = {"a": 3, "b": 2}
    rows = [
        record(str(n), source_shard=shard, quantity=str(int(n < valid_counts[shard])))
        for shard in valid_counts
        for n in range(5)
    ]
    store.append(
        orders=facts(spark, [fact("old", source_shard=shard) for shard in "abc"])
    )
    outcomes_df = selective.gated_load(
        store, records(spark, rows), create_manifest(spark, *"abc")
    )
    assert collect_sorted_rows(outcomes_df, "source_shard", "status") == [
        ("a", "published"),
        ("b", "held"),
        ("c", "held"),
    ]
    assert collect_sorted_rows(store.snapshot().orders, "source_shard", "order_id") == [
        *[("a", str(n)) for n in range(3)],
        ("b", "old"),
        ("c", "old"),
    ]


@pytest.mark.parametrize(
    "correct", [corrections.reload_copies, corrections.merge_patches]
)
def test_corrections_are_idempotent(spark, store, correct):
    store.append(
        orders=facts(spark, [fact("A", source_shard="a"), fact("B", source_shard="a")])
    )
    resends_df = table(
        spark,
        DATASET_TABLES["shard_resends"],
        [(7, "a", datetime(2026, 1, 1), RUN_TIME)],
    )
    resent_orders_df = table(
        spark,
        DATASET_TABLES["resent_orders"],
        [{"resend_id": 7, "row_no": 1, **record(quantity="5")}],
    )
    retained_rows = [("B", 10.0)] if correct is corrections.merge_patches else []
    for _ in range(2):
        correct(store, resends_df, resent_orders_df)
        assert collect_sorted_rows(store.snapshot().orders, "order_id", "revenue") == [
            ("A", 50.0),
            *retained_rows,
        ]


def test_rerun_replaces_quarantined_records_per_shard(spark, store):
    side_tables.quarantine_rejects(
        store, records(spark, [record("", source_shard=shard) for shard in "abc"])
    )
    side_tables.quarantine_rejects(
        store, records(spark, [record("", source_shard="a"), record(source_shard="b")])
    )
    assert collect_sorted_rows(
        store.snapshot().table("rejected_records"), "source_shard"
    ) == [("a",), ("c",)]


def test_publish_replaces_old_month_partitions_and_avoids_small_files(spark, tmp_path):
    publishing.publish_by_month(
        facts(spark, [fact(order_date=date(2024, 5, 5))]), str(tmp_path)
    )
    multi_shard_df = facts(
        spark, [fact(source_shard=str(i)) for i in range(50)]
    ).repartition(4)
    assert publishing.publish_by_month(multi_shard_df, str(tmp_path)).count() == 50
    current_path = Path(
        publishing.published_path(spark, str(tmp_path), "orders_by_month")
    )
    assert [path.parent.name for path in current_path.rglob("*.parquet")] == [
        "month=2025-01-01"
    ]


def test_failed_publish_keeps_previous_version(spark, tmp_path):
    orders_df = facts(spark, [fact()])
    with pytest.raises(FileNotFoundError):
        publishing.published_path(spark, str(tmp_path), "orders")
    publishing.publish(orders_df, str(tmp_path), "orders")
    failing_df = orders_df.withColumn("region", raise_error("disk full").cast("string"))
    with pytest.raises(Exception, match="disk full"):
        publishing.publish(failing_df, str(tmp_path), "orders")
    assert collect_sorted_rows(
        spark.read.parquet(publishing.published_path(spark, str(tmp_path), "orders"))
    ) == collect_sorted_rows(orders_df)


def test_reports_run_after_all_shards_are_removed(spark, loaded):
    corrections.recall_shards(loaded, create_manifest(spark, *FILES))
    reports = {
        name: collect_sorted_rows(report)
        for name, report in report_on(loaded.snapshot()).items()
    }
    assert (reports.pop("store_overview"), reports.pop("quality_summary")) == (
        [(0, 0, 0)],
        [(None,) * 5],
    )
    assert not any(reports.values())

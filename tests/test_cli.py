"""End-to-end CLI tests, from CSV input to printed and published results. All input files are synthetic."""

import os
import time

import pytest

from shardmill import Store
from shardmill.cli import NEEDS_ATTENTION, WRONG_USAGE, main
from shardmill.jobs.catalog import ANALYSES, INSPECTIONS, inspect_folder
from shardmill.sources.dataset import Dataset
from tests.support import HEADER, fact, facts, collect_sorted_rows, write_csv


def _make_csv_line(order_id: str, quantity: str = "1") -> str:
    return f"{order_id},2025-01-02,north,toys,C1,{quantity},10,USD"


def _get_stored_order_ids(store: Store) -> list[str]:
    return [
        order_id
        for (order_id,) in collect_sorted_rows(store.snapshot().orders, "order_id")
    ]


@pytest.fixture
def command(spark, capsys):
    """Provide a helper that runs a CLI command, checks its exit status and returns stdout with spaces removed."""

    def run(*args, status: int = 0) -> str:
        assert main([str(arg) for arg in args], spark) == status
        return capsys.readouterr().out.replace(" ", "")

    return run


@pytest.fixture
def inbox(tmp_path):
    write_csv(
        tmp_path / "inbox",
        "orders_shard_1.csv",
        _make_csv_line("A"),
        _make_csv_line("B"),
    )
    write_csv(tmp_path / "inbox", "orders_shard_2 +%.csv", _make_csv_line("C"))
    return tmp_path / "inbox"


def test_run_reports_failed_shard_and_exits_nonzero(command, store, inbox):
    write_csv(
        inbox,
        "orders_shard_3.csv",
        _make_csv_line("D").replace(",", ";"),
        header=HEADER.replace(",", ";"),
    )
    stdout = command("run", store.root, inbox, "--loaders", 2, status=NEEDS_ATTENTION)
    assert (
        "|orders_shard_3.csv|w1|failed|" in stdout and "|NORTH|3|30.0|10.0|" in stdout
    )

    command(
        "load",
        store.root,
        inbox / "orders_shard_3.csv",
        "--loader",
        "manual",
        "--any-dialect",
    )
    assert "|4|3|" in command("progress", store.root)
    assert "|D|" in command(
        "sql", store.root, "SELECT order_id FROM orders WHERE loaded_by = ?", "manual"
    )


def test_resume_reads_only_new_and_modified_files(command, store, inbox):
    command("resume", store.root, inbox)
    # A file whose mtime predates its load is treated as already loaded, regardless of its contents.
    a_minute_ago = time.time() - 60
    os.utime(
        write_csv(inbox, "orders_shard_1.csv", _make_csv_line("unseen")),
        (a_minute_ago, a_minute_ago),
    )
    write_csv(inbox, "orders_shard_2 +%.csv", _make_csv_line("changed"))
    write_csv(inbox, "orders_shard_3.csv", _make_csv_line("new"))

    command("resume", store.root, inbox, "--new-only")
    assert _get_stored_order_ids(store) == ["A", "B", "C", "new"]
    command("resume", store.root, inbox)
    assert _get_stored_order_ids(store) == ["A", "B", "changed", "new"]
    assert "orders_shard" not in command("resume", store.root, inbox)


def test_bad_export_is_previewed_and_blocked_by_quality_gate(
    command, store, inbox, tmp_path
):
    command("watch", store.root, inbox, tmp_path / "progress")
    write_csv(
        inbox, "orders_shard_1.csv", _make_csv_line("A", "2"), _make_csv_line("B", "0")
    )
    write_csv(inbox, "orders_shard_2 +%.csv", header="not a header")

    changes = command("preview", store.root, inbox)
    assert (
        "|A|update|quantity|" in changes
        and "|B|delete|" in changes
        and "|C|" not in changes
    )
    assert "|orders_shard_1.csv|held|2|1|" in command(
        "gate", store.root, inbox, status=NEEDS_ATTENTION
    )
    assert _get_stored_order_ids(store) == ["A", "B", "C"]
    command("gate", store.root, inbox, "--min-kept", 50, status=NEEDS_ATTENTION)
    assert _get_stored_order_ids(store) == ["A", "C"]


def test_store_maintenance_commands(spark, command, store, inbox, tmp_path):
    command("load", store.root, *inbox.iterdir(), "--loader", "w1")
    store.append(orders=facts(spark, [fact("A")]))
    assert "doubled" in command("check", store.root, status=NEEDS_ATTENTION)
    command("check", store.root, "--repair")
    command("recall", store.root, "orders_shard_2 +%.csv")
    assert "/orders/load_id=" in command("compact", store.root)
    command("compact", store.root, "--into", tmp_path / "compacted")
    assert _get_stored_order_ids(Store(spark, str(tmp_path / "compacted"))) == [
        "A",
        "B",
    ]


def test_failures_beyond_display_limit_are_persisted_and_retried(
    spark, command, store, inbox, tmp_path
):
    file_names = [f"orders_shard_bad{i}.csv" for i in range(60)]
    for name in file_names:
        write_csv(inbox, name, header="not a header")
    command("resume", store.root, inbox, status=NEEDS_ATTENTION)
    shard_outcomes_path, _ = command(
        "outcomes", store.root, "--output", tmp_path / "output", status=NEEDS_ATTENTION
    ).splitlines()
    assert (
        spark.read.parquet(shard_outcomes_path).filter("status = 'failed'").count()
        == 60
    )
    for name in file_names:
        write_csv(inbox, name, _make_csv_line("late"))
    command("retry", store.root)
    assert _get_stored_order_ids(store).count("late") == 60


def test_store_is_relabelled_exported_and_published_as_star_schema(
    spark, command, store, tmp_path
):
    store.append(orders=facts(spark, [fact(region="NROTH")]))
    typos_df = spark.sql(
        "SELECT 'region' AS column_name, 'NROTH' AS label, 'NORTH' AS suggestion"
    )
    typos_df.write.parquet(str(tmp_path / "typos"))
    assert "|orders_shard_1.csv|1|" in command(
        "relabel", store.root, tmp_path / "typos"
    )
    command("export", store.root, tmp_path / "files")
    assert (
        tmp_path / "files/orders_shard_1.csv"
    ).read_text() == f"{HEADER}\nA,2025-01-02,NORTH,toys,C1,1,10.0,USD\n"
    assert collect_sorted_rows(
        spark.read.parquet(command("star", store.root, tmp_path / "star").strip()),
        "region_key",
    ) == [(1,)]


def test_nonexistent_path_returns_usage_error_and_writes_nothing(command, tmp_path):
    command("publish", tmp_path / "no store", tmp_path / "output", status=WRONG_USAGE)
    command("recall", tmp_path / "no store", "orders_shard_1.csv", status=WRONG_USAGE)
    command("run", tmp_path / "store", tmp_path / "no inbox", status=WRONG_USAGE)
    assert list(tmp_path.iterdir()) == []


def test_published_results_are_not_truncated(spark, command, store, inbox, tmp_path):
    store.append(orders=facts(spark, [fact("SO-1"), fact("SO-5")]))
    output_dir = tmp_path / "output"

    def run_and_read_outputs(*args):
        return [spark.read.parquet(path) for path in command(*args).splitlines()]

    (gaps_df,) = run_and_read_outputs(
        "analyze", store.root, "order_number_gaps", "--output", output_dir
    )
    assert collect_sorted_rows(gaps_df) == [("SO-", 2, 4, 3)]
    (drift_df,) = run_and_read_outputs(
        "inspect", inbox, "header_drift", "--rows", 1, "--output", output_dir
    )
    assert collect_sorted_rows(drift_df, "data_lines") == [(1,), (2,)]
    (orders_by_month_df,) = run_and_read_outputs("publish", store.root, output_dir)
    assert collect_sorted_rows(orders_by_month_df, "order_id") == [("SO-1",), ("SO-5",)]
    assert len(run_and_read_outputs("report", store.root, "--output", output_dir)) == 7


@pytest.fixture(scope="module")
def dirty_folder(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("dirty")
    invalid_date_lines = [
        f"C,{raw_date},nortth,toys,C1,1,10,USD"
        for raw_date in ("25/01/2025", "25.01.2025")
    ]
    lines = [
        *[_make_csv_line("A")] * 20,
        _make_csv_line("B", "2.5"),
        *invalid_date_lines,
        "cut,short",
    ]
    for name in ("orders_shard_1.csv", "orders_shard_1 copy.csv"):
        write_csv(input_dir, name, *lines)
    return str(input_dir)


@pytest.mark.parametrize("name", INSPECTIONS)
def test_every_inspection_returns_rows_for_dirty_files(spark, dirty_folder, name):
    assert inspect_folder(spark, dirty_folder, name).collect()


@pytest.fixture(scope="module")
def reloaded_orders(spark, odd_dataset):
    dataset = Dataset(spark, odd_dataset)
    store = dataset.working_store()
    store.append(
        orders=dataset.orders.filter("source_shard = 'gone.csv'").replace(
            "gone.csv", "its copy.csv"
        )
    )
    store.delete(dataset.table("shard_recalls"))
    return store.snapshot().orders


@pytest.mark.parametrize("name", ANALYSES)
def test_every_analysis_runs_on_a_store_with_superseded_rows(reloaded_orders, name):
    assert ANALYSES[name](reloaded_orders).collect()

"""Tests that streaming jobs match the batch result, even after a mid-batch failure."""

from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shardmill.operators.cleaning import select_clean_columns
from shardmill.operators.csv_records import scan_csv
from shardmill.schemas import DATASET_TABLES
from shardmill.sources.markers import CommitMarkers
from shardmill.streaming.loads import FolderLoader, ResendLoader
from tests.support import (
    RUN_TIME,
    arrow_table,
    record,
    collect_sorted_rows,
    table,
    write_csv,
    write_truncated_csv,
)


class ParquetStreamSource:
    """A streaming source backed by a folder that tests append Parquet files to."""

    def __init__(self, spark, folder, schema: str):
        folder.mkdir()
        self._paths = (folder / f"{i}.parquet" for i in count())
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def add(self, rows) -> None:
        pq.write_table(rows, next(self._paths))


def _inject_failure(job, stream_df, after_markers: int) -> None:
    """Run the job and fail it after ``after_markers`` commits, or at the latest before Spark commits the batch."""
    original_add = CommitMarkers.add
    original_write_batch = job.write_batch
    marker_counter = count()

    def add_or_fail(markers, name):
        if next(marker_counter) >= after_markers:
            raise OSError("stopped")
        original_add(markers, name)

    def write_and_fail(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(CommitMarkers, "add", add_or_fail)
        patch.setattr(job, "write_batch", write_and_fail)
        job.catch_up(stream_df)


def test_folder_loader_loads_exactly_once_despite_bad_files_and_failures(
    spark, store, tmp_path
):
    input_dir = tmp_path / "inbox"
    csv_line = "A,2025-01-02,north,toys,C1,1,10,USD"
    write_csv(input_dir, "orders_shard_1.csv", csv_line)
    job = FolderLoader(store, str(tmp_path / "job"), str(input_dir))
    stream_df = job.arrivals()
    job.catch_up(stream_df)

    write_csv(input_dir, "orders_shard_2.csv", csv_line, csv_line)
    write_csv(input_dir, "orders_shard_3.csv", csv_line, header="no header")
    write_csv(input_dir, "orders_shard_4.csv")
    write_csv(input_dir, "orders_shard_5.csv.tmp", csv_line)
    _inject_failure(job, stream_df, after_markers=1)
    job.catch_up(stream_df)

    assert collect_sorted_rows(store.snapshot().orders, "source_shard") == [
        ("orders_shard_1.csv",),
        ("orders_shard_2.csv",),
    ]
    assert [
        rows_in
        for _, rows_in in collect_sorted_rows(
            store.snapshot().audit, "source_shard", "rows_in"
        )
    ] == [1, 2, 0]
    statuses = [
        status
        for _, status in collect_sorted_rows(
            job.outcomes.read(), "source_shard", "status"
        )
    ]
    assert statuses == ["loaded", "loaded", "failed", "loaded"]


def test_folder_loader_continues_after_bad_files(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    csv_line = "A,2025-01-02,north,toys,C1,1,10,USD"
    for name in ("orders_shard_10:30.csv", "orders_shard_vanishing.csv"):
        write_csv(input_dir, name, csv_line)
    write_truncated_csv(input_dir, "orders_shard_cut.csv", csv_line)

    def scan_then_move_file(files):
        scan = scan_csv(files)
        (input_dir / "orders_shard_vanishing.csv").rename(tmp_path / "elsewhere.csv")
        return scan

    job = FolderLoader(
        store, str(tmp_path / "job"), str(input_dir), scanner=scan_then_move_file
    )
    job.catch_up(job.arrivals())
    (input_dir / "orders_shard_empty.csv").touch()
    job = FolderLoader(store, str(tmp_path / "job"), str(input_dir))
    job.catch_up(job.arrivals())

    assert collect_sorted_rows(job.outcomes.read(), "source_shard", "status") == [
        ("orders_shard_10:30.csv", "loaded"),
        *[
            (f"orders_shard_{name}.csv", "failed")
            for name in ("cut", "empty", "vanishing")
        ],
    ]
    assert collect_sorted_rows(store.snapshot().orders, "source_shard") == [
        ("orders_shard_10:30.csv",)
    ]


def test_stale_resend_does_not_overwrite_newer_data_after_restart(
    spark, store, tmp_path
):
    resends_schema = DATASET_TABLES["shard_resends"]
    rows = [{"resend_id": i, "row_no": 1, **record(f"copy {i}")} for i in (1, 2)]
    resent_df = table(spark, DATASET_TABLES["resent_orders"], rows)
    source = ParquetStreamSource(spark, tmp_path / "feed", resends_schema)
    for resend_id, expected in [(2, [("copy 2",)]), (1, [("copy 2",)]), (3, [])]:
        job = ResendLoader(store, str(tmp_path / "job"), lambda: resent_df)
        source.add(
            arrow_table(
                resends_schema,
                [(resend_id, "a", datetime(2026, 1, resend_id), RUN_TIME)],
            )
        )
        _inject_failure(job, source.stream, after_markers=resend_id % 2)
        job.catch_up(source.stream)
        assert collect_sorted_rows(store.snapshot().orders, "order_id") == expected
    assert collect_sorted_rows(store.snapshot().audit, "rows_in") == [(0,)]


def test_glob_characters_in_file_names_do_not_duplicate_shards(store, tmp_path):
    names = ["orders_shard_1.csv", "orders_shard_[2].csv", "orders_shard_{3}.csv"]
    for name in names:
        write_csv(tmp_path / "inbox", name, "A,2025-01-02,north,toys,C1,1,10,USD")
    job = FolderLoader(store, str(tmp_path / "progress"), str(tmp_path / "inbox"))
    job.catch_up(job.arrivals())
    snapshot = store.snapshot()
    for output_df in (snapshot.orders, snapshot.audit, job.outcomes.read()):
        assert collect_sorted_rows(output_df, "source_shard") == [
            (name,) for name in names
        ]

"""Tests for CSV reading, checked against a character-by-character reference parser.

The malformed lines are synthetic test data.
"""

import gzip
import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from shardmill.operators import quoted_lines
from shardmill.operators.csv_checks import header_drift, skipped_lines
from shardmill.operators.csv_records import (
    DELIMITERS,
    number_lines,
    number_records,
    scan_any_dialect,
    scan_csv,
)
from shardmill.plans.csv_input import csv_scan_any_dialect
from shardmill.schemas import LINES_DDL, ORDER_FIELDS
from shardmill.sources import line_archive
from shardmill.sources.dataset import Dataset
from shardmill.sources.line_archive import restore_files
from shardmill.sources.text_files import (
    BLOCK_BYTES_SETTING,
    list_folder,
    create_files_table,
)
from tests.support import (
    HEADER,
    assert_same_rows,
    collect_sorted_rows,
    get_sample_dataset_path,
    settings,
    table,
    write_csv,
    write_truncated_csv,
)

LINE = "A,2025-01-02,north,toys,C1,1,10,USD"


def _split_record(text: str, delimiter: str) -> tuple[list[str], bool]:
    """Return the record's fields and whether it ends inside a quoted field."""
    fields, state = [""], "start"
    for char in text:
        if state == "quoted":
            state = "closing" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == delimiter:
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "closing"):
            fields[-1] += '"' if state == "closing" else ""
            state = "quoted"
        elif state in ("start", "bare"):
            fields[-1] += char
            state = "bare"
        else:
            state = "after"
    return fields, state == "quoted"


def _reference_scan(file_name: str, lines: list[str], any_dialect: bool):
    for dialect, delimiter in DELIMITERS.items() if any_dialect else [("comma", ",")]:
        header = lines[0].removeprefix("\N{BYTE ORDER MARK}")
        columns = [
            field.strip(" ").lower() for field in _split_record(header, delimiter)[0]
        ]
        if set(ORDER_FIELDS) <= set(columns):
            pending_lines = []
            for line in lines[1:]:
                pending_lines.append(line)
                fields, in_quotes = _split_record("\n".join(pending_lines), delimiter)
                if not (in_quotes and any_dialect):
                    pending_lines = []
                    if len(fields) == len(columns):
                        values = [
                            fields[columns.index(field)] or None
                            for field in ORDER_FIELDS
                        ]
                        yield (
                            (file_name, dialect, *values)
                            if any_dialect
                            else (file_name, *values)
                        )
            return


def _generate_random_files(seed: int) -> dict[str, list[str]]:
    rng = random.Random(seed)
    unquoted = ["", "a", " b ", '5" pipe', 'x""y', "\\", "é"]
    quoted = [
        '""',
        '"a,b;c|d"',
        '"say ""hi"""',
        '""""',
        '"\\"',
        '"a"b',
        '"two\nlines"',
        '"\n\n"',
        '"x\n,""y"",\nz"',
    ]
    files = {}
    for file_index in range(8):
        delimiter = rng.choice([",", ",", *DELIMITERS.values()])
        columns = rng.sample([*ORDER_FIELDS, "note", " REGION "], 10)
        lines = [delimiter.join(columns)]
        for _ in range(150 if file_index == 0 else 25):
            choices = [*unquoted * 8, *quoted * 2, '"open']
            num_fields = rng.choice([10] * 8 + [0, 9, 11])
            lines += delimiter.join(rng.choices(choices, k=num_fields)).split("\n")
        files[f"file_{file_index}.csv"] = lines
    return files


@pytest.fixture
def many_splits(spark):
    """Lower the block size so that small files are read in many splits, like large ones."""
    with settings(spark, {BLOCK_BYTES_SETTING: 700}):
        yield


@pytest.mark.usefixtures("many_splits", "either_size")
@pytest.mark.parametrize("scanner", [scan_csv, scan_any_dialect])
def test_scan_matches_reference_on_random_files(spark, tmp_path, scanner):
    files = _generate_random_files(seed=3)
    for name, (header, *lines) in files.items():
        write_csv(tmp_path, name, *lines, header=header)
    expected = [
        row
        for file in files.items()
        for row in _reference_scan(*file, scanner is scan_any_dialect)
    ]
    assert len(expected) > 20
    assert_same_rows(scanner(list_folder(spark, str(tmp_path))).records, expected)


@pytest.mark.usefixtures("many_splits", "either_size")
def test_parses_quoted_fields_spanning_splits_and_batches(spark, tmp_path):
    multiline_record = [
        'A,2025-01-02,north,toys,"first',
        *[LINE, "", 'said ""so""'] * 60,
        'last",1,10,USD',
    ]
    files = {
        "closed.csv": [
            HEADER,
            *multiline_record,
            *multiline_record,
            LINE,
            *multiline_record,
        ],
        "never_closed.csv": [HEADER, LINE, 'A,"open', *[LINE] * 90],
        "bare_quotes.csv": [
            HEADER,
            *['a,b,c,d,e,f,g,"', '"', '"', '",b,c,d,e,f,g,h', '"'] * 60,
        ],
        "open_header.csv": [HEADER + ',"note', *[LINE + ",x"] * 40],
    }
    for name, (header, *lines) in files.items():
        write_csv(tmp_path, name, *lines, header=header)
    expected = [
        row
        for file in files.items()
        for row in _reference_scan(*file, any_dialect=True)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 300}):
        assert_same_rows(
            scan_any_dialect(list_folder(spark, str(tmp_path))).records, expected
        )


def test_records_stay_intact_when_parallelism_drops_between_passes(spark, tmp_path):
    path = write_csv(
        tmp_path,
        "a.csv",
        *['A,2025-01-02,north,toys,"first', *[LINE] * 9, 'last",1,10,USD'] * 20,
    )
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    session = spark.newSession()
    session.conf.set(BLOCK_BYTES_SETTING, 1000)
    session.conf.set(parallelism_key, 7)
    scan = scan_any_dialect(create_files_table(session, [path]))
    session.conf.set(parallelism_key, 3)
    assert (
        collect_sorted_rows(scan.records, "customer")
        == [("\n".join(["first", *[LINE] * 9, "last"]),)] * 20
    )


@pytest.mark.usefixtures("many_splits", "either_size")
def test_records_are_numbered_in_file_order(spark, tmp_path):
    files = {
        **_generate_random_files(seed=5),
        "repeats.csv": [HEADER, LINE, HEADER, "a,b", *[LINE] * 50],
    }
    for name, (header, *lines) in files.items():
        write_csv(tmp_path, name, *lines, header=header)
    expected = [
        (name, row_no, *values)
        for file in files.items()
        for row_no, (name, *values) in enumerate(
            _reference_scan(*file, any_dialect=False), 1
        )
    ]
    assert_same_rows(number_records(list_folder(spark, str(tmp_path))), expected)


def test_any_dialect_scan_matches_reference_on_full_datasets(spark, odd_dataset):
    for folder in (get_sample_dataset_path("sf0.01"), odd_dataset):
        files = {}
        for name, _, text in collect_sorted_rows(
            Dataset(spark, folder).table("csv_lines")
        ):
            files.setdefault(name, []).append(text)
        expected = [
            row
            for file in files.items()
            for row in _reference_scan(*file, any_dialect=True)
        ]
        assert_same_rows(csv_scan_any_dialect(spark, folder), expected)


def test_malformed_lines_are_skipped_regardless_of_column_pruning(spark, tmp_path):
    path = write_csv(tmp_path, "a.csv", LINE, "a,b,c", LINE + ",extra", "", LINE)
    records_df = scan_csv(create_files_table(spark, [path])).records
    assert (
        records_df.count()
        == len(records_df.collect())
        == len(records_df.select("order_id").collect())
        == 2
    )
    assert records_df.filter("currency = 'USD'").count() == 2


def test_repeated_headers_are_read_as_records(spark, tmp_path):
    path = write_csv(tmp_path, "concatenated.csv", *[HEADER] * 50_001, LINE)
    counts_df = (
        scan_csv(create_files_table(spark, [path])).records.groupBy("order_id").count()
    )
    assert collect_sorted_rows(counts_df) == [("A", 1), ("order_id", 50_001)]


def test_scan_handles_crlf_gzip_and_long_fields(spark, tmp_path):
    long_field = 'a ""b"", ' * 50_000
    text = f'{HEADER}\r\nA,2025-01-02,north,toys,"{long_field}",1,10,USD\r\n'
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(text.encode()))
    records_df = scan_csv(list_folder(spark, str(tmp_path))).records
    assert collect_sorted_rows(records_df, "customer", "currency") == [
        (long_field.replace('""', '"'), "USD")
    ]


@pytest.mark.usefixtures("many_splits", "either_size")
def test_archive_round_trip_preserves_files(spark, tmp_path):
    files = {**_generate_random_files(seed=4), "a b+c%20'=[é].csv": ["x", "", "y"]}
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    assert restore_files(table(spark, LINES_DDL, rows[::-1]), str(tmp_path)) == len(
        files
    )
    assert_same_rows(number_lines(list_folder(spark, str(tmp_path))), rows)


@pytest.mark.parametrize("block_bytes", [1, 3, 4])
def test_each_line_is_read_once_regardless_of_block_boundaries(
    spark, tmp_path, block_bytes
):
    (tmp_path / "a.txt").write_bytes("ab\r\n\nééé\n\n\r\nlast".encode())
    with settings(spark, {BLOCK_BYTES_SETTING: block_bytes}):
        lines_df = number_lines(list_folder(spark, str(tmp_path)))
    assert [text for _, _, text in collect_sorted_rows(lines_df)] == [
        "ab",
        "",
        "ééé",
        "",
        "",
        "last",
    ]


@pytest.mark.parametrize("scanner", [scan_csv, scan_any_dialect])
def test_scan_raises_on_truncated_or_missing_file(spark, tmp_path, scanner):
    for path in (
        write_truncated_csv(tmp_path, "half.csv", LINE),
        str(tmp_path / "absent.csv"),
    ):
        with pytest.raises(Exception, match="csv: the file cannot be read to its end"):
            scanner(create_files_table(spark, [path])).records.count()


@pytest.mark.usefixtures("many_splits")
def test_text_between_stray_quotes_is_dropped_before_reassembly(spark, tmp_path):
    path = write_csv(
        tmp_path, "a.csv", LINE, 'A,"stray', *[LINE] * 200, 'stray",B', LINE
    )
    with patch.object(
        quoted_lines, "_gathered", wraps=quoted_lines._gathered
    ) as gather_spy:
        assert scan_any_dialect(create_files_table(spark, [path])).records.count() == 2
    (fragments_df,) = gather_spy.call_args.args
    assert fragments_df.count() > 10 and quoted_lines._gathered(fragments_df).isEmpty()


def test_large_file_is_restored_by_multiple_tasks(spark, tmp_path):
    lines_df = spark.range(5000).select(
        lit("a").alias("file_name"),
        col("id").alias("line_no"),
        F.hex("id").alias("line_text"),
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 4,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    write_patch = patch.object(
        line_archive, "write_text_files", wraps=line_archive.write_text_files
    )
    with settings(spark, shuffle_conf), write_patch as write_spy:
        restore_files(lines_df, str(tmp_path))
        assert (
            write_spy.call_args.args[0].select(spark_partition_id()).distinct().count()
            == 4
        )
    assert [path.name for path in tmp_path.iterdir()] == ["a"]
    assert (tmp_path / "a").read_text() == "".join(
        f"{line_no:X}\n" for line_no in range(5000)
    )


def test_restore_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="Not the base name of a file"):
        restore_files(
            table(spark, LINES_DDL, [("../outside.csv", 1, "x")]), str(tmp_path)
        )


def test_restore_does_not_overwrite_existing_file(spark, tmp_path):
    write_csv(tmp_path, "a.csv", LINE)
    with pytest.raises(FileExistsError):
        restore_files(table(spark, LINES_DDL, [("a.csv", 1, "x")]), str(tmp_path))


def test_csv_checks_run_directly_on_files(spark, tmp_path):
    write_csv(tmp_path, "a.csv", LINE, "", "a,b")
    write_csv(tmp_path, "b.csv", "a,b", header="currency,order_id,note")
    lines_df = number_lines(list_folder(spark, str(tmp_path)))
    assert collect_sorted_rows(
        skipped_lines(lines_df), "file_name", "line_no", "reason"
    ) == [
        ("a.csv", 3, "empty"),
        ("a.csv", 4, "too_few"),
    ]
    assert collect_sorted_rows(
        header_drift(lines_df), "file_name", "usable", "extra_columns", "reordered"
    ) == [
        ("a.csv", True, 0, False),
        ("b.csv", False, 1, True),
    ]

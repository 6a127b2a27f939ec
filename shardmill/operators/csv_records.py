"""Parse CSV files into order records, mapping columns by each file's own header.

A header is usable if it contains all eight order fields, in any order, case or padding; for duplicate
names the first is used. A line is a record if it has exactly as many fields as its header. Fields
are kept verbatim, and empty ones become null. Files come from ``sources.text_files``. Only their first
lines are read up front, so reading the records takes one pass over the text.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    isnull,
    lit,
    map_from_arrays,
    size,
    transform,
    when,
)

from shardmill.functions.csv_syntax import parse_header, split_fields
from shardmill.functions.parsing import empty_to_null
from shardmill.operators.quoted_lines import read_quoted_records
from shardmill.operators.skew import add_row_number
from shardmill.operators.tables import filter_without_pushdown
from shardmill.schemas import ORDER_FIELDS, SHARD
from shardmill.sources.scratch import materialize
from shardmill.sources.text_files import (
    split_into_blocks,
    fail_on_truncated_file,
    is_first_line,
    read_headers,
    read_blocks,
    read_lines_strict,
)

# Supported delimiters, in the order they are tried.
DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "bar": "|"}

_FILE_ORDER = ("block", "position")
_LAYOUT_COLUMNS = ("width", "positions")


class CsvScan(NamedTuple):
    """The result of a CSV scan: the parsed ``rows``, and the source ``files`` with their layouts.

    A file has an ``error`` if its first line shows that it cannot be loaded. If the read fails later, one of
    its rows has ``cut_short`` set and null fields.
    """

    rows: DataFrame
    files: DataFrame

    @property
    def usable_files(self) -> DataFrame:
        """The files without an ``error``."""
        return self.files.filter(isnull("error"))

    @property
    def records(self) -> DataFrame:
        """The records. Reading them raises an error if a file is missing or cannot be read to its end."""
        return self.rows.filter(
            when(col("cut_short"), fail_on_truncated_file()).otherwise(True)
        ).drop("cut_short")


def _missing_fields(column_names: Column) -> Column:
    return array_except(lit(list(ORDER_FIELDS)), column_names)


def parse_headers(headers: DataFrame, delimiters: Iterable[str] = ",") -> DataFrame:
    """Parse each ``header`` and add columns describing its layout.

    Adds the ``delimiter`` (the first that makes the header usable, defaulting to the first given), the field
    count as ``width``, the 1-based ``positions`` of the order fields, and the ``missing`` fields.
    """
    header = coalesce("header", lit(""))
    first, *others = delimiters
    delimiter = lit(first)
    if others:
        matches = F.filter(
            lit([first, *others]),
            lambda sep: size(_missing_fields(parse_header(header, sep))) == 0,
        )
        delimiter = coalesce(get(matches, 0), delimiter)
    parsed = headers.select(
        "*",
        delimiter.alias("delimiter"),
        parse_header(header, delimiter).alias("names"),
    )
    positions = transform(
        lit(list(ORDER_FIELDS)), lambda name: array_position("names", name).cast("int")
    )
    return parsed.select(
        *headers.columns,
        "delimiter",
        size("names").alias("width"),
        positions.alias("positions"),
        _missing_fields(col("names")).alias("missing"),
    )


def has_required_fields() -> Column:
    """Return whether a layout from ``parse_headers`` has all the order fields."""
    return size("missing") == 0


def _read_file_layouts(files: DataFrame, delimiters: Iterable[str]) -> DataFrame:
    error = coalesce(
        "error",
        when(
            array_contains("missing", "order_id"),
            "the first line is not a header with the column order_id",
        ),
        when(
            ~has_required_fields(),
            concat(lit("the header lacks "), array_join("missing", ", ")),
        ),
    )
    return materialize(
        parse_headers(read_headers(files), delimiters)
        .withColumn("error", error)
        .drop("header")
    )


def _blocks_to_read(layouts: DataFrame) -> DataFrame:
    """Split usable files into blocks. A file that failed to open also gets a block, so its rows report the failure."""
    return split_into_blocks(layouts.filter(has_required_fields() | isnull("size")))


def _parse_records(
    lines: DataFrame, delimiter: Column, *keep: Column | str
) -> DataFrame:
    """Split lines that include their file's layout columns, skip malformed ones and select the order fields."""
    tokenized = lines.withColumn("fields", split_fields(col("line_text"), delimiter))
    is_truncated = isnull("line_text")
    well_formed = filter_without_pushdown(
        tokenized, is_truncated | (size("fields") == col("width"))
    )
    # Spark may evaluate a caller's filter on malformed lines too, so field extraction must never fail.
    values = [
        empty_to_null(get("fields", col("positions")[index] - 1)).alias(name)
        for index, name in enumerate(ORDER_FIELDS)
    ]
    return well_formed.select(SHARD, *keep, *values, is_truncated.alias("cut_short"))


def scan_csv(
    files: DataFrame, delimiter: str = ",", keep: Iterable[str] = ()
) -> CsvScan:
    """Read files with single-line records, so an unbalanced quote affects at most one record.

    ``keep`` may include ``block`` and ``position`` to retain the location of each record's line.
    """
    layouts = _read_file_layouts(files, delimiter)
    data_lines = read_blocks(_blocks_to_read(layouts), *_LAYOUT_COLUMNS).filter(
        ~is_first_line()
    )
    return CsvScan(_parse_records(data_lines, lit(delimiter), *keep), layouts)


def scan_any_dialect(files: DataFrame) -> CsvScan:
    """Read files that use any of ``DELIMITERS``, allowing multiline quoted fields.

    Each record also includes the name of its file's ``delimiter``.
    """
    layouts = _read_file_layouts(files, DELIMITERS.values())
    raw_records = read_quoted_records(_blocks_to_read(layouts))
    delimiter_names = map_from_arrays(
        lit(list(DELIMITERS.values())), lit(list(DELIMITERS))
    )
    delimiter = col("delimiter")
    return CsvScan(
        _parse_records(
            raw_records, delimiter, delimiter_names[delimiter].alias("delimiter")
        ),
        layouts,
    )


def count_skipped_lines(files: DataFrame) -> DataFrame:
    """Count the data lines that ``scan_csv`` parses (``records``) and skips (``skipped``) per non-empty file."""
    lines = read_blocks(
        split_into_blocks(
            _read_file_layouts(files, ",").withColumn("usable", has_required_fields())
        ),
        "usable",
        "width",
    )
    fields = split_fields(coalesce("line_text", fail_on_truncated_file()), lit(","))
    record_count = count_if(
        (size(fields) == col("width")) & col("usable") & ~is_first_line()
    )
    return lines.groupBy(SHARD).agg(
        record_count.alias("records"), (count("*") - 1 - record_count).alias("skipped")
    )


def number_records(files: DataFrame) -> DataFrame:
    """Return the ``scan_csv`` records with a 1-based ``row_no`` per file, for checks that report individual records."""
    records = materialize(scan_csv(files, keep=_FILE_ORDER).records)
    return add_row_number(records, [SHARD], _FILE_ORDER, "row_no").select(
        SHARD, "row_no", *ORDER_FIELDS
    )


def number_lines(files: DataFrame) -> DataFrame:
    """Return each line's ``file_name``, 1-based ``line_no`` and ``line_text``, as input for ``csv_checks``."""
    numbered_lines = add_row_number(
        materialize(read_lines_strict(files)), [SHARD], _FILE_ORDER, "line_no"
    )
    return numbered_lines.select(col(SHARD).alias("file_name"), "line_no", "line_text")

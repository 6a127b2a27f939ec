"""Detect problems that a CSV load silently ignores: header drift and malformed lines.

Both checks take numbered lines (``file_name``, ``line_no``, ``line_text``), either archived or
from ``csv_records.number_lines``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    count,
    lit,
    min_by,
    size,
    sort_array,
    when,
)

from shardmill.functions.csv_syntax import parse_header, split_fields
from shardmill.operators.csv_records import parse_headers, has_required_fields
from shardmill.operators.skew import Lookup
from shardmill.operators.tables import filter_without_pushdown
from shardmill.schemas import ORDER_FIELDS


def _parse_file_layouts(numbered_lines: DataFrame) -> DataFrame:
    return parse_headers(
        numbered_lines.groupBy("file_name").agg(
            min_by("line_text", "line_no").alias("header"),
            (count("*") - 1).alias("data_lines"),
        )
    )


def header_drift(numbered_lines: DataFrame) -> DataFrame:
    """Report how each file's header differs from the eight expected columns."""
    column_names = parse_header(col("header"), col("delimiter"))
    extra_columns = F.filter(
        column_names, lambda name: (name != "") & ~name.isin(*ORDER_FIELDS)
    )
    positions = array_remove("positions", 0)
    return _parse_file_layouts(numbered_lines).select(
        "file_name",
        has_required_fields().alias("usable"),
        array_join("missing", ",").alias("missing"),
        size(extra_columns).alias("extra_columns"),
        (positions != sort_array(positions)).alias("reordered"),
        "data_lines",
    )


def skipped_lines(numbered_lines: DataFrame) -> DataFrame:
    """Return lines with the wrong field count in files with a usable header. Audit counts exclude these lines."""
    widths = (
        _parse_file_layouts(numbered_lines)
        .filter(has_required_fields())
        .select("file_name", "header", "width")
    )
    text = col("line_text")
    actual = col("fields_found")
    expected = col("width")
    data_lines = (
        Lookup(widths, "file_name").attach(numbered_lines).filter(text != col("header"))
    )
    data_lines = data_lines.withColumn(
        "fields_found",
        when(text == "", 0).otherwise(size(split_fields(text, lit(",")))),
    )
    reason = (
        when(actual == 0, "empty")
        .when(actual < expected, "too_few")
        .otherwise("too_many")
    )
    return filter_without_pushdown(data_lines, actual != expected).select(
        "file_name",
        "line_no",
        text,
        actual,
        expected.alias("fields_expected"),
        reason.alias("reason"),
    )

"""Rebuild CSV shard files from stored orders when the source files are no longer available."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from shardmill.functions.csv_syntax import as_field, format_plain_decimal
from shardmill.schemas import ORDER_FIELDS, SHARD
from shardmill.sources.line_archive import write_text_files


def export_shards(orders: DataFrame, folder: str) -> int:
    """Write each shard to an empty folder as a CSV file of the same name, with a header. Return the file count.

    The orders round-trip through ``scan_any_dialect``, except that empty strings become
    null and repeated ids within a shard are deduplicated.
    """
    string_cols = {name: col(name).cast("string") for name in ORDER_FIELDS}
    string_cols["unit_price"] = format_plain_decimal(col("unit_price"))
    lines = orders.select(
        SHARD, concat_ws(",", *map(as_field, string_cols.values()))
    ).toDF("file_name", "line_text")
    sorted_lines = lines.hint("rebalance", "file_name").sortWithinPartitions(
        "file_name"
    )
    return write_text_files(sorted_lines, folder, header=",".join(ORDER_FIELDS))

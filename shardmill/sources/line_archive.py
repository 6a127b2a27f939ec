"""Write text files with specific names from a DataFrame of lines.

Spark's writers generate their own file names, but a shard is identified by its file name. Tasks therefore
write part files, in parallel for a large file, and each file's parts are then concatenated.
A file is moved to its final name only once it is complete, so task retries are safe and a streaming reader
never sees a partial file.
"""

import shutil
import uuid
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from shardmill.operators.tables import repartition_for_parallelism
from shardmill.sources.arrow_batches import Batches, group_consecutive_rows
from shardmill.sources.filesystem import (
    list_names,
    resolve_arrow_filesystem,
    qualified_path,
    working_folder,
)


def write_text_files(lines: DataFrame, folder: str, header: str | None = None) -> int:
    """Write one file per ``file_name`` to an empty folder, with an optional ``header``; return the file count.

    ``line_text`` is written in the partition order of ``lines``, preserving row order within each partition.
    """
    spark = lines.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"The files could replace those in {folder}.")
    folder = qualified_path(spark, folder)
    encoded_df = lines.select(
        "file_name", concat("line_text", lit("\n")).cast("binary").alias("line")
    )
    with working_folder(spark, folder, "_parts") as staging_folder:
        parts_df = encoded_df.mapInArrow(
            partial(_write_parts, staging_folder), "file_name string, part string"
        )
        sorted_parts = sort_array(collect_list(struct("rank", "part")))["part"].alias(
            "parts"
        )
        parts_by_file = repartition_for_parallelism(
            parts_df.withColumn("rank", monotonically_increasing_id()), "file_name"
        ).groupBy("file_name")
        header_bytes = b"" if header is None else f"{header}\n".encode()
        file_counts_df = parts_by_file.agg(sorted_parts).mapInArrow(
            partial(_append_parts, staging_folder, header_bytes), "files bigint"
        )
        return file_counts_df.agg(F.sum("files")).first()[0] or 0


def restore_files(lines_df: DataFrame, folder: str) -> int:
    """Write archived lines (``file_name``, ``line_no``, ``line_text``) back to files; return the file count."""
    sort_columns = ("file_name", "line_no")
    return write_text_files(
        lines_df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns),
        folder,
    )


def _write_parts(staging_folder: str, batches: Batches) -> Batches:
    fs, staging_path = resolve_arrow_filesystem(staging_folder)
    written_parts = []
    for (file_name,), slices in group_consecutive_rows(batches, "file_name"):
        if "/" in file_name or file_name in ("", ".", ".."):
            raise ValueError(f"Not the base name of a file: {file_name!r}")
        written_parts.append({"file_name": file_name, "part": uuid.uuid4().hex})
        with fs.open_output_stream(
            f"{staging_path}/{written_parts[-1]['part']}"
        ) as output:
            for lines in slices:
                all_lines = pa.ListArray.from_arrays([0, len(lines)], lines["line"])
                output.write(
                    pc.binary_join(all_lines, pa.scalar(b"", lines["line"].type))[
                        0
                    ].as_buffer()
                )
    if written_parts:
        yield pa.RecordBatch.from_pylist(written_parts)


def _append_parts(staging_folder: str, start: bytes, batches: Batches) -> Batches:
    fs, staging_path = resolve_arrow_filesystem(staging_folder)
    for batch in batches:
        for file_name, parts in zip(*batch.to_pydict().values()):
            temp_path = f"{staging_path}/{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as output:
                output.write(start)
                for part in parts:
                    with fs.open_input_stream(f"{staging_path}/{part}") as source:
                        shutil.copyfileobj(source, output)
            fs.move(temp_path, f"{staging_path.rpartition('/')[0]}/{file_name}")
        yield pa.record_batch({"files": [len(batch)]})

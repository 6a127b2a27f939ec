"""List input files and read them as lines of text on the executors, regardless of file name.

Spark's file readers are unsuitable for shards. They skip names that start with ``_`` or ``.``, fail on
colons, infer compression from the extension, and handle a corrupt file by either failing the job or
silently returning partial data. Instead, this module lists files as a DataFrame and reads them in tasks.

A *files* table has ``source_shard`` (the literal base name) and ``path``. A *blocks* table has one row
per byte range of a file, starting at the offset ``block``. File and block metadata is copied onto each
line at read time, which avoids joining or shuffling the lines.
"""

import io
import math
import posixpath
import re
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    raise_error,
    replace,
    sequence,
    struct,
    url_decode,
    when,
    zeroifnull,
)

from shardmill.schemas import SHARD
from shardmill.sources.arrow_batches import Batches
from shardmill.sources.filesystem import (
    is_folder,
    escape_glob_path,
    resolve_arrow_filesystem,
    qualified_path,
)
from shardmill.sources.scratch import materialize

BLOCK_BYTES_SETTING = "spark.shardmill.blockBytes"
MISSING = "the file is missing"
EMPTY = "the file is empty"
CUT_SHORT = "the file cannot be read to its end"

_DEFAULT_BLOCK_BYTES = 64 << 20
_CHUNK_BYTES = 1 << 20
# Magic bytes that identify each compression codec.
_CODECS = {
    "gzip": rb"\x1f\x8b",
    "bz2": rb"BZh[1-9]1AY&SY",
    "zstd": rb"\x28\xb5\x2f\xfd",
}
# By default, a file stream ignores files that are a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"
_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List all files in a folder with their ``size`` and UTC modification time (``arrived_at``)."""
    if not is_folder(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    folder = qualified_path(spark, folder)
    files_df = spark.range(1, numPartitions=1).mapInArrow(
        partial(_list_file_batches, folder),
        "source_shard string, size bigint, arrived_at timestamp_ntz",
    )
    return materialize(files_df.withColumn("path", concat(lit(f"{folder}/"), SHARD)))


def create_files_table(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Create a files table from the given paths without checking that they exist."""
    split_paths = [posixpath.split(path) for path in paths]
    folders = {
        folder: qualified_path(spark, folder or ".")
        for folder in {folder for folder, _ in split_paths}
    }
    columns = {
        SHARD: [name for _, name in split_paths],
        "path": [f"{folders[folder]}/{name}" for folder, name in split_paths],
    }
    return spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.string())))
    )


def create_shard_names_table(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Create a table of file names with the single column ``source_shard``."""
    return spark.createDataFrame(pa.table({SHARD: pa.array(names, pa.string())}))


def watch_files(
    spark: SparkSession,
    folder: str,
    pattern: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a stream of the files that arrive in a folder, without opening them.

    A zero-byte file triggers a batch but produces no row. A batch can contain duplicates, because Spark
    lists all of its files again for each file name that looks like a glob pattern.
    """
    reader = spark.readStream.schema(_BINARY_FILE_DDL).options(
        maxFileAge=_UNLIMITED_FILE_AGE, ignoreMissingFiles=True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream_df = reader.load(
        escape_glob_path(folder), "binaryFile", pathGlobFilter=pattern or "*"
    )
    # Spark percent-encodes file names but does not escape "+", which url_decode would turn into a space.
    name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return stream_df.select(
        name.alias(SHARD),
        concat(lit(f"{qualified_path(spark, folder)}/"), name).alias("path"),
    )


def read_headers(files_df: DataFrame) -> DataFrame:
    """Read only the first line of each file.

    Adds that line as ``header``, the file's current ``size``, its ``codec`` if it is compressed, and an
    ``error`` if the first line cannot be read.
    """
    input_df = files_df.drop("size", "error")
    num_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    schema = f"{input_df.schema.toDDL()}, header binary, size bigint, codec string, error string"
    headers_df = input_df.repartition(num_partitions, SHARD).mapInArrow(
        _read_header_batches, schema
    )
    return headers_df.withColumn("header", col("header").cast("string"))


def split_into_blocks(headers_df: DataFrame) -> DataFrame:
    """Split files into blocks of ``spark.shardmill.blockBytes``. A compressed file is a single block."""
    block_size = when(isnull("codec"), _block_bytes(headers_df.sparkSession)).otherwise(
        col("size")
    )
    offsets = sequence(lit(0), greatest(col("size") - 1, lit(0)), block_size)
    blocks_df = headers_df.withColumn("block", explode(offsets))
    return blocks_df.withColumn(
        "block_end", least(col("block") + block_size, zeroifnull("size"))
    )


def read_blocks(blocks_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Read the lines that start in each block, contiguously and in order, with the block's ``passthrough_cols``.

    ``position`` orders the lines within a block. If a read fails, or the file has changed since
    ``read_headers``, the block ends with a null ``line_text``: see ``read_lines_strict``.
    """
    spark = blocks_df.sparkSession
    total_bytes = blocks_df.agg(F.sum(col("block_end") - col("block"))).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / _block_bytes(spark)),
    )
    metadata_df = blocks_df.select(SHARD, "block", *passthrough_cols)
    ranges_df = blocks_df.select(
        *metadata_df.columns,
        struct("path", "size", "codec", "block", "block_end").alias("range"),
    )
    chunks_df = ranges_df.repartition(num_partitions).mapInArrow(
        _read_block_batches,
        f"{metadata_df.schema.toDDL()}, first bigint, lines array<binary>",
    )
    lines_df = chunks_df.select("*", posexplode("lines").alias("within", "line"))
    position = col("first") + col("within")
    text = col("line").cast("string")
    return lines_df.select(
        *metadata_df.columns, position.alias("position"), text.alias("line_text")
    )


def is_first_line() -> Column:
    """Return a predicate that matches the first line of each file in the output of ``read_blocks``."""
    return (col("block") == 0) & (col("position") == 0) & isnotnull("line_text")


def fail_on_truncated_file() -> Column:
    """Return an expression that fails the query with the name of the unreadable shard."""
    return raise_error(concat(col(SHARD), lit(f": {CUT_SHORT}")))


def read_lines_strict(files_df: DataFrame) -> DataFrame:
    """The lines of all ``files``. Reading them raises an error if any cannot be read to its end."""
    lines_df = read_blocks(split_into_blocks(materialize(read_headers(files_df))))
    return lines_df.withColumn(
        "line_text", coalesce("line_text", fail_on_truncated_file())
    )


def _block_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(_DEFAULT_BLOCK_BYTES)))


class _FileOpener(dict):
    """Opens files, caching one file system connection per folder."""

    def __missing__(self, folder: str) -> tuple[FileSystem, str]:
        return self.setdefault(folder, resolve_arrow_filesystem(folder))

    def open(self, path: str) -> pa.NativeFile:
        folder, name = posixpath.split(path)
        filesystem, root = self[folder]
        return filesystem.open_input_file(f"{root}/{name}")


def _open_text_stream(file: pa.NativeFile, codec: str | None) -> io.BufferedReader:
    return io.BufferedReader(pa.CompressedInputStream(file, codec) if codec else file)


def _list_file_batches(folder: str, batches: Batches) -> Batches:
    filesystem, root = resolve_arrow_filesystem(folder)
    for _ in batches:
        file_infos = [
            info
            for info in filesystem.get_file_info(FileSelector(root))
            if info.is_file
        ]
        yield pa.record_batch(
            {
                SHARD: pa.array([info.base_name for info in file_infos], pa.string()),
                "size": pa.array([info.size for info in file_infos], pa.int64()),
                "arrived_at": pa.array(
                    [info.mtime_ns // 1000 for info in file_infos], pa.timestamp("us")
                ),
            }
        )


def _read_header_batches(batches: Batches) -> Batches:
    opener = _FileOpener()
    header_schema = pa.schema(
        {
            "header": pa.binary(),
            "size": pa.int64(),
            "codec": pa.string(),
            "error": pa.string(),
        }
    )
    for batch in batches:
        headers = pa.RecordBatch.from_pylist(
            [_read_header(opener, path) for path in batch["path"].to_pylist()],
            header_schema,
        )
        yield pa.record_batch(
            [*batch.columns, *headers.columns],
            names=[*batch.column_names, *header_schema.names],
        )


def _read_header(opener: _FileOpener, path: str) -> dict:
    try:
        with opener.open(path) as file:
            size, prefix = file.size(), file.read(10)
            if not size:
                return {"size": 0, "error": EMPTY}
            codec = next(
                (name for name, magic in _CODECS.items() if re.match(magic, prefix)),
                None,
            )
            file.seek(0)
            return {
                "header": _open_text_stream(file, codec).readline().splitlines()[0],
                "size": size,
                "codec": codec,
            }
    except FileNotFoundError:
        return {"error": MISSING}
    except OSError:
        return {"error": CUT_SHORT}


def _read_block_batches(batches: Batches) -> Batches:
    opener = _FileOpener()
    for batch in batches:
        metadata = batch.drop_columns("range")
        for index, byte_range in enumerate(batch["range"].to_pylist()):
            line_offset = 0
            for lines in _read_line_arrays(opener, byte_range):
                yield metadata[index : index + 1].append_column(
                    "first", pa.array([line_offset])
                ).append_column("lines", lines)
                line_offset += len(lines.values)


def _read_line_arrays(opener: _FileOpener, byte_range: dict) -> Iterator[pa.ListArray]:
    try:
        for chunk in _read_chunks(opener, **byte_range):
            if b"\r" in chunk:
                chunk = chunk.replace(b"\r\n", b"\n").replace(b"\r", b"\n")
            yield pc.split_pattern(
                pa.array([chunk.removesuffix(b"\n")], pa.binary()), b"\n"
            )
    except OSError:
        yield pa.array([[None]], pa.list_(pa.binary()))


def _read_chunks(
    opener: _FileOpener,
    path: str,
    size: int,
    codec: str | None,
    block: int,
    block_end: int,
) -> Iterator[bytes]:
    """Yield the lines that start within a byte range, in chunks of about 1 MB that end on line boundaries."""
    with opener.open(path) as file:
        if file.size() != size:
            raise OSError(f"{path} has changed.")
        file.seek(max(block - 1, 0))
        reader = _open_text_stream(file, codec)
        offset = block - 1 + len(reader.readline()) if block else 0
        end_offset = math.inf if codec else block_end
        while offset < end_offset and (
            chunk := reader.read(min(_CHUNK_BYTES, end_offset - offset))
        ):
            chunk += b"" if chunk.endswith(b"\n") else reader.readline()
            offset += len(chunk)
            yield chunk
        if offset < block_end and not codec:
            raise OSError(f"{path} ends early.")

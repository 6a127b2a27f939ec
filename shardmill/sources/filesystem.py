"""File operations not covered by the DataFrame API, for any file system the session can access."""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

_ARROW_SCHEMES = {"s3a": "s3"}
# Folders created by this run. Only these may be deleted.
_own_folders: set[str] = set()


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob_path(path: str) -> str:
    """Escape glob characters such as ``*`` and ``[`` so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that make parallel file listing use one task per core instead of one per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and the path within it. Works on executors, which have no session."""
    scheme, separator, remainder = path.partition(":/")
    is_qualified = separator and "/" not in scheme
    if not is_qualified:
        return FileSystem.from_uri(posixpath.abspath(path))
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:/{quote(remainder, safe='/:@')}"
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a small folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Fetch the paths as a single string to avoid several JVM calls per entry.
    joined_paths = (
        _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(posixpath.basename(path) for path in joined_paths.split("\0") if path)


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent folders. Fails if the file exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def create_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted on application exit."""
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _own_folders.add(qualified_path(spark, path))
    return path


@contextmanager
def working_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a uniquely named folder under ``parent``, and delete it when the context exits."""
    path = create_temporary_folder(spark, parent, label)
    try:
        yield path
    finally:
        remove_owned_folder(spark, path)


def parquet_codec(spark: SparkSession) -> str:
    """Return the session's compression codec for persistent tables, defaulting to zstd for smaller files."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def write_owned_folder(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as Parquet to a new folder that this run may later delete. Fails if the path exists."""
    fs, hadoop_path = _resolve(rows.sparkSession, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already.")
    _own_folders.add(qualified_path(rows.sparkSession, path))
    rows.write.parquet(path, compression=parquet_codec(rows.sparkSession))


def remove_owned_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder only if this run created it, and return whether it was deleted."""
    path = qualified_path(spark, path)
    if path not in _own_folders:
        return False
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
    _own_folders.discard(path)
    return True


def create_temporary_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and delete the files on application exit, since Spark would not clean them up."""
    checkpointed_df = rows.checkpoint()
    fs, hadoop_path = _resolve(
        rows.sparkSession,
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )
    fs.deleteOnExit(hadoop_path)
    return checkpointed_df


def read_partitions(
    spark: SparkSession, folder: str, schema: str, column: str, values: Iterable
) -> DataFrame:
    """Read the requested ``column=value`` partitions of a Parquet table, without listing files in the others.

    ``schema`` must include the partition column. Missing partitions are skipped; if none exist, the result is empty.
    """
    partitions = sorted(
        {f"{column}={value}" for value in values}.intersection(
            list_names(spark, folder)
        )
    )
    if not partitions:
        # limit(0) lets the optimizer treat this as an empty relation and skip execution.
        return spark.createDataFrame([], schema).limit(0)
    reader = spark.read.schema(schema).option("basePath", folder)
    return reader.parquet(
        *[escape_glob_path(f"{folder}/{partition}") for partition in partitions]
    )

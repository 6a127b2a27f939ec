"""Intermediate data, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing here lives on one machine's disk, so it outlasts the loss of any executor. What an
application put there is removed when it ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from shardmill.session import default_settings
from shardmill.sources.filesystem import (
    create_temporary_checkpoint,
    create_temporary_folder,
    escape_glob_path,
    working_folder,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured scratch root, falling back to a temporary folder only in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shardmill-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the scratch root. It is deleted on application exit."""
    return create_temporary_folder(spark, get_scratch_root(spark), f"shardmill-{label}")


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to truncate lineage and avoid recomputing a result that several steps read."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(rows.sparkSession))
    return create_temporary_checkpoint(rows)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes a write's shuffle files as soon as it finishes."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def write_scratch_table(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table under the scratch root, and read them back.

    Prefer this to ``materialize`` for large results: the data is compressed, readers benefit from
    column pruning, and upstream shuffle files are released as soon as the write finishes.
    """
    return _write_table(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def scratch_table(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``write_scratch_table``, but delete the table on context exit instead of application exit."""
    spark = rows.sparkSession
    with working_folder(spark, get_scratch_root(spark), f"shardmill-{label}") as folder:
        yield _write_table(rows, folder)


def _write_table(rows: DataFrame, folder: str) -> DataFrame:
    with eager_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(f"{folder}/table", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(
        escape_glob_path(f"{folder}/table")
    )

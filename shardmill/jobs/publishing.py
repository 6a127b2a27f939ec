"""Publish plain Parquet tables that any tool can read.

Each version is written to a new directory, ``<base_dir>/<table>/<version>``, and becomes current
only once it is committed. A failed job therefore leaves the previous version in place, and running
queries never lose their files. Each job returns the table as written.
"""

from pyspark.sql import DataFrame, SparkSession

from shardmill.functions.measures import order_month
from shardmill.operators.dedup import dedup_across_shards
from shardmill.operators.resends import build_order_versions
from shardmill.sources.filesystem import escape_glob_path, parquet_codec
from shardmill.sources.markers import CommitMarkers


def _version_markers(spark: SparkSession, base_dir: str, table: str) -> CommitMarkers:
    return CommitMarkers(spark, f"{base_dir}/{table}/_published")


def published_path(spark: SparkSession, base_dir: str, table: str) -> str:
    """Return the path of the latest committed version of ``table``."""
    versions = _version_markers(spark, base_dir, table).complete()
    if not versions:
        raise FileNotFoundError(f"{table} has not been published in {base_dir}.")
    return f"{base_dir}/{table}/{versions[-1]}"


def read_published(
    spark: SparkSession, base_dir: str, table: str, schema: str
) -> DataFrame:
    """Read the latest committed version of ``table``, or return an empty DataFrame if there is none."""
    if not _version_markers(spark, base_dir, table).complete():
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(
        escape_glob_path(published_path(spark, base_dir, table))
    )


def publish(df: DataFrame, base_dir: str, table: str, *partition_by: str) -> DataFrame:
    """Publish ``df`` as a new version of ``table``, partitioned by the ``partition_by`` columns."""
    markers = _version_markers(df.sparkSession, base_dir, table)
    version = markers.next_id()
    path = f"{base_dir}/{table}/{version}"
    df.write.partitionBy(*partition_by).parquet(
        path, compression=parquet_codec(df.sparkSession)
    )
    markers.add(version)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob_path(path))


def publish_by_month(orders: DataFrame, base_dir: str) -> DataFrame:
    """Publish the facts as ``orders_by_month``, partitioned by ``month``.

    Rebalancing coalesces a small month into one file and splits a large one across many tasks.
    """
    by_month = orders.select("*", order_month()).hint("rebalance", "month")
    return publish(by_month, base_dir, "orders_by_month", "month")


def publish_unique_orders(orders: DataFrame, base_dir: str) -> DataFrame:
    """Publish the facts as ``unique_orders``, deduplicated by order id across shards."""
    return publish(dedup_across_shards(orders), base_dir, "unique_orders")


def publish_order_history(
    order_copies: DataFrame, resent_orders: DataFrame, base_dir: str
) -> DataFrame:
    """Publish every version of every resent order as ``order_history``."""
    return publish(
        build_order_versions(order_copies, resent_orders), base_dir, "order_history"
    )

"""Base class for starting streaming jobs and resuming them from a checkpoint.

No job sets a watermark, because late records must never be dropped.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shardmill.session import default_settings
from shardmill.sources.filesystem import listing_settings

# State grows with the number of orders, and Spark's default state store would hold all of it in memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables in ``folder``.

    Restarting a job with the same folder resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally. Aggregations emit only updated rows."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the output of ``transform``. Implementations must be idempotent."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query in the background.

        It runs at ``trigger_interval``, such as ``"1 minute"``, or by default until all available input is processed.
        """
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with default_settings(
            stream_df.sparkSession, STATE_SETTINGS | listing_settings(self.spark)
        ):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input and block until it is written."""
        self.start(stream_df).awaitTermination()

"""Streaming metrics over the rows that loads append to the audit and fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    posexplode,
    sort_array,
    struct,
)

from shardmill.functions.measures import truncate_to_hour
from shardmill.operators.reports import TOP_CUSTOMERS, customer_totals, highest_spenders
from shardmill.sources.batch_tables import BatchTable, KeyedTable
from shardmill.streaming.base import StreamJob


class HourlyProgress(StreamJob):
    """Aggregates a stream of audit rows into shard and row counts per loader and clock hour, stored in ``hours``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "hour_start timestamp_ntz, loaded_by string, shards_loaded bigint, "
            "rows_in bigint, rows_loaded bigint, last_load_ts timestamp_ntz"
        )
        self.hours = KeyedTable(
            spark, f"{folder}/hours", schema, ["hour_start", "loaded_by"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(
            truncate_to_hour("load_ts").alias("hour_start"), "loaded_by"
        ).agg(
            count("*").alias("shards_loaded"),
            F.sum("rows_in").alias("rows_in"),
            F.sum("rows_loaded").alias("rows_loaded"),
            F.max("load_ts").alias("last_load_ts"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.write(batch_df, batch_id)


class CustomerLeaderboard(StreamJob):
    """Publishes the highest-spending customers after every batch of a stream of appended facts.

    Revenue is positive, so spend only increases: the new top customers must come from the previous
    leaderboard or the current batch. Other customers need not be read from the state store.
    """

    def __init__(self, spark: SparkSession, folder: str, size: int = TOP_CUSTOMERS):
        super().__init__(spark, folder)
        self.size = size
        schema = "place int, customer string, orders bigint, spend double"
        self.boards = BatchTable(spark, f"{folder}/boards", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return customer_totals(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = batch_df.unionByName(
            self.boards.last_batch(before=batch_id).drop("place")
        )
        totals_df = candidates_df.groupBy("customer").agg(
            F.max("orders").alias("orders"), F.max("spend").alias("spend")
        )
        customer = col("customer")
        entry = struct(-col("spend"), customer.isNull(), customer, "orders", "spend")
        leaderboard_df = highest_spenders(totals_df, self.size).agg(
            sort_array(collect_list(entry)).alias("entries")
        )
        ranked_df = leaderboard_df.select(
            posexplode("entries").alias("index", "entry")
        ).select(
            (col("index") + 1).alias("place"),
            "entry.customer",
            "entry.orders",
            "entry.spend",
        )
        self.boards.write(ranked_df, batch_id)

    def leaders(self) -> DataFrame:
        """Return the latest leaderboard, ordered by rank."""
        return self.boards.last_batch().orderBy("place")

"""Publish orders as a star schema for BI tools: a fact table and one dimension table per surrogate key.

A dimension member is a distinct stored value, including null and the empty string. Members are never
deleted and their keys never change. Dimensions are published before the facts, so referential integrity
holds for any version of the fact table that a reader sees.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnull, lit, posexplode

from shardmill.jobs.publishing import publish, read_published
from shardmill.operators.skew import Lookup, add_row_number
from shardmill.operators.tables import union_by_name
from shardmill.schemas import FACT_COLUMNS, FACTS_DDL, SHARD
from shardmill.sources.scratch import materialize

# Largest dimension first, so that if its join needs a shuffle, hot keys are counted directly on the source scan.
DIMENSIONS = ("customer", "region", "category")

_FACTS = "fact_orders"
_DIMENSION_DDL = "member string, member_key bigint"


def _filter_dimension(members: DataFrame, name: str) -> DataFrame:
    return members.filter(col("dimension_no") == DIMENSIONS.index(name)).drop(
        "dimension_no"
    )


class StarSchema:
    """Manage ``fact_orders``, ``dim_customer``, ``dim_region`` and ``dim_category`` under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def dimension(self, name: str) -> DataFrame:
        """Read a dimension's ``member`` and ``member_key`` columns; empty until it is first published."""
        return read_published(self.spark, self.folder, f"dim_{name}", _DIMENSION_DDL)

    def members(self) -> DataFrame:
        """Union all published dimensions, adding each one's index in ``DIMENSIONS`` as ``dimension_no``."""
        tables = enumerate(map(self.dimension, DIMENSIONS))
        return union_by_name(
            *[table.withColumn("dimension_no", lit(index)) for index, table in tables]
        )

    def facts(self) -> DataFrame:
        """Read the fact table, where surrogate keys such as ``region_key`` replace the dimension columns."""
        schema = FACTS_DDL
        for name in DIMENSIONS:
            schema = schema.replace(f"{name} string", f"{name}_key bigint")
        return read_published(self.spark, self.folder, _FACTS, schema)

    def publish(self, orders: DataFrame, shards: DataFrame | None = None) -> None:
        """Publish ``orders`` as the fact table. Concurrent publishes to the same folder are not supported.

        After a load, pass its ``shards`` for an incremental update: only their orders are read and assigned
        keys, and all other published facts are carried over unchanged.
        """
        unchanged_facts = self.facts().limit(0)
        if shards is not None:
            changed_shards = Lookup(shards.select(SHARD), SHARD)
            orders = changed_shards.matching(orders)
            unchanged_facts = changed_shards.not_matching(self.facts())
        keyed_orders = orders
        used_members = self._extend(orders)
        for name in DIMENSIONS:
            key_lookup = Lookup(
                _filter_dimension(used_members, name).toDF(name, f"{name}_key", "uses"),
                name,
            )
            keyed_orders = key_lookup.attach_by_use(keyed_orders, "uses")
        columns = [
            f"{name}_key" if name in DIMENSIONS else name for name in FACT_COLUMNS
        ]
        publish(
            unchanged_facts.unionByName(keyed_orders.select(*columns)),
            self.folder,
            _FACTS,
        )

    def _extend(self, orders: DataFrame) -> DataFrame:
        """Add new members from ``orders`` to each dimension and publish it. New keys continue from its maximum key.

        ``orders`` is scanned once for all dimensions. Returns the members it references, each with its
        ``dimension_no``, its ``member_key`` and its order count as ``uses``.
        """
        existing = self.members()
        exploded = orders.select(
            posexplode(array(*DIMENSIONS)).alias("dimension_no", "member")
        )
        grouped = union_by_name(existing, exploded.withColumn("uses", lit(1))).groupBy(
            "member", "dimension_no"
        )
        members = grouped.agg(
            F.max("member_key").alias("member_key"), F.sum("uses").alias("uses")
        )
        used_members = materialize(members.dropna(subset="uses"))
        max_keys = dict(existing.groupBy("dimension_no").max("member_key").collect())
        offsets = lit([max_keys.get(index, 0) for index in range(len(DIMENSIONS))])
        numbered = add_row_number(
            used_members.filter(isnull("member_key")),
            ["dimension_no"],
            ["member"],
            "member_key",
        )
        added = materialize(
            numbered.withColumn(
                "member_key", col("member_key") + offsets[col("dimension_no")]
            )
        )
        for name in DIMENSIONS:
            publish(
                _filter_dimension(existing.unionByName(added.drop("uses")), name),
                self.folder,
                f"dim_{name}",
            )
        return used_members.dropna(subset="member_key").unionByName(added)

"""Compare shard versions to derive the latest copies, latest patches, order history and a load's change set.

``copies`` has one row per resent copy of a shard (``resend_id``, ``source_shard``, ``sent_at``,
``received_at``), and ``resent_records`` holds the raw records for each ``resend_id``. A copy may have no
records; records of an unlisted copy are ignored. Copies are ordered by ``sent_at``, then ``resend_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, max_by, min_by, struct, when

from shardmill.operators.cleaning import finish_orders, type_records
from shardmill.operators.dedup import dedup_sort_order, transform_orders
from shardmill.operators.skew import Lookup, OrderedGroups, RunningAggregate
from shardmill.operators.tables import first_row_per_group
from shardmill.operators.validation import validate_rows
from shardmill.schemas import CLEAN_COLUMNS, ORDER_VALUES, SHARD
from shardmill.sources.scratch import materialize


def _latest_first() -> list[Column]:
    return [desc("sent_at"), desc("resend_id")]


def get_latest_copies(copies: DataFrame) -> DataFrame:
    """Return the latest copy of each shard."""
    return first_row_per_group(copies, [SHARD], _latest_first())


def get_latest_patches(copies: DataFrame, resent_records: DataFrame) -> DataFrame:
    """Return the latest valid record per shard and order ID, cleaned and deduplicated, with ``received_at``."""
    valid_df = validate_rows(
        type_records(Lookup(copies, "resend_id").attach(resent_records))
    )
    latest_df = first_row_per_group(
        valid_df, [SHARD, "order_id"], [*_latest_first(), *dedup_sort_order()]
    )
    return finish_orders(latest_df, [SHARD, "received_at"])


def build_order_versions(copies: DataFrame, resent_records: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with one row per run of consecutive copies in which a clean order is unchanged.

    A ``version`` is valid from the ``sent_at`` of its first copy to that of the copy after its last;
    ``valid_to`` is null for the current version. An order that disappears and reappears starts a new version.
    """
    timeline = OrderedGroups.of(
        copies.drop("received_at"), [SHARD], _latest_first()
    ).look_back(
        newer_copies=RunningAggregate.count(),
        next_sent_at=RunningAggregate.min("sent_at"),
    )
    deduplicated_df = Lookup(timeline.rows, "resend_id").attach(
        transform_orders(resent_records, ["resend_id"])
    )

    # Only relative position matters, so the sequence can end at 0 for the latest copy.
    seq_no = -col("newer_copies")
    orders = OrderedGroups.of(
        materialize(deduplicated_df), [SHARD, "order_id"], [seq_no]
    )
    orders = orders.look_back(
        previous=RunningAggregate.max(struct(seq_no.alias("step"), *ORDER_VALUES))
    )
    is_unchanged = col("previous").eqNullSafe(
        struct((seq_no - 1).alias("step"), *ORDER_VALUES)
    )
    new_version_flag = (~is_unchanged).cast("int")
    orders = orders.look_back(runs_before=RunningAggregate.sum(new_version_flag))

    version = (col("runs_before") + new_version_flag).cast("int").alias("version")
    return orders.rows.groupBy(SHARD, *CLEAN_COLUMNS, version).agg(
        min_by("resend_id", seq_no).alias("resend_id"),
        F.min("sent_at").alias("valid_from"),
        max_by("next_sent_at", seq_no).alias("valid_to"),
    )


def compute_change_set(
    orders: DataFrame, records: DataFrame, shards: DataFrame
) -> DataFrame:
    """Return the orders that loading ``records`` for ``shards`` would insert, update or delete."""
    selected_shards = Lookup(shards.select(SHARD), SHARD)
    keys = [SHARD, "order_id"]
    values = struct(*ORDER_VALUES, "revenue")
    existing_df = first_row_per_group(
        selected_shards.matching(orders), keys, dedup_sort_order("revenue")
    )
    incoming_df = transform_orders(selected_shards.matching(records))
    joined_df = existing_df.select(*keys, values.alias("old")).join(
        incoming_df.select(*keys, values.alias("new")), keys, "full"
    )

    old, new = col("old"), col("new")
    changed_columns = concat_ws(
        ",", *[when(~old[name].eqNullSafe(new[name]), name) for name in ORDER_VALUES]
    )
    change_type = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(changed_columns != "", "update")
    )
    return joined_df.filter(change_type.isNotNull()).select(
        *keys,
        change_type.alias("change"),
        when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
            "changed_columns"
        ),
        old["revenue"].alias("old_revenue"),
        new["revenue"].alias("new_revenue"),
    )

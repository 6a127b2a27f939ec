"""Deduplicate records by order id, keeping the earliest and breaking ties on the remaining fields.

Because the tie-breaker covers every field, the result never depends on row order or partitioning.
Validation runs first, so an invalid record never replaces a valid one. The deduplication ``scope``
is normally the shard: an id that is valid in two shards is retained in both.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit, struct

from shardmill.functions.measures import nulls_last_key
from shardmill.operators.cleaning import (
    DEFAULT_CURRENCY,
    derive_revenue,
    finish_orders,
    type_records,
)
from shardmill.operators.skew import OrderedGroups, RunningAggregate, add_row_number
from shardmill.operators.tables import aggregate_first, first_row_per_group
from shardmill.operators.validation import validate_rows
from shardmill.schemas import FACT_COLUMNS, ORDER_VALUES, SHARD
from shardmill.sources.scratch import materialize


def dedup_sort_order(*tie_breakers: str) -> list[Column]:
    """Sort ascending with nulls last by date, then the other order values, then ``tie_breakers``."""
    return [asc_nulls_last(name) for name in (*ORDER_VALUES, *tie_breakers)]


def dedup_keep_earliest(
    valid_df: DataFrame, scope: Sequence[str] = (SHARD,), ties: Sequence[str] = ()
) -> DataFrame:
    """Return the earliest full record per order id within ``scope``; ``ties`` lists extra tie-breaker columns."""
    return first_row_per_group(valid_df, [*scope, "order_id"], dedup_sort_order(*ties))


def transform_orders(records: DataFrame, scope: Sequence[str] = (SHARD,)) -> DataFrame:
    """Build clean orders from raw text records: parse, validate, deduplicate by id and ``scope``, and add revenue."""
    return (
        records.transform(type_records)
        .transform(validate_rows)
        .transform(dedup_keep_earliest, scope)
        .transform(finish_orders, scope)
    )


def rank_within_key(valid_df: DataFrame) -> DataFrame:
    """Add the row number ``rn`` per shard and id, breaking ties on ``row_no``. Deduplication retains row 1."""
    return add_row_number(
        materialize(valid_df), [SHARD, "order_id"], dedup_sort_order("row_no"), "rn"
    )


def dropped_duplicates(records: DataFrame) -> DataFrame:
    """Return the valid raw records that deduplication drops, each paired with the retained record.

    ``conflicting`` is true if their cleaned values differ, and false for exact duplicates.
    """
    valid_df = materialize(derive_revenue(validate_rows(type_records(records))))
    current = nulls_last_key([*ORDER_VALUES, "row_no", "revenue"])
    retained = col("kept")
    ranked = OrderedGroups.of(
        valid_df, [SHARD, "order_id"], dedup_sort_order("row_no")
    ).look_back(
        records_before=RunningAggregate.count(), kept=RunningAggregate.min(current)
    )

    def normalize_values(record: Column) -> Column:
        values = struct(*[record[name].alias(name) for name in ORDER_VALUES])
        return values.withField(
            "currency", coalesce(record["currency"], lit(DEFAULT_CURRENCY))
        )

    return ranked.rows.filter(col("records_before") > 0).select(
        SHARD,
        "row_no",
        "order_id",
        (col("records_before") + 1).alias("dupe_no"),
        retained["row_no"].alias("kept_row_no"),
        (normalize_values(current) != normalize_values(retained)).alias("conflicting"),
        "revenue",
        retained["revenue"].alias("kept_revenue"),
    )


def dedup_across_shards(orders: DataFrame) -> DataFrame:
    """Return one full fact row per order id across all shards, with the duplicate count in ``rows_dropped``."""
    return aggregate_first(
        orders, ["order_id"], FACT_COLUMNS[1:], rows_dropped=count("*") - 1
    )

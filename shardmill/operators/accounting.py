"""Prepare the output of a load: the fact rows, and audit rows that account for every record."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when, zeroifnull

from shardmill.operators.cleaning import finish_orders, type_records
from shardmill.operators.skew import (
    Lookup,
    repartition_by_row_count,
    split_skewed_groups,
)
from shardmill.operators.tables import aggregate_first, cluster_by_shard
from shardmill.operators.validation import is_valid
from shardmill.schemas import (
    AUDIT_COLUMNS,
    AUDIT_COUNTS,
    FACT_COLUMNS,
    ORDER_VALUES,
    PROVENANCE_COLUMNS,
    SHARD,
)
from shardmill.sources.scratch import scratch_table


class PreparedLoad(NamedTuple):
    """New fact rows and one audit row per shard. ``is_clustered`` is true if the facts are clustered by shard."""

    orders: DataFrame
    audit: DataFrame
    is_empty: bool
    is_clustered: bool = False


def _with_valid_id(records: DataFrame) -> DataFrame:
    """Parse raw records and set the id of invalid ones to null, so a shard's rejected records form one group."""
    return type_records(records).withColumn(
        "order_id", when(is_valid(), col("order_id"))
    )


def _count_outcomes(groups: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the ``records`` counts per shard and valid id into per-shard audit counts."""
    counts = groups.groupBy(SHARD).agg(
        F.sum("records").alias("rows_in"),
        F.sum(when(col("order_id").isNotNull(), col("records")).otherwise(0)).alias(
            "rows_valid"
        ),
        count("order_id").alias("rows_loaded"),
        *extra_aggs,
    )
    return counts.withColumns(
        {
            "rows_rejected": col("rows_in") - col("rows_valid"),
            "rows_dupe": col("rows_valid") - col("rows_loaded"),
        }
    )


def compute_audit_counts(records: DataFrame) -> DataFrame:
    """Count the input, valid, loaded, rejected and duplicate records per shard.

    Use this when only the counts are needed: it shuffles just shard names and ids.
    """
    groups = (
        _with_valid_id(records)
        .groupBy(SHARD, "order_id")
        .agg(count("*").alias("records"))
    )
    return _count_outcomes(groups)


def _with_counts(shards: DataFrame, counts: DataFrame) -> DataFrame:
    return shards.join(counts, SHARD, "left").fillna(0, AUDIT_COUNTS)


def build_audit_rows(counts: DataFrame, shards: DataFrame) -> DataFrame:
    """Build one audit row per shard of a load. All four counts are 0 for a shard without records."""
    return _with_counts(shards, counts).select(*AUDIT_COLUMNS)


def add_provenance(clean_orders: DataFrame, shards: Lookup) -> DataFrame:
    """Build fact rows from clean orders by adding their shard's ``loaded_by`` and ``load_ts``."""
    return shards.attach(clean_orders).select(*FACT_COLUMNS)


def _deduplicate_orders(typed_records: DataFrame) -> DataFrame:
    is_truncated = (
        col("cut_short") if "cut_short" in typed_records.columns else lit(False)
    )
    return aggregate_first(
        typed_records,
        [SHARD, "order_id"],
        ORDER_VALUES,
        records=count("*"),
        cut_short=bool_or(is_truncated),
    )


def _deduplicate_and_cluster(records: DataFrame, sizes: DataFrame | None) -> DataFrame:
    """Deduplicate each non-skewed shard in one task. Skewed shards are partitioned by id, then clustered."""
    non_skewed, skewed, non_skewed_count = split_skewed_groups(
        records, SHARD, sizes=sizes
    )
    clustered = repartition_by_row_count(
        _with_valid_id(non_skewed), non_skewed_count, SHARD
    )
    return _deduplicate_orders(clustered).unionByName(
        cluster_by_shard(_deduplicate_orders(_with_valid_id(skewed)))
    )


@contextmanager
def prepare_load(
    records: DataFrame,
    shards: DataFrame,
    read_once: bool = False,
    sizes: DataFrame | None = None,
) -> Iterator[PreparedLoad]:
    """Clean, validate, deduplicate and count the raw records of ``shards``, ignoring all other records.

    ``shards`` provides each shard's ``loaded_by`` and ``load_ts``. A shard is excluded if any of its
    rows has the optional column ``cut_short`` set. The orders can be read until the context exits.

    A single aggregation returns each retained record along with its group's record count, so the input
    is parsed once and shuffled once for both tables. The result is staged, because a file is only known
    to be complete after it has been fully read.

    Shard sizes are computed up front, so the same shuffle can also cluster the orders for the store.
    ``read_once`` skips that step, for input that is expensive to read or may change. In that case, as in any
    skewed shard, duplicates of a placeholder id are combined before the shuffle. Pass the shards'
    ``group_sizes`` as ``sizes`` if known.
    """
    groups = (
        _deduplicate_orders(_with_valid_id(records))
        if read_once
        else _deduplicate_and_cluster(records, sizes)
    )
    with scratch_table(groups, "load") as staged:
        counts = _count_outcomes(staged, bool_or("cut_short").alias("cut_short"))
        shard_counts = _with_counts(shards.select(*PROVENANCE_COLUMNS), counts)
        audit = Lookup(
            shard_counts.filter("cut_short IS NOT TRUE").select(*AUDIT_COLUMNS), SHARD
        )
        orders = add_provenance(finish_orders(staged.dropna(subset="order_id")), audit)
        yield PreparedLoad(
            orders, audit.table, audit.is_empty, is_clustered=not read_once
        )


def loader_totals(outcomes: DataFrame) -> DataFrame:
    """Return the rows loaded and shards attempted per loader in one run. A failed shard adds no rows."""
    return outcomes.groupBy("loaded_by").agg(
        F.sum(zeroifnull("rows_loaded")).alias("rows_loaded"),
        count("*").alias("shards"),
    )

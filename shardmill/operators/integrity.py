"""Integrity checks on a loaded store: reconcile facts with the audit table and find missing or duplicate orders."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_max,
    array_min,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    length,
    lit,
    rtrim,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    try_divide,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from shardmill.functions.measures import orders_and_revenue, timestamp_literal
from shardmill.operators.quantiles import medians
from shardmill.operators.skew import Lookup, OrderedGroups, RunningAggregate
from shardmill.operators.tables import union_by_name
from shardmill.schemas import AUDIT_COUNTS, ORDER_VALUES, SHARD
from shardmill.sources.scratch import materialize

# Longer digit sequences can overflow a 64-bit integer and are not treated as order numbers.
_MAX_DIGITS = 18
# Order numbers are processed in blocks of 2 ** _BLOCK_BITS consecutive values.
_BLOCK_BITS = 12


def shard_totals(orders: DataFrame, audit: DataFrame) -> DataFrame:
    """Return fact and audit totals for each shard in either table. Missing counts and sums default to 0."""
    fact_totals = orders.groupBy(SHARD).agg(
        *orders_and_revenue(),
        F.min("loaded_by").alias("fact_loader"),
        F.max("load_ts").alias("last_fact_ts"),
    )
    audit_totals = audit.groupBy(SHARD).agg(
        count("*").alias("audit_rows"),
        *[F.sum(name).alias(name) for name in AUDIT_COUNTS],
        F.min("loaded_by").alias("audit_loader"),
        F.max("load_ts").alias("last_audit_ts"),
    )
    return fact_totals.join(audit_totals, SHARD, "full").fillna(0)


def shard_versions(
    orders: DataFrame, audit: DataFrame, run_time: datetime
) -> DataFrame:
    """Return each shard's totals, and whether its rows in both tables are from the run at ``run_time``.

    ``version`` is ``new`` if all rows are from that run, ``old`` if none are, and ``mixed`` otherwise.
    """
    rows = union_by_name(
        orders.select(SHARD, "load_ts", "revenue"),
        audit.select(SHARD, "load_ts", "rows_loaded"),
    )
    is_new = col("load_ts") == timestamp_literal(run_time)
    return rows.groupBy(SHARD).agg(
        when(bool_and(is_new), "new")
        .when(bool_or(is_new), "mixed")
        .otherwise("old")
        .alias("version"),
        count("revenue").alias("orders"),
        zeroifnull(F.sum("revenue")).alias("revenue"),
        count("rows_loaded").alias("audit_rows"),
        zeroifnull(F.sum("rows_loaded")).alias("rows_loaded"),
    )


def is_duplicate_load() -> Column:
    """Return whether a shard from ``audit_reconciliation`` was loaded into either table more than once."""
    return (col("audit_rows") > 1) | (col("orders") > col("distinct_ids"))


def audit_reconciliation(orders: DataFrame, audit: DataFrame) -> DataFrame:
    """Reconcile each shard's facts with its latest audit row; ``status`` reports the first failed check."""
    fact_totals = orders.groupBy(SHARD).agg(
        count("*").alias("orders"),
        count_distinct("order_id").alias("distinct_ids"),
        F.max("load_ts").alias("last_fact_ts"),
    )
    latest_audit = audit.groupBy(SHARD).agg(
        count("*").alias("audit_rows"),
        F.max(struct("load_ts", "rows_loaded")).alias("latest"),
    )
    actual_count = col("orders")
    expected_count = col("latest.rows_loaded")
    status = (
        when(col("audit_rows") == 0, "no_audit")
        .when(is_duplicate_load(), "doubled")
        .when((actual_count == 0) & (expected_count != 0), "facts_missing")
        .when(actual_count != expected_count, "count_differs")
        .when(col("last_fact_ts") > col("latest.load_ts"), "audit_stale")
        .otherwise("ok")
    )
    joined = fact_totals.join(latest_audit, SHARD, "full").fillna(0)
    return joined.select(
        SHARD,
        actual_count,
        "distinct_ids",
        "audit_rows",
        expected_count,
        status.alias("status"),
    )


def cross_shard_duplicates(orders: DataFrame) -> DataFrame:
    """Return order ids that appear in multiple shards. ``variants`` is 1 if all of an id's rows have equal values."""
    per_shard = orders.groupBy("order_id", SHARD).agg(*orders_and_revenue())
    per_id = per_shard.groupBy("order_id").agg(
        count("*").alias("shards"),
        F.min(SHARD).alias("first_shard"),
        F.max(SHARD).alias("last_shard"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    # Few ids span multiple shards, so filter to those before shuffling the wide value columns.
    duplicates = Lookup(per_id.filter(col("shards") > 1), "order_id")
    variants = (
        duplicates.matching(orders)
        .select("order_id", *ORDER_VALUES)
        .distinct()
        .groupBy("order_id")
        .count()
    )
    return duplicates.table.join(
        variants.withColumnRenamed("count", "variants"), "order_id"
    ).select(
        "order_id",
        "shards",
        "first_shard",
        "last_shard",
        "orders",
        "variants",
        "revenue",
    )


def _missing_range(before: Column, after: Column) -> Column:
    """Return the range strictly between ``before`` and ``after``, or null if they are consecutive."""
    bounds = struct(
        (before + 1).alias("first_missing"), (after - 1).alias("last_missing")
    )
    return when(after - before > 1, bounds)


def order_number_gaps(orders: DataFrame) -> DataFrame:
    """Return the ranges of missing order numbers between existing ones, per series.

    An id's number is its trailing digits and its series is the uppercased prefix. Nearly all ids
    share one series, so gaps are first found within bounded blocks of numbers, and only the
    block boundaries are sorted.
    """
    prefix = rtrim("order_id", lit("0123456789"))
    ids = orders.select(
        upper(prefix).alias("series"),
        substr("order_id", length(prefix) + 1).alias("digits"),
    )
    order_number = col("digits").try_cast("long")
    numbers = col("present")
    blocks = materialize(
        ids.filter(length("digits").between(1, _MAX_DIGITS))
        .groupBy("series", shiftright(order_number, _BLOCK_BITS))
        .agg(sort_array(collect_set(order_number)).alias("present"))
        .select(
            "series",
            array_min(numbers).alias("lowest"),
            array_max(numbers).alias("highest"),
            array_compact(
                zip_with(numbers, F.slice(numbers, 2, size(numbers)), _missing_range)
            ).alias("inside"),
        )
    )
    ordered = (
        OrderedGroups.of(blocks, ["series"], ["lowest"])
        .look_back(before=RunningAggregate.max("highest"))
        .rows
    )
    gaps = array_compact(
        array_append("inside", _missing_range(col("before"), col("lowest")))
    )
    return ordered.select("series", inline(gaps)).withColumn(
        "missing_orders", col("last_missing") - col("first_missing") + 1
    )


def shard_quality_outliers(audit: DataFrame, mad_threshold: float = 5) -> DataFrame:
    """Flag shards with an unusually high rate of rejected or duplicate records.

    A rate is an outlier if it is more than ``mad_threshold`` median absolute deviations (``mad``)
    above the median. This measure of spread is robust to the outliers themselves.
    """
    shard_rates = audit.groupBy(SHARD).agg(
        try_divide(F.sum("rows_rejected"), F.sum("rows_in")).alias("rejected"),
        try_divide(F.sum("rows_dupe"), F.sum("rows_in")).alias("dupe"),
    )
    rates = materialize(
        shard_rates.unpivot(SHARD, ["rejected", "dupe"], "measure", "rate").dropna(
            subset="rate"
        )
    )
    deviation = col("rate") - col("median_rate")
    with_median = Lookup(
        medians(rates, ["measure"], "rate", "median_rate"), "measure"
    ).attach(rates)
    mad_by_measure = medians(
        with_median.withColumn("distance", F.abs(deviation)),
        ["measure"],
        "distance",
        "mad",
    )
    is_outlier = deviation > mad_threshold * col("mad")
    return (
        Lookup(mad_by_measure, "measure")
        .attach(with_median)
        .withColumn("outlier", is_outlier)
    )

"""Tests that skew-aware joins and running aggregates match standard results and spread hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    median,
    spark_partition_id,
    when,
    zeroifnull,
)

from shardmill.operators.quantiles import medians
from shardmill.operators.skew import (
    Lookup,
    OrderedGroups,
    RunningAggregate,
    add_row_number,
)
from tests.support import (
    assert_same_rows,
    assert_survives_lost_shuffle_files,
    collect_sorted_rows,
    settings,
    table,
)

ROW_COUNT = 900


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have the key ``hot`` and a sixth have a null key."""
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 6 != 1, (col("id") % 100).cast("string")
    )
    return spark.range(0, ROW_COUNT, 1, 6).select(
        "id", key.alias("key"), (col("id") * 37 % 11).alias("value")
    )


@pytest.mark.usefixtures("either_size")
def test_lookups_match_standard_joins(spark, skewed):
    labels = {"hot": "a", None: "b", "5": "c", "unused": "d"}
    lookup = Lookup(table(spark, "key string, label string", labels.items()), "key")
    rows = collect_sorted_rows(skewed)
    assert collect_sorted_rows(lookup.attach(skewed, "left")) == [
        (*row, labels.get(row[1])) for row in rows
    ]
    assert collect_sorted_rows(lookup.attach(skewed)) == [
        (*row, labels[row[1]]) for row in rows if row[1] in labels
    ]
    assert collect_sorted_rows(lookup.matching(skewed)) == [
        row for row in rows if row[1] in labels
    ]
    assert collect_sorted_rows(lookup.not_matching(skewed)) == [
        row for row in rows if row[1] not in labels
    ]


@pytest.mark.usefixtures("as_if_large")
def test_large_lookup_avoids_broadcast_and_salts_hot_key(spark, skewed):
    with settings(
        spark, {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": False}
    ):
        joined_df = Lookup(
            table(spark, "key string, label string", [("hot", "a")]), "key"
        ).attach(skewed)
        partition_sizes = collect_sorted_rows(
            joined_df.groupBy(spark_partition_id().alias("task")).count(), "count"
        )
        assert (
            "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
        )
    assert max(partition_sizes)[0] <= ROW_COUNT / 3 / 2


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, keys):
    order_by = [desc("value"), "id"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumns(
        {
            "total": zeroifnull(F.sum("value").over(preceding_window)),
            "lowest": F.min("id").over(preceding_window),
            "highest": F.max("id").over(preceding_window),
        }
    )
    groups = OrderedGroups.of(skewed, keys, order_by).look_back(
        total=RunningAggregate.sum("value"), lowest=RunningAggregate.min("id")
    )
    assert_same_rows(
        groups.look_back(highest=RunningAggregate.max("id")).rows, expected_df
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_group_is_split_into_small_chunks(skewed):
    groups = OrderedGroups.of(skewed, ["key"], ["id"])
    assert groups.whole.filter("key = 'hot' OR key IS NULL").isEmpty()
    assert (
        max(collect_sorted_rows(groups.pieces.groupBy("_piece").count(), "count"))[0]
        <= 40
    )


@pytest.mark.usefixtures("as_if_large")
def test_identical_rows_get_distinct_row_numbers(spark):
    duplicates_df = spark.range(0, 200, 1, 4).select(
        lit("a").alias("key"), lit(1).alias("value")
    )
    assert collect_sorted_rows(
        add_row_number(duplicates_df, ["key"], ["value"], "number"), "number"
    ) == [(n,) for n in range(1, 201)]


@pytest.mark.usefixtures("as_if_large")
def test_salting_and_chunking_are_deterministic_across_task_retries(spark, skewed):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 4,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        numbered_df = add_row_number(skewed, ["key"], ["value", "id"], "number")
        joined_df = Lookup(
            table(spark, "key string, label string", [("hot", "a")]), "key"
        ).attach(numbered_df, "left")
        assert_survives_lost_shuffle_files(joined_df.repartition("id"))


@pytest.mark.usefixtures("either_size")
def test_medians_match_builtin_median(skewed):
    expected_df = skewed.groupBy("key").agg(median("id").alias("middle"))
    assert_same_rows(medians(skewed, ["key"], "id", "middle"), expected_df)

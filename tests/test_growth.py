"""Scalability tests: task count may grow with the input, but task size and shuffle amplification must not."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, rpad, xxhash64

from shardmill import Store, load_records
from shardmill.jobs.star_schema import StarSchema
from shardmill.operators import profiling, trends
from shardmill.operators.skew import BROADCAST_BYTES_SETTING, PIECE_ROWS_SETTING
from shardmill.operators.tables import top_n_per_group
from tests.support import (
    assert_same_rows,
    fact,
    facts,
    record,
    records,
    collect_sorted_rows,
    settings,
    stages_run,
    create_manifest,
)

SMALL_TASK_SETTINGS = {"spark.shardmill.taskRows": 400}


def _get_max_shuffle_tasks(stages) -> int:
    """Return the highest task count among stages that read shuffle data."""
    return max(stage.numTasks() for stage in stages if stage.shuffleReadRecords())


def _count_shuffled_rows(stages) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)


def _create_distinct_records(spark, num_rows: int, shards: int):
    rows = [
        record(str(i), customer=f"C{i}", source_shard=f"s{i % shards}")
        for i in range(num_rows)
    ]
    return records(spark, rows)


def test_revenue_cube_task_count_scales_linearly_with_input(spark):
    def count_tasks(num_rows: int) -> int:
        orders_df = facts(
            spark,
            [fact(customer=f"C{i // 3}", region=f"R{i % 2}") for i in range(num_rows)],
        )
        with settings(spark, SMALL_TASK_SETTINGS), stages_run(spark) as stages:
            cube = trends.revenue_cube(orders_df).toArrow()
        assert_same_rows(cube, trends.revenue_cube(orders_df))
        assert set(cube["customers"].to_pylist()) == {num_rows // 3}
        return _get_max_shuffle_tasks(stages)

    assert (count_tasks(300), count_tasks(900)) == (6, 18)


def test_column_profile_uses_small_tasks_and_shuffles_rows_not_individual_values(spark):
    raw_df = _create_distinct_records(spark, 1000, shards=20)
    with settings(spark, SMALL_TASK_SETTINGS), stages_run(spark) as stages:
        assert len(profiling.column_profile(raw_df).collect()) == 160
    assert _get_max_shuffle_tasks(stages) >= 5 and _count_shuffled_rows(stages) < 1200


def test_splitting_skewed_shard_does_not_change_profile(spark):
    names = ["b", "a", " a", " ", None, "a", "b", "é😀x"]
    raw_df = records(
        spark,
        [record(customer=name, source_shard="large") for name in names * 30]
        + [record(region=None)],
    )
    with settings(spark, {**SMALL_TASK_SETTINGS, PIECE_ROWS_SETTING: 20}):
        profile_df = profiling.column_profile(raw_df)
    assert collect_sorted_rows(profile_df.filter("column_name = 'customer'")) == [
        ("large", "customer", 240, 30, 30, 30, 5, 3, "a", 60),
        ("orders_shard_1.csv", "customer", 1, 0, 0, 0, 1, 2, "C1", 1),
    ]
    assert_same_rows(profile_df, profiling.column_profile(raw_df))


def test_sampling_peak_memory_does_not_grow_with_input(spark):
    def measure_peak_memory(num_rows: int) -> int:
        columns = [lit(value).alias(name) for name, value in record().items()]
        raw_df = spark.range(0, num_rows, 1, 1).select(
            col("id").alias("row_no"), *columns
        )
        padded_df = raw_df.withColumn(
            "customer", rpad(col("row_no").cast("string"), 4000, "x")
        )
        with stages_run(spark) as stages:
            assert len(profiling.sample_records(padded_df).collect()) == 20
        return max(stage.peakExecutionMemory() for stage in stages)

    assert measure_peak_memory(60_000) < 1.2 * measure_peak_memory(600)


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("size", [0, 3, 20])
def test_sampling_selects_lowest_hashes_in_large_and_small_groups(spark, size):
    rows = [
        record(source_shard=f"s{i.bit_length()}", quantity=str(i % 50))
        for i in range(1000)
    ]
    raw_df = records(spark, [*rows, record(source_shard=None)])
    with_duplicates_df = raw_df.union(raw_df.filter("row_no % 3 = 0"))
    row_hash = xxhash64(lit(7), "source_shard", "row_no")
    flagged_df = with_duplicates_df.withColumn("is_valid", col("quantity") != "0")
    sample_df = profiling.sample_records(with_duplicates_df, size, seed=7)
    assert_same_rows(
        sample_df,
        top_n_per_group(
            flagged_df, ["source_shard", "is_valid"], [row_hash], size
        ).select(*sample_df.columns),
    )


def test_load_shuffles_once_and_purge_avoids_shuffle_keeping_each_shard_in_one_file(
    spark, store
):
    def list_shards_in_files() -> list[str]:
        tables = map(pq.read_table, Path(store.root, "orders").rglob("*.parquet"))
        return sorted(
            shard
            for table in tables
            for shard in table["source_shard"].unique().to_pylist()
        )

    shards = [f"s{i}" for i in range(10)]
    with settings(spark, SMALL_TASK_SETTINGS), stages_run(spark) as load_stages:
        load_records(
            store,
            _create_distinct_records(spark, 3000, len(shards)),
            create_manifest(spark, *shards),
        )
    assert list_shards_in_files() == shards
    store.delete(create_manifest(spark, "s0"))
    with stages_run(spark) as purge_stages:
        store.purge()
    assert (
        list_shards_in_files() == shards[1:] and store.snapshot().orders.count() == 2700
    )
    assert (
        _count_shuffled_rows(load_stages) < 3300
        and _count_shuffled_rows(purge_stages) < 300
    )


def test_splitting_skewed_shard_does_not_change_load_result(spark, store, tmp_path):
    rows = [
        record(str(i % 3), source_shard="large", quantity=str(i % 7))
        for i in range(2000)
    ]
    raw_df = records(spark, [*rows, record(source_shard="small")])
    manifest_df = create_manifest(spark, "large", "small")
    baseline_store = Store(spark, str(tmp_path / "whole"))
    expected_audit = load_records(baseline_store, raw_df, manifest_df)
    with settings(spark, {PIECE_ROWS_SETTING: 20}), stages_run(spark) as stages:
        assert_same_rows(load_records(store, raw_df, manifest_df), expected_audit)
    assert_same_rows(store.snapshot().orders, baseline_store.snapshot().orders)
    assert _count_shuffled_rows(stages) < 200


@pytest.mark.parametrize("without_customer", [1, 500])
def test_dimension_too_large_to_broadcast_shuffles_only_facts_with_rare_keys(
    spark, tmp_path, without_customer
):
    names = [
        *["often", ""] * 2000,
        *[f"rare{i}" for i in range(100)],
        *[None] * without_customer,
    ]
    orders_df = facts(
        spark, [fact(str(i), customer=name) for i, name in enumerate(names)]
    )
    star = StarSchema(spark, str(tmp_path))
    broadcast_conf = {
        BROADCAST_BYTES_SETTING: 1000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, broadcast_conf), stages_run(spark) as stages:
        star.publish(orders_df)
    members = dict(
        collect_sorted_rows(star.dimension("customer"), "member_key", "member")
    )
    published = [
        (order_id, members[key])
        for order_id, key in collect_sorted_rows(
            star.facts(), "order_id", "customer_key"
        )
    ]
    assert published == collect_sorted_rows(orders_df, "order_id", "customer")
    assert _count_shuffled_rows(stages) < 1500

"""Tests for the number of input scans per job, and that scan optimizations preserve results."""

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from shardmill import load_records
from shardmill.jobs.loading import load_concurrently, prepare_records
from shardmill.jobs.star_schema import DIMENSIONS, StarSchema
from shardmill.operators.skew import (
    BROADCAST_BYTES_SETTING,
    PIECE_ROWS_SETTING,
    Lookup,
    split_skewed_groups,
)
from shardmill.plans import loads
from shardmill.schemas import AUDIT_COUNTS
from shardmill.sources.dataset import Dataset
from tests.odd_dataset import write_dataset
from tests.support import (
    RUN_TIME,
    fact,
    facts,
    record,
    records,
    collect_sorted_rows,
    count_scanned_rows,
    settings,
    stages_run,
    create_manifest,
)

RECORD_COUNT = 6000
SHARDS = [f"orders_shard_{number}.csv" for number in range(6)]
# Synthetic edge cases: a duplicate ID, null and empty fields, and a record with a null shard.
EDGE_CASE_RECORDS = [
    *[record("A", source_shard=SHARDS[0])] * 2,
    record("B", source_shard=SHARDS[0], customer=None, region=""),
    record(None, source_shard=SHARDS[0]),
    record("", source_shard=SHARDS[1], quantity=None),
    record("C", source_shard=None),
]


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    """Create a dataset with an empty store and valid, distinct records in the landing folder."""
    rows = [
        {"row_no": i, **record(str(i), source_shard=SHARDS[i % len(SHARDS)])}
        for i in range(RECORD_COUNT)
    ]
    tables = {
        "raw_orders": rows,
        "shard_files": [(shard, RUN_TIME) for shard in SHARDS],
    }
    return write_dataset(tmp_path_factory.mktemp("landing"), tables)


def _count_input_rows(stages) -> int:
    return sum(stage.inputRecords() for stage in stages)


def test_full_refresh_after_load_reuses_cleaned_records(spark, landing):
    with stages_run(spark) as stages:
        order_counts = collect_sorted_rows(
            loads.purge_superseded_rows(spark, landing), "stage", "orders"
        )
    assert (
        sum(count for stage, count in order_counts if stage == "fresh") == RECORD_COUNT
    )
    assert sum(stage.shuffleWriteRecords() >= RECORD_COUNT for stage in stages) == 1


@pytest.mark.usefixtures("either_size")
def test_prepared_edge_case_records_load_consistently(spark, store):
    raw_df = records(spark, EDGE_CASE_RECORDS)
    manifest_df = create_manifest(spark, *SHARDS[:3])
    expected_audit = [
        (SHARDS[0], 4, 2, 1, 1),
        (SHARDS[1], 1, 0, 1, 0),
        (SHARDS[2], 0, 0, 0, 0),
    ]
    store.append(
        orders=facts(
            spark,
            [fact("other", source_shard="other"), fact("old", source_shard=SHARDS[2])],
        )
    )
    with prepare_records(raw_df, manifest_df) as prepared:
        for full_refresh, retained_rows in ((False, [("other", "C1")]), (True, [])):
            load_records(store, raw_df, manifest_df, full_refresh, prepared)
            store.purge()
            snapshot = store.snapshot()
            assert collect_sorted_rows(snapshot.orders, "order_id", "customer") == [
                ("A", "C1"),
                ("B", None),
                *retained_rows,
            ]
            assert (
                collect_sorted_rows(snapshot.audit, "source_shard", *AUDIT_COUNTS)
                == expected_audit
            )


def test_star_schema_scans_orders_once_for_dimensions_and_once_for_facts(
    spark, store, tmp_path
):
    orders_df = store.append(
        orders=facts(spark, [fact(str(i)) for i in range(RECORD_COUNT)])
    ).orders
    with stages_run(spark) as stages:
        StarSchema(spark, str(tmp_path / "star")).publish(orders_df)
    assert _count_input_rows(stages) // RECORD_COUNT == 2


def test_dimension_totals_scan_facts_once(spark, landing):
    totals_df = loads.publish_star_schema(spark, landing)
    assert count_scanned_rows(totals_df) // RECORD_COUNT == 1
    assert collect_sorted_rows(totals_df, "dimension", "orders") == [
        (name, RECORD_COUNT) for name in sorted(DIMENSIONS)
    ]


@pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_BYTES_SETTING: 0, PIECE_ROWS_SETTING: 2}]
)
def test_null_empty_and_shared_members_get_surrogate_keys_per_dimension(
    spark, tmp_path, limits
):
    star = StarSchema(spark, str(tmp_path))
    initial_rows = [
        fact(customer=name, region=name, category=None, source_shard=None)
        for name in ("x", "x", "", None)
    ]
    new_rows = [fact(customer="a", region="x", category="x", source_shard="new")]
    with settings(spark, limits):
        star.publish(facts(spark, initial_rows))
        star.publish(facts(spark, new_rows), create_manifest(spark, "new"))
    assert dict(collect_sorted_rows(star.dimension("customer"))) == {
        None: 1,
        "": 2,
        "x": 3,
        "a": 4,
    }
    assert dict(collect_sorted_rows(star.dimension("region"))) == {
        None: 1,
        "": 2,
        "x": 3,
    }
    assert dict(collect_sorted_rows(star.dimension("category"))) == {None: 1, "x": 2}
    keys = collect_sorted_rows(
        star.facts(), "customer_key", "region_key", "category_key"
    )
    assert keys == [(1, 1, 1), (2, 2, 1), (3, 3, 1), (3, 3, 1), (4, 3, 2)]


@pytest.mark.parametrize(("piece_rows", "passes"), [(50_000, 2), (20, 3)])
def test_rare_keys_skip_skew_detection_when_usage_counts_rule_out_skew(
    spark, store, piece_rows, passes
):
    names = [*["often"] * RECORD_COUNT, *[f"rare{i}" for i in range(100)], None]
    orders_df = store.append(
        orders=facts(spark, [fact(customer=name) for name in names])
    ).orders
    counts_df = orders_df.groupBy("customer").count()
    lookup = Lookup(counts_df.withColumn("found", counts_df.customer), "customer")
    with settings(
        spark, {BROADCAST_BYTES_SETTING: 1000, PIECE_ROWS_SETTING: piece_rows}
    ), stages_run(spark) as stages:
        actual = collect_sorted_rows(
            lookup.attach_by_use(orders_df, "count"), "customer", "found"
        )
    assert actual == [
        (name, name) for (name,) in collect_sorted_rows(orders_df, "customer")
    ]
    assert _count_input_rows(stages) // len(names) == passes


def test_incremental_read_skips_loads_in_base_snapshot(spark, store):
    store.append(
        orders=facts(spark, [fact("old", source_shard=shard) for shard in "abc"])
    )
    base_snapshot = store.snapshot()
    assert store.snapshot().since(base_snapshot).orders.isEmpty()
    for order_id in ("newer", "newest"):
        store.replace(
            create_manifest(spark, "a", "b"),
            orders=facts(spark, [fact(order_id, source_shard="a")]),
        )
    store.compact()
    changed_df = store.snapshot().since(base_snapshot).orders
    assert (
        collect_sorted_rows(changed_df, "source_shard", "order_id") == [("a", "newest")]
        and count_scanned_rows(changed_df) == 1
    )


@pytest.mark.parametrize("loaders", [1, 3])
def test_loaders_share_one_count_then_scan_input_once_each(
    spark, store, landing, loaders
):
    dataset = Dataset(spark, landing)
    # With one order ID per shard, almost nothing is staged, so the rows read reflect input scans.
    raw_df = dataset.records.withColumn("order_id", lit("A"))
    with stages_run(spark) as stages:
        audit_df = load_concurrently(store, raw_df, dataset.listing, loaders)
    assert collect_sorted_rows(audit_df, "rows_in", "rows_loaded") == [
        (RECORD_COUNT // len(SHARDS), 1)
    ] * len(SHARDS)
    assert _count_input_rows(stages) // RECORD_COUNT == 1 + loaders


def test_skewed_shard_scan_skips_files_of_other_shards(spark, tmp_path):
    raw_path = str(tmp_path / "raw")
    for shard, count in (("large", 50), ("small", 5), (None, 3)):
        records(spark, [record(source_shard=shard)] * count).write.parquet(
            raw_path, mode="append"
        )
    with settings(spark, {PIECE_ROWS_SETTING: 20}):
        non_skewed_df, skewed_df = split_skewed_groups(
            spark.read.parquet(raw_path), "source_shard"
        )[:2]
    assert (count_scanned_rows(non_skewed_df), count_scanned_rows(skewed_df)) == (8, 50)


@pytest.mark.parametrize(
    "sizes", [{}, {"a": 30}, {None: 30, "": 2}, {"": 30, "a": 21, "b": 20, None: 2}]
)
def test_skew_split_preserves_all_rows_including_null_keys(spark, sizes):
    raw_df = records(
        spark,
        [
            record(source_shard=shard)
            for shard, count in sizes.items()
            for _ in range(count)
        ],
    )
    with settings(spark, {PIECE_ROWS_SETTING: 20}):
        *split_dfs, non_skewed_row_count = split_skewed_groups(raw_df, "source_shard")
    non_skewed_counts, skewed_counts = (
        dict(df.groupBy("source_shard").count().collect()) for df in split_dfs
    )
    assert non_skewed_counts == {
        shard: count for shard, count in sizes.items() if count <= 20
    }
    assert skewed_counts == {
        shard: count for shard, count in sizes.items() if count > 20
    }
    assert non_skewed_row_count == sum(non_skewed_counts.values())


@pytest.mark.parametrize(
    "limits", [{PIECE_ROWS_SETTING: 3}, {BROADCAST_BYTES_SETTING: 0}]
)
def test_concurrent_loaders_audit_edge_case_records_and_empty_shards(
    spark, store, limits
):
    with settings(spark, limits):
        load_concurrently(
            store,
            records(spark, EDGE_CASE_RECORDS),
            create_manifest(spark, *SHARDS[:3]).select("source_shard"),
        )
    snapshot = store.snapshot()
    assert collect_sorted_rows(snapshot.orders, "order_id", "customer", "region") == [
        ("A", "C1", "NORTH"),
        ("B", None, ""),
    ]
    audit_rows = collect_sorted_rows(snapshot.audit, "loaded_by", *AUDIT_COUNTS)
    assert audit_rows == [("w1", 4, 2, 1, 1), ("w2", 1, 0, 1, 0), ("w3", 0, 0, 0, 0)]


def test_read_failure_in_one_loader_does_not_stop_others(spark, store, landing):
    dataset = Dataset(spark, landing)
    failing_region = when(
        col("source_shard") == SHARDS[0], raise_error("unreadable")
    ).otherwise(col("region"))
    with pytest.raises(Exception, match="unreadable"):
        load_concurrently(
            store, dataset.records.withColumn("region", failing_region), dataset.listing
        )
    assert collect_sorted_rows(store.snapshot().audit, "loaded_by") == [
        ("w2",),
        ("w2",),
        ("w3",),
        ("w3",),
    ]

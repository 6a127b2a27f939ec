"""Tests that sketch estimates stay within their error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from shardmill.jobs.side_tables import update_distinct_sketches
from shardmill.operators.sketches import distinct_rollup
from shardmill.plans.analytics import (
    approx_distinct_rollup,
    approx_order_value_quantiles,
)
from shardmill.plans.records import approx_frequent_keys
from tests.odd_dataset import write_dataset
from tests.support import (
    read_dataset_rows,
    fact,
    facts,
    record,
    collect_sorted_rows,
    create_manifest,
)


@pytest.fixture(scope="module")
def many_values(tmp_path_factory):
    """Write a dataset whose cardinality exceeds sketch capacity, with keys above and below the reporting threshold."""
    rng = random.Random(0)
    key_fractions = {
        "PENDING": 0.3,
        " PENDING ": 0.03,
        "pending": 0.005,
        "rare": 0.0024,
        " ": 0.02,
        None: 0.02,
    }
    keys = [
        key
        for key, fraction in key_fractions.items()
        for _ in range(round(fraction * 60_000))
    ]
    keys += [f"SO-{i}" for i in range(len(keys), 60_000)]
    rng.shuffle(keys)
    raw_rows = [
        record(key, customer=keys[-row_no], row_no=row_no)
        for row_no, key in enumerate(keys, 1)
    ]
    orders = [
        fact(
            f"SO-{rng.randrange(50_000)}",
            customer=key and key.strip(),
            order_date=date(2025, 1 + i % 2, 9),
            unit_price=rng.lognormvariate(3, 2),
            source_shard=str(i % 7),
        )
        for i, key in enumerate(keys)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("many"),
        {"raw_orders": raw_rows, "stored_orders": orders},
    )


@pytest.fixture(params=["many_values", "odd_dataset", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    groups = defaultdict(list)
    for order in read_dataset_rows(folder, "stored_orders"):
        for month in (order["order_date"].replace(day=1), None):
            groups[month].append(order)
    estimates = collect_sorted_rows(approx_distinct_rollup(spark, folder))
    assert Counter(row[:2] for row in estimates) == Counter(
        (month, len(rows)) for month, rows in groups.items()
    )
    for month, _, *approx_counts in estimates:
        exact_counts = [
            len({order[col] for order in groups[month]} - {None, ""})
            for col in ("customer", "order_id")
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_reloading_shard_replaces_its_sketches(spark, store):
    update_distinct_sketches(
        store,
        facts(
            spark, [fact(shard, customer=shard, source_shard=shard) for shard in "abc"]
        ),
    )
    reloaded_df = facts(
        spark, [fact("c", customer=name, source_shard="a") for name in (None, "")]
    )
    update_distinct_sketches(store, reloaded_df, create_manifest(spark, "a", "b"))
    rollup_df = distinct_rollup(store.snapshot().table("distinct_sketches"))
    assert collect_sorted_rows(rollup_df) == [
        (date(2025, 1, 1), 3, 1, 1),
        (None, 3, 1, 1),
    ]


def test_quantiles_are_stored_values_within_one_percent_rank_error(spark, folder):
    groups = defaultdict(list)
    quantiles_by_group = defaultdict(dict)
    for order in read_dataset_rows(folder, "stored_orders"):
        groups[order["category"], order["order_date"].replace(day=1)].append(
            order["revenue"]
        )
    for category, month, percentile, count, value in collect_sorted_rows(
        approx_order_value_quantiles(spark, folder)
    ):
        values = sorted(groups[category, month])
        lower_rank = bisect_left(values, value)
        upper_rank = bisect_right(values, value)
        assert count == len(values) and lower_rank < upper_rank
        assert (
            100 * lower_rank <= (percentile + 1) * count
            and 100 * upper_rank >= (percentile - 1) * count
        )
        quantiles_by_group[category, month][percentile] = value
    assert quantiles_by_group.keys() == groups.keys()
    for quantiles in quantiles_by_group.values():
        assert list(quantiles) == [5, 25, 50, 75, 95] and list(
            quantiles.values()
        ) == sorted(quantiles.values())


def test_reports_all_frequent_keys_and_no_rare_keys(spark, folder):
    raw_rows = read_dataset_rows(folder, "raw_orders")
    keys = [
        (col, (row[col] or "").strip(" "))
        for row in raw_rows
        for col in ("order_id", "customer")
    ]
    exact_counts = Counter(key for key in keys if key[1])
    estimates = {
        (col, value): count
        for col, value, count in collect_sorted_rows(
            approx_frequent_keys(spark, folder)
        )
    }
    assert (
        estimates.keys()
        >= {
            key for key, count in exact_counts.items() if count >= 0.005 * len(raw_rows)
        }
        != set()
    )
    for key, count in estimates.items():
        assert exact_counts[key] >= 0.0025 * len(raw_rows) and abs(
            count - exact_counts[key]
        ) <= 0.001 * len(raw_rows)

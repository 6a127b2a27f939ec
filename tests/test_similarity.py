"""Tests that compare optimized similarity searches with brute-force reference implementations.

The misspelled labels are synthetic test data.
"""

import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit

from shardmill.operators import components, shard_overlap
from shardmill.operators.connectivity import connected_components
from shardmill.operators.label_typos import label_typo_map
from shardmill.operators.shard_overlap import (
    near_duplicate_shards,
    overlapping_shard_groups,
)
from shardmill.plans import records as record_plans
from shardmill.plans import upkeep
from tests.support import (
    assert_same_rows,
    read_dataset_rows,
    fact,
    facts,
    record,
    records,
    collect_sorted_rows,
    table,
)


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for index, char_b in enumerate(b):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[index + 1] + 1,
                    prev_row[index] + (char_a != char_b),
                )
            )
    return row[-1]


def _reference_typo_map(raw_rows: list[dict]):
    for column, normalize in [("region", str.upper), ("category", str.lower)]:
        spellings_by_label = defaultdict(list)
        for row in raw_rows:
            if label := normalize((row[column] or "").strip(" ")):
                spellings_by_label[label].append(row[column])
        for label, spellings in spellings_by_label.items():
            candidates = [
                other
                for other in spellings_by_label
                if len(spellings_by_label[other]) >= 10 * len(spellings)
            ]
            scores = [
                (_edit_distance(label, other), -len(spellings_by_label[other]), other)
                for other in candidates
            ]
            distance, _, suggestion = min(
                (score for score in scores if score[0] <= 2), default=(None,) * 3
            )
            yield column, label, len(spellings), len(
                set(spellings)
            ), suggestion, distance


@pytest.mark.parametrize("crowded_block", [0, 2, 100])
def test_detects_typos_in_labels_of_any_length(spark, crowded_block):
    rng = random.Random(0)
    alphabet = "abcé\N{GRINNING FACE}"

    def misspell(label: str) -> str:
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(label))
            label = (
                label[:position]
                + rng.choice(["", *alphabet])
                + label[position + rng.randint(0, 1) :]
            )
        return label

    correct_labels = [
        "".join(rng.choices(alphabet, k=length))
        for length in [1, 2, 3, 3, 4, 5, *range(22, 29), 60]
    ]
    correct_labels += [
        f"aisle {number} west" for number in rng.sample(range(1, 1200), 12)
    ]
    labels = [
        label for label in correct_labels for _ in range(rng.choice([10, 10, 30]))
    ]
    labels += [misspell(label) for label in correct_labels for _ in range(25)]
    raw_rows = [
        record(region=label, category=label and f" {label}")
        for label in [*labels, None, " "]
    ]
    expected = list(_reference_typo_map(raw_rows))
    assert {row[-1] for row in expected} == {None, 1, 2}
    assert_same_rows(label_typo_map(records(spark, raw_rows), crowded_block), expected)


def test_typo_map_matches_reference_on_full_datasets(spark, any_dataset):
    expected = list(_reference_typo_map(read_dataset_rows(any_dataset, "raw_orders")))
    assert_same_rows(record_plans.label_typo_map(spark, any_dataset), expected)


def _make_shard_facts(ids_by_shard: dict) -> list[dict]:
    return [
        fact(str(order_id), source_shard=shard)
        for shard, ids in ids_by_shard.items()
        for order_id in ids
    ]


def _group_ids_by_shard(orders: list[dict]) -> dict[str, set]:
    ids = defaultdict(set)
    for order in orders:
        ids[order["source_shard"]].add(order["order_id"])
    return ids


def _assert_finds_near_copies(result_df, orders: list[dict]) -> None:
    ids = _group_ids_by_shard(orders)
    exact_jaccard = {
        (a, b): len(ids[a] & ids[b]) / len(ids[a] | ids[b])
        for a, b in combinations(sorted(ids), 2)
    }
    actual = collect_sorted_rows(result_df)
    pair_counts = Counter((a, b) for a, b, _ in actual)
    expected_pairs = [
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.8
    ]
    assert sum(pair_counts[pair] for pair in expected_pairs) >= 0.98 * len(
        expected_pairs
    ) and set(pair_counts.values()) <= {1}
    for a, b, estimate in actual:
        assert exact_jaccard[a, b] >= 0.5 and abs(estimate - exact_jaccard[a, b]) <= 0.1


@pytest.mark.usefixtures("either_size")
def test_detects_near_duplicate_shards_of_any_size(spark):
    shards = {
        f"family {i}": [*range(30), f"own {i % 3}", "PENDING"] for i in range(140)
    }
    shards |= {f"stand-in {i}": ["PENDING", "PENDING"] for i in range(3)}
    shards |= {f"stranger {i}": ["PENDING", f"own {i}"] for i in range(20)}
    for size in [*range(1, 40), 999, 1000, 4000]:
        for fraction in (1, 0.8, 0.45):
            shards[f"{size} at {fraction}"] = [
                f"{size}-{i}" for i in range(max(1, round(size * fraction)))
            ]
    orders = _make_shard_facts(shards)
    _assert_finds_near_copies(near_duplicate_shards(facts(spark, orders)), orders)


def test_shards_sharing_only_placeholder_ids_are_not_paired(spark):
    placeholder_id = get(
        lit(["PENDING", "pending", "PENDING\t"]), (col("id") % 10).cast("int")
    )
    shard = expr("id div 10").cast("string").alias("source_shard")
    orders_df = spark.range(50_000).select(
        shard, coalesce(placeholder_id, F.hex("id")).alias("order_id")
    )
    near_duplicate_df = orders_df.filter(
        "source_shard = '0' AND order_id != '9'"
    ).withColumn("source_shard", lit("copy"))
    with patch.object(
        shard_overlap, "_candidate_heads", wraps=shard_overlap._candidate_heads
    ) as candidates_spy:
        assert collect_sorted_rows(
            near_duplicate_shards(orders_df.union(near_duplicate_df))
        ) == [("0", "copy", 0.9)]
    assert shard_overlap._candidate_heads(*candidates_spy.call_args.args).count() == 1


def test_detects_near_duplicate_shards_on_full_datasets(spark, any_dataset):
    orders = read_dataset_rows(any_dataset, "stored_orders")
    _assert_finds_near_copies(upkeep.near_duplicate_shards(spark, any_dataset), orders)


def test_connected_components_handles_chain_clique_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(10, 110), 100)
    edges = [
        *zip(chain, chain[1:]),
        *combinations(range(200, 210), 2),
        (2, 1),
        (1, 2),
        (5, 5),
        (6, None),
    ]
    expected = [
        (1, 1),
        (2, 1),
        *[(node, 10) for node in range(10, 110)],
        *[(node, 200) for node in range(200, 210)],
    ]
    assert (
        collect_sorted_rows(
            connected_components(table(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


def _reference_shard_groups(orders: list[dict]):
    unvisited = {
        shard: {order_id for order_id in ids if order_id.strip().upper() != "PENDING"}
        for shard, ids in _group_ids_by_shard(orders).items()
    }
    while unvisited:
        bfs_levels = [[min(unvisited)]]
        while bfs_levels[-1]:
            frontier_ids = set().union(*map(unvisited.pop, bfs_levels[-1]))
            bfs_levels.append(
                [shard for shard, ids in unvisited.items() if ids & frontier_ids]
            )
        size = sum(map(len, bfs_levels))
        yield from (
            (shard, bfs_levels[0][0], size, hops)
            for hops, level in enumerate(bfs_levels)
            for shard in level
        )


@pytest.mark.parametrize("block_rows", [40, 100_000])
def test_groups_overlapping_shards_in_chains_cycles_and_hubs(spark, block_rows):
    names = iter(random.Random(0).sample([f"{i}.csv" for i in range(100)], 100))
    shards = {next(names): [f"chain {i}", f"chain {i + 1}"] for i in range(20)}
    shards |= {next(names): [f"ring {i}", f"ring {(i + 1) % 9}"] * 2 for i in range(9)}
    shards |= {next(names): ["hub", f"chain {i + 20}"] for i in range(50)}
    shards |= {next(names): ["PENDING", "pending\t", f"Ring {i}"] for i in range(3)}
    orders = _make_shard_facts(shards)
    assert_same_rows(
        overlapping_shard_groups(facts(spark, orders), block_rows),
        list(_reference_shard_groups(orders)),
    )


def test_long_chain_across_blocks_converges_in_far_fewer_iterations_than_hops(spark):
    names = random.Random(0).sample([f"{i}.csv" for i in range(600)], 600)
    orders = _make_shard_facts({name: [i, i + 1] for i, name in enumerate(names)})
    with patch.object(
        components, "_settle_blocks", wraps=components._settle_blocks
    ) as iteration_spy:
        assert_same_rows(
            overlapping_shard_groups(facts(spark, orders), block_rows=400),
            list(_reference_shard_groups(orders)),
        )
    assert iteration_spy.call_count <= 30


def test_overlapping_shard_groups_match_reference_on_full_datasets(spark, any_dataset):
    expected = list(
        _reference_shard_groups(read_dataset_rows(any_dataset, "stored_orders"))
    )
    assert_same_rows(upkeep.overlapping_shard_groups(spark, any_dataset), expected)

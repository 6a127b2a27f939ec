import random
import re

import numpy as np
import pytest
import xxhash

from shardmill.llm import queries
from shardmill.llm.anchor_join import find_spanning_edges
from shardmill.llm.near_duplicates import drop_near_duplicates
from tests.llm.corpus import (
    ODD_TEXTS,
    write_corpus,
    create_documents,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows, settings, table


def brute_force_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def find_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_groups(fingerprints, max_distance):
    bits = np.array(fingerprints, np.uint64)
    return find_connected_components(
        len(bits), np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    )


def flip_random_bits(rng, bits, count):
    return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))


def find_linked_groups(spark, fingerprints, *args, **kwargs):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = find_spanning_edges(
        table(spark, "fingerprint bigint", zip(signed)), *args, **kwargs
    ).collect()
    node_ids = {fingerprint: i for i, fingerprint in enumerate(signed)}
    return find_connected_components(
        len(signed), [(node_ids[src], node_ids[dst]) for src, dst in edges]
    ), len(edges)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 6])
def test_anchor_join_finds_exactly_the_pairs_within_max_distance(spark, max_distance):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(400)]]
    neighbours = [
        flip_random_bits(rng, centre, max_distance + i % 4 // 3)
        for i, centre in enumerate(centres)
    ]
    fingerprints = sorted({*centres, *neighbours})
    assert find_linked_groups(spark, fingerprints, max_distance)[
        0
    ] == brute_force_groups(fingerprints, max_distance)


def test_skewed_anchors_are_tiled_without_losing_pairs(spark, either_size):
    rng = random.Random(5)
    shared_low_bits = rng.getrandbits(32)
    skewed_fingerprints = [
        rng.getrandbits(32) << 32 | shared_low_bits ^ 1 << rng.randrange(32)
        for _ in range(300)
    ]
    fingerprints = sorted(
        {
            *skewed_fingerprints,
            *[flip_random_bits(rng, bits, 4) for bits in skewed_fingerprints],
        }
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 997}):
        assert find_linked_groups(spark, fingerprints, 4, tile_size=8)[
            0
        ] == brute_force_groups(fingerprints, 4)


def test_dense_cluster_produces_few_edges(spark):
    fingerprints = sorted({1 << i | 1 << j for i in range(64) for j in range(i)})
    groups, num_edges = find_linked_groups(spark, fingerprints, 4)
    assert set(groups) == {0}
    assert num_edges < 20 * len(fingerprints)


def generate_near_duplicates():
    texts = []
    for seed in range(12):
        words = generate_text(seed, 300).split()
        for step in range(6):
            words[step * 40] = f"edit{step}"
            texts.append(" ".join(words))
    return texts


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path, either_size):
    texts = [
        *generate_near_duplicates(),
        *ODD_TEXTS,
        "ONE   TWO",
        generate_text(0, 300).upper(),
        generate_text(99, 70_000),
        *["same old"] * 50,
    ]
    random.Random(0).shuffle(texts)
    fingerprints = [brute_force_fingerprint(text) for text in texts]
    groups = brute_force_groups(fingerprints, 4)
    assert len(set(groups)) < len(set(fingerprints))
    result = queries.near_duplicate_groups(
        spark, write_corpus(tmp_path, documents=create_documents(spark, texts))
    )
    assert collect_sorted_rows(result) == [
        (i, f"{bits:016x}", groups[i]) for i, bits in enumerate(fingerprints)
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
        (None, text_d),
        (9, None),
        (8, ""),
    ]
    ids, texts = zip(*rows)
    deduplicated = drop_near_duplicates(create_documents(spark, texts, ids))
    assert sorted(
        collect_sorted_rows(deduplicated, "doc_id", "text"), key=str
    ) == sorted(
        [(3, text_a.upper()), (7, text_b), (7, text_c), (None, text_d), (8, "")],
        key=str,
    )

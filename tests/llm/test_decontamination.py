import math
import random
from collections import Counter
from itertools import chain, pairwise, product

import pytest
import xxhash
from pyspark.sql import functions as F

from shardmill.llm import queries
from shardmill.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_benchmark_passages,
)
from shardmill.llm.window_index import (
    WIDTHS,
    join_similar_windows,
    window_fingerprints,
    with_index_keys,
    with_probe_keys,
)
from tests.llm.corpus import ODD_TEXTS, create_documents, generate_text
from tests.support import read_dataset_rows, collect_sorted_rows, table


def create_benchmark(spark, texts):
    return table(spark, "item_id bigint, text string", enumerate(texts))


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def brute_force_similarities(items, copies, shingle_size=5):
    """Return the weighted fraction of each item's shingles found in each copy, keyed by (copy index, item index)."""
    item_shingles, copy_shingles = (
        [
            {
                tuple(words[i : i + shingle_size])
                for i in range(len(words) - shingle_size + 1)
            }
            for words in word_lists
        ]
        for word_lists in (items, copies)
    )
    weights = {
        shingle: math.log1p(len(items) / count)
        for shingle, count in Counter(chain(*item_shingles)).items()
    }
    return {
        (copy_id, item_id): sum(map(weights.get, item_set & copy_set))
        / sum(map(weights.get, item_set))
        for (copy_id, copy_set), (item_id, item_set) in product(
            enumerate(copy_shingles), enumerate(item_shingles)
        )
    }


def assert_matches_brute_force(spark, items, copies, config=SearchConfig()):
    similarities = brute_force_similarities(items, copies, config.shingle_words)
    expected = {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= config.min_similarity - 1e-9
    }
    texts = [
        f"{generate_text(i, 70 + i % 4)} begin {' '.join(copy)} end {generate_text(-i, 70)}"
        for i, copy in enumerate(copies)
    ]
    passages = find_benchmark_passages(
        create_documents(spark, texts),
        create_benchmark(spark, map(" ".join, items)),
        config,
    )
    actual = {(row.doc_id, row.item_id): row.similarity for row in passages.collect()}
    missed = Counter(
        len(items[item_id]) for _, item_id in expected.keys() - actual.keys()
    )
    assert (
        expected and not missed
    ), f"{missed.total()} of {len(expected)} copies are missed; by item length: {missed}"
    assert actual == pytest.approx(expected)


def test_window_fingerprints_are_bitwise_majorities(spark):
    words = generate_text(0, 40).split()
    hashes = [xxhash.xxh64(word, seed=42).intdigest() for word in words]
    for i, (word, next_word) in enumerate(pairwise(words)):
        if len(word) <= 3:
            hashes[i] = xxhash.xxh64(next_word, seed=hashes[i]).intdigest()

    def compute_simhash(start, width):
        votes = [
            sum(word_hash >> bit & 1 for word_hash in hashes[start : start + width])
            for bit in range(64)
        ]
        return to_signed_int64(
            sum(1 << bit for bit in range(64) if 2 * votes[bit] > width)
        )

    windows = window_fingerprints(
        table(spark, "words array<string>", [(words,)]), WIDTHS, stride=3
    )
    expected = [
        (start, width, compute_simhash(start, width))
        for start in range(0, 40, 3)
        for width in WIDTHS
    ]
    assert collect_sorted_rows(windows, "start", "width", "fingerprint") == expected


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_fingerprints_within_radius_share_a_join_key(spark, radius):
    rng = random.Random(radius)
    schema = "id int, width int, fingerprint bigint"
    index_hashes = [rng.getrandbits(64) for _ in range(500)]
    probe_hashes = [
        bits ^ sum(1 << bit for bit in rng.sample(range(64), radius))
        for bits in index_hashes
    ]
    index, probes = (
        table(
            spark,
            schema,
            [(i, 7, to_signed_int64(bits)) for i, bits in enumerate(hashes)],
        )
        for hashes in (index_hashes, probe_hashes)
    )
    joined = with_probe_keys(probes).join(with_index_keys(index, radius), ["id", "key"])
    assert joined.select("id").distinct().count() == 500


def test_similar_window_join_matches_brute_force(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(10)]

    def generate_window():
        noise = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        return rng.choice(WIDTHS[:2]), rng.choice(centres) ^ noise

    probe_windows, index_windows = (
        [generate_window() for _ in range(200)] for _ in range(2)
    )
    probes, index = (
        table(
            spark,
            f"{id_column} int, width int, fingerprint bigint",
            [(i, w, to_signed_int64(bits)) for i, (w, bits) in rows],
        )
        for id_column, rows in (
            ("probe", enumerate(probe_windows)),
            ("window", enumerate(index_windows)),
        )
    )
    expected = {
        (probe_id, window_id)
        for probe_id, (probe_width, probe_bits) in enumerate(probe_windows)
        for window_id, (index_width, index_bits) in enumerate(index_windows)
        if probe_width == index_width and (probe_bits ^ index_bits).bit_count() <= 7
    }
    assert len(set(index_windows)) < len(index_windows) < len(expected)
    assert collect_sorted_rows(
        join_similar_windows(probes, index, 7), "probe", "window"
    ) == sorted(expected)


@pytest.mark.parametrize(("shortest", "index_bytes"), [(5, 96_000_000), (6, 250_000)])
def test_finds_verbatim_copies_at_every_length_and_offset(spark, shortest, index_bytes):
    items = [
        generate_text(1000 + length, length) for length in [*range(shortest, 40), 300]
    ]
    cases = [(item_id, start) for item_id in range(len(items)) for start in range(5)]
    texts = [
        f"{generate_text(i, start)} {items[item_id]} {generate_text(-i, i % 3)}"
        for i, (item_id, start) in enumerate(cases)
    ]
    matches = find_benchmark_passages(
        create_documents(spark, texts),
        create_benchmark(spark, items),
        SearchConfig(index_bytes=index_bytes),
    )
    assert collect_sorted_rows(matches) == [
        (i, item_id, start, 1.0) for i, (item_id, start) in enumerate(cases)
    ]


def test_finds_edited_copies_with_exact_similarity(spark):
    rng = random.Random(3)
    items = [
        generate_text(2000 + item_id, rng.randrange(25, 120)).split()
        for item_id in range(300)
    ]
    copies, expected = [], {}
    for item_id, item in enumerate(items):
        copy = list(item)
        for _ in range(rng.randrange(1, 4)):
            position = rng.randrange(len(copy))
            copy[position : position + 1] = rng.choice(
                [[], ["changed"], ["added", copy[position]]]
            )
        item_shingles, copy_shingles = (
            {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
            for words in (item, copy)
        )
        expected[item_id] = len(item_shingles & copy_shingles) / len(item_shingles)
        copies.append(
            f"{generate_text(item_id, 30)} begin {' '.join(copy)} end {generate_text(-item_id, 30)}"
        )
    matches = find_benchmark_passages(
        create_documents(spark, copies), create_benchmark(spark, map(" ".join, items))
    ).collect()
    assert all(
        row.doc_id == row.item_id
        and row.similarity == pytest.approx(expected[row.doc_id])
        for row in matches
    )
    assert min(row.similarity for row in matches) >= 0.8 - 1e-9
    assert len(matches) == sum(similarity >= 0.8 for similarity in expected.values())


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(shingle_words=9, min_similarity=0.6)],
    ids=["default", "wide"],
)
def test_finds_edited_copies_at_every_item_length(spark, search):
    # The benchmark items and their edits are synthetic.
    items = [generate_text(9000 + length, length).split() for length in range(15, 60)]
    copies = []
    for item in items:
        length = len(item)
        edits = [(1, 0), (1, 1), (2, 3), (0, 1), (0, 5), (0, 12), (0, length)]
        for position, (num_removed, num_added) in product(
            [1, length // 4, length // 2, length - 6, length - 2], edits
        ):
            copies.append(
                [
                    *item[:position],
                    *(f"added{i}" for i in range(num_added)),
                    *item[position + num_removed :],
                ]
            )
        copies.append([*item[length // 2 :], *item[: length // 2]])
        copies.append(
            [
                *item[: length // 3],
                "one",
                *item[length // 3 : -length // 3],
                "two",
                *item[-length // 3 :],
            ]
        )
    assert_matches_brute_force(spark, items, copies, search)


def test_single_high_weight_shingle_matches(spark):
    # Each synthetic item has one shingle common to all items and one unique shingle.
    items = [f"which of the following is answer{i}".split() for i in range(40)]
    assert_matches_brute_force(
        spark, items, [*(item[1:] for item in items), items[0][:-1]]
    )


def test_common_shingles_are_downweighted(spark):
    preamble = generate_text(1, 60)
    items = [f"{preamble} question{i} {generate_text(100 + i, 9)}" for i in range(20)]
    docs = create_documents(spark, [preamble, items[3]])
    assert collect_sorted_rows(
        find_benchmark_passages(docs, create_benchmark(spark, items)),
        "doc_id",
        "item_id",
    ) == [(1, 3)]

    lenient_matches = find_benchmark_passages(
        docs, create_benchmark(spark, items), SearchConfig(min_similarity=0.1)
    )
    common_weight = 56 * math.log(1 + 20 / 20)
    rare_weight = 10 * math.log(1 + 20 / 1)
    assert lenient_matches.filter("doc_id = 0").agg(F.max("similarity")).first()[
        0
    ] == pytest.approx(common_weight / (common_weight + rare_weight))


def test_repeated_passage_reports_first_occurrence(spark):
    item = generate_text(1, 24)
    texts = [
        f"{generate_text(2, 9)} {'zero ' * 20_000}",
        f"{generate_text(3, 50)} {f'{item} ' * 200}",
    ]
    matches = find_benchmark_passages(
        create_documents(spark, texts), create_benchmark(spark, ["zero " * 60, item])
    )
    assert collect_sorted_rows(matches) == [(0, 0, 9, 1.0), (1, 1, 50, 1.0)]


def test_distinguishes_repetitive_items_that_differ_by_one_word(spark):
    phrases = ["zero ", "null nil none ", "one two three four five six seven "]
    items = [
        f"{phrase * 40}mark{i} {phrase * 2}" for phrase in phrases for i in range(4)
    ]
    prefixes = [(phrase, 300 + i) for phrase in phrases for i in range(4)]
    texts = [
        f"{phrase * count}{item}{phrase * 300}"
        for item, (phrase, count) in zip(items, prefixes)
    ]
    docs = create_documents(spark, [*texts, *(phrase * 700 for phrase in phrases)])
    matches = find_benchmark_passages(docs, create_benchmark(spark, items))
    assert collect_sorted_rows(matches, "doc_id", "item_id", "similarity") == [
        (i, i, 1.0) for i in range(len(items))
    ]


def test_handles_edge_cases_in_documents_and_benchmark(spark, either_size):
    item = "Où est l'école? " + generate_text(7, 20)
    long_text = f"{generate_text(8, 150_000)} {item}"
    texts = [
        item.upper().replace(" ", ",\n"),
        item,
        item,
        generate_text(9, 99),
        " ".join(reversed(item.split())),
        long_text,
        item,
    ]
    docs = create_documents(
        spark,
        [*texts, *ODD_TEXTS],
        ids=[0, 1, 1, 1, 2, 3, None, *range(4, 4 + len(ODD_TEXTS))],
    )
    benchmark = create_benchmark(spark, [item, item, None, "", "a b c d"])
    matches = collect_sorted_rows(
        find_benchmark_passages(docs, benchmark), "doc_id", "item_id"
    )
    assert matches == [
        (doc_id, item_id) for doc_id in (0, 1, 3, None) for item_id in (0, 1)
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark), "text"
    ) == collect_sorted_rows(create_documents(spark, [*texts[3:5], *ODD_TEXTS]), "text")


def test_sample_corpus_flags_agree_with_substring_search(spark, sample):
    items = [
        " ".join(row["text"].casefold().split())
        for row in read_dataset_rows(sample, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(row["text"].casefold().split())
        for row in read_dataset_rows(sample, "documents")
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flags = dict(
        collect_sorted_rows(
            queries.benchmark_contamination(spark, sample), "doc_id", "contaminated"
        )
    )
    assert flags.keys() == texts.keys()
    assert verbatim_ids and all(flags[doc_id] for doc_id in verbatim_ids)
    assert sum(flags.values()) <= len(verbatim_ids) + 2

import random
from collections import Counter
from fractions import Fraction

import pytest

from shardmill.llm import queries
from shardmill.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpus import (
    ODD_TEXTS,
    write_corpus,
    create_documents,
    get_physical_plan,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows, settings


def brute_force_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    targets, remaining_budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def generate_skewed_corpus():
    rng = random.Random(4)
    texts = [
        *[generate_text(seed, rng.randrange(1, 80)) for seed in range(300)],
        *ODD_TEXTS,
        generate_text(0, 3000),
    ]
    sources = rng.choices(
        ["hot", "Zeta", "", "é", "￿", "😀", None], [9, 3, 1, 2, 1, 4, 2], k=len(texts)
    )
    return [*texts, None], [*sources, "silent"]


def test_every_source_gets_its_exact_budget(spark, tmp_path, either_size):
    texts, sources = generate_skewed_corpus()
    plan = collect_sorted_rows(
        queries.source_mix(
            spark,
            write_corpus(
                tmp_path, documents=create_documents(spark, texts, sources=sources)
            ),
        )
    )
    sizes = Counter()
    sampled_words = Counter()
    truncated_counts = Counter()
    for (_, size, _, _, num_sampled), text, source in zip(
        plan, texts, sources, strict=True
    ):
        assert size == len(split_words(text)) and 0 <= num_sampled <= 2 * size
        sizes[source] += size
        sampled_words[source] += num_sampled
        truncated_counts[source] += bool(size and num_sampled % size)
    targets = brute_force_targets(sizes)
    assert [row[2:4] for row in plan] == [
        (sizes[name], pytest.approx(float(targets[name]))) for name in sources
    ]
    assert all(
        abs(sampled_words[name] - target) <= 0.5 for name, target in targets.items()
    )
    assert max(truncated_counts.values()) == 1


def test_mix_word_counts_match_plan(spark):
    texts, sources = generate_skewed_corpus()
    docs = create_documents(spark, texts, sources=sources)
    config = MixConfig({"hot": 1, "é": 2, None: 1}, scale=1.2, max_epochs=4)
    mixed_rows = mix_sources(
        docs, config, epoch_column="epoch", length_column="n_chars"
    ).collect()
    word_counts = Counter()
    for row in mixed_rows:
        assert texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == Counter(
        dict(collect_sorted_rows(plan_mix(docs, config), "doc_id", "taken"))
    )
    assert {row.source for row in mixed_rows} == {"hot", "é", None}
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    assert max(row.epoch for row in mixed_rows) == 3


def test_plan_depends_on_seed_not_partitioning(spark):
    texts, sources = generate_skewed_corpus()
    docs = create_documents(
        spark,
        texts * 2,
        ids=[i % 200 or None for i in range(2 * len(texts))],
        sources=sources * 2,
    )
    baseline = collect_sorted_rows(plan_mix(docs, queries.MIX_CONFIG))
    with settings(spark, {"spark.sql.shuffle.partitions": 7}):
        assert (
            collect_sorted_rows(plan_mix(docs.repartition(5), queries.MIX_CONFIG))
            == baseline
        )
    assert (
        collect_sorted_rows(plan_mix(docs, MixConfig((5, 2, 1), 1.5, 2, seed=1)))
        != baseline
    )


def test_oversized_mix_caps_every_source_at_max_epochs(spark):
    plan = plan_mix(
        create_documents(spark, ["a b", "c"], sources=["x", "y"]),
        MixConfig([1], scale=10, max_epochs=3),
    )
    assert collect_sorted_rows(plan, "doc_id", "target", "taken") == [
        (0, 6.0, 6),
        (1, 3.0, 3),
    ]
    assert "Python" not in get_physical_plan(plan)

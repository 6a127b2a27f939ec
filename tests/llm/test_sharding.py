import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from shardmill.llm import queries
from shardmill.llm.feistel import FeistelPermutation
from shardmill.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import ODD_TEXTS, write_corpus, create_documents, generate_text
from tests.support import collect_sorted_rows, settings


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=3)
    positions = permutation.forward(range(size))
    assert sorted(positions) == list(range(size))
    assert permutation.backward(positions).tolist() == list(range(size))


def test_permutation_is_uncorrelated_and_needs_no_lookup_table():
    positions_a, positions_b = (
        FeistelPermutation(10_000, seed).forward(range(10_000)) for seed in (0, 1)
    )
    for left, right in [
        (positions_a, positions_b),
        (positions_a, range(10_000)),
        (positions_a[1:], positions_a[:-1]),
    ]:
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.04
    large_permutation = FeistelPermutation(10**18, seed=0)
    assert large_permutation.backward(
        large_permutation.forward([0, 10**18 - 1])
    ).tolist() == [0, 10**18 - 1]
    with pytest.raises(ValueError):
        large_permutation.forward([-1])


@pytest.mark.parametrize("count", [0, 333])
def test_shards_are_balanced_and_slots_are_contiguous(spark, tmp_path, count):
    texts = [*ODD_TEXTS, *[generate_text(seed % 50, 10) for seed in range(count)]]
    rows = collect_sorted_rows(
        queries.document_shards(
            spark, write_corpus(tmp_path, documents=create_documents(spark, texts))
        )
    )
    slots_by_shard = defaultdict(list)
    for (_, size, checksum, strategy, shard, slot, shard_after_growth), text in zip(
        rows, texts, strict=True
    ):
        encoded = (text or "").encode()
        assert (size, checksum, strategy, shard_after_growth) == (
            len(encoded) + 16,
            zlib.crc32(encoded),
            "rows",
            None,
        )
        slots_by_shard[shard].append(slot)
    counts = [len(slots_by_shard[shard]) for shard in range(40)]
    assert sum(counts) == len(texts) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_assignment_depends_on_seed_not_partitioning(spark, either_size):
    docs = create_documents(
        spark,
        [generate_text(seed % 90, 5) for seed in range(300)],
        ids=[seed % 60 or None for seed in range(300)],
    )
    baseline = collect_sorted_rows(assign_shards(docs, 7))
    assert len({row[-2:] for row in baseline}) == 300
    with settings(spark, {"spark.sql.shuffle.partitions": 5}):
        assert (
            collect_sorted_rows(assign_shards(docs.repartition(3), 7, in_order=True))
            == baseline
        )
    assert collect_sorted_rows(assign_shards(docs, 7, seed=1)) != baseline


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    texts = [generate_text(seed, 5) for seed in range(100)]
    with settings(spark, {"spark.sql.shuffle.partitions": 8}):
        write_shards(create_documents(spark, texts), str(tmp_path / "shards"), 3)
    actual_texts = []
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert len(files) > 1 and [row["slot"] for row in rows] == list(
            range(len(rows))
        )
        actual_texts += [row["text"] for row in rows]
    assert sorted(actual_texts) == sorted(texts)

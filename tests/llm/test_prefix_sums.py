from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from shardmill.llm.mixing import MixConfig, plan_mix
from shardmill.llm.prefix_sums import PrefixSums, random_key
from shardmill.llm.sharding import assign_shards
from shardmill.operators.skew import PIECE_ROWS_SETTING
from tests.llm.corpus import create_documents, generate_text
from tests.support import collect_sorted_rows, settings, table

# Treat groups of over 20 rows as skewed, and disable partition coalescing so rows can be counted per task.
SMALL_TASK_SETTINGS = {
    PIECE_ROWS_SETTING: 20,
    "spark.sql.shuffle.partitions": 8,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def test_offsets_match_running_sum_in_key_order(spark, either_size):
    rows = [
        (("a", "b", None)[i % 3], i if i % 2 else None, i, i % 7) for i in range(400)
    ]
    df = table(spark, "source string, id bigint, tie int, size bigint", rows)
    df = df.withColumn("key", random_key(col("id"), 0, "test"))
    totals, expected = Counter(), []
    for source, key, tiebreaker, size in collect_sorted_rows(
        df, "source", "key", "tie", "size"
    ):
        expected.append((source, key, tiebreaker, totals[source]))
        totals[source] += size

    prefix_sums = PrefixSums(df, ["source"])
    assert (
        collect_sorted_rows(
            prefix_sums.with_offsets(df, ["tie"]), "source", "key", "tie", "offset"
        )
        == expected
    )
    assert dict(collect_sorted_rows(prefix_sums.group_totals)) == totals


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: assign_shards(docs, 7),
        lambda docs: plan_mix(docs, MixConfig([1], scale=1.5)),
    ],
    ids=["assign_shards", "plan_mix"],
)
def test_skewed_ids_are_split_across_tasks_without_changing_results(spark, operator):
    # A third of the rows have a null id, and another third are duplicates of a single row.
    texts = [
        *[generate_text(seed, 5) for seed in range(600)],
        *[generate_text(0, 5)] * 300,
    ]
    docs = create_documents(
        spark, texts, ids=[*range(300), *[None] * 300, *[-1] * 300]
    ).repartition(12)
    expected = collect_sorted_rows(operator(docs))
    with settings(spark, SMALL_TASK_SETTINGS):
        actual = collect_sorted_rows(
            operator(docs).withColumn("task", spark_partition_id())
        )
    assert [row[:-1] for row in actual] == expected
    for skewed_id in (None, -1):
        assert (
            max(Counter(row[-1] for row in actual if row[0] == skewed_id).values())
            <= 150
        )

"""Test that operators that order rows are deterministic across task retries and input orderings."""

import pytest

from shardmill.llm.mixing import MixConfig, mix_sources
from shardmill.llm.near_duplicates import drop_near_duplicates
from shardmill.llm.sharding import assign_shards
from tests.llm.corpus import create_documents, generate_text
from tests.support import (
    assert_survives_lost_shuffle_files,
    collect_sorted_rows,
    settings,
)

OPERATORS = {
    "mix_sources": lambda docs: mix_sources(
        docs, MixConfig([5, 2, 1], scale=1.5, max_epochs=2)
    ),
    "assign_shards": lambda docs: assign_shards(docs, 5, in_order=True),
    "drop_near_duplicates": drop_near_duplicates,
}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", OPERATORS)
def test_output_is_unchanged_after_shuffle_file_loss(spark, name):
    indices = range(150)
    ids = [i if i % 3 else 0 for i in indices]
    sources = [f"site{i % 4}" for i in indices]
    docs = create_documents(
        spark, [generate_text(i % 100, 30) for i in indices], ids=ids, sources=sources
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 4,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        assert_survives_lost_shuffle_files(OPERATORS[name](docs).repartition("text"))


def test_sharding_is_deterministic_for_rows_differing_only_in_null_position(spark):
    def collect_assignments(langs, sources):
        return collect_sorted_rows(
            assign_shards(
                create_documents(
                    spark, ["a", "a"], ids=[1, 1], langs=langs, sources=sources
                ),
                2,
            )
        )

    assert collect_assignments(["en", None], [None, "en"]) == collect_assignments(
        [None, "en"], ["en", None]
    )

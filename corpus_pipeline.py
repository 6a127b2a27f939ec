"""Turn raw documents into a shuffled, sharded training mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus
tables. Its output is checkpointed to the shared scratch directory and read back as the next stage's
``docs``, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from shardmill.llm.decontamination import drop_contaminated
from shardmill.llm.mixing import mix_sources
from shardmill.llm.near_duplicates import drop_near_duplicates
from shardmill.llm.quality import keep_good_documents
from shardmill.llm.queries import MIX_CONFIG, SHARDS, read_table
from shardmill.llm.sharding import assign_shards
from shardmill.sources.scratch import write_scratch_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and blank texts count as too short."""
    return keep_good_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate texts, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of words.

    A document sampled twice produces two rows with the same id. One row per source may be truncated,
    with ``n_chars`` updated to match.
    """
    return mix_sources(docs, MIX_CONFIG, length_column="n_chars")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including repeated rows, and order by those columns."""
    return assign_shards(docs, SHARDS, in_order=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table. The result is valid until the application ends."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs

"""Tests for behavior shared by all operators that pass input rows through."""

import pytest
from pyspark.sql.functions import col, create_map, lit

from shardmill.llm.decontamination import drop_contaminated, flag_contamination
from shardmill.llm.html_extraction import extract_main_text, fit_extractor
from shardmill.llm.language_id import LanguageModel, identify_languages
from shardmill.llm.licences import LicenceIndex, scan_licences
from shardmill.llm.mixing import MixConfig, mix_sources, plan_mix
from shardmill.llm.near_duplicates import drop_near_duplicates
from shardmill.llm.pii import PiiModel, find_pii
from shardmill.llm.quality import judge_quality, keep_good_documents
from shardmill.llm.sharding import assign_shards
from tests.llm.corpus import create_documents, generate_text
from tests.support import collect_sorted_rows

# The operators' intermediate and output column names, plus names that need quoting.
CONFLICTING_COLUMNS = """key Size offset position words start width fingerprint text_hash leader item taken target budget epoch
    counts kept score verdict similarity shard pii licences count content _range _draw _carried_0 a.b `c`""".split()


def create_empty_benchmark(docs):
    return docs.select(col("doc_id").alias("item_id"), "text").limit(0)


# Each operator, and the columns that it adds or overwrites.
OPERATORS = {
    "scan_licences": (
        lambda docs: scan_licences(docs, LicenceIndex.fit(docs)),
        "n_words licences",
    ),
    "plan_mix": (
        lambda docs: plan_mix(docs, MixConfig([1])),
        "size source_size target taken",
    ),
    "mix_sources": (lambda docs: mix_sources(docs, MixConfig([1])), ""),
    "assign_shards": (lambda docs: assign_shards(docs, 2, in_order=True), "shard slot"),
    "flag_contamination": (
        lambda docs: flag_contamination(docs, create_empty_benchmark(docs)),
        "contaminated n_items similarity",
    ),
    "drop_contaminated": (
        lambda docs: drop_contaminated(docs, create_empty_benchmark(docs)),
        "",
    ),
    "extract_main_text": (
        lambda docs: extract_main_text(docs, fit_extractor(docs)),
        "text",
    ),
    "drop_near_duplicates": (drop_near_duplicates, ""),
    "identify_languages": (
        lambda docs: identify_languages(docs, LanguageModel.fit(docs)),
        "lang_pred score",
    ),
    "judge_quality": (judge_quality, "counts failed_rules kept"),
    "keep_good_documents": (keep_good_documents, ""),
    "find_pii": (lambda docs: find_pii(docs, PiiModel.fit(docs)), "pii"),
}


@pytest.mark.parametrize("count", [0, 3])
@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_passthrough_columns_with_conflicting_names(spark, name, count):
    operator, output_cols = OPERATORS[name]
    texts = [generate_text(seed, 60) for seed in range(count)]
    docs = create_documents(
        spark,
        texts,
        ids=[None, 1, 2][:count],
        sources=[None] * count,
        langs=[None, "en", "de"][:count],
    )
    docs = docs.select(
        "*",
        col("text").alias("html"),
        *[lit(column).alias(column) for column in CONFLICTING_COLUMNS],
    )
    result = operator(docs.withColumn("tags", create_map(lit("a"), lit(1))))

    assert sorted(map(str.lower, result.columns)) == sorted(
        {*map(str.lower, docs.columns), "tags", *output_cols.split()}
    )
    passthrough_cols = [
        column for column in docs.columns if column.lower() not in output_cols.split()
    ]
    aliased_cols = [
        col("`" + column.replace("`", "``") + "`").alias(f"c{i}")
        for i, column in enumerate(passthrough_cols)
    ]
    assert collect_sorted_rows(result.select(aliased_cols)) == collect_sorted_rows(
        docs.select(aliased_cols)
    )

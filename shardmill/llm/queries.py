"""Query entry points that run each operator with its production parameters, given a session and a corpus folder.

A corpus folder contains the Parquet tables ``documents``, ``pages`` and ``benchmark``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from shardmill.llm.decontamination import flag_contamination
from shardmill.llm.html_extraction import extract_main_text, fit_extractor
from shardmill.llm.language_id import LanguageModel, identify_languages
from shardmill.llm.licence_templates import FAMILY_NAMES, TEMPLATES
from shardmill.llm.licences import LicenceIndex, scan_licences
from shardmill.llm.mixing import MixConfig, plan_mix
from shardmill.llm.near_duplicates import group_near_duplicates
from shardmill.llm.pii import PiiModel, find_pii
from shardmill.llm.pii_kinds import RULE_BASED_KINDS
from shardmill.llm.quality import BASE_RULES, judge_quality
from shardmill.llm.sharding import assign_shards
from shardmill.llm.token_shards import write_token_shards
from shardmill.llm.tokenizing import Tokenizer
from shardmill.sources.filesystem import escape_glob_path
from shardmill.sources.scratch import create_scratch_folder

MIX_CONFIG = MixConfig(weights=(5, 2, 1), scale=1.5, max_epochs=2)
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
FOLDS, HELD_OUT_FOLD = 4, 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(escape_glob_path(f"{folder}/{name}.parquet"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences detected in each document and the highest match score.

    The base columns only cover matches on the names of the four common licence families: the match count,
    the start positions (in words) of the first and last match, and their labels.
    """
    docs = read_table(spark, folder, "documents")
    family_template_ids = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    all_matches = col("licences")
    base_matches = F.filter(
        all_matches, lambda match: match["template"].isin(family_template_ids)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    return scan_licences(docs, LicenceIndex.fit(docs, TEMPLATES)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start_word"]).alias("first_word"),
        array_max(base_matches["start_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        coalesce(array_max(all_matches["score"]), lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = plan_mix(read_table(spark, folder, "documents"), MIX_CONFIG)
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def token_sequences(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Write the documents as binary token shards to the scratch folder and return the sequence index.

    ``vocabulary`` is the path to a BPE rank file. It defaults to the multilingual vocabulary in the local
    folder ``TOKENIZER_DIR``.
    """
    vocabulary = (
        vocabulary
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{VOCABULARY}"
    )
    docs = read_table(spark, folder, "documents")
    return write_token_shards(
        docs,
        create_scratch_folder(spark, "token-shards"),
        Tokenizer.load(spark, vocabulary),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, with its record size and checksum.

    ``law`` names the balancing strategy, here even row counts. Changing the number of shards reshuffles
    the whole assignment, so ``grown_shard`` is always null.
    """
    sharded_df = assign_shards(read_table(spark, folder, "documents"), SHARDS)
    return sharded_df.select(
        "doc_id",
        (zeroifnull(octet_length("text")).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and similarity."""
    flagged_df = flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged_df.select("doc_id", "contaminated", "n_items", "similarity")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text using a model trained on pages with explicit article markup."""
    pages = read_table(spark, folder, "pages")
    extracted_df = extract_main_text(pages, fit_extractor(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training to evaluate accuracy."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main counts, whether it fails a length or repetition rule, and whether it is kept."""
    quality_df = judge_quality(read_table(spark, folder, "documents"))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_df.select(
        "doc_id",
        *[col("counts")[name].alias(name) for name in count_fields],
        arrays_overlap("failed_rules", lit([rule.name for rule in BASE_RULES])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, formatted as ``kind:start:end``.

    The counts and ``base_sha256`` cover the rule-based kinds. ``spans`` also includes model-detected kinds.
    """
    docs = read_table(spark, folder, "documents")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("pii", lambda span: span["kind"] == kind)).cast("long")

    return find_pii(docs, PiiModel.fit(docs)).select(
        "doc_id",
        *[count_spans(kind.name).alias(f"n_{kind.name}") for kind in RULE_BASED_KINDS],
        sha2(
            format_spans(F.filter("pii", lambda span: span["by_definition"])), 256
        ).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from shardmill.llm import queries
from shardmill.llm.quality import Rule, judge_quality, keep_good_documents
from shardmill.llm.quality_sql import QUALITY_VERDICTS_SQL
from tests.llm.corpus import (
    ODD_TEXTS,
    write_corpus,
    create_documents,
    get_physical_plan,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_counts_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a ", "é\n", "\n", "# ", "\r\n"], k=size * 5))
        for size in range(80)
    ]
    texts = [
        *ODD_TEXTS,
        *random_texts,
        "x " * 8,
        "x " * 9,
        "a\n \n \na\na \na",
        generate_text(1, 50_000) + " " + generate_text(1, 500),
    ]
    result = queries.quality_verdicts(
        spark, write_corpus(tmp_path, documents=create_documents(spark, texts))
    )
    assert [row[1:7] for row in collect_sorted_rows(result)] == [
        brute_force_counts(text) for text in texts
    ]
    assert result.filter("base_failed AND kept").isEmpty()


def test_each_rule_rejects_violating_document(spark):
    # Each text is deliberately corrupted to violate one rule.
    words = generate_text(2, 100).split()
    lines = [" ".join(words[start : start + 5]) for start in range(0, 100, 5)]
    cases = {
        "too_short": "the " + generate_text(2, 18),
        "repeated_passages": " ".join(words + words[:40]),
        "word_length": " ".join(word * 4 if len(word) > 3 else word for word in words),
        "symbols": " | ".join(lines),
        "few_letters": " ".join(f"{word} 12345" for word in words),
        "shouting": " ".join(words).upper(),
        "few_stop_words": " ".join(word for word in words if len(word) > 3),
        "repeated_lines": "".join(
            f"{line}\nclick here to read the whole story\n" for line in lines
        ),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    verdicts = (
        judge_quality(create_documents(spark, ["\n".join(lines), *cases.values()]))
        .orderBy("doc_id")
        .collect()
    )
    assert verdicts[0].kept and verdicts[0].failed_rules == []
    for rule_name, row in zip(cases, verdicts[1:], strict=True):
        assert rule_name in row.failed_rules and not row.kept


@pytest.mark.parametrize(("unique_words", "kept"), [(42, True), (41, False)])
def test_ratio_threshold_is_inclusive(spark, unique_words, kept):
    passage = "the first of nine words in a repeated passage"
    text = f"{passage} {generate_text(3, unique_words)} {passage}"
    assert judge_quality(create_documents(spark, [text])).first().kept is kept


def test_custom_rules_replace_defaults(spark):
    docs = create_documents(spark, ["ja ja nein", "ja nein nein", None])
    rules = [Rule("agreeable", "n_stop_words", per="n_words", minimum=0.5)]
    assert collect_sorted_rows(
        keep_good_documents(docs, rules, stop_words={"ja"}), "doc_id"
    ) == [(0,), (2,)]
    assert keep_good_documents(docs, []).count() == 3


def test_quality_filter_runs_in_one_pass_without_python_udfs(spark, sample):
    plan = get_physical_plan(
        keep_good_documents(queries.read_table(spark, sample, "documents"))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("Generate") == 1


def test_verdicts_match_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        assert_same_rows(
            queries.quality_verdicts(spark, sample),
            pa.table(connection.sql(QUALITY_VERDICTS_SQL)),
        )


def test_verdicts_agree_with_labels(spark, sample):
    labelled_verdicts = queries.quality_verdicts(spark, sample).join(
        queries.read_table(spark, sample, "labels"), "doc_id"
    )
    pass_rate = avg(col("kept").cast("int"))
    assert (
        labelled_verdicts.filter("quality = 1 AND NOT base_failed")
        .agg(pass_rate)
        .first()[0]
        > 0.99
    )
    assert labelled_verdicts.filter("quality = 0").agg(pass_rate).first()[0] < 0.05

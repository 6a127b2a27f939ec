from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    ODD_TEXTS,
    write_corpus,
    create_documents,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows, table

BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_TEXTS = [generate_text(seed, 400) for seed in range(60)]


def write_corpus_with_benchmark(spark, folder, docs):
    return write_corpus(
        folder,
        documents=docs,
        benchmark=table(spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)]),
    )


def test_stages_drop_expected_documents_and_shard_the_mix(spark, tmp_path):
    contaminated = [
        f"{generate_text(600, 50)} {BENCHMARK_ITEM} {generate_text(601, 50)}"
    ]
    duplicates = [
        CLEAN_TEXTS[0],
        CLEAN_TEXTS[1].title(),
        CLEAN_TEXTS[2] + " postscript",
    ]
    # Deliberately corrupted so that the quality rules reject it.
    low_quality = [*ODD_TEXTS, CLEAN_TEXTS[3].replace(" ", " ### ")]
    texts = [*CLEAN_TEXTS, *contaminated, *duplicates, *low_quality]
    docs = create_documents(
        spark, texts, sources=[("books", "web", None)[i % 3] for i in range(len(texts))]
    )
    folder = write_corpus_with_benchmark(
        spark, tmp_path, docs.unionByName(docs.filter("doc_id = 5"))
    )

    stage_df, doc_ids_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        assert stage_df.dtypes == docs.dtypes
        stage(spark, stage_df, folder).write.parquet(f"{folder}/{name}")
        stage_df = spark.read.parquet(f"{folder}/{name}")
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(stage_df, "doc_id")]
        )
    assert doc_ids_by_stage[:3] == [
        sorted([*range(64), 5]),
        list(range(61)),
        list(range(60)),
    ]
    assert doc_ids_by_stage[3] == doc_ids_by_stage[4]

    rows, word_counts = stage_df.collect(), Counter()
    for row in rows:
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts == {"books": 16_000, "web": 13_333, None: 6_667}
    assert sorted(row.slot * 40 + row.shard for row in rows) == list(range(len(rows)))
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_rows(stage_df)


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_corpus_with_benchmark(spark, tmp_path, create_documents(spark, []))
    )
    assert (
        result.columns
        == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
        and result.isEmpty()
    )

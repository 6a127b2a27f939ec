import random
import zlib

import numpy as np
from pyspark.sql.functions import col, crc32, lit, when

from shardmill.llm import queries
from shardmill.llm.language_id import LanguageModel, identify_languages
from shardmill.llm.linear_svm import fit_svm
from tests.llm.corpus import write_corpus, create_documents
from tests.support import (
    read_dataset_rows,
    collect_sorted_rows,
    get_sample_dataset_path,
)

# Synthetic syllables. Languages in the same family share most of them.
SYLLABLES = {
    "es": "la de co ra mi ta so ción ñe",
    "pt": "la de co ra mi ta so ção nho",
    "it": "la de co ra mi ta so zio gli",
    "ru": "ка но ли ст ра ым ёт",
    "uk": "ка но ли ст ра ії єт",
    "tlh": "qap la gh tlh ng mey",
}


def generate_language_text(lang, seed, length=40):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(length)
    )


def create_language_documents(spark, seeds, langs=tuple(SYLLABLES)):
    labels = [lang for lang in langs for _ in seeds]
    return create_documents(
        spark,
        [generate_language_text(lang, seed) for lang in langs for seed in seeds],
        langs=labels,
    )


def test_svm_finds_maximum_margin():
    rows = [
        (np.array([0, 1]), np.array(point))
        for point in ([1.0, 0.0], [3.0, 1.0], [-1.0, 0.0], [-3.0, 1.0])
    ]
    weights = fit_svm(rows, np.array([1, 1, -1, -1]), 2, cost=1e6, epochs=500)
    np.testing.assert_allclose(weights, [1, 0, 0], atol=1e-3)


def test_distinguishes_languages_within_a_family(spark):
    model = LanguageModel.fit(
        create_language_documents(spark, range(60)), examples_per_class=30
    )
    assert model.families == [["es", "it", "pt"], ["ru", "uk"], ["tlh"]]
    assert [len(svm_weights) for svm_weights in model.weights] == [3, 3, 1, 0]
    predictions = identify_languages(
        create_language_documents(spark, range(100, 140)), model
    )
    assert predictions.filter(
        "lang != lang_pred OR score NOT BETWEEN 0.5 AND 1"
    ).isEmpty()


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark):
    model = LanguageModel.fit(create_language_documents(spark, range(20), ["es", "ru"]))
    texts = [
        None,
        "",
        " \n",
        "123 ½ ² _ 😀 ́",
        generate_language_text("es", 0, 2000)
        + " "
        + generate_language_text("ru", 0, 100_000),
        "ñ",
        "漢",
    ]
    rows = collect_sorted_rows(
        identify_languages(create_documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1:] for row in rows[:4]] == [("und", 0.0)] * 4
    assert rows[4][1] == "ru" and {rows[5][1], rows[6][1]} <= {"es", "ru"}


def test_fit_handles_single_language_and_empty_input(spark):
    docs = create_documents(
        spark, ["some words", "more words", "42", None], langs=["xx", None, "yy", "zz"]
    )
    predictions = identify_languages(docs, LanguageModel.fit(docs))
    assert collect_sorted_rows(predictions, "doc_id", "lang_pred") == [
        (0, "xx"),
        (1, "xx"),
        (2, "und"),
        (3, "und"),
    ]
    assert set(
        collect_sorted_rows(
            identify_languages(docs, LanguageModel.fit(docs.limit(0))), "lang_pred"
        )
    ) == {("und",)}


def test_held_out_predictions_are_accurate(spark, sample):
    labels = {
        row["doc_id"]: row["lang"] for row in read_dataset_rows(sample, "documents")
    }
    rows = queries.document_languages(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.99
    )


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, tmp_path
):
    dataset_path = get_sample_dataset_path("sf0.001")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = queries.read_table(spark, dataset_path, "documents").repartition(3)
    relabelled = docs.withColumns(
        {"lang": when(is_held_out, "xx").otherwise(col("lang")), "source": lit("other")}
    )
    predictions = queries.document_languages(
        spark, write_corpus(tmp_path, documents=relabelled)
    )
    assert collect_sorted_rows(predictions) == collect_sorted_rows(
        queries.document_languages(spark, dataset_path)
    )

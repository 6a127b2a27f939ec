import random
import re

import pytest

from shardmill.llm import queries
from shardmill.llm.licence_templates import NOTICES, Template
from shardmill.llm.licences import LicenceIndex, scan_licences
from tests.llm.corpus import (
    ODD_TEXTS,
    write_corpus,
    create_documents,
    get_physical_plan,
    generate_text,
)
from tests.support import collect_sorted_rows

LICENCE_FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def brute_force_licence_scan(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in LICENCE_FAMILIES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def detect_licences(spark, texts, **options):
    docs = create_documents(spark, texts)
    return [
        row.licences
        for row in scan_licences(docs, LicenceIndex.fit(docs, **options))
        .orderBy("doc_id")
        .collect()
    ]


def test_licence_family_scan_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    words = [
        "GNU general",
        "Public license",
        "license",
        "LICENSE",
        "apache",
        "cc",
        "BY",
        "mit",
        "MİT",
        "licenseé",
        "x",
    ]
    random_texts = [
        "".join(
            rng.choice(words) + rng.choice([" ", "-", "\n", "_", ", ", " ", ""])
            for _ in range(size)
        )
        for size in range(200)
    ]
    texts = [
        *ODD_TEXTS,
        *random_texts,
        "license",
        "public license",
        "cc by " * 5000,
        generate_text(0, 100_000) + " MIT license",
    ]
    rows = collect_sorted_rows(
        queries.licence_scan(
            spark, write_corpus(tmp_path, documents=create_documents(spark, texts))
        )
    )
    assert [row[1:6] for row in rows] == [
        brute_force_licence_scan(text) for text in texts
    ]
    for *_, base_labels, labels, score in rows:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert score == (1.0 if labels else 0.0)


def test_detects_every_notice_at_correct_offset(spark):
    results = detect_licences(
        spark,
        [
            f"{generate_text(1, 7)}\n/* {notice.text} */\n{generate_text(2, 7)}"
            for notice in NOTICES
        ],
    )
    for notice, matches in zip(NOTICES, results, strict=True):
        assert (matches[-1].label, matches[-1].start_word, matches[-1].score) == (
            notice.label,
            7,
            1.0,
        )


def test_fuzzy_notice_match_requires_key_phrases(spark):
    notice = NOTICES[0].text
    reworded = notice.replace("any person", "any natural or legal person").replace(
        "associated", "related"
    )
    [match], missing_phrase_matches, fragmented_matches = detect_licences(
        spark,
        [
            reworded,
            notice.replace("free of charge", "for a charge"),
            f" {generate_text(3, 30)} ".join(notice.split(",")),
        ],
    )
    assert match.label == "mit" and 0.8 < match.score < 1
    assert missing_phrase_matches == fragmented_matches == []


def test_indexes_words_with_lowest_corpus_frequency(spark):
    docs = create_documents(spark, ["the open house", "the open door", "the garden"])
    index = LicenceIndex.fit(docs, [Template("ogl", "The Open Garden Licence")])
    assert index.postings() == {
        "garden": [{"template": 0, "offset": 2}],
        "licence": [{"template": 0, "offset": 3}],
    }
    assert "Exchange" not in get_physical_plan(scan_licences(docs, index))


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        detect_licences(
            spark,
            ["text"],
            templates=[Template("odd", "some terms apply", ("other terms",))],
        )

"""All names, addresses, numbers and keys in this file are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest

from shardmill.llm import queries
from shardmill.llm.pii import PiiModel, find_pii, redact_pii
from shardmill.llm.pii_kinds import LEARNED_KINDS
from shardmill.llm.weak_supervision import LabelModel
from tests.llm.corpus import (
    ODD_TEXTS,
    write_corpus,
    create_documents,
    get_physical_plan,
    generate_text,
)
from tests.support import collect_sorted_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = [
        sum(divmod(digit * 2, 10)) if i % 2 else digit
        for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force_spans(text):
    return {
        kind: [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in PII_RULES.items()
    }


def detect_pii_values(docs, model):
    rows = find_pii(docs, model).orderBy("doc_id").collect()
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.pii]
        for row in rows
    ]


@pytest.fixture(scope="module")
def untrained(spark):
    return PiiModel.fit(create_documents(spark, []))


def test_rule_based_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = "a@b.c|x|@|.|_|+|-| |(|)|😀|é|\n|1|0|00|25|255|256|1.2.3|10.0.".split(
        "|"
    )
    fragments += ["+44 20", "7946 0000", "4111 1111", "11111111"]
    texts = [
        *ODD_TEXTS,
        "a@b.c_d@e.f",
        "4111-1111-1111-1111",
        "0.00.0255.000000000001",
        "1.2.3.4.5.6.7.8",
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(600)]
    rows = collect_sorted_rows(
        queries.personal_data(
            spark, write_corpus(tmp_path, documents=create_documents(spark, texts))
        )
    )
    for (_, *counts, digest, spans), text in zip(rows, texts, strict=True):
        expected = brute_force_spans(text)
        serialized = ",".join(
            span for kind_spans in expected.values() for span in kind_spans
        )
        assert counts == [len(kind_spans) for kind_spans in expected.values()], text
        assert digest == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and spans.startswith(serialized)
    assert all(sum(row[column] for row in rows) >= 3 for column in range(1, 5))


def test_long_repetitive_texts_avoid_quadratic_time_and_stack_overflow(
    spark, untrained
):
    texts = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "+1" + " " * 300_000,
        "a@b" + ".c" * 100_000,
        "é 1.2.3.4 " * 5000,
    ]
    assert [
        len(spans)
        for spans in detect_pii_values(create_documents(spark, texts), untrained)
    ] == [0, 0, 0, 0, 1, 5000]


def test_labelling_functions_detect_pii_and_ignore_lookalikes(spark):
    cases = {
        "Please call (202) 555-0143 after six": [("local_phone", "(202) 555-0143")],
        "or +1 (202) 555-0143 abroad": [("phone", "+1 (202) 555-0143")],
        "her SSN is 219-09-9999.": [("national_id", "219-09-9999")],
        "IBAN DE89 3704 0044 0532 0130 00 please": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "amex card 3782 822463 10005": [("account", "3782 822463 10005")],
        "pay with 4111 1111 1111 1111 now": [("card", "4111 1111 1111 1111")],
        'token = "5f0c1d9e7b3a4c2d8e6f1a0b9c8d7e6f5a4b3c2d"': [
            ("secret", "5f0c1d9e7b3a4c2d8e6f1a0b9c8d7e6f5a4b3c2d")
        ],
        "Dear Dr. Quillfeather, meet María Zubizarra": [
            ("person", "Dr. Quillfeather"),
            ("person", "María Zubizarra"),
        ],
        "she lives at 12 Larkspur Lane now": [("address", "12 Larkspur Lane")],
        "see commit 5f0c1d9e7b3a4c2d8e6f1a0b9c8d7e6f5a4b3c2d for more": [],
        "order number 7302948571620394 has shipped": [],
        "ISBN 9780306406157, at 1700000000123 ms": [],
        "a form signed John Doe Inc": [],
        generate_text(0, 300).title(): [],
    }
    docs = create_documents(spark, list(cases))
    assert dict(zip(cases, detect_pii_values(docs, PiiModel.fit(docs)))) == cases


def test_expectation_maximization_recovers_labelling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.6, 0.7, 0.9])
    labels = np.where(rng.random((20_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, labels, -labels) * (
        rng.random((20_000, 5)) < 0.7
    )
    model = LabelModel(0.5, np.full(5, 0.75)).refined(
        *np.unique(votes, axis=0, return_counts=True)
    )
    np.testing.assert_allclose(
        [model.prevalence, *model.accuracies], [0.3, *accuracies], atol=0.02
    )


def test_classifier_learns_context_not_covered_by_labelling_functions(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_text(seed, 3)} account wallet {rng.randrange(10**15, 10**16)} {generate_text(seed, 1)}"
        for seed in range(150)
    ]
    texts += [
        f"{generate_text(seed, 3)} tracking parcel {rng.randrange(10**13, 10**14)}/x{seed}"
        for seed in range(150)
    ]
    model = PiiModel.fit(create_documents(spark, texts), kinds=LEARNED_KINDS[:1])
    unseen_docs = create_documents(
        spark, ["wallet 73029485716203 here", "parcel 73029485716203 here"]
    )
    wallet_probability, parcel_probability = (
        row.pii[0].probability
        for row in find_pii(unseen_docs, model, threshold=0).orderBy("doc_id").collect()
    )
    assert wallet_probability > parcel_probability


def test_redaction_replaces_overlapping_spans_once(spark, untrained):
    texts = [
        "😀 write to a.b@c.org, é or 10.0.0.1",
        "root@10.0.0.1!",
        "a@b.c+44 20 7946 0000",
        "nothing here",
        "",
        None,
    ]
    redacted = redact_pii(create_documents(spark, texts), untrained)
    expected = [
        "😀 write to [EMAIL], é or [IP]",
        "[EMAIL]!",
        "[EMAIL][PHONE]",
        "nothing here",
        "",
        None,
    ]
    assert collect_sorted_rows(redacted, "doc_id", "text") == list(enumerate(expected))
    assert "Exchange" not in get_physical_plan(
        redacted
    ) and "Python" not in get_physical_plan(redacted)

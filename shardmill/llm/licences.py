"""Scan texts for licence statements using a positional inverted index of rare words.

One pass over the corpus computes the IDF of each template word. The rarest words of every template are
indexed with their offsets. A text's words are looked up in the index, and each posting gives a candidate start
position for its template. Where two postings agree, the template's key phrases are verified.

The two rarest words of every key phrase are always indexed, so no occurrence of a licence name is missed.
The index is embedded in the query plan and grows only with the templates, so a scan needs no join or shuffle.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    col,
    concat,
    explode,
    flatten,
    forall,
    get,
    greatest,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shardmill.llm.columns import (
    AliasedColumns,
    compute_once,
    nested_literal,
    let,
    find_matches,
    index_range,
)
from shardmill.llm.licence_templates import TEMPLATES, Template

# Matches runs of digits, letters a-z and any non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_ANCHORS_PER_NOTICE = 6
_ANCHORS_PER_PHRASE = 2
_ENTRY = (
    "struct<label: string, length: int, margin: int, phrases: array<string>,"
    " pairs: array<struct<words: string, weight: double>>>"
)


@dataclass(frozen=True)
class LicenceIndex:
    """Licence templates and the inverse document frequencies of their words in a corpus."""

    templates: Sequence[Template]
    idf: Mapping[str, float]

    @classmethod
    def fit(
        cls, docs: DataFrame, templates: Sequence[Template] = TEMPLATES
    ) -> LicenceIndex:
        """Compute the IDF of each template word over all of ``docs``."""
        vocabulary = sorted(
            {word for template in templates for word in _tokenize_string(template.text)}
        )
        matched_words = array_intersect(
            _tokenize_column(col("text")), nested_literal(vocabulary, "array<string>")
        )
        doc_freqs = dict(
            docs.select(explode(matched_words).alias("word"))
            .groupBy("word")
            .count()
            .collect()
        )
        num_docs = docs.count()
        return cls(
            templates,
            {
                word: 1 + math.log((num_docs + 1) / (doc_freqs.get(word, 0) + 1))
                for word in vocabulary
            },
        )

    def postings(self) -> dict[str, list[dict[str, int]]]:
        """Map each anchor word to its postings: the ``template`` index and the word's ``offset`` in that template."""
        postings = defaultdict(list)
        for template_id, template in enumerate(self.templates):
            words = _tokenize_string(template.text)
            anchors = (
                self._rarest(words, range(len(words)), _ANCHORS_PER_NOTICE)
                if template.key_phrases
                else set()
            )
            for phrase in template.key_phrases or [template.text]:
                anchors |= self._rarest(
                    words,
                    _locate_phrase(_tokenize_string(phrase), words),
                    _ANCHORS_PER_PHRASE,
                )
            for offset in sorted(anchors):
                postings[words[offset]].append(
                    {"template": template_id, "offset": offset}
                )
        return postings

    def entry(self, template: Template) -> dict:
        """Build a template's verification data, including its key phrases and its bigrams with normalized weights."""
        words = _tokenize_string(template.text)
        weights = {
            f" {first} {second} ": self.idf[first] + self.idf[second]
            for first, second in pairwise(words)
        }
        return {
            "label": template.label,
            "length": len(words),
            "margin": len(words) // 4 if template.key_phrases else 0,
            "phrases": [
                f" {' '.join(_tokenize_string(phrase))} "
                for phrase in template.key_phrases or [template.text]
            ],
            "pairs": [
                {"words": bigram, "weight": weight / sum(weights.values())}
                for bigram, weight in weights.items()
            ],
        }

    def _rarest(self, words: list[str], offsets: range, count: int) -> set[int]:
        return set(
            sorted(
                offsets,
                key=lambda offset: (-self.idf[words[offset]], -len(words[offset])),
            )[:count]
        )


def scan_licences(
    docs: DataFrame, index: LicenceIndex, min_score: float = 0.6
) -> DataFrame:
    """Add ``n_words`` and ``licences`` columns, with matches ordered by template and then by position.

    Each match has a ``label``, a ``template`` index, a zero-based ``start_word`` and a ``score``: the weighted
    fraction of the template's bigrams found, which must be at least ``min_score``. Matching ignores case and
    punctuation. Rows are scanned independently, and a null text has no words.
    """
    aliased = AliasedColumns(docs)
    entries = nested_literal(
        [index.entry(template) for template in index.templates], f"array<{_ENTRY}>"
    )
    words = col("words")
    verified = transform(
        _find_candidate_alignments(words, index),
        lambda alignment: _verify_alignment(
            words, alignment, entries[alignment["template"]]
        ),
    )

    def deduplicate_matches(matches: Column) -> Column:
        """Keep the first of several nearby alignments of a notice, which occur when words are inserted."""

        def is_duplicate(match: Column, i: Column) -> Column:
            previous = get(matches, i - 1)
            within_margin = (
                match["start_word"] - previous["start_word"]
                <= entries[match["template"]]["margin"]
            )
            return (i > 0) & (match["template"] == previous["template"]) & within_margin

        return F.filter(matches, lambda match, i: ~is_duplicate(match, i))

    licences = let(
        F.filter(verified, lambda match: match["score"] >= min_score),
        deduplicate_matches,
    )
    tokenized = aliased.rows.withColumn(
        "words", compute_once(_tokenize_column(aliased["text"]))
    )
    scanned = tokenized.withColumn("n_words", size(words).cast("long")).withColumn(
        "licences", compute_once(licences)
    )
    return aliased.restore(scanned, n_words=col("n_words"), licences=col("licences"))


def _find_candidate_alignments(words: Column, index: LicenceIndex) -> Column:
    """Return the (``template``, ``start``) pairs supported by at least two postings of the text's words."""
    postings = index.postings()
    lookup = nested_literal(
        postings, "map<string, array<struct<template: int, offset: int>>>"
    )

    def get_alignments(pos: Column) -> Column:
        return transform(
            lookup[words[pos]],
            lambda posting: struct(
                posting["template"].alias("template"),
                (pos - posting["offset"]).alias("start"),
            ),
        )

    hits = F.filter(
        index_range(size(words)), lambda pos: words[pos].isin(list(postings))
    )
    return let(sort_array(flatten(transform(hits, get_alignments))), _repeated_values)


def _repeated_values(sorted_values: Column) -> Column:
    """Return the distinct values that occur more than once in a sorted array."""
    return F.filter(
        sorted_values,
        lambda value, i: (value == get(sorted_values, i + 1))
        & ~value.eqNullSafe(get(sorted_values, i - 1)),
    )


def _verify_alignment(words: Column, alignment: Column, entry: Column) -> Column:
    """Build the match struct for an alignment. Its score is null if any key phrase is missing."""
    passage_start = greatest(alignment["start"] - entry["margin"], lit(0))
    passage_words = F.slice(
        words,
        passage_start + 1,
        alignment["start"] + entry["length"] + entry["margin"] - passage_start,
    )

    def score_passage(passage: Column) -> Column:
        missing_bigrams = F.filter(
            entry["pairs"], lambda bigram: ~passage.contains(bigram["words"])
        )
        score = aggregate(
            missing_bigrams, lit(1.0), lambda acc, bigram: acc - bigram["weight"]
        )
        return when(
            forall(entry["phrases"], lambda phrase: passage.contains(phrase)), score
        )

    return struct(
        entry["label"].alias("label"),
        alignment["template"].alias("template"),
        greatest(alignment["start"], lit(0)).cast("long").alias("start_word"),
        let(
            concat(lit(" "), array_join(passage_words, " "), lit(" ")), score_passage
        ).alias("score"),
    )


def _tokenize_column(text: Column) -> Column:
    return find_matches(lower(text), WORD)


def _tokenize_string(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def _locate_phrase(phrase: list[str], words: list[str]) -> range:
    for start in range(len(words)):
        if (
            len(phrase) >= _ANCHORS_PER_PHRASE
            and words[start : start + len(phrase)] == phrase
        ):
            return range(start, start + len(phrase))
    raise ValueError(
        f"A key phrase has to be two or more words of its template, unlike {' '.join(phrase)!r}."
    )

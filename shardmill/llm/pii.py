"""Detect and redact PII with weak supervision, using only DataFrame functions.

Regexes extract candidate spans, and regex, gazetteer and context labellers vote on them. Spark counts the vote
patterns over the whole corpus, and expectation-maximization uses those counts to estimate each labeller's
accuracy for each PII kind. The posteriors serve as soft labels for training a span classifier, which also uses
a span's shape and neighbouring words as features. The classifier's weights are embedded in the query plan as a
literal, so inference is a single pass over the rows with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exp,
    format_string,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from shardmill.llm.columns import (
    AliasedColumns,
    compute_once,
    nested_literal,
    let,
    prefix_scan,
)
from shardmill.llm.pii_kinds import KINDS, PiiKind
from shardmill.llm.pii_labellers import LABELLERS, find_candidates, votes
from shardmill.llm.sampling import bounded_sample
from shardmill.llm.weak_supervision import LabelModel, fit_logistic, logit
from shardmill.sources.scratch import write_scratch_table

PRIOR = LabelModel(
    prevalence=0.4, accuracies=np.array([labeller.accuracy for labeller in LABELLERS])
)

# Weight vector layout: the bias, three weights per labeller (one per possible vote), then the hashed features.
_HASHED_FEATURE_OFFSET = 1 + 3 * len(LABELLERS)
_HASHED_FEATURES = 1024


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeller accuracies and span classifier weights for each PII kind."""

    kinds: Sequence[PiiKind]
    label_models: Sequence[LabelModel]
    weights: Sequence[np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        kinds: Sequence[PiiKind] = KINDS,
        spans_per_kind: int = 2000,
    ) -> PiiModel:
        """Fit the model on the ``text`` column of unlabelled documents.

        Accuracies are estimated from all candidates, but at most 3 ** len(LABELLERS) vote pattern counts per
        kind are collected to the driver. Each classifier is trained on at most ``spans_per_kind`` distinct
        candidates. A kind without candidates keeps the labellers' prior accuracies.
        """

        def featurize(kind_index: int, kind: PiiKind, candidate: Column) -> Column:
            return struct(
                lit(kind_index).alias("kind"),
                votes(kind, candidate).alias("votes"),
                _hash_span_features(candidate).alias("traits"),
            )

        candidates_df = write_scratch_table(
            docs.select(inline(_map_candidates(kinds, col("text"), featurize))), "pii"
        )
        pattern_counts = candidates_df.groupBy("kind", "votes").count().collect()
        feature_columns = {
            "features": _active_feature_indices(col("votes"), col("traits")),
            "without_votes": _active_feature_indices(
                array_repeat(lit(0), len(LABELLERS)), col("traits")
            ),
        }
        sample = (
            bounded_sample(candidates_df, spans_per_kind, per="kind")
            .withColumns(feature_columns)
            .collect()
        )

        label_models = [
            _fit_label_model([row for row in pattern_counts if row.kind == kind_index])
            for kind_index in range(len(kinds))
        ]
        weights = [
            _train_span_classifier(
                [row for row in sample if row.kind == kind_index], model
            )
            for kind_index, model in enumerate(label_models)
        ]
        return cls(kinds, label_models, weights)


def find_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.5) -> DataFrame:
    """Add a ``pii`` column of detected spans, ordered by kind and then by position in the text.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, the classifier's ``probability``,
    and a ``by_definition`` flag for rule-based matches. Rule-based spans are always kept and may overlap. Other
    spans are kept if they meet the ``threshold`` and are not nested in another span. Rows are processed
    independently, and null text has no spans.
    """
    aliased = AliasedColumns(docs)
    annotated_df = aliased.rows.withColumn(
        "pii", compute_once(_detect_spans(aliased["text"], model, threshold))
    )
    return aliased.restore(annotated_df, pii=col("pii"))


def redact_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.5) -> DataFrame:
    """Replace each span that ``find_pii`` detects in ``text`` with a marker for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the kind of the first span. Null text stays null.
    """
    aliased = AliasedColumns(docs)
    annotated_df = aliased.rows.withColumn(
        "pii", compute_once(_detect_spans(aliased["text"], model, threshold))
    )
    redacted_text = when(
        size("pii") > 0, _redact_spans(aliased["text"], col("pii"))
    ).otherwise(aliased["text"])
    return aliased.restore(annotated_df, text=redacted_text)


def _map_candidates(
    kinds: Sequence[PiiKind],
    text: Column,
    map_fn: Callable[[int, PiiKind, Column], Column],
) -> Column:
    def map_kind(kind_index: int, kind: PiiKind) -> Column:
        return transform(
            find_candidates(kind, text),
            lambda candidate: map_fn(kind_index, kind, candidate),
        )

    return concat(
        *[map_kind(kind_index, kind) for kind_index, kind in enumerate(kinds)]
    )


def _hash_span_features(candidate: Column) -> Column:
    """Hash the features that no labeller uses: the span's shape, length and neighbouring words."""
    shape = regexp_replace(
        regexp_replace(candidate["value"], r"\p{L}+", "a"), "[0-9]+", "9"
    )
    features = [
        left(shape, lit(16)),
        least(length(candidate["value"]), lit(80)),
        regexp_extract(candidate["before"], r"(\p{L}++)\P{L}*+\z", 1),
        regexp_extract(candidate["after"], r"\p{L}+", 0),
    ]
    hashes = [
        pmod(F.hash(lit(index), feature), lit(_HASHED_FEATURES))
        for index, feature in enumerate(features)
    ]
    return array(*hashes)


def _active_feature_indices(labeller_votes: Column, hashed_features: Column) -> Column:
    """Return the weight vector indices of a span's active features."""
    vote_indices = transform(
        labeller_votes, lambda vote, labeller_index: 3 * labeller_index + vote + 2
    )
    return concat(
        array(lit(0)),
        vote_indices,
        transform(hashed_features, lambda bucket: bucket + _HASHED_FEATURE_OFFSET),
    )


def _vote_matrix(rows: list[Row]) -> np.ndarray:
    return np.array([row.votes for row in rows]).reshape(-1, len(LABELLERS))


def _fit_label_model(pattern_counts: list[Row]) -> LabelModel:
    pattern_counts = sorted(pattern_counts)
    return PRIOR.refined(
        _vote_matrix(pattern_counts), np.array([row["count"] for row in pattern_counts])
    )


def _train_span_classifier(sample: list[Row], label_model: LabelModel) -> np.ndarray:
    """Train a span classifier, initialized from the label model so that votes unseen in the sample still count.

    Each span is also included with all votes masked as abstentions. This forces the classifier to learn from
    the hashed features, so it can score spans on which the labellers abstain or disagree.
    """
    vote_weights = np.outer(logit(label_model.accuracies), [-1, 0, 1]).ravel()
    initial_weights = np.r_[
        logit(label_model.prevalence), vote_weights, np.zeros(_HASHED_FEATURES)
    ]
    if not sample:
        return initial_weights
    sample = sorted(sample)
    features = np.array(
        [*(row.features for row in sample), *(row.without_votes for row in sample)]
    )
    return fit_logistic(
        features,
        np.tile(label_model.posterior(_vote_matrix(sample)), 2),
        initial_weights,
    )


def _detect_spans(text: Column, model: PiiModel, threshold: float) -> Column:
    def classify(kind_index: int, kind: PiiKind, candidate: Column) -> Column:
        weights = nested_literal(
            model.weights[kind_index].round(6).tolist(), "array<double>"
        )
        feature_indices = _active_feature_indices(
            votes(kind, candidate), _hash_span_features(candidate)
        )
        log_odds = aggregate(
            feature_indices, lit(0.0), lambda acc, index: acc + weights[index]
        )
        return struct(
            lit(kind.name).alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            (1 / (1 + exp(-log_odds))).alias("probability"),
            lit(kind.definition is not None).alias("by_definition"),
        )

    scored_spans = _map_candidates(model.kinds, text, classify)
    accepted_spans = F.filter(
        scored_spans,
        lambda span: span["by_definition"] | (span["probability"] >= threshold),
    )
    return let(accepted_spans, _drop_nested_spans)


def _sweep_spans(
    spans: Column, result_fn: Callable[[Column, Column], Column]
) -> Column:
    """Call ``result_fn`` with the sorted span entries and the running maximum of their end offsets.

    Entries are sorted by start, longest first. Each holds the span's ``start`` and its index ``at`` in ``spans``.
    """

    def to_sort_entry(span: Column, index: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            -span["end"],
            ~span["by_definition"],
            index.alias("at"),
        )

    def apply_with_max_ends(sorted_entries: Column) -> Column:
        ends = transform(sorted_entries, lambda entry: spans[entry["at"]]["end"])
        return let(
            prefix_scan(ends, greatest),
            lambda max_ends: result_fn(sorted_entries, max_ends),
        )

    return let(sort_array(transform(spans, to_sort_entry)), apply_with_max_ends)


def _drop_nested_spans(spans: Column) -> Column:
    def filter_spans(sorted_entries: Column, max_ends: Column) -> Column:
        def should_keep(entry: Column, rank: Column) -> Column:
            return spans[entry["at"]]["by_definition"] | (
                max_ends[rank] > coalesce(get(max_ends, rank - 1), lit(0))
            )

        return transform(
            sort_array(F.filter(sorted_entries, should_keep)["at"]),
            lambda index: spans[index],
        )

    return _sweep_spans(spans, filter_spans)


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(
        characters: Column, sorted_entries: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def redact_segment(entry: Column, rank: Column) -> Column:
            previous_end = coalesce(get(max_ends, rank - 1), lit(0))
            marker = format_string("[%s]", upper(spans[entry["at"]]["kind"]))
            return when(
                entry["start"] >= previous_end,
                concat(slice_text(previous_end, entry["start"]), marker),
            )

        return concat_ws(
            "",
            transform(sorted_entries, redact_segment),
            slice_text(element_at(max_ends, -1), size(characters)),
        )

    # Use a character array: a slice costs O(slice length), whereas each substring call scans from the start.
    return let(
        split(text, ""),
        lambda characters: _sweep_spans(
            spans, partial(build_redacted_text, characters)
        ),
    )

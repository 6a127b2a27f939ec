"""Identify languages hierarchically: first the family, then the language within it.

Both stages use one-vs-one voting among linear SVMs on hashed character n-grams. Each binary classifier
only has to separate two related classes, and a hundred languages need a few hundred classifiers instead of
the five thousand that flat voting would require. Each classifier is trained in its own Spark task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    inline,
    isnotnull,
    lower,
    regexp_replace,
    row_number,
    when,
    xxhash64,
)

from shardmill.llm.columns import AliasedColumns, nested_literal
from shardmill.llm.linear_svm import SparseRow, fit_svm
from shardmill.llm.sampling import bounded_sample
from shardmill.sources.scratch import materialize

UNDETERMINED = "und"
MAX_CLASSIFIERS = 2000

# ISO 639-1 codes grouped by language family branch. Any other label is treated as its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv".split(),
    "romance": "ca es fr gl it la oc pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "baltic": "lt lv".split(),
    "celtic": "br cy ga gd".split(),
    "indo-iranian": "bn fa gu hi ku mr ne pa ps ur".split(),
    "uralic": "et fi hu".split(),
    "turkic": "az kk ky tr tt uz".split(),
    "semitic": "am ar he mt".split(),
    "dravidian": "kn ml ta te".split(),
    "austronesian": "id jv ms su tl".split(),
}

_FEATURE_BITS = 13
_DIMENSIONS = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_EXCERPT_CHARS = (15, 50)
_TEXT_BATCH_SIZE = 256


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, and the weights of their pairwise classifiers.

    ``weights[0]`` has one row per pair of families, and ``weights[1 + f]`` has one row per pair of
    languages in family ``f``, in ``itertools.combinations`` order.
    """

    families: Sequence[Sequence[str]]
    weights: Sequence[np.ndarray]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        examples_per_class: int = 1000,
        families: Mapping[str, Sequence[str]] = FAMILIES,
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` columns only, skipping rows with no label or no letters.

        Each classifier uses at most ``examples_per_class`` distinct texts per class, sampled by hash.
        Raises ValueError if the labels require more than ``MAX_CLASSIFIERS`` classifiers (32 KiB each).
        """
        valid_rows = labelled.filter(
            isnotnull("lang") & col("text").rlike(r"\p{L}")
        ).select("lang", "text")
        sample = materialize(bounded_sample(valid_rows, examples_per_class, per="lang"))
        labels = sorted(
            row.lang
            for row in sample.select("lang").distinct().take(MAX_CLASSIFIERS + 2)
        )
        family_groups = _group_by_family(labels, families)
        class_sets = [
            family_groups,
            *[[[lang] for lang in family] for family in family_groups],
        ]
        pair_counts = [len(classes) * (len(classes) - 1) // 2 for classes in class_sets]
        if sum(pair_counts) > MAX_CLASSIFIERS:
            raise ValueError(
                f"The labels need over {MAX_CLASSIFIERS} machines. Group more of them into families."
            )

        class_pairs = [
            pair for classes in class_sets for pair in combinations(classes, 2)
        ]
        grouped_examples = _build_training_examples(
            sample, class_pairs, examples_per_class
        ).groupBy("machine")
        rows = sorted(
            grouped_examples.applyInArrow(
                _train_classifier, "machine int, weights binary"
            ).collect()
        )
        weights = np.frombuffer(b"".join(row.weights for row in rows), "<f4").reshape(
            -1, _DIMENSIONS + 1
        )
        return cls(family_groups, np.split(weights, np.cumsum(pair_counts)[:-1]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its confidence ``score``, based only on each row's full text.

    The score ranges from 0 to 1, increases with the minimum margin across both stages, and is 0.5 on a decision
    boundary. Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has
    no languages. Voting ties go to the larger minimum margin. Rows are classified independently.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.families, model.weights)
    )

    @arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        batch_starts = range(0, max(len(texts), 1), _TEXT_BATCH_SIZE)
        return pa.concat_arrays(
            [
                _predict(
                    texts[start : start + _TEXT_BATCH_SIZE].to_pylist(),
                    *broadcast_model.value,
                )
                for start in batch_starts
            ]
        )

    aliased = AliasedColumns(docs)
    predictions = aliased.rows.withColumn(
        "verdict", predict(_normalize_text(aliased["text"]))
    )
    return aliased.restore(
        predictions, lang_pred=col("verdict.lang"), score=col("verdict.score")
    )


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and replace each run of non-letters with a space. Return null if it has no letters."""
    return when(
        text.rlike(r"\p{L}"),
        regexp_replace(lower(text), r"[^\p{L}\p{M}]{2,}|[^\p{L}\p{M} ]", " "),
    )


def _group_by_family(
    labels: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    family_by_code = {code: name for name, codes in families.items() for code in codes}
    grouped = defaultdict(list)
    for label in labels:
        code = label.lower().replace("_", "-").partition("-")[0]
        grouped[
            family_by_code.get(label) or family_by_code.get(code) or (code,)
        ].append(label)
    return list(grouped.values())


def _build_training_examples(
    sample: DataFrame,
    class_pairs: Sequence[tuple[list[str], list[str]]],
    examples_per_class: int,
) -> DataFrame:
    """Replicate sampled texts for each classifier (``machine``) covering their language, with the class ``sign``."""
    assignments = defaultdict(list)
    for classifier_id, pair in enumerate(class_pairs):
        for sign, class_langs in zip((1, -1), pair):
            for lang in class_langs:
                assignments[lang].append(
                    {
                        "machine": classifier_id,
                        "sign": sign,
                        "quota": max(1, examples_per_class // len(class_langs)),
                    }
                )
    assignment_cols = inline(
        nested_literal(
            assignments,
            "map<string, array<struct<machine: int, sign: int, quota: int>>>",
        )[col("lang")]
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(xxhash64("text")))
    ranked = sample.select(
        "lang", rank.alias("rank"), _normalize_text(col("text")).alias("letters")
    )
    return ranked.select("*", assignment_cols).filter("rank <= quota")


def _train_classifier(examples: pa.Table) -> pa.Table:
    """Train one classifier on full texts, augmented with short excerpts to improve accuracy on short inputs."""
    examples = examples.sort_by([("lang", "ascending"), ("rank", "ascending")])
    rows = []
    for text in (value.as_py() for value in examples["letters"]):
        middle = text.find(" ", len(text) // 2, -1) + 1
        rows += [
            _extract_sparse_features(segment)
            for segment in (
                text,
                *[text[middle : middle + size] for size in _EXCERPT_CHARS],
            )
        ]
    labels = np.repeat(examples["sign"].to_numpy(), 1 + len(_EXCERPT_CHARS))
    weights = fit_svm(rows, labels, _DIMENSIONS).astype("<f4")
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


def _extract_features(text: str) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed character 1- to 4-grams (a unit vector)."""
    code_points = np.frombuffer(f" {text.strip()} ".encode("utf-32-le"), "<u4")
    counts = np.zeros(_DIMENSIONS, np.float32)
    ngram_hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        ngram_hashes = (ngram_hashes[:-1] ^ code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        counts += np.bincount(
            ngram_hashes >> (32 - _FEATURE_BITS), minlength=_DIMENSIONS
        )
    return np.sqrt(counts / counts.sum())


def _extract_sparse_features(text: str) -> SparseRow:
    features = _extract_features(text)
    return np.flatnonzero(features).astype(np.int32), features[features > 0]


def _predict(
    texts: list[str | None],
    families: Sequence[Sequence[str]],
    weights: Sequence[np.ndarray],
) -> pa.Array:
    langs = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    valid_indices = np.flatnonzero([text is not None for text in texts])
    if families and len(valid_indices):
        features = np.stack([_extract_features(texts[i]) for i in valid_indices])
        family_ids, family_margins = _vote_one_vs_one(
            features, weights[0], len(families)
        )
        for family_id in np.unique(family_ids):
            in_family = family_ids == family_id
            lang_ids, lang_margins = _vote_one_vs_one(
                features[in_family], weights[1 + family_id], len(families[family_id])
            )
            langs[valid_indices[in_family]] = np.array(families[family_id], object)[
                lang_ids
            ]
            scores[valid_indices[in_family]] = (
                1 + np.tanh(2 * np.minimum(lang_margins, family_margins[in_family]))
            ) / 2
    return pa.StructArray.from_arrays(
        [pa.array(langs, pa.string()), pa.array(scores.round(6))], ["lang", "score"]
    )


def _vote_one_vs_one(
    features: np.ndarray, weights: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class with the most pairwise votes for each text, and that class's minimum pairwise margin."""
    pairwise_scores = features.astype(np.float64) @ weights[:, :-1].T + weights[:, -1]
    margins = np.full((len(features), num_classes, num_classes), np.inf)
    first, second = np.triu_indices(num_classes, 1)
    margins[:, first, second], margins[:, second, first] = (
        pairwise_scores,
        -pairwise_scores,
    )
    min_margins = margins.min(axis=2)
    predictions = ((margins > 0).sum(axis=2) + np.tanh(min_margins) / 3).argmax(axis=1)
    return predictions, min_margins[np.arange(len(features)), predictions]

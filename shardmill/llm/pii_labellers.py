"""Candidate PII span extraction, and the regex, gazetteer and context labellers that vote on the spans."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    left,
    lit,
    lower,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from shardmill.llm.columns import let, find_matches, prefix_scan
from shardmill.llm.pii_kinds import PiiKind, any_of

CONTEXT_CHARS = 32

# Context words that typically precede or follow a non-PII identifier or quantity.
NON_PII_PRECEDING_WORDS = (
    """version build release order invoice isbn ean sku serial tracking part
    commit hash sha md5 checksum uuid timestamp""".split()
)
NON_PII_FOLLOWING_WORDS = "ms ns seconds bytes kb mb gb km kg usd eur inc ltd gmbh university airport hospital".split()
# Placeholder values commonly used in documentation and forms.
PLACEHOLDER = r"(?i)example|dummy|sample|xxxx|\bdoe\b|mustermann|^\W*(\d)(?:\W*\1){7}|^\W*0?1\W?2\W?3\W*4\W?5\W?6\W?7"


class Labeller(NamedTuple):
    """A labelling function that votes on a candidate, with its prior ``accuracy``."""

    name: str
    accuracy: float
    vote: Callable[[PiiKind, Column], Column]


def _vote(yes: Column | None = None, no: Column | None = None) -> Column:
    always_false = lit(False)
    return (
        when(always_false if no is None else no, -1)
        .when(always_false if yes is None else yes, 1)
        .otherwise(0)
    )


def _binary_vote(condition: Column) -> Column:
    return when(condition, 1).otherwise(-1)


def _is_preceded_by(words: list[str], candidate: Column, words_between: int) -> Column:
    gap_pattern = rf"(?:\P{{L}}++\p{{L}}++){{0,{words_between}}}"
    return candidate["before"].rlike(
        rf"(?<!\p{{L}}){any_of(words)}{gap_pattern}\P{{L}}*+\z"
    )


def _vote_on_format(kind: PiiKind, candidate: Column) -> Column:
    return _binary_vote(candidate["value"].rlike(rf"^(?:{kind.form})\z"))


def _vote_on_validity(kind: PiiKind, candidate: Column) -> Column:
    return _binary_vote(kind.check(candidate["value"])) if kind.check else _vote()


def _vote_on_gazetteer(kind: PiiKind, candidate: Column) -> Column:
    return _vote(yes=candidate["value"].rlike(kind.listed) if kind.listed else None)


def _vote_on_placeholder(kind: PiiKind, candidate: Column) -> Column:
    return _vote(no=candidate["value"].rlike(PLACEHOLDER))


def _vote_on_cue(kind: PiiKind, candidate: Column) -> Column:
    return _vote(yes=_is_preceded_by(kind.cues.split(), candidate, words_between=2))


def _vote_on_non_pii_context(kind: PiiKind, candidate: Column) -> Column:
    has_non_pii_suffix = candidate["after"].rlike(
        rf"^ ?{any_of(NON_PII_FOLLOWING_WORDS)}(?!\p{{L}})"
    )
    return _vote(
        no=_is_preceded_by(NON_PII_PRECEDING_WORDS, candidate, words_between=1)
        | has_non_pii_suffix
    )


def _vote_on_boundaries(kind: PiiKind, candidate: Column) -> Column:
    """Vote for standalone candidates and against parts of a path, file name or longer number, which are rarely PII."""
    return _binary_vote(
        ~(
            candidate["before"].rlike(r"(?:[/\\]|[0-9],)\z")
            | candidate["after"].rlike(r"^(?:[/\\]|[.,]\w)")
        )
    )


LABELLERS = (
    Labeller("regex: usual form", 0.75, _vote_on_format),
    Labeller("regex: check digits", 0.7, _vote_on_validity),
    Labeller("gazetteer: known entry", 0.85, _vote_on_gazetteer),
    Labeller("gazetteer: placeholder", 0.97, _vote_on_placeholder),
    Labeller("context: cue", 0.9, _vote_on_cue),
    Labeller("context: impersonal", 0.97, _vote_on_non_pii_context),
    Labeller("context: stands alone", 0.75, _vote_on_boundaries),
)


def votes(kind: PiiKind, candidate: Column) -> Column:
    """Return an array with each labeller's vote: 1 for PII, -1 for non-PII, or 0 to abstain."""
    return array(*[labeller.vote(kind, candidate) for labeller in LABELLERS])


def find_candidates(kind: PiiKind, text: Column) -> Column:
    """Extract candidates in order, with ``value``, ``start``, ``end`` and lowercased ``before`` and ``after`` context.

    Spark returns regex matches without their offsets, so offsets are computed as running sums of the lengths
    of the matches and the gaps between them. Offsets are in code points, and ``end`` is exclusive.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, index: Column) -> Column:
            return struct(
                matches[index].alias("value"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                lower(right(gaps[index], lit(CONTEXT_CHARS))).alias("before"),
                lower(left(gaps[index + 1], lit(CONTEXT_CHARS))).alias("after"),
            )

        lengths = transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return transform(
            prefix_scan(lengths, lambda acc, length: acc + length), build_candidate
        )

    def split_and_locate(matches: Column) -> Column:
        return let(
            when(size(matches) > 0, split(text, kind.pattern)),
            lambda gaps: locate_matches(matches, gaps),
        )

    candidates = let(find_matches(text, kind.pattern), split_and_locate)
    return (
        F.filter(candidates, lambda candidate: kind.definition(candidate["value"]))
        if kind.definition
        else candidates
    )

"""Filter documents for quality using threshold rules on length, symbols, stop words and lines.

The rules compile to built-in expressions on the text, so evaluation is a single pass over the rows
with no shuffle and no UDF. Most rules follow Rae et al., "Scaling Language Models" (2021).
"""

from collections.abc import Collection, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shardmill.llm.columns import (
    WORD,
    AliasedColumns,
    compute_once,
    let,
    find_matches,
    shingles,
)

REPETITION_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"

# The most frequent function words in English, German, French and Spanish, one line per language.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as by be at this are from have not or an but they we you
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine einer als auch es
    de la le les et un une du en est que qui dans pour par sur au avec pas ce il
    el los las y del se por con no una su para al lo como más
    """.split())


class Rule(NamedTuple):
    """Inclusive bounds on a count, or on its ratio to the count named by ``per``."""

    name: str
    count: str
    per: str | None = None
    minimum: float | None = None
    maximum: float | None = None


BASE_RULES = (
    Rule("too_short", "n_words", minimum=20),
    Rule("repeated_passages", "n_repeat_words", per="n_words", maximum=0.3),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", minimum=2.5, maximum=12),
    Rule("symbols", "n_symbols", per="n_words", maximum=0.1),
    Rule("few_letters", "n_letters", per="word_chars", minimum=0.6),
    Rule("shouting", "n_capitals", per="n_letters", maximum=0.4),
    Rule("few_stop_words", "n_stop_words", per="n_words", minimum=0.02),
    Rule("repeated_lines", "dup_line_chars", per="line_chars", maximum=0.3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", maximum=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", maximum=0.5),
)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add ``counts`` (see ``text_counts``), the names of the ``failed_rules``, and ``kept``, true if no rule failed.

    Rows are evaluated independently, so duplicate rows get the same result. All counts are 0 for null or
    blank text, and a 0/0 ratio never violates a rule. ``stop_words`` must be lowercase and cover every
    language that should be kept.
    """
    aliased = AliasedColumns(docs)
    evaluated_df = _evaluate_rules(aliased, rules, stop_words)
    failed_rules = col("failed_rules")
    return aliased.restore(
        evaluated_df,
        counts=col("counts"),
        failed_rules=failed_rules,
        kept=size(failed_rules) == 0,
    )


def keep_good_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule (see ``judge_quality``), unchanged."""
    aliased = AliasedColumns(docs)
    return aliased.restore(
        _evaluate_rules(aliased, rules, stop_words).filter(size("failed_rules") == 0)
    )


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of all the text metrics that rules can reference.

    Words are runs of characters other than ASCII whitespace, and lengths are in code points. Blank lines
    are ignored, and a line is a duplicate if it equals an earlier one. ``n_repeat_words`` counts the
    words covered by any 8-gram that occurs more than once, including its first occurrence.
    """
    text = coalesce(text, lit(""))

    def compute_counts(words: Column, lines: Column) -> Column:
        line_chars = length(concat_ws("", lines))
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": _count_characters(text, SYMBOLS),
            "n_letters": _count_characters(text, r"[\p{L}\p{M}]"),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
            ),
            "n_repeat_words": let(
                shingles(words, REPETITION_WINDOW), _count_words_in_repeats
            ),
            "n_lines": size(lines),
            "line_chars": line_chars,
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "dup_line_chars": line_chars - length(concat_ws("", array_distinct(lines))),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        find_matches(text),
        lambda words: let(non_blank_lines, lambda lines: compute_counts(words, lines)),
    )


def _evaluate_rules(
    aliased: AliasedColumns, rules: Sequence[Rule], stop_words: Collection[str]
) -> DataFrame:
    counts_df = aliased.rows.withColumn(
        "counts", compute_once(text_counts(aliased["text"], stop_words))
    )
    failures = array(
        *[when(_violates_rule(rule, col("counts")), rule.name) for rule in rules]
    )
    return counts_df.withColumn(
        "failed_rules", array_compact(failures.cast("array<string>"))
    )


def _violates_rule(rule: Rule, counts: Column) -> Column:
    """Check for a rule violation using integer arithmetic, so that a ratio exactly on its bound passes."""
    base_count = counts[rule.per] if rule.per else lit(1)

    def compare_to_bound(bound: float) -> Column:
        fraction = Fraction(bound).limit_denominator()
        return (
            counts[rule.count] * fraction.denominator - base_count * fraction.numerator
        )

    too_low = lit(False) if rule.minimum is None else compare_to_bound(rule.minimum) < 0
    too_high = (
        lit(False) if rule.maximum is None else compare_to_bound(rule.maximum) > 0
    )
    return too_low | too_high


def _count_characters(text: Column, character_class: str) -> Column:
    return length(concat_ws("", find_matches(text, f"{character_class}+")))


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_words_in_repeats(ngrams: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams so that duplicates are adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            ngram = entry["window"]
            return (ngram == get(sorted_entries, index - 1)["window"]) | (
                ngram == get(sorted_entries, index + 1)["window"]
            )

        return sort_array(F.filter(sorted_entries, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(REPETITION_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, increment: acc + increment)

    entries = transform(
        ngrams, lambda ngram, start: struct(ngram.alias("window"), start.alias("start"))
    )
    all_distinct = size(array_distinct(ngrams)) == size(ngrams)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(entries), find_duplicate_starts), count_covered_words)
    )

"""Column expressions shared by the text operators."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    from_json,
    get,
    isnull,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def find_matches(text: Column, pattern: str = WORD) -> Column:
    """Return all leftmost, non-overlapping matches of ``pattern`` (words by default); empty for null text."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace; 0 for null text."""
    return size(find_matches(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark inlines an expression wherever it is used, so one referenced inside a higher-order array
    function would otherwise be re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def compute_once(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters and projections reuse its result instead of recomputing it."""
    return explode(array(value))


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def shingles(words: Column, length: int) -> Column:
    """Return all space-joined n-grams of ``length`` words, preserving order and duplicates."""
    return let(
        words,
        lambda tokens: transform(
            index_range(size(tokens) - length + 1),
            lambda start: concat_ws(" ", F.slice(tokens, start + 1, length)),
        ),
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a cumulative sum, in O(n log n) by doubling the stride."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(get(acc, i - stride), value)
            ).otherwise(value),
        )

    return let(
        values,
        lambda arr: aggregate(
            index_range(ceil(log2(size(arr))).cast("int")), arr, scan_step
        ),
    )


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a literal from nested lists and dicts, sent to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(value)), data_type)


class AliasedColumns:
    """Alias the input columns to avoid name collisions with an operator's temporary columns."""

    def __init__(self, rows: DataFrame):
        self._names = {
            f"_carried_{index}": name for index, name in enumerate(rows.columns)
        }
        self.rows = rows.toDF(*self._names)

    def __getitem__(self, name: str) -> Column:
        for alias, original in self._names.items():
            if original.lower() == name.lower():
                return col(alias)
        raise KeyError(f"The table has no column {name!r}.")

    @property
    def content_hash(self) -> Column:
        """A hash of the whole row, used as a tiebreaker for rows with equal keys."""
        # Spark's hash skips nulls, so include a null indicator for each column.
        return xxhash64(
            *map(isnull, self._names),
            *[col(alias).cast("string") for alias in self._names],
        )

    def restore(self, rows: DataFrame, **results: Column) -> DataFrame:
        """Restore the original column names and add ``results``, replacing columns with the same name."""
        result_cols = {
            name.lower(): value.alias(name) for name, value in results.items()
        }
        restored = [
            result_cols.pop(name.lower(), col(alias).alias(name))
            for alias, name in self._names.items()
        ]
        return rows.select(*restored, *result_cols.values())

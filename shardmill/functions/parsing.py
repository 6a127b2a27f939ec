"""Parse dates and numbers from dirty text. Unparseable values become null instead of raising an error.

Each cast is guarded by a pattern check. A failed cast incurs the cost of a Java exception, and dirty
input would trigger far too many of them.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    trim,
    when,
)

# Accepted date layouts. The separator determines the field order: 03/04/2026 is in March, 03-04-2026 in April.
DATE_LAYOUTS = ("y-m-d", "m/d/y", "d-m-y")

_DATE_PARTS = {
    "y": r"((?!0000)\d{4})",
    "m": r"(1[0-2]|0?[1-9])",
    "d": r"([12]\d|3[01]|0?[1-9])",
}


def _as_year_month_day(text: Column, layout: str) -> Column:
    """Normalize text that fully matches ``layout`` to year-month-day; other text becomes null."""
    pattern = (
        "^"
        + "".join(_DATE_PARTS.get(symbol, re.escape(symbol)) for symbol in layout)
        + r"\z"
    )
    if layout == "y-m-d":
        return when(text.rlike(pattern), text)
    parts = [symbol for symbol in layout if symbol in _DATE_PARTS]
    replacement = "-".join(f"${parts.index(part) + 1}" for part in "ymd")
    return when(text.rlike(pattern), regexp_replace(text, pattern, replacement))


def parse_date(text: Column, layouts: Sequence[str] = DATE_LAYOUTS) -> Column:
    """Parse a valid calendar date using the first matching entry in ``layouts``.

    In a layout, ``y`` matches four digits, ``m`` and ``d`` match one or two, and any other
    character is a literal. Leading and trailing spaces are ignored.
    """
    return coalesce(
        *[_as_year_month_day(trim(text), layout) for layout in layouts]
    ).try_cast("date")


def parse_quantity(text: Column) -> Column:
    """Parse a 32-bit integer, keeping only digits and minus signs: ``3 pcs`` is 3, but ``2.5`` is 25."""
    is_all_digits = btrim(text, lit(string.digits)) == ""
    number = regexp_extract(regexp_replace(text, "[^0-9-]", ""), r"^-?\d++$", 0)
    return empty_to_null(when(is_all_digits, text).otherwise(number)).try_cast("int")


def parse_price(text: Column) -> Column:
    """Parse a finite number, treating commas as dots and keeping only digits and dots.

    ``$12.50`` and ``12,50`` are 12.5. Signs are dropped, so ``-5`` is 5, and a thousands separator is
    treated as a decimal point, so ``1,234`` is 1.234 and ``1,234.56`` is null.
    """
    cleaned = regexp_replace(replace(text, lit(","), lit(".")), "[^0-9.]", "")
    number = regexp_substr(cleaned, lit(r"^(?:\d++\.?\d*+|\.\d++)$")).try_cast("double")
    return nullif(number, lit(float("inf")))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def has_text(col_name: str) -> Column:
    """Check that a column is neither null nor empty. The result is never null."""
    return col(col_name).isNotNull() & (col(col_name) != "")

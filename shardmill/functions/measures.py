"""Dimensions, measures and sort keys shared by load jobs and reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    day,
    hour,
    least,
    lit,
    make_timestamp_ntz,
    month,
    nullif,
    struct,
    trunc,
    year,
)


def order_month() -> Column:
    """Truncate ``order_date`` to the first day of the month, aliased as ``month``."""
    return trunc("order_date", "month").alias("month")


def month_index(col_name: str) -> Column:
    """Return an index that increases by one per calendar month, for exact month arithmetic."""
    return year(col_name) * 12 + month(col_name)


def truncate_to_hour(col_name: str) -> Column:
    """Truncate a ``timestamp_ntz`` column to the hour. ``date_trunc`` would apply the session time zone."""
    day_and_hour = year(col_name), month(col_name), day(col_name), hour(col_name)
    return make_timestamp_ntz(*day_and_hour, lit(0), lit(0))


def timestamp_literal(timestamp: datetime) -> Column:
    """Return the wall-clock time of ``timestamp`` as a ``timestamp_ntz``, regardless of the session time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def orders_and_revenue(revenue_alias: str = "revenue") -> tuple[Column, Column]:
    """Return the row count and unrounded revenue aggregates used by most reports."""
    return F.count("*").alias("orders"), F.sum("revenue").alias(revenue_alias)


def round_to_cents(amount: Column) -> Column:
    """Round a positive amount to two decimal places.

    Floating-point error can put a sum slightly above or below an exact half cent, depending on summation
    order. Adding an epsilon the size of that error makes it round up deterministically.
    """
    return F.round(amount + least(amount * 1e-13, lit(1e-5)), 2)


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total`` to one decimal place, or null when ``total`` is 0.

    Uses integer arithmetic so that an exact half always rounds up.
    """
    count = count.cast("decimal(20,0)")
    total = nullif(total, lit(0)).cast("decimal(20,0)")
    return call_function("div", count * 2000 + total, total * 2) / 10.0


def nulls_last_key(col_names: Sequence[str]) -> Column:
    """Build a struct sort key that contains the given columns and orders them ascending with nulls last."""
    fields = []
    for col_name in col_names:
        fields += [col(col_name).isNull().alias(f"{col_name}_is_null"), col(col_name)]
    return struct(*fields)

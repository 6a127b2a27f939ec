"""Validation rules for typed records, and reporting on rejected records."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from shardmill.operators.cleaning import type_records
from shardmill.operators.tables import filter_without_pushdown
from shardmill.schemas import ORDER_FIELDS, SHARD

# SQL predicates keyed by the typed field they validate. A null result counts as a failure.
RULES = {
    "order_id": "order_id != ''",
    "order_date": "order_date IS NOT NULL",
    "quantity": "quantity > 0",
    "unit_price": "unit_price > 0",
}


def passes(rule: str) -> Column:
    """Test whether a typed record passes the named rule. Never null, so it is safe to negate."""
    return coalesce(expr(RULES[rule]), lit(False))


def is_valid(rules: Sequence[str] = tuple(RULES)) -> Column:
    """Test whether a typed record passes all of ``rules``."""
    return reduce(operator.and_, map(passes, rules))


def failed_rules() -> Column:
    """Return a ``failed_rules`` column with the comma-separated names of the rules a typed record fails."""
    return concat_ws(",", *[when(~passes(rule), rule) for rule in RULES]).alias(
        "failed_rules"
    )


def validate_rows(
    typed_records: DataFrame, rules: Sequence[str] = tuple(RULES)
) -> DataFrame:
    """Return the typed records that pass all of ``rules``."""
    return filter_without_pushdown(typed_records, is_valid(rules))


def cast_preserving_raw(records: DataFrame) -> DataFrame:
    """Cast raw records to their target types, preserving the original fields in a ``raw`` struct."""
    return type_records(records.withColumn("raw", struct(*ORDER_FIELDS)))


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that fail validation, with their raw values and a ``failed_rules`` column."""
    checked = cast_preserving_raw(records).select(
        SHARD, "row_no", "raw.*", failed_rules()
    )
    return filter_without_pushdown(checked, col("failed_rules") != "")


def reject_reason_counts(records: DataFrame) -> DataFrame:
    """Count the raw records that fail each rule, per shard. A record counts toward every rule it fails."""
    return (
        type_records(records)
        .groupBy(SHARD)
        .agg(
            count("*").alias("rows_in"),
            count_if(is_valid()).alias("rows_valid"),
            count_if(~is_valid()).alias("rows_rejected"),
            count_if(~passes("order_id")).alias("no_id"),
            count_if(~passes("order_date")).alias("bad_date"),
            count_if(~passes("quantity")).alias("bad_quantity"),
            count_if(~passes("unit_price")).alias("bad_price"),
        )
    )

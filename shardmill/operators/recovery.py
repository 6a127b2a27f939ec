"""Recover rejected records whose date or price has a nonstandard but unambiguous format.

Ambiguous values, such as a two-digit year or a month without a day, are left unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    when,
)

from shardmill.operators.cleaning import finish_orders, trim_identifiers, type_records
from shardmill.operators.skew import Lookup
from shardmill.operators.tables import aggregate_first, union_by_name
from shardmill.operators.validation import rejected_records, validate_rows
from shardmill.schemas import ORDER_VALUES, SHARD
from shardmill.sources.scratch import materialize

# Regex replacements that convert dates like 2025/03/04, 20250304, 04.03.2025 and 2025-03-04 10:30 to year-month-day.
_DATE_REWRITES = {
    r"^ *(\d{4})/(\d\d?)/(\d\d?) *\z": "$1-$2-$3",
    r"^ *(\d{4})(\d\d)(\d\d) *\z": "$1-$2-$3",
    r"^ *(\d\d?)\.(\d\d?)\.(\d{4}) *\z": "$3-$2-$1",
    r"^ *(\d{4}-\d\d-\d\d)[ T]\d\d:\d\d(:\d\d)? *\z": "$1",
}
# Prices like $1,250.00 and 1.250,00, where the decimal part disambiguates the thousands separator.
_THOUSANDS_SEPARATORS = {
    r"^\D*+\d{1,3}(?:,\d{3})++\.\d++\D*+\z": ",",
    r"^\D*+\d{1,3}(?:\.\d{3})++,\d++\D*+\z": ".",
}


def normalize_nonstandard_values(records: DataFrame) -> DataFrame:
    """Rewrite nonstandard raw dates and prices into parseable formats. Values that already parse are unchanged."""
    raw_date = col("order_date")
    raw_price = col("unit_price")
    date_exprs = [
        when(raw_date.rlike(pattern), regexp_replace(raw_date, pattern, replacement))
        for pattern, replacement in _DATE_REWRITES.items()
    ]
    price_exprs = [
        when(raw_price.rlike(pattern), replace(raw_price, lit(separator)))
        for pattern, separator in _THOUSANDS_SEPARATORS.items()
    ]
    return records.withColumns(
        {
            "order_date": coalesce(*date_exprs, raw_date),
            "unit_price": coalesce(*price_exprs, raw_price),
        }
    )


def recovered_orders(records: DataFrame) -> DataFrame:
    """Return rejected raw records that are valid after normalization, as clean orders with the rules they had failed.

    ``effect`` is the deduplication outcome of loading each record: ``new`` adds an order, ``displacing`` replaces
    the loaded order with the same ID, and ``duplicate`` is dropped in favor of a loaded or another recovered record.
    """
    keys = (SHARD, "order_id")
    recovered_df = materialize(
        validate_rows(
            type_records(normalize_nonstandard_values(rejected_records(records)))
        )
    )
    matching_df = Lookup(recovered_df.select(*keys).distinct(), *keys).matching(
        trim_identifiers(records)
    )
    candidates = union_by_name(
        validate_rows(type_records(matching_df)), recovered_df
    ).withColumn("recovered", isnotnull("failed_rules"))
    deduplicated_df = aggregate_first(
        candidates,
        keys,
        [*ORDER_VALUES, "recovered", "row_no"],
        is_new=bool_and("recovered"),
    )
    joined_df = Lookup(
        deduplicated_df.select(*keys, col("row_no").alias("winner"), "is_new"), *keys
    ).attach(recovered_df)
    is_duplicate = col("row_no") != col("winner")
    effect = (
        when(is_duplicate, "duplicate")
        .when(col("is_new"), "new")
        .otherwise("displacing")
    )
    return finish_orders(
        joined_df.withColumn("effect", effect),
        [SHARD, "row_no", "failed_rules", "effect"],
    )

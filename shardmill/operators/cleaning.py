"""Convert the text fields of order records to typed, normalized values.

Every step takes and returns a DataFrame, keeps all rows and leaves other columns unchanged. Spark
collapses a chain of steps into one projection. Trimming removes spaces only: tabs and non-breaking
spaces are preserved.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, trim, upper

from shardmill.functions.parsing import (
    DATE_LAYOUTS,
    empty_to_null,
    parse_date,
    parse_price,
    parse_quantity,
)
from shardmill.schemas import CLEAN_COLUMNS, SHARD

# Used for orders with a missing currency.
DEFAULT_CURRENCY = "USD"


def trim_identifiers(
    records: DataFrame, columns: Sequence[str] = ("order_id", "customer")
) -> DataFrame:
    """Trim identifiers, preserving their case."""
    return records.withColumns({name: trim(name) for name in columns})


def parse_dates(
    records: DataFrame,
    column: str = "order_date",
    formats: Sequence[str] = DATE_LAYOUTS,
) -> DataFrame:
    """Parse dates in any of ``formats``; other values become null."""
    return records.withColumn(column, parse_date(col(column), formats))


def normalize_region(records: DataFrame, column: str = "region") -> DataFrame:
    """Trim and uppercase regions."""
    return records.withColumn(column, upper(trim(column)))


def normalize_category(records: DataFrame, column: str = "category") -> DataFrame:
    """Trim and lowercase categories."""
    return records.withColumn(column, lower(trim(column)))


def clean_quantity(records: DataFrame, column: str = "quantity") -> DataFrame:
    """Strip units and other non-numeric characters from quantities and parse them as integers."""
    return records.withColumn(column, parse_quantity(col(column)))


def clean_price(records: DataFrame, column: str = "unit_price") -> DataFrame:
    """Strip currency symbols from prices and parse them as numbers, accepting decimal commas."""
    return records.withColumn(column, parse_price(col(column)))


def normalize_currency(records: DataFrame, column: str = "currency") -> DataFrame:
    """Trim and uppercase currency codes; blank values become null."""
    return records.withColumn(column, empty_to_null(upper(trim(column))))


def type_records(records: DataFrame) -> DataFrame:
    """Parse and normalize all eight order fields."""
    return (
        records.transform(trim_identifiers)
        .transform(parse_dates)
        .transform(normalize_region)
        .transform(normalize_category)
        .transform(clean_quantity)
        .transform(clean_price)
        .transform(normalize_currency)
    )


def fill_missing_currency(
    typed_records: DataFrame, currency: str = DEFAULT_CURRENCY
) -> DataFrame:
    """Fill in missing currencies. The currency is only a label: amounts are never converted."""
    return typed_records.withColumn("currency", coalesce("currency", lit(currency)))


def derive_revenue(typed_records: DataFrame) -> DataFrame:
    """Add ``revenue``: quantity times unit price, unrounded."""
    return typed_records.withColumn("revenue", col("quantity") * col("unit_price"))


def select_clean_columns(
    orders: DataFrame, keep: Sequence[str] = (SHARD,)
) -> DataFrame:
    """Select ``keep`` and the nine columns of a clean order, dropping everything else."""
    return orders.select(*keep, *CLEAN_COLUMNS)


def finish_orders(
    typed_records: DataFrame, keep: Sequence[str] = (SHARD,)
) -> DataFrame:
    """Fill in missing currencies, derive revenue and select the clean order columns.

    This runs after deduplication, which needs missing currencies to still be null so they sort last.
    """
    return select_clean_columns(
        derive_revenue(fill_missing_currency(typed_records)), keep
    )

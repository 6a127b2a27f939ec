"""Profile raw records to assess how the cleaning rules will affect them."""

import operator
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    day,
    greatest,
    length,
    lit,
    month,
    spark_partition_id,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from shardmill.functions.parsing import DATE_LAYOUTS, parse_date
from shardmill.operators.skew import (
    Lookup,
    repartition_by_row_count,
    split_skewed_groups,
)
from shardmill.operators.tables import top_n_per_group, filter_without_pushdown
from shardmill.operators.validation import is_valid, cast_preserving_raw, validate_rows
from shardmill.schemas import ORDER_FIELDS, SHARD

# Signs that stripping non-numeric characters changed a number's meaning: flag -> (field, regex on raw text).
LOSSY_REPAIRS = {
    "quantity_joined": ("quantity", r"^\D*+\d[\d, ]*+\D++\d"),
    "price_joined": ("unit_price", r"^\D*+\d[^A-Za-z]*+\D++\d"),
    "price_sign_lost": ("unit_price", r"^[^\d(-]*+\D++\d"),
    "price_thousands": ("unit_price", r",\d{3}(?!\d)"),
}

_PROFILE_DDL = (
    "source_shard string, column_name string, records bigint, null_values bigint, blank_values bigint, "
    "padded_values bigint, distinct_values bigint, max_length int, top_value string, top_count bigint"
)


def column_profile(records: DataFrame) -> DataFrame:
    """Compute null, blank, padded and distinct counts, max length and mode per shard and raw column.

    Non-skewed shards are each colocated in one task and aggregated by column, avoiding a per-value shuffle
    or sort. Skewed shards are partially aggregated and then merged. Both paths keep each task's counts
    small enough to fit in memory. Reads ``records`` more than once.
    """
    regular_df, skewed_df, regular_row_count = split_skewed_groups(
        records.select(SHARD, *ORDER_FIELDS), SHARD
    )
    # Each task holds its records plus the value counts for one column at a time.
    colocated_df = repartition_by_row_count(regular_df, 2 * regular_row_count, SHARD)
    # Salt with the input partition ID so that even identical records are spread across partitions.
    skewed_df = skewed_df.withColumn(
        "part", xxhash64(spark_partition_id(), *ORDER_FIELDS)
    )
    salted_df = repartition_by_row_count(
        skewed_df, len(ORDER_FIELDS) * skewed_df.count(), "part"
    )
    return _profile_colocated_shards(colocated_df).unionByName(
        _profile_across_partitions(salted_df)
    )


def _profile_colocated_shards(records: DataFrame) -> DataFrame:
    """Profile ``records`` with Arrow. Each shard must be contained in a single partition."""

    def aggregate_by_shard(
        shard: pa.ChunkedArray, agg_name: str, values: pa.ChunkedArray
    ) -> pa.ChunkedArray:
        groups = pa.table({"shard": shard, "value": values}).group_by(
            "shard", use_threads=False
        )
        return groups.aggregate([("value", agg_name)]).sort_by("shard")[
            f"value_{agg_name}"
        ]

    def compute_column_stats(
        shards: pa.Array, values: pa.ChunkedArray
    ) -> dict[str, pa.ChunkedArray]:
        pairs = pa.table({"shard": shards, "value": values})
        counts = pairs.group_by(["shard", "value"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        shard = counts["shard"]
        value = counts["value"]
        count = counts["count_all"]
        trimmed = pc.ascii_trim(value, " ")
        is_blank = pc.equal(trimmed, "")
        masks = {
            "null": value.is_null(),
            "blank": is_blank,
            "padded": pc.and_not(pc.not_equal(trimmed, value), is_blank),
        }
        counts_by_kind = {
            kind: pc.if_else(mask.fill_null(False), count, 0)
            for kind, mask in masks.items()
        }
        frequency = pc.if_else(value.is_null(), 0, count)
        top_count = aggregate_by_shard(shard, "max", frequency)
        modes = counts.filter(pc.equal(frequency, top_count.take(shard)))
        return {
            "records": aggregate_by_shard(shard, "sum", count),
            **{
                f"{kind}_values": aggregate_by_shard(shard, "sum", kind_counts)
                for kind, kind_counts in counts_by_kind.items()
            },
            "distinct_values": aggregate_by_shard(shard, "count", value),
            "max_length": aggregate_by_shard(shard, "max", pc.utf8_length(value)).cast(
                pa.int32()
            ),
            "top_value": aggregate_by_shard(modes["shard"], "min", modes["value"]),
            "top_count": top_count,
        }

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            table = pa.Table.from_batches(buffered_batches)
            shards = (
                table[SHARD].combine_chunks().dictionary_encode(null_encoding="encode")
            )
            for name in ORDER_FIELDS:
                keys = {
                    SHARD: shards.dictionary,
                    "column_name": pa.repeat(name, len(shards.dictionary)),
                }
                yield from pa.table(
                    {**keys, **compute_column_stats(shards.indices, table[name])}
                ).to_batches()

    return records.mapInArrow(profile_partition, _PROFILE_DDL)


def _profile_across_partitions(records: DataFrame) -> DataFrame:
    """Profile ``records`` regardless of partitioning or shard size."""
    counts = (
        records.unpivot(SHARD, list(ORDER_FIELDS), "column_name", "value")
        .groupBy(SHARD, "column_name", "value")
        .count()
    )
    value, count = col("value"), col("count")
    is_blank = trim(value) == ""
    conditions = {
        "null": value.isNull(),
        "blank": is_blank,
        "padded": ~is_blank & (trim(value) != value),
    }
    mode = F.min(when(value.isNotNull(), struct((-count).alias("rarity"), value)))
    return counts.groupBy(SHARD, "column_name").agg(
        F.sum(count).alias("records"),
        *[
            F.sum(when(condition, count).otherwise(0)).alias(f"{kind}_values")
            for kind, condition in conditions.items()
        ],
        F.count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        mode["value"].alias("top_value"),
        zeroifnull(-mode["rarity"]).alias("top_count"),
    )


def date_format_mix(records: DataFrame) -> DataFrame:
    """Count the dates in each format per shard.

    A high ``day_first_slash`` count indicates an exporter that writes day/month/year. Its
    ``ambiguous`` dates are then accepted with day and month swapped.
    """
    raw_date = col("order_date")
    layouts = {"".join(filter(str.isalpha, layout)): layout for layout in DATE_LAYOUTS}
    parsed_dates = records.withColumns(
        {name: parse_date(raw_date, [layout]) for name, layout in layouts.items()}
    )
    is_blank = raw_date.isNull() | (trim(raw_date) == "")
    is_unparseable = ~is_blank & coalesce(*layouts).isNull()
    year_last_date = coalesce("mdy", "dmy")
    return parsed_dates.groupBy(SHARD).agg(
        *[F.count(name).alias(name) for name in layouts],
        count_if(is_blank).alias("blank"),
        count_if(is_unparseable).alias("unreadable"),
        count_if(
            (day(year_last_date) <= 12) & (day(year_last_date) != month(year_last_date))
        ).alias("ambiguous"),
        F.count(when(is_unparseable, parse_date(raw_date, ["d/m/y"]))).alias(
            "day_first_slash"
        ),
    )


def day_first_corrections(records: DataFrame) -> DataFrame:
    """Return the dates that a load misparses or rejects because their shard uses day/month/year.

    A shard is day-first if more of its dates parse only as day-first than only as month-first.
    ``read_as`` is the date a load parses (null if unparseable), and ``meant`` is the corrected date.
    """
    raw_date = col("order_date")
    parsed_dates = records.filter(raw_date.contains("/")).select(
        SHARD,
        "row_no",
        raw_date.alias("raw_date"),
        parse_date(raw_date).alias("read_as"),
        parse_date(raw_date, ["d/m/y"]).alias("meant"),
    )
    count_diffs = parsed_dates.groupBy(SHARD).agg(
        (F.count("meant") - F.count("read_as")).alias("lead")
    )
    day_first_shards = Lookup(count_diffs.filter(col("lead") > 0), SHARD)
    return day_first_shards.matching(parsed_dates).filter(
        col("meant").isNotNull() & ~col("meant").eqNullSafe(col("read_as"))
    )


def lossy_number_repairs(records: DataFrame) -> DataFrame:
    """Return valid records with a likely misparsed quantity or price, with one flag per ``LOSSY_REPAIRS`` entry."""
    flagged_df = records.withColumns(
        {
            flag: col(field).rlike(pattern)
            for flag, (field, pattern) in LOSSY_REPAIRS.items()
        }
    )
    suspect_df = flagged_df.filter(reduce(operator.or_, map(col, LOSSY_REPAIRS)))
    return validate_rows(cast_preserving_raw(suspect_df)).select(
        SHARD,
        "row_no",
        col("raw.quantity").alias("raw_quantity"),
        col("raw.unit_price").alias("raw_price"),
        "quantity",
        "unit_price",
        *LOSSY_REPAIRS,
    )


def sample_records(records: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample ``size`` valid and ``size`` rejected raw records per shard, or all of them if there are fewer.

    Records are ranked by a seeded hash of their shard and row number, so sampling is uniform and
    deterministic for a given seed. Reads ``records`` twice: the first pass computes a hash threshold
    per stratum, so the second only has to sort the records at or below it.
    """

    def add_validity_flag(df: DataFrame) -> DataFrame:
        return cast_preserving_raw(df).withColumn("is_valid", is_valid())

    hashed_df = records.withColumn("lot", xxhash64(lit(seed), SHARD, "row_no"))
    thresholds = Lookup(
        _compute_sample_thresholds(add_validity_flag(hashed_df), size), SHARD
    )
    prefiltered_df = thresholds.attach(hashed_df).filter(
        col("lot") <= greatest("last_valid", "last_rejected")
    )
    threshold = when(col("is_valid"), col("last_valid")).otherwise(col("last_rejected"))
    candidates = filter_without_pushdown(
        add_validity_flag(prefiltered_df), col("lot") <= threshold
    )
    sampled_df = top_n_per_group(
        candidates, [SHARD, "is_valid"], ["lot", "row_no"], size
    )
    return sampled_df.select(SHARD, "row_no", "is_valid", "raw.*")


def _compute_sample_thresholds(hashed_df: DataFrame, size: int) -> DataFrame:
    """Compute per-shard upper bounds on the ``size`` smallest hashes (``lot``) of valid and of rejected records.

    Hashes are counted in at most 64 buckets, each twice as wide as the previous one, so roughly ``size``
    to ``2 * size`` records pass each threshold, regardless of shard size.
    """
    unsigned_hash = col("lot").bitwiseXOR(lit(-(1 << 63)))
    buckets = hashed_df.groupBy(SHARD, "is_valid", length(F.bin(unsigned_hash))).agg(
        F.count("*").alias("records"), F.max("lot").alias("last")
    )
    cumulative_count = F.sum("records").over(
        Window.partitionBy(SHARD, "is_valid").orderBy("last")
    )
    selected_buckets = buckets.withColumn(
        "below", cumulative_count - col("records")
    ).filter(col("below") < size)
    return selected_buckets.groupBy(SHARD).agg(
        F.max(when(col("is_valid"), col("last"))).alias("last_valid"),
        F.max(when(~col("is_valid"), col("last"))).alias("last_rejected"),
    )

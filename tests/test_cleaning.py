"""Tests for type casting, validation and deduplication of raw records. All dirty values are synthetic."""

import random
import re
from datetime import date

import pytest

from shardmill import transform_orders
from shardmill.operators import cleaning, validation
from shardmill.operators.accounting import compute_audit_counts
from shardmill.operators.profiling import sample_records
from shardmill.operators.recovery import recovered_orders
from shardmill.schemas import AUDIT_COUNTS, ORDER_FIELDS
from tests.support import (
    assert_same_rows,
    record,
    records,
    collect_sorted_rows,
    read_sample_table,
)

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

CLEANING_CASES = {
    "order_id": {" so-1 ": "so-1", "  ": "", "A\t": "A\t", None: None},
    "order_date": {
        "2026-03-04": date(2026, 3, 4),
        " 03/04/2026 ": date(2026, 3, 4),
        "03-04-2026": date(2026, 4, 3),
        "2024-2-29": date(2024, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "2026-02-29",
                "13/01/2026",
                "07-03-24",
                "2026/03/04",
                "2026-03-04T10",
                "0000-01-01",
            ]
        ),
        **dict.fromkeys(
            ["2026-03-04\n", "\t2026-03-04", "12026-03-04", "٢٠٢٦-03-04", "", None]
        ),
    },
    "region": {
        " Us-East ": "US-EAST",
        "straße": "STRASSE",
        f"a{NO_BREAK_SPACE}": f"A{NO_BREAK_SPACE}",
        " ": "",
        None: None,
    },
    "category": {" TOYS ": "toys", "ΟΔΟΣ": "οδος", "İ": "i̇", None: None},
    "quantity": {
        **{
            " 7 ": 7,
            "3 pcs": 3,
            "1,000": 1000,
            "2.5": 25,
            "-3": -3,
            "0": 0,
            "0" * 30 + "5": 5,
        },
        **{
            "2147483647": 2147483647,
            **dict.fromkeys(["2147483648", "1-2", "-", "N/A", "٣", "", None]),
        },
    },
    "unit_price": {
        **{
            "$19.90": 19.9,
            "USD 19,90": 19.9,
            "-5": 5.0,
            "1,234": 1.234,
            "1e3": 13.0,
            "7.": 7.0,
            ".5": 0.5,
        },
        **dict.fromkeys(["1,234.56", "free", "NaN", ".", "9" * 400, "", None]),
    },
    "currency": {" eur ": "EUR", " ": None, None: None},
}


@pytest.mark.parametrize("column", CLEANING_CASES)
def test_normalizes_and_casts_raw_values(spark, column):
    typed_df = cleaning.type_records(
        records(spark, [record(**{column: text}) for text in CLEANING_CASES[column]])
    )
    assert [
        value for _, value in collect_sorted_rows(typed_df, "row_no", column)
    ] == list(CLEANING_CASES[column].values())


def _reference_parse_date(text):
    year = "(?P<y>[0-9]{4})"
    month = "(?P<m>[0-9]{1,2})"
    day = "(?P<d>[0-9]{1,2})"
    for pattern in (
        f"{year}-{month}-{day}",
        f"{month}/{day}/{year}",
        f"{day}-{month}-{year}",
    ):
        if match := re.fullmatch(pattern, text.strip(" ")):
            return _parse_or_none(lambda: date(*[int(match[group]) for group in "ymd"]))
    return None


def _parse_or_none(parse):
    try:
        return parse()
    except ValueError:
        return None


def _reference_parse_quantity(text):
    quantity = _parse_or_none(
        lambda: int("".join(char for char in text if char in "0123456789-"))
    )
    return quantity if quantity is not None and -(2**31) <= quantity < 2**31 else None


def _reference_parse_price(text):
    return _parse_or_none(
        lambda: float(
            "".join(char for char in text.replace(",", ".") if char in "0123456789.")
        )
    )


def test_parsing_matches_python_reference_on_random_input(spark):
    rng = random.Random(0)

    def generate_raw_number() -> str:
        return "".join(rng.choices("0123456789999..,,-+ e$\t٣", k=rng.randrange(13)))

    def generate_raw_date() -> str:
        year = rng.choice(["2024", "2025", "25", "0001"])
        parts = [year, *rng.choices(["0", "2", "02", "12", "13", "29", "31"], k=2)]
        text = rng.choice(["", " "]) + rng.choice("--//.").join(rng.sample(parts, 3))
        return text + rng.choice(["", "", " ", "x"])

    rows = [
        record(
            order_date=generate_raw_date(),
            quantity=generate_raw_number(),
            unit_price=generate_raw_number(),
        )
        for _ in range(3000)
    ]
    expected = [
        (
            row_no,
            _reference_parse_date(row["order_date"]),
            _reference_parse_quantity(row["quantity"]),
            _reference_parse_price(row["unit_price"]),
        )
        for row_no, row in enumerate(rows, 1)
    ]
    typed_df = cleaning.type_records(records(spark, rows))
    assert (
        collect_sorted_rows(typed_df, "row_no", "order_date", "quantity", "unit_price")
        == expected
    )


def test_invalid_records_are_dropped_before_deduplication(spark):
    raw_df = records(
        spark,
        [
            record(order_date="2025-01-01", quantity="0"),
            record(order_date="2025-06-01"),
        ],
    )
    assert collect_sorted_rows(transform_orders(raw_df), "order_date") == [
        (date(2025, 6, 1),)
    ]


def test_tie_break_prefers_non_null_currency_before_applying_default(spark):
    raw_df = records(
        spark,
        [record(currency=None), record(currency="ZAR"), record("B", currency=" ")],
    )
    assert collect_sorted_rows(transform_orders(raw_df), "order_id", "currency") == [
        ("A", "ZAR"),
        ("B", "USD"),
    ]


def test_deduplicates_order_ids_within_each_shard(spark):
    raw_df = records(spark, [record(source_shard=shard) for shard in "aab"])
    assert collect_sorted_rows(transform_orders(raw_df), "source_shard") == [
        ("a",),
        ("b",),
    ]


def test_deduplication_is_independent_of_row_order_and_partitioning(spark):
    raw_df = read_sample_table(spark, "raw_orders", "sf0.001")
    assert_same_rows(
        transform_orders(raw_df.union(raw_df).repartition(7, "quantity")),
        transform_orders(raw_df),
    )


def test_record_failing_multiple_rules_is_rejected_once(spark):
    raw_df = records(
        spark, [record(" ", quantity="x", unit_price="0"), record(), record()]
    )
    assert collect_sorted_rows(validation.rejected_records(raw_df), "failed_rules") == [
        ("order_id,quantity,unit_price",)
    ]
    assert collect_sorted_rows(compute_audit_counts(raw_df), *AUDIT_COUNTS) == [
        (3, 1, 1, 1)
    ]


def test_only_unambiguous_rejects_are_recovered(spark):
    raw_dates = [
        "2025/3/4",
        "20250304",
        " 04.03.2025 ",
        "2025-03-04 10:30:00",
        "3/4/25",
        "2025-03",
        "31.02.2025",
        None,
    ]
    raw_prices = [
        "$1,250.00",
        "1.250.000,5 €",
        "1,250",
        "12,50.00",
        "ca. 9.99",
        "1" + ",000" * 5000 + ".0",
    ]
    rows = [record(order_date=raw_date) for raw_date in raw_dates] + [
        record(unit_price=raw_price) for raw_price in raw_prices
    ]
    recovered_df = recovered_orders(
        records(spark, [*rows, record(" ", order_date=raw_dates[0])])
    )
    assert collect_sorted_rows(
        recovered_df, "row_no", "failed_rules", "order_date", "unit_price"
    ) == [
        *[(row_no, "order_date", date(2025, 3, 4), 10.0) for row_no in (1, 2, 3, 4)],
        (9, "unit_price", date(2025, 1, 2), 1250.0),
        (10, "unit_price", date(2025, 1, 2), 1250000.5),
    ]


def test_stratified_sample_is_complete_unmodified_uniform_and_deterministic(spark):
    raw_df = read_sample_table(spark, "raw_orders")
    rejected_keys = set(
        collect_sorted_rows(
            validation.rejected_records(raw_df), "source_shard", "row_no"
        )
    )
    strata = {}
    for shard, row_no in collect_sorted_rows(raw_df, "source_shard", "row_no"):
        strata.setdefault((shard, (shard, row_no) not in rejected_keys), []).append(
            row_no
        )

    sample_df = sample_records(raw_df)
    sampled_rows = collect_sorted_rows(sample_df, "source_shard", "is_valid", "row_no")
    relative_positions = []
    for key, stratum in strata.items():
        stratum_sample = [
            row_no
            for shard, is_valid, row_no in sampled_rows
            if (shard, is_valid) == key
        ]
        assert len(set(stratum_sample)) == len(stratum_sample) == min(20, len(stratum))
        relative_positions += [
            (stratum.index(row_no) + 0.5) / len(stratum)
            for row_no in stratum_sample
            if len(stratum) > 20
        ]
    assert (
        abs(sum(relative_positions) / len(relative_positions) - 0.5)
        <= 1.5 / len(relative_positions) ** 0.5
    )
    assert (
        sample_df.select("source_shard", "row_no", *ORDER_FIELDS)
        .exceptAll(raw_df)
        .isEmpty()
    )
    assert_same_rows(sample_records(raw_df.repartition(5, "customer")), sample_df)
    assert (
        collect_sorted_rows(
            sample_records(raw_df, seed=1), "source_shard", "is_valid", "row_no"
        )
        != sampled_rows
    )

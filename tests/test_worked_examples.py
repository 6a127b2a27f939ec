"""Small test cases for the analyses, with hand-computed results independent of the reference SQL."""

from datetime import date, datetime

from shardmill.operators import (
    customers,
    dedup,
    integrity,
    profiling,
    quantiles,
    resends,
    trends,
)
from shardmill.schemas import AUDIT_DDL, DATASET_TABLES
from tests.support import (
    RUN_TIME,
    assert_same_rows,
    fact,
    facts,
    record,
    records,
    collect_sorted_rows,
    table,
)

JANUARY, FEBRUARY, APRIL = (date(2025, month, 1) for month in (1, 2, 4))


def _create_orders(spark, *rows):
    """Create an orders DataFrame from tuples of ISO date, revenue and optional column overrides."""
    fact_kwargs = [
        {"order_date": date.fromisoformat(day), "unit_price": price, **dict(*overrides)}
        for day, price, *overrides in rows
    ]
    return facts(spark, [fact(**kwargs) for kwargs in fact_kwargs])


def test_revenue_cube_distinguishes_subtotal_from_null_region(spark):
    orders_df = _create_orders(
        spark,
        ("2025-01-05", 1, {"region": None, "customer": ""}),
        ("2025-01-06", 2),
        ("2025-02-01", 4),
    )
    cube_df = trends.revenue_cube(orders_df)
    assert cube_df.count() == 2 * (1 + 2 + 2 + 3)
    by_region_df = cube_df.filter("all_categories AND all_months").select(
        "region", "all_regions", "orders", "revenue", "customers"
    )
    assert_same_rows(
        by_region_df,
        [
            ("NORTH", False, 2, 6.0, 1),
            (None, False, 1, 1.0, 0),
            (None, True, 3, 7.0, 1),
        ],
    )


def test_monthly_growth_is_null_when_comparison_month_is_missing(spark):
    orders_df = _create_orders(
        spark,
        ("2024-02-29", 5),
        ("2024-12-31", 8),
        ("2025-01-01", 4),
        ("2025-02-10", 10),
        ("2025-04-01", 1),
    )
    assert [row[1:] for row in collect_sorted_rows(trends.monthly_growth(orders_df))][
        2:
    ] == [
        (JANUARY, 4.0, 0.5, None, 4.0),
        (FEBRUARY, 10.0, 2.5, 2.0, 14.0),
        (APRIL, 1.0, None, None, 15.0),
    ]


def test_rolling_windows_span_7_and_28_calendar_days(spark):
    daily_orders = [(1, 1, "A"), (7, 2, "B"), (8, 4, "B"), (28, 8, None), (29, 16, "")]
    orders_df = _create_orders(
        spark,
        *[
            (f"2025-01-{day:02}", price, {"customer": name})
            for day, price, name in daily_orders
        ],
    )
    actual = collect_sorted_rows(
        trends.rolling_daily_revenue(orders_df),
        "order_date",
        "revenue_7d",
        "customers_28d",
    )
    assert [row[1:] for row in actual] == [
        (1.0, 1),
        (3.0, 2),
        (6.0, 2),
        (8.0, 2),
        (24.0, 1),
    ]


def test_lag_counts_calendar_months_and_can_be_negative(spark):
    loaded_orders = [
        (1, datetime(2024, 12, 31, 23)),
        (3, datetime(2025, 1, 1)),
        (4, datetime(2025, 2, 1)),
    ]
    orders_df = _create_orders(
        spark,
        *[
            ("2025-01-31", price, {"load_ts": load_ts})
            for price, load_ts in loaded_orders
        ],
    )
    expected = [
        (JANUARY, -1, 1, 1.0, 0.125),
        (JANUARY, 0, 1, 3.0, 0.5),
        (JANUARY, 1, 1, 4.0, 1.0),
    ]
    assert collect_sorted_rows(trends.late_order_lag(orders_df)) == expected


def test_order_sequence_breaks_same_day_ties_by_order_id(spark):
    rows = [
        ("2025-01-04", 1, {"order_id": "a"}),
        ("2025-01-04", 2, {"order_id": "B"}),
        ("2025-01-01", 4),
    ]
    sequence_df = customers.order_sequence(
        _create_orders(spark, *rows, ("2025-01-01", 8, {"customer": ""}))
    )
    expected = [(1, "A", None, 4.0), (2, "B", 3, 6.0), (3, "a", 0, 7.0)]
    assert (
        collect_sorted_rows(
            sequence_df, "order_no", "order_id", "days_since_previous", "running_spend"
        )
        == expected
    )


def test_spend_ranking_breaks_ties_by_customer_name(spark):
    spends = [("b", 3), ("a", 1), ("a", 2), ("c", 4), (None, 90)]
    ranked_df = customers.spend_concentration(
        _create_orders(
            spark,
            *[("2025-01-01", price, {"customer": name}) for name, price in spends],
        )
    )
    assert_same_rows(
        ranked_df, [("c", 1, 4.0, 1, 0.4), ("a", 2, 3.0, 2, 0.7), ("b", 1, 3.0, 3, 1.0)]
    )


def test_cohort_retention_ignores_placeholder_dates(spark):
    other_customer = {"customer": "C2"}
    orders_df = _create_orders(
        spark,
        ("1970-01-01", 64),
        ("2025-01-31", 1),
        ("2025-03-01", 2),
        ("2025-03-09", 4),
        ("2025-01-01", 8, other_customer),
    )
    assert collect_sorted_rows(customers.cohort_retention(orders_df)) == [
        (JANUARY, 0, 2, 2, 1.0, 9.0),
        (JANUARY, 2, 1, 2, 0.5, 6.0),
    ]


def test_percentiles_use_nearest_rank(spark):
    orders = [
        ("2025-01-01", price, {"region": str(count)})
        for count in (10, 11)
        for price in range(1, count + 1)
    ]
    expected = [
        ("10", "toys", 10, 5.0, 9.0, 10.0, 10.0),
        ("11", "toys", 11, 6.0, 10.0, 11.0, 11.0),
    ]
    assert (
        collect_sorted_rows(
            quantiles.order_value_percentiles(_create_orders(spark, *orders))
        )
        == expected
    )


def test_removed_order_gets_new_version_when_it_reappears(spark):
    sent_at = {resend_id: datetime(2026, 1, resend_id) for resend_id in range(1, 6)}
    resends_df = table(
        spark,
        DATASET_TABLES["shard_resends"],
        [(resend_id, "a", sent_ts, RUN_TIME) for resend_id, sent_ts in sent_at.items()],
    )
    quantities = {1: "1", 2: " 1 pcs", 4: "1", 5: "2"}
    rows = [
        {"resend_id": resend_id, "row_no": 1, **record(quantity=quantity)}
        for resend_id, quantity in quantities.items()
    ]
    history_df = resends.build_order_versions(
        resends_df, table(spark, DATASET_TABLES["resent_orders"], rows)
    )
    expected = [
        (1, 1, 1, sent_at[1], sent_at[3]),
        (2, 1, 4, sent_at[4], sent_at[5]),
        (3, 2, 5, sent_at[5], None),
    ]
    assert (
        collect_sorted_rows(
            history_df, "version", "quantity", "resend_id", "valid_from", "valid_to"
        )
        == expected
    )


def test_flags_outliers_more_than_five_mads_above_median(spark):
    rows = [
        ("w1", shard, 16, 16 - rejected, rejected, 0, RUN_TIME)
        for shard, rejected in zip("abcd", (1, 2, 3, 8))
    ]
    quality_df = integrity.shard_quality_outliers(
        table(spark, AUDIT_DDL, [*rows, ("w1", "empty", 0, 0, 0, 0, RUN_TIME)])
    )
    expected = [
        (shard, "rejected", count / 16, 2.5 / 16, 1 / 16, shard == "d")
        for shard, count in zip("abcd", (1, 2, 3, 8))
    ]
    assert collect_sorted_rows(quality_df.filter("measure = 'rejected'")) == expected


def test_null_currency_does_not_conflict_with_usd(spark):
    rows = [
        record(order_date="2025-01-03", quantity="2"),
        record(currency=None),
        record(" A "),
        record(quantity="0"),
    ]
    dropped_df = dedup.dropped_duplicates(records(spark, rows)).drop("source_shard")
    assert collect_sorted_rows(dropped_df) == [
        (1, "A", 3, 3, True, 20.0, 10.0),
        (2, "A", 2, 3, False, 10.0, 10.0),
    ]


def test_each_lossy_repair_sets_its_own_flag(spark):
    raw_values = [
        ("2.5", "1"),
        ("1", "1.2E+02"),
        ("1", "(5)"),
        ("1", "1,250"),
        ("1,000", "1,2500"),
        ("0", "-5"),
    ]
    flagged_df = profiling.lossy_number_repairs(
        records(spark, [record(quantity=q, unit_price=p) for q, p in raw_values])
    )
    assert [row[4:] for row in collect_sorted_rows(flagged_df)] == [
        (25, 1.0, True, False, False, False),
        (1, 1.202, False, True, False, False),
        (1, 5.0, False, False, True, False),
        (1, 1.25, False, False, False, True),
    ]

"""Reference SQL for the expected results of ``plans.reporting``."""

from shardmill.plans.shared_sql import COUNT_COLUMNS, MONTH


def _round_to_cents(amount: str) -> str:
    """Build SQL that rounds to cents, casting to decimal first so floating-point error does not affect rounding."""
    return f"round({amount}::DECIMAL(38, 7), 2)::DOUBLE"


def _totals_by(group_expr: str, revenue_alias: str = "revenue", also: str = "") -> str:
    aggregates = f"count(*) AS orders, {_round_to_cents('sum(revenue)')} AS {revenue_alias}{also}"
    return f"SELECT {group_expr}, {aggregates} FROM stored_orders GROUP BY 1"


def _percentage(numerator: str, denominator: str) -> str:
    return f"((2000 * {numerator}::HUGEINT + {denominator}) // nullif(2 * {denominator}::HUGEINT, 0)) / 10"


STORE_OVERVIEW = """
SELECT count(*) AS n, count(DISTINCT source_shard) AS shards, count(DISTINCT loaded_by) AS workers
FROM stored_orders
"""

REVENUE_BY_REGION = _totals_by(
    "region", also=f", {_round_to_cents('avg(revenue)')} AS avg_order"
)
REVENUE_BY_CATEGORY = _totals_by("category")
MONTHLY_TREND = _totals_by(f"{MONTH} AS month")
TOP_CUSTOMERS = f"{_totals_by('customer', 'spend')} ORDER BY spend DESC, customer NULLS LAST LIMIT 5"

AUDIT_REPORT = f"""
SELECT loaded_by, source_shard, {", ".join(f"{name}::BIGINT AS {name}" for name in COUNT_COLUMNS.split(", "))},
       {_percentage("rows_loaded", "rows_in")} AS pct_kept
FROM stored_audit
"""

_TOTAL_ALIASES = dict(
    zip(
        COUNT_COLUMNS.split(", "),
        ("total_raw", "total_clean", "total_rejected", "total_dupe"),
    )
)

QUALITY_SUMMARY = f"""
SELECT *, {_percentage("total_clean", "total_raw")} AS pct_kept
FROM (SELECT {", ".join(f"sum({name})::BIGINT AS {alias}" for name, alias in _TOTAL_ALIASES.items())} FROM stored_audit)
"""

LOAD_PROGRESS = """
SELECT (SELECT count(*) FROM stored_orders) AS orders, (SELECT count(*) FROM stored_audit) AS shards_loaded
"""

SQL_OVER_STORE = """
SELECT source_shard, sum(rows_rejected)::BIGINT AS rows_rejected,
       count(revenue) AS large_orders, coalesce(sum(revenue), 0) AS large_revenue
FROM (FROM stored_audit UNION ALL BY NAME FROM stored_orders WHERE revenue >= 1000)
GROUP BY source_shard HAVING count(rows_in) > 0
"""


def _unpivot_report(
    report_name: str,
    query: str,
    label_expr: str,
    integer_cols: str,
    double_cols: str = "",
) -> str:
    cells = [
        f"('{name}', {name}::BIGINT, NULL::DOUBLE)" for name in integer_cols.split(", ")
    ]
    cells += [
        f"('{name}', NULL::BIGINT, {name})" for name in double_cols.split(", ") if name
    ]
    return f"""
    SELECT '{report_name}' AS report, {label_expr}::VARCHAR AS label, cell.*
    FROM ({query}), LATERAL (VALUES {", ".join(cells)}) AS cell(measure, whole, amount)"""


STORE_REPORT = " UNION ALL ".join(
    [
        _unpivot_report("store_overview", STORE_OVERVIEW, "NULL", "n, shards, workers"),
        _unpivot_report(
            "revenue_by_region",
            REVENUE_BY_REGION,
            "region",
            "orders",
            "revenue, avg_order",
        ),
        _unpivot_report(
            "revenue_by_category", REVENUE_BY_CATEGORY, "category", "orders", "revenue"
        ),
        _unpivot_report("monthly_trend", MONTHLY_TREND, "month", "orders", "revenue"),
        _unpivot_report("top_customers", TOP_CUSTOMERS, "customer", "orders", "spend"),
        _unpivot_report(
            "audit_report", AUDIT_REPORT, "source_shard", COUNT_COLUMNS, "pct_kept"
        ),
        _unpivot_report(
            "quality_summary",
            QUALITY_SUMMARY,
            "NULL",
            ", ".join(_TOTAL_ALIASES.values()),
            "pct_kept",
        ),
    ]
)

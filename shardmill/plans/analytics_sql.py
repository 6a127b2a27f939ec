"""Reference SQL for the plans in ``plans.analytics`` that produce exact results."""

from shardmill.plans.shared_sql import MONTH

_ORDERS = f"(SELECT *, {MONTH} AS month FROM stored_orders)"
_ORDERS_WITH_CUSTOMER = f"(FROM {_ORDERS} WHERE customer <> '')"
_ORDER_BY_SPEND = "ORDER BY round(spend, 4) DESC, customer"

REVENUE_CUBE = f"""
SELECT region, category, month, grouping(region) = 1 AS all_regions, grouping(category) = 1 AS all_categories,
       grouping(month) = 1 AS all_months, count(*) AS orders, sum(revenue) AS revenue,
       count(DISTINCT nullif(customer, '')) AS customers
FROM {_ORDERS} GROUP BY CUBE (region, category, month) HAVING orders > 0
"""

REVENUE_BY_CURRENCY = """
SELECT region, currency, count(*) AS orders, sum(revenue) AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS order_share
FROM stored_orders GROUP BY region, currency
"""

MONTHLY_GROWTH = f"""
WITH monthly AS (SELECT category, month, sum(revenue) AS revenue FROM {_ORDERS} GROUP BY category, month)
SELECT this.category, this.month, this.revenue,
       this.revenue / nullif(sum(other.revenue) FILTER (other.month = this.month - INTERVAL 1 MONTH), 0)
           AS vs_last_month,
       this.revenue / nullif(sum(other.revenue) FILTER (other.month = this.month - INTERVAL 1 YEAR), 0)
           AS vs_last_year,
       sum(other.revenue) FILTER (year(other.month) = year(this.month)) AS year_to_date
FROM monthly AS this
JOIN monthly AS other ON other.category IS NOT DISTINCT FROM this.category AND other.month <= this.month
GROUP BY this.category, this.month, this.revenue
"""

ROLLING_DAILY_REVENUE = """
SELECT days.region, days.order_date,
       count(*) FILTER (o.order_date = days.order_date) AS orders,
       sum(o.revenue) FILTER (o.order_date = days.order_date) AS revenue,
       sum(o.revenue) FILTER (o.order_date >= days.order_date - 6) AS revenue_7d,
       count(DISTINCT nullif(o.customer, '')) AS customers_28d
FROM (SELECT DISTINCT region, order_date FROM stored_orders) AS days
JOIN stored_orders AS o
  ON o.region IS NOT DISTINCT FROM days.region AND o.order_date BETWEEN days.order_date - 27 AND days.order_date
GROUP BY days.region, days.order_date
"""

LATE_ORDER_LAG = f"""
SELECT *, sum(revenue) OVER (PARTITION BY month ORDER BY lag_months)
          / nullif(sum(revenue) OVER (PARTITION BY month), 0) AS share_loaded
FROM (
    SELECT month, date_diff('month', month, load_ts::DATE)::INT AS lag_months,
           count(*) AS orders, sum(revenue) AS revenue
    FROM {_ORDERS} GROUP BY 1, 2
)
"""

TOP_CUSTOMERS_BY_REGION_MONTH = f"""
SELECT region, month, (row_number() OVER (PARTITION BY region, month {_ORDER_BY_SPEND}))::INT AS place,
       customer, orders, spend
FROM (SELECT region, month, customer, count(*) AS orders, sum(revenue) AS spend FROM {_ORDERS_WITH_CUSTOMER} GROUP BY ALL)
QUALIFY place <= 5
"""

CUSTOMER_ORDER_SEQUENCE = f"""
SELECT customer, row_number() OVER history AS order_no, order_id, source_shard, order_date, revenue,
       (order_date - lag(order_date) OVER history)::INT AS days_since_previous,
       sum(revenue) OVER history AS running_spend
FROM {_ORDERS_WITH_CUSTOMER}
WINDOW history AS (
    PARTITION BY customer ORDER BY order_date, order_id, source_shard, revenue ROWS UNBOUNDED PRECEDING
)
"""

CUSTOMER_SPEND_CONCENTRATION = f"""
SELECT *, row_number() OVER ({_ORDER_BY_SPEND}) AS place,
       sum(spend) OVER ({_ORDER_BY_SPEND}) / nullif(sum(spend) OVER (), 0) AS cumulative_share
FROM (SELECT customer, count(*) AS orders, sum(revenue) AS spend FROM {_ORDERS_WITH_CUSTOMER} GROUP BY customer)
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH dated AS (
    SELECT *, min(month) OVER (PARTITION BY customer) AS cohort
    FROM {_ORDERS_WITH_CUSTOMER} WHERE order_date NOT IN (DATE '1970-01-01', DATE '2099-12-31')
), sizes AS (SELECT cohort, count(DISTINCT customer) AS cohort_size FROM dated GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_since, count(DISTINCT customer) AS customers,
       cohort_size, customers / cohort_size AS retention, sum(revenue) AS revenue
FROM dated JOIN sizes USING (cohort) GROUP BY cohort, months_since, cohort_size
"""

ORDER_VALUE_PERCENTILES = """
SELECT region, category, orders, ascending[(orders * 50 + 99) // 100] AS p50,
       ascending[(orders * 90 + 99) // 100] AS p90, ascending[(orders * 99 + 99) // 100] AS p99,
       ascending[orders] AS largest
FROM (
    SELECT region, category, count(*) AS orders, list(revenue ORDER BY revenue) AS ascending
    FROM stored_orders GROUP BY region, category
)
"""

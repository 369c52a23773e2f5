"""Queries over the monthly panel as a whole."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wealthscope.operators import insights
from wealthscope.operators import panel as P
from wealthscope.plans import layers
from wealthscope.sources import io, workspace

#: The scoring date of the month before the current one.
LAST_MONTH = dt.date(2025, 5, 31)


def panel_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with every customer's missing months, holdings carried on from the last known month."""
    return P.fill_gaps(layers.cleaned_behavior(spark, data_dir))


def new_churn_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who have become a churn risk since last month."""
    return P.new_churn_warnings(layers.raw_behavior(spark, data_dir), LAST_MONTH)


def churn_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observed churn outcome with what was known about the customer before its window."""
    labels, orders = (layers.table(spark, data_dir, t) for t in ("churn_labels", "customer_orders"))
    return P.churn_training_rows(labels, layers.cleaned_behavior(spark, data_dir), orders)


SUMMARY_SCHEMA = "rows bigint, customers binary, assets binary, stat_month string"


def store_summaries(panel: DataFrame, store: str) -> str:
    """Summarise the months that ``panel`` holds; each replaces its own stored summary and no other."""
    return io.write_partitioned(P.month_summaries(panel), store, ["stat_month"], dynamic=True)


def monthly_panel_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and median assets per month and to date, from one small stored summary a month."""
    store = store_summaries(layers.cleaned_behavior(spark, data_dir), f"{workspace.run_dir(spark, 'monthly_panel_summaries')}/summaries")
    return P.summaries_to_date(spark.read.schema(SUMMARY_SCHEMA).parquet(store))


def branch_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, assets and risk of the bank, its branches, their tiers and activity types."""
    return insights.branch_drilldown(layers.feature_table(spark, data_dir, keep=("branch_name",)))


# --- reference SQL (DuckDB) -------------------------------------------------------------------

_MONTH = "regexp_full_match(stat_month, '[0-9]{4}-(0[1-9]|1[0-2])')"

PANEL_GAP_FILL_SQL = f"""
WITH p AS (
  SELECT *, (stat_month || '-01')::DATE AS m FROM ({layers.CLEANED_BEHAVIOR_SQL}) c WHERE customer_id IS NOT NULL AND {_MONTH}
), grid AS (
  SELECT customer_id, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM p GROUP BY customer_id
)
SELECT g.customer_id, strftime(g.m, '%Y-%m') AS stat_month, p.m IS NOT NULL AS month_present,
  {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in P.HOLDINGS)}, coalesce(contact_result, '') AS contact_result
FROM grid g LEFT JOIN p ON p.customer_id = g.customer_id AND p.m = g.m
WINDOW w AS (PARTITION BY g.customer_id ORDER BY g.m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_BEFORE_SQL = layers.scored_snapshot_sql(f"SELECT * FROM ({layers.CLEANED_BEHAVIOR_SQL}) h WHERE stat_month <= '2025-05'", "DATE '2025-05-31'")

NEW_CHURN_WARNINGS_SQL = f"""
SELECT n.customer_id, n.churn_risk_score, b.churn_risk_score AS previous_score, n.recency_days, n.total_assets
FROM ({layers.scored_snapshot_sql()}) n LEFT JOIN ({_BEFORE_SQL}) b ON n.customer_id = b.customer_id
WHERE n.customer_id IS NOT NULL AND n.is_at_risk = 1 AND coalesce(b.is_at_risk, 0) = 0
"""

CHURN_TRAINING_ROWS_SQL = f"""
WITH l AS (
  SELECT customer_id, churned, trim(customer_id, ' ') AS id,
    CASE WHEN regexp_full_match(observed_through, '[0-9]{{4}}-(0[1-9]|1[0-2])') THEN ((observed_through || '-01')::DATE - INTERVAL 2 MONTH)::DATE END AS s
  FROM churn_labels
), p AS (SELECT *, (stat_month || '-01')::DATE AS m FROM ({layers.CLEANED_BEHAVIOR_SQL}) c WHERE {_MONTH}),
k AS (
  SELECT l.customer_id AS of, p.* FROM l JOIN p ON p.customer_id = l.id AND p.m < l.s
  QUALIFY row_number() OVER (PARTITION BY l.customer_id ORDER BY p.m DESC) = 1
), o AS (SELECT DISTINCT order_id, trim(customer_id, ' ') AS id, order_ts::TIMESTAMP AS ts FROM customer_orders),
b AS (
  SELECT l.customer_id AS of, count(*) FILTER (WHERE ts >= l.s - INTERVAL 90 DAY) AS recent, date_diff('day', max(ts)::DATE, l.s) AS since
  FROM l JOIN o ON o.id = l.id AND o.ts < l.s GROUP BY l.customer_id, l.s
)
SELECT l.customer_id, l.churned, l.s AS window_start, k.stat_month AS known_month, k.total_assets, k.app_login_count, k.investment_monthly_count,
  k.app_login_count - e.app_login_count AS login_change, CASE WHEN l.s IS NOT NULL THEN coalesce(b.recent, 0) END AS purchases_90d, b.since AS days_since_purchase
FROM l LEFT JOIN k ON k.of = l.customer_id LEFT JOIN b ON b.of = l.customer_id
LEFT JOIN p e ON e.customer_id = l.id AND e.m = k.m - INTERVAL 3 MONTH
"""

BRANCH_DRILLDOWN_SQL = f"""
SELECT (3 - (grouping(activity_type) + grouping(customer_tier) + grouping(b.branch_name)))::INTEGER AS level, b.branch_name, customer_tier, activity_type,
  count(*) AS customers, sum(total_assets) AS total_assets, count(*) FILTER (WHERE is_at_risk = 1) AS at_risk_customers, avg(customer_value_score) AS avg_value_score
FROM ({layers.features_sql(layers.CLEANED_BEHAVIOR_SQL)}) f
JOIN (SELECT customer_id AS id, branch_name FROM ({layers.CLEANED_BASE_SQL}) c) b ON b.id IS NOT DISTINCT FROM f.customer_id
GROUP BY GROUPING SETS ((), (b.branch_name), (b.branch_name, customer_tier), (b.branch_name, customer_tier, activity_type))
"""

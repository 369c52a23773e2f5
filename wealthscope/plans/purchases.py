"""Purchase queries over the order history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wealthscope.config import PurchaseRules
from wealthscope.operators import purchases
from wealthscope.plans import layers
from wealthscope.sources import io, workspace


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer order count, amounts, last purchase date and days since it."""
    orders = layers.table(spark, data_dir, "customer_orders")
    return purchases.purchase_features(orders, PurchaseRules().as_of).select(
        "customer_id", "total_purchases", "total_amount", "avg_order_value", "last_purchase_date", "days_since_last_purchase"
    )


def spend_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend tier of each purchasing customer."""
    orders = layers.table(spark, data_dir, "customer_orders")
    return purchases.purchase_features(orders).select("customer_id", "total_amount", purchases.spend_tier().alias("spend_tier"))


def purchase_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lapsed buyers, no purchase in three months, or low engagement."""
    orders = layers.table(spark, data_dir, "customer_orders")
    engagement = layers.own_scores(spark, data_dir).select("customer_id", "engagement_score")
    return purchases.purchase_risk(purchases.purchase_features(orders), engagement).select(
        "customer_id", "days_since_last_purchase", "purchased_last_3_months", "engagement_score", "is_at_risk"
    )


PURCHASE_JOB_SCHEMA = (
    "customer_id string, total_purchases bigint, total_amount double, avg_order_value double, "
    "customer_tier string, is_at_risk int, year int, month int, day int"
)


def purchase_table(spark: SparkSession, data_dir: str, run_date: dt.date) -> DataFrame:
    orders = layers.table(spark, data_dir, "customer_orders")
    feats = purchases.purchase_features(orders, run_date)
    engagement = layers.own_scores(spark, data_dir).select("customer_id", "engagement_score")
    return purchases.purchase_risk(feats, engagement).select(
        "customer_id",
        "total_purchases",
        "total_amount",
        "avg_order_value",
        purchases.spend_tier().alias("customer_tier"),
        "is_at_risk",
        F.lit(run_date.year).alias("year"),
        F.lit(run_date.month).alias("month"),
        F.lit(run_date.day).alias("day"),
    )


def purchase_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase feature table for run date 2025-06-30, written to its year/month/day
    partition; a rerun replaces that partition only."""
    run_date = dt.date(2025, 6, 30)
    out = f"{workspace.run_dir(spark, 'purchase_feature_job')}/purchase_features"
    io.write_partitioned(purchase_table(spark, data_dir, run_date), out, ["year", "month", "day"], dynamic=True)
    cols = [c.split()[0] for c in PURCHASE_JOB_SCHEMA.split(", ")]
    return spark.read.schema(PURCHASE_JOB_SCHEMA).parquet(out).select(*cols)


# --- reference SQL (DuckDB) of the purchase and contact queries -----------------------------

_ORDERS = "(SELECT DISTINCT ON (order_id) * REPLACE (trim(customer_id, ' ') AS customer_id) FROM customer_orders)"

PURCHASE_FEATURES_SQL = f"""
SELECT customer_id, count(*) AS total_purchases, sum(amount) AS total_amount, avg(amount) AS avg_order_value,
  max(order_ts)::DATE AS last_purchase_date,
  date_diff('day', max(order_ts)::DATE, DATE '2025-06-30')::INTEGER AS days_since_last_purchase
FROM {_ORDERS} o GROUP BY customer_id
"""

SPEND_TIER_SQL = f"""
SELECT customer_id, total_amount,
  CASE WHEN total_amount < 1000 THEN '普通' WHEN total_amount < 5000 THEN '高价值' WHEN total_amount IS NOT NULL THEN 'VIP' END AS spend_tier
FROM ({PURCHASE_FEATURES_SQL}) p
"""

PURCHASE_RISK_SQL = f"""
WITH p AS ({PURCHASE_FEATURES_SQL}),
r AS (SELECT customer_id, bool_or(order_ts >= TIMESTAMP '2025-03-30 00:00:00' AND order_ts < TIMESTAMP '2025-07-01 00:00:00') AS recent
      FROM {_ORDERS} o GROUP BY customer_id),
e AS (SELECT customer_id, engagement_score FROM ({layers.SCORED_SNAPSHOT_SQL}) s)
SELECT p.customer_id, p.days_since_last_purchase, r.recent AS purchased_last_3_months, e.engagement_score,
  CASE WHEN p.days_since_last_purchase > 90 OR NOT r.recent OR coalesce(e.engagement_score < 30, false) THEN 1 ELSE 0 END AS is_at_risk
FROM p JOIN r ON p.customer_id = r.customer_id LEFT JOIN e ON p.customer_id = e.customer_id
"""


def _purchase_job_sql() -> str:
    return f"""
SELECT p.customer_id, p.total_purchases, p.total_amount, p.avg_order_value,
  CASE WHEN p.total_amount < 1000 THEN '普通' WHEN p.total_amount < 5000 THEN '高价值' WHEN p.total_amount IS NOT NULL THEN 'VIP' END AS customer_tier,
  r.is_at_risk, 2025 AS year, 6 AS month, 30 AS day
FROM ({PURCHASE_FEATURES_SQL}) p JOIN ({PURCHASE_RISK_SQL}) r ON p.customer_id = r.customer_id
"""


PURCHASE_FEATURE_JOB_SQL = _purchase_job_sql()

"""Queries over registered marketing campaigns and their contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wealthscope.operators import campaigns as K
from wealthscope.operators import models
from wealthscope.plans import layers, scoring
from wealthscope.sources import io, workspace


def _campaigns(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return layers.table(spark, data_dir, "customer_campaigns"), layers.table(spark, data_dir, "campaign_contacts")


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads per channel that were contacted, reached, interested, successful and bought within 30 days."""
    return K.conversion_funnel(*_campaigns(spark, data_dir), layers.table(spark, data_dir, "customer_orders"))


def campaign_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts, successes, cost, attributed revenue and return of each campaign."""
    return K.campaign_return(*_campaigns(spark, data_dir), layers.table(spark, data_dir, "customer_orders"))


def contact_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach and success rates by channel, weekday and hour."""
    return K.contact_time_windows(*_campaigns(spark, data_dir))


def contact_result_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel's contact results, completed from the campaign contacts of the same month."""
    return K.backfilled_results(layers.cleaned_behavior(spark, data_dir), layers.table(spark, data_dir, "campaign_contacts"))


def marketing_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended products per customer with expected value and best hour to call, written as a table."""
    features = workspace.staged(layers.feature_table(spark, data_dir, keep=("marketing_cool_period",)), "features")
    values = models.lifetime_value(features, layers.table(spark, data_dir, "customer_orders"))
    targets = K.marketing_targets(scoring.recommended(features), values, K.best_hours(*_campaigns(spark, data_dir)))
    path = f"{workspace.run_dir(spark, 'marketing_targets')}/marketing_targets"
    return io.publish(spark, targets, "marketing_targets", path)


# --- reference SQL (DuckDB) -------------------------------------------------------------------

_CONTACTS_SQL = """
SELECT DISTINCT contact_id, campaign_id, trim(customer_id, ' ') AS customer_id, contacted_at, trim(contact_result, ' ') AS result
FROM campaign_contacts
"""

CONVERSION_FUNNEL_SQL = f"""
WITH leads AS (
  SELECT g.campaign_id, g.channel, c.customer_id,
    coalesce(bool_or(result IN ('成功', '考虑中', '拒绝')), FALSE) AS reached,
    coalesce(bool_or(result IN ('成功', '考虑中')), FALSE) AS interested,
    coalesce(bool_or(result = '成功'), FALSE) AS successful,
    min(CASE WHEN result = '成功' THEN contacted_at END) AS won
  FROM ({_CONTACTS_SQL}) c JOIN customer_campaigns g USING (campaign_id)
  GROUP BY ALL
), bought AS (
  SELECT DISTINCT l.campaign_id, l.customer_id FROM leads l JOIN customer_orders o
    ON trim(o.customer_id, ' ') = l.customer_id AND o.status IS DISTINCT FROM 'cancelled'
    AND o.order_ts >= l.won AND o.order_ts <= l.won + INTERVAL 720 HOUR
), flagged AS (SELECT l.*, b.campaign_id IS NOT NULL AS purchased FROM leads l LEFT JOIN bought b USING (campaign_id, customer_id)),
stages(stage, stage_order) AS (VALUES ('contacted', 1), ('reached', 2), ('interested', 3), ('successful', 4), ('purchased', 5))
SELECT channel, stage, stage_order::INTEGER AS stage_order, n AS leads, n::DOUBLE / count_all * 100 AS percent_of_contacted FROM (
  SELECT channel, stage, stage_order, count(*) AS count_all,
    count(*) FILTER (WHERE CASE stage_order WHEN 1 THEN TRUE WHEN 2 THEN reached WHEN 3 THEN interested WHEN 4 THEN successful ELSE purchased END) AS n
  FROM flagged, stages GROUP BY ALL
) q
"""

CONTACT_TIME_WINDOWS_SQL = f"""
SELECT channel, isodow(contacted_at::TIMESTAMP)::INTEGER AS weekday, hour(contacted_at::TIMESTAMP)::INTEGER AS hour, count(*) AS contacts,
  count(*) FILTER (WHERE result IN ('成功', '考虑中', '拒绝')) AS reached, count(*) FILTER (WHERE result = '成功') AS successes,
  count(*) FILTER (WHERE result IN ('成功', '考虑中', '拒绝'))::DOUBLE / count(*) * 100 AS reach_percent,
  count(*) FILTER (WHERE result = '成功')::DOUBLE / count(*) * 100 AS success_percent
FROM ({_CONTACTS_SQL}) c JOIN customer_campaigns g USING (campaign_id) GROUP BY ALL
"""

CONTACT_RESULT_BACKFILL_SQL = f"""
WITH latest AS (
  SELECT customer_id, strftime(contacted_at::TIMESTAMP, '%Y-%m') AS stat_month, result FROM ({_CONTACTS_SQL}) c WHERE result <> ''
  QUALIFY row_number() OVER (PARTITION BY customer_id, strftime(contacted_at::TIMESTAMP, '%Y-%m') ORDER BY contacted_at DESC, contact_id DESC) = 1
)
SELECT p.customer_id, p.stat_month, CASE WHEN p.contact_result <> '' THEN p.contact_result ELSE coalesce(l.result, p.contact_result) END AS contact_result,
  CASE WHEN p.contact_result <> '' THEN 'panel' WHEN l.result IS NOT NULL THEN 'campaign' ELSE 'missing' END AS result_source
FROM ({layers.CLEANED_BEHAVIOR_SQL}) p LEFT JOIN latest l ON p.customer_id = l.customer_id AND p.stat_month = l.stat_month
"""

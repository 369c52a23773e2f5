"""Scoring queries over the latest behaviour snapshot and the customer master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wealthscope import config as C
from wealthscope.config import ScoringRules
from wealthscope.operators import features, insights
from wealthscope.operators import relational as R
from wealthscope.plans import layers
from wealthscope.sources import workspace


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's newest month of cleaned behaviour, all 27 cleaned columns."""
    return layers.snapshot(spark, data_dir)


def base_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure, income score, age group and lifecycle score of every cleaned customer."""
    return features.base_features(layers.cleaned_base(spark, data_dir)).select(
        "customer_id", "days_as_customer", "months_as_customer", "income_score", "age_group", "lifecycle_score"
    )


def asset_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of total assets over all latest-month rows (the monetary cuts)."""
    return features.asset_quartiles(layers.snapshot(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency, monetary and weighted RFM score of each latest month."""
    return layers.scored_snapshot(spark, data_dir).select(
        "customer_id", "recency_days", "frequency_score", "monetary_score", "rfm_score"
    )


def engagement_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement score, activity flags and activity type of each latest month."""
    return layers.own_scores(spark, data_dir).select(
        "customer_id", "engagement_score", "is_active_app", "is_active_investor", "is_active_consumer", "activity_type"
    )


def portfolio_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asset concentration, product diversity and diversification score."""
    return layers.own_scores(spark, data_dir).select(
        "customer_id", "asset_concentration", "investment_product_diversity", "diversification_score"
    )


def customer_value_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined customer value score and value tier."""
    return layers.scored_snapshot(spark, data_dir).select("customer_id", "customer_value_score", "customer_tier")


def upgrade_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-sell scores for wealth products, funds, insurance and credit cards."""
    return layers.scored_snapshot(spark, data_dir).select(
        "customer_id",
        "financial_upgrade_score",
        "fund_upgrade_score",
        "insurance_upgrade_score",
        "credit_card_upgrade_score",
    )


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based churn risk score and at-risk flag."""
    return layers.own_scores(spark, data_dir).select("customer_id", "recency_days", "churn_risk_score", "is_at_risk")


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per value tier of the feature table, null tier included."""
    return insights.tier_distribution(layers.feature_table(spark, data_dir))


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per activity type of the feature table, null type included."""
    return insights.activity_distribution(layers.feature_table(spark, data_dir))


def activity_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer count and mean value score per activity type."""
    return insights.activity_value(layers.feature_table(spark, data_dir))


def vip_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """All VIP customers ranked by value score."""
    return insights.vip_list(layers.feature_table(spark, data_dir))


def at_risk_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """All at-risk customers, highest churn risk first."""
    return insights.at_risk_list(layers.feature_table(spark, data_dir))


def top_upgrade_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred best wealth-management upgrade targets."""
    return insights.top_upgrade_targets(layers.feature_table(spark, data_dir), k=100)


LISTED_FEATURES = (
    "customer_id",
    "name",
    "age",
    "monthly_income",
    "customer_tier",
    "customer_value_score",
    "rfm_score",
    "engagement_score",
    "activity_type",
    "churn_risk_score",
)


def feature_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's core features with a stable position, so that any page can be read."""
    listed = layers.feature_table(spark, data_dir).select(*LISTED_FEATURES)
    return R.global_rank(listed, [F.col("customer_id").asc_nulls_last()], "position").select("position", *LISTED_FEATURES)


def branch_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and mean value score per branch and value tier; rows without a customer id belong to no branch."""
    features = layers.feature_table(spark, data_dir, keep=("branch_name",))
    return insights.branch_tier_summary(features.withColumn("branch_name", F.when(F.col("customer_id").isNotNull(), F.col("branch_name"))))


def recommended(features: DataFrame) -> DataFrame:
    """Recommendations as of the scoring date, from features with ``marketing_cool_period``."""
    return insights.product_recommendations(features, ScoringRules().as_of)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked cross-sell recommendations, skipping customers in marketing cool-off."""
    return recommended(layers.feature_table(spark, data_dir, keep=("marketing_cool_period",)))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table rebuilt as of 2024-12-31 from the behaviour known then."""
    import datetime as dt

    rules = ScoringRules(as_of=dt.date(2024, 12, 31))
    behavior = layers.cleaned_behavior(spark, data_dir).where(F.col("stat_month") <= F.lit("2024-12"))
    snapshot = workspace.staged(R.latest_snapshot(behavior), "snapshot")
    return features.customer_features(layers.cleaned_base(spark, data_dir), None, rules, snapshot=snapshot)


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers are in each value tier: raw exports to tier counts."""
    return tier_distribution(spark, data_dir)




# --- reference SQL (DuckDB) of the scoring queries ----------------------------------------

LATEST_SNAPSHOT_SQL = layers.SNAPSHOT_SQL
BASE_FEATURES_SQL = (
    "SELECT customer_id, days_as_customer, months_as_customer, income_score, age_group, lifecycle_score "
    f"FROM ({layers.BASE_FEATURES_SQL}) q"
)
RFM_SCORES_SQL = f"SELECT customer_id, recency_days, frequency_score, monetary_score, rfm_score FROM ({layers.SCORED_SNAPSHOT_SQL}) q"
ENGAGEMENT_ACTIVITY_SQL = (
    "SELECT customer_id, engagement_score, is_active_app, is_active_investor, is_active_consumer, activity_type "
    f"FROM ({layers.SCORED_SNAPSHOT_SQL}) q"
)
PORTFOLIO_SCORES_SQL = (
    "SELECT customer_id, asset_concentration, investment_product_diversity, diversification_score "
    f"FROM ({layers.SCORED_SNAPSHOT_SQL}) q"
)
CUSTOMER_VALUE_TIER_SQL = f"SELECT customer_id, customer_value_score, customer_tier FROM ({layers.SCORED_SNAPSHOT_SQL}) q"
UPGRADE_SCORES_SQL = (
    "SELECT customer_id, financial_upgrade_score, fund_upgrade_score, insurance_upgrade_score, credit_card_upgrade_score "
    f"FROM ({layers.SCORED_SNAPSHOT_SQL}) q"
)
CHURN_RISK_SQL = f"SELECT customer_id, recency_days, churn_risk_score, is_at_risk FROM ({layers.SCORED_SNAPSHOT_SQL}) q"
TIER_DISTRIBUTION_SQL = f"SELECT customer_tier, count(*) AS customers FROM ({layers.FEATURES_SQL}) q GROUP BY customer_tier"
ACTIVITY_DISTRIBUTION_SQL = f"SELECT activity_type, count(*) AS customers FROM ({layers.FEATURES_SQL}) q GROUP BY activity_type"
ACTIVITY_VALUE_SQL = (
    "SELECT activity_type, count(*) AS customers, avg(customer_value_score) AS avg_value_score "
    f"FROM ({layers.FEATURES_SQL}) q GROUP BY activity_type"
)
VIP_LIST_SQL = (
    "SELECT customer_id, name, customer_value_score, rfm_score, engagement_score, "
    "row_number() OVER (ORDER BY customer_value_score DESC, customer_id ASC)::INTEGER AS rank "
    f"FROM ({layers.FEATURES_SQL}) q WHERE customer_tier = 'VIP高价值'"
)
AT_RISK_LIST_SQL = (
    "SELECT customer_id, name, churn_risk_score, row_number() OVER (ORDER BY churn_risk_score DESC, customer_id ASC)::INTEGER AS rank "
    f"FROM ({layers.FEATURES_SQL}) q WHERE is_at_risk = 1"
)
TOP_UPGRADE_TARGETS_SQL = (
    "SELECT customer_id, name, financial_upgrade_score, row_number() OVER (ORDER BY financial_upgrade_score DESC, customer_id ASC)::INTEGER AS rank "
    f"FROM ({layers.FEATURES_SQL}) q WHERE financial_upgrade_score > 0 ORDER BY financial_upgrade_score DESC, customer_id ASC LIMIT 100"
)
FEATURE_TABLE_SQL = layers.FEATURES_SQL
ASSET_QUARTILES_SQL = f"""
WITH r AS (SELECT total_assets, row_number() OVER (ORDER BY total_assets) AS rk, count(*) OVER () AS n
           FROM ({layers.SNAPSHOT_SQL}) s WHERE total_assets IS NOT NULL)
SELECT max(CASE WHEN rk = ceil(0.25 * n) THEN total_assets END) AS p25,
       max(CASE WHEN rk = ceil(0.5 * n) THEN total_assets END) AS p50,
       max(CASE WHEN rk = ceil(0.75 * n) THEN total_assets END) AS p75 FROM r
"""
BRANCH_TIER_SUMMARY_SQL = f"""
SELECT b.branch_name, f.customer_tier, count(*) AS customers, avg(f.customer_value_score) AS avg_value_score
FROM ({layers.FEATURES_SQL}) f LEFT JOIN (SELECT customer_id, branch_name FROM ({layers.CLEANED_BASE_SQL}) cb) b
  ON f.customer_id = b.customer_id
GROUP BY b.branch_name, f.customer_tier
"""
PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH f AS (
  SELECT f.*, s.marketing_cool_period FROM ({layers.FEATURES_SQL}) f
  LEFT JOIN (SELECT customer_id, marketing_cool_period FROM ({layers.SNAPSHOT_SQL}) x) s ON f.customer_id = s.customer_id
  WHERE s.marketing_cool_period IS NULL OR s.marketing_cool_period <= DATE '2025-06-30'
), c AS (
  SELECT customer_id, 'financial' AS product, financial_upgrade_score AS score FROM f
  UNION ALL SELECT customer_id, 'fund', fund_upgrade_score FROM f
  UNION ALL SELECT customer_id, 'insurance', insurance_upgrade_score FROM f
  UNION ALL SELECT customer_id, 'credit_card', credit_card_upgrade_score FROM f
)
SELECT customer_id, product, score, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product ASC)::INTEGER AS priority
FROM c WHERE score > 0
"""

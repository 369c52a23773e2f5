"""Spark queries against independent DuckDB SQL over the same tables."""

import pytest

from compare import duck, same_rows
from wealthscope.plans import cleansing, profiling, purchases, scoring

CASES = [
    ("latest_snapshot", scoring.latest_snapshot, scoring.LATEST_SNAPSHOT_SQL),
    ("base_features", scoring.base_features, scoring.BASE_FEATURES_SQL),
    ("rfm_scores", scoring.rfm_scores, scoring.RFM_SCORES_SQL),
    ("engagement_activity", scoring.engagement_activity, scoring.ENGAGEMENT_ACTIVITY_SQL),
    ("portfolio_scores", scoring.portfolio_scores, scoring.PORTFOLIO_SCORES_SQL),
    ("customer_value_tier", scoring.customer_value_tier, scoring.CUSTOMER_VALUE_TIER_SQL),
    ("upgrade_scores", scoring.upgrade_scores, scoring.UPGRADE_SCORES_SQL),
    ("churn_risk", scoring.churn_risk, scoring.CHURN_RISK_SQL),
    ("tier_distribution", scoring.tier_distribution, scoring.TIER_DISTRIBUTION_SQL),
    ("activity_distribution", scoring.activity_distribution, scoring.ACTIVITY_DISTRIBUTION_SQL),
    ("activity_value", scoring.activity_value, scoring.ACTIVITY_VALUE_SQL),
    ("vip_list", scoring.vip_list, scoring.VIP_LIST_SQL),
    ("at_risk_list", scoring.at_risk_list, scoring.AT_RISK_LIST_SQL),
    ("top_upgrade_targets", scoring.top_upgrade_targets, scoring.TOP_UPGRADE_TARGETS_SQL),
    ("branch_tier_summary", scoring.branch_tier_summary, scoring.BRANCH_TIER_SUMMARY_SQL),
    ("product_recommendations", scoring.product_recommendations, scoring.PRODUCT_RECOMMENDATIONS_SQL),
]


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, small_dir, con, name, query, sql):
    df = query(spark, small_dir)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) q LIMIT 0").description]
    got = df.select(*cols).collect()
    same_rows(got, expected)


def test_feature_table_matches_reference_sql(spark, small_dir, con):
    from wealthscope.plans import layers

    df = layers.feature_table(spark, small_dir)
    same_rows(df.collect(), con.execute(scoring.FEATURE_TABLE_SQL).fetchall())

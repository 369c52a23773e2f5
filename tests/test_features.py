import datetime as dt

import pytest
from pyspark.sql import functions as F

from wealthscope import config as C
from wealthscope import schemas
from wealthscope.operators import features

AS_OF = dt.datetime(2025, 6, 30, 9, 0, 0)


def snapshot_rows(spark, rows):
    cols = schemas.CLEAN_BEHAVIOR_SCHEMA
    data = [tuple(r.get(f.name) for f in cols.fields) for r in rows]
    return spark.createDataFrame(data, cols)


def cuts(spark):
    return spark.createDataFrame([(100_000.0, 200_000.0, 400_000.0)], "p25 double, p50 double, p75 double")


def person(cid, logins, invest, card, assets, balances, flags, days, result):
    d = {
        "id": f"B{cid}",
        "customer_id": cid,
        "app_login_count": logins,
        "investment_monthly_count": invest,
        "credit_card_monthly_expense": float(card),
        "total_assets": float(assets),
        "last_contact_time": None if days is None else AS_OF - dt.timedelta(days=days),
        "contact_result": result,
        "stat_month": "2025-06",
    }
    for col, v in zip(C.BALANCE_COLUMNS, balances):
        d[col] = float(v)
    for col, v in zip(C.FLAG_COLUMNS, flags):
        d[col] = v
    return d


def test_worked_scoring_examples(spark):
    rows = [
        person("vip", 100, 0, 10, 400_000, [100_000] * 4, [1, 1, 1, 1], 0, "成功"),
        person("refusal", 5, 1, 0, 500_000, [500_000, 0, 0, 0], [1, 0, 0, 0], 30, "拒绝"),
        person("lapsed", 2, 0, 500, 200_000, [150_000, 50_000, 0, 0], [1, 1, 0, 0], 91, "成功"),
        person("never", 0, 0, 0, 100_000, [0, 0, 0, 0], [0, 0, 0, 0], None, None),
        person("nulls", None, 0, 0, 0, [0, 0, 0, 0], [1, 0, 0, 0], 31, "拒绝"),
    ]
    out = {r.customer_id: r for r in features.score_snapshot(snapshot_rows(spark, rows), cuts=cuts(spark)).collect()}
    v = out["vip"]
    assert (v.frequency_score, v.monetary_score, v.rfm_score, v.engagement_score) == (100, 100, 100.0, 33.33)
    assert (v.asset_concentration, v.diversification_score, v.customer_value_score, v.customer_tier) == (0.25, 100, 80.0, C.TIER_VIP)
    assert v.activity_type == C.ACTIVITY_APP
    assert (v.financial_upgrade_score, v.fund_upgrade_score, v.insurance_upgrade_score, v.credit_card_upgrade_score) == (0.0, 0.0, 0.0, 66.67)
    assert (v.churn_risk_score, v.is_at_risk) == (20, 0)
    r = out["refusal"]
    assert (r.frequency_score, r.monetary_score, r.rfm_score, r.engagement_score) == (75, 100, 89.4, 2.33)
    assert (r.asset_concentration, r.diversification_score, r.customer_value_score, r.customer_tier) == (1.0, 25, 43.96, C.TIER_NURTURE)
    assert r.activity_type == C.ACTIVITY_MULTI
    assert (r.financial_upgrade_score, r.fund_upgrade_score, r.insurance_upgrade_score, r.credit_card_upgrade_score) == (2.8, 0.0, 2.08, 30.0)
    assert (r.churn_risk_score, r.is_at_risk) == (50, 0)
    lp = out["lapsed"]
    assert (lp.frequency_score, lp.monetary_score, lp.rfm_score, lp.engagement_score) == (50, 75, 68.18, 0.67)
    assert (lp.asset_concentration, lp.diversification_score, lp.customer_value_score) == (0.625, 50, 42.47)
    assert lp.activity_type == C.ACTIVITY_CONSUMER
    assert (lp.financial_upgrade_score, lp.fund_upgrade_score, lp.insurance_upgrade_score, lp.credit_card_upgrade_score) == (0.0, 0.6, 0.46, 50.34)
    assert (lp.churn_risk_score, lp.is_at_risk) == (60, 1)
    n = out["never"]
    assert (n.recency_days, n.frequency_score, n.monetary_score, n.rfm_score, n.engagement_score) == (999, 25, 50, 30.0, 0.0)
    assert (n.asset_concentration, n.diversification_score, n.customer_value_score, n.customer_tier) == (0.0, 0, 12.0, C.TIER_LOW)
    assert n.activity_type == C.ACTIVITY_LOW and (n.churn_risk_score, n.is_at_risk) == (80, 1)
    x = out["nulls"]
    assert (x.frequency_score, x.monetary_score, x.rfm_score, x.engagement_score) == (25, 25, 39.38, None)
    assert (x.asset_concentration, x.diversification_score, x.customer_value_score, x.customer_tier) == (None, 25, None, C.TIER_LOW)
    assert x.activity_type == C.ACTIVITY_LOW
    assert (x.financial_upgrade_score, x.fund_upgrade_score, x.insurance_upgrade_score, x.credit_card_upgrade_score) == (None, 0.0, None, 30.0)
    assert (x.churn_risk_score, x.is_at_risk) == (40, 0)


@pytest.mark.parametrize(
    "days,expected", [(30, 20), (31, 40), (90, 40), (91, 60), (180, 60), (181, 80)]
)
def test_churn_recency_boundaries(spark, days, expected):
    rows = [person("c", 1, 0, 0, 1, [1, 0, 0, 0], [1, 0, 0, 0], days, "考虑中")]
    out = features.score_snapshot(snapshot_rows(spark, rows), cuts=cuts(spark)).first()
    assert out.churn_risk_score == expected


def test_tenure_and_base_ladders(spark):
    base = spark.createDataFrame(
        [
            ("A", dt.date(2025, 2, 28), 29, 50_000.0, "价值客户"),
            ("B", dt.date(2025, 1, 30), 30, 29_999.99, "新客户 "),
            ("C", dt.date(2024, 1, 15), 60, None, "unknown"),
            ("D", None, None, 15_000.0, None),
        ],
        "customer_id string, open_account_date date, age int, monthly_income double, lifecycle_stage string",
    )
    got = {r.customer_id: r for r in features.base_features(base).collect()}
    assert [got[k].days_as_customer for k in "ABC"] == [122, 151, 532]
    assert [got[k].months_as_customer for k in "ABC"] == [4.0, 5.0, 17.48387097]
    assert got["D"].days_as_customer is None and got["D"].months_as_customer is None
    assert [got[k].age_group for k in "ABCD"] == ["18-30", "30-40", "60+", "60+"]
    assert [got[k].income_score for k in "ABCD"] == [100, 50, 25, 50]
    assert [got[k].lifecycle_score for k in "ABCD"] == [100, 30, 0, 0]


def test_features_left_join_and_orphans_move_quartiles(spark):
    base = spark.createDataFrame(
        [("C1", "a"), ("C2", "b")], "customer_id string, name string"
    ).withColumns({c: F.lit(None).cast(f.dataType) for f in schemas.CLEAN_BASE_SCHEMA.fields for c in [f.name] if c not in ("customer_id", "name")})
    rows = [
        person("C1", 5, 0, 0, 100, [100, 0, 0, 0], [1, 0, 0, 0], 1, "成功"),
        person("ORPHAN1", 5, 0, 0, 1_000_000, [1, 0, 0, 0], [1, 0, 0, 0], 1, "成功"),
        person("ORPHAN2", 5, 0, 0, 2_000_000, [1, 0, 0, 0], [1, 0, 0, 0], 1, "成功"),
        person("ORPHAN3", 5, 0, 0, 3_000_000, [1, 0, 0, 0], [1, 0, 0, 0], 1, "成功"),
    ]
    feats = features.customer_features(base, snapshot_rows(spark, rows))
    got = {r.customer_id: r for r in feats.collect()}
    assert set(got) == {"C1", "C2"} and len(feats.columns) == 44
    # alone C1 would hold every cut and score 100; the orphans lift p50 and p75 above it
    assert got["C1"].monetary_score == 50
    c2 = got["C2"]
    assert all(getattr(c2, c) is None for c in features.SNAPSHOT_FEATURE_COLUMNS)

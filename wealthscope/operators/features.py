"""Customer scoring: tenure, RFM, engagement, portfolio, value tier, cross-sell and churn.

Cases are tried in the order written and a null test falls through to the
default.  Rounded scores (half up) feed later formulas as rounded values.
Monetary cuts are approximate quartiles over the whole snapshot, computed as a
one-row aggregate and attached with a broadcast nested-loop join, so the plan
stays lazy and nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wealthscope import config as C
from wealthscope import schemas
from wealthscope.config import ScoringRules
from wealthscope.functions import expressions as X
from wealthscope.operators import relational as R


def _as_of(as_of: dt.date) -> Column:
    return F.lit(as_of).cast("date")


# --- base features (customer master) ---------------------------------------------


def tenure(df: DataFrame, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """``days_as_customer`` and fractional ``months_as_customer`` since opening."""
    return df.withColumns(
        {
            "days_as_customer": F.datediff(_as_of(as_of), F.col("open_account_date")),
            "months_as_customer": F.months_between(_as_of(as_of), F.col("open_account_date"), roundOff=True),
        }
    )


def income_score(rules: ScoringRules = ScoringRules()) -> Column:
    return X.ladder("monthly_income", rules.income_steps, rules.income_default)


def age_group(rules: ScoringRules = ScoringRules()) -> Column:
    return X.ladder("age", rules.age_groups, rules.age_default, op="<")


def lifecycle_score(rules: ScoringRules = ScoringRules()) -> Column:
    return X.lookup(X.strip_spaces("lifecycle_stage"), rules.lifecycle_scores, rules.lifecycle_default)


def base_features(base: DataFrame, rules: ScoringRules = ScoringRules()) -> DataFrame:
    """Tenure, income score, age group and lifecycle score for every cleaned customer."""
    return tenure(base, rules.as_of).withColumns(
        {
            "income_score": income_score(rules),
            "age_group": age_group(rules),
            "lifecycle_score": lifecycle_score(rules),
        }
    )


# --- snapshot features (latest behaviour month) ----------------------------------


def asset_quartiles(snapshot: DataFrame, rules: ScoringRules = ScoringRules()) -> DataFrame:
    """One row: approximate p25, p50, p75 of non-null ``total_assets``.

    Each cut is an actual value whose rank lies within n / accuracy of the exact
    rank; the sketch merges map-side, so the cost is one partial aggregate per task.
    """
    q = F.percentile_approx("total_assets", [0.25, 0.5, 0.75], rules.quantile_accuracy)
    return snapshot.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("double").alias("p25"),
        F.col("_q")[1].cast("double").alias("p50"),
        F.col("_q")[2].cast("double").alias("p75"),
    )


def recency_days(rules: ScoringRules = ScoringRules()) -> Column:
    days = F.datediff(_as_of(rules.as_of), F.to_date(F.col("last_contact_time")))
    return F.coalesce(days, F.lit(rules.never_contacted_days))


def frequency_score(rules: ScoringRules = ScoringRules()) -> Column:
    return X.ladder("app_login_count", rules.frequency_steps, rules.frequency_default)


def monetary_score(rules: ScoringRules = ScoringRules()) -> Column:
    s100, s75, s50, s25 = rules.monetary_scores
    a = F.col("total_assets")
    return (
        F.when(a >= F.col("p75"), F.lit(s100))
        .when(a >= F.col("p50"), F.lit(s75))
        .when(a >= F.col("p25"), F.lit(s50))
        .otherwise(F.lit(s25))
    )


def rfm_score(rules: ScoringRules = ScoringRules()) -> Column:
    wf, wm, wr = rules.rfm_weights
    never = float(rules.never_contacted_days)
    recency_part = F.lit(100.0) - F.col("recency_days") / F.lit(never) * F.lit(100.0)
    raw = F.col("frequency_score") * F.lit(wf) + F.col("monetary_score") * F.lit(wm) + recency_part * F.lit(wr)
    return X.round_half_up(raw, 2)


def engagement_score(rules: ScoringRules = ScoringRules()) -> Column:
    """Weighted logins and investments, in double so large counts cannot overflow."""
    raw = (
        F.col("app_login_count").cast("double") * F.lit(rules.engagement_login_weight)
        + F.col("investment_monthly_count").cast("double") * F.lit(rules.engagement_invest_weight)
    ) / F.lit(rules.engagement_divisor)
    return X.round_half_up(raw, 2)


def activity_flags(rules: ScoringRules = ScoringRules()) -> dict[str, Column]:
    def one_if(cond: Column) -> Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0))

    return {
        "is_active_app": one_if(F.col("app_login_count") >= rules.active_app_logins),
        "is_active_investor": one_if(F.col("investment_monthly_count") >= rules.active_investor_count),
        "is_active_consumer": one_if(F.col("credit_card_monthly_expense") > 0),
    }


def activity_type() -> Column:
    app = F.col("is_active_app") == 1
    inv = F.col("is_active_investor") == 1
    con = F.col("is_active_consumer") == 1
    return (
        F.when(app & inv, F.lit(C.ACTIVITY_MULTI))
        .when(inv, F.lit(C.ACTIVITY_INVESTOR))
        .when(app, F.lit(C.ACTIVITY_APP))
        .when(con, F.lit(C.ACTIVITY_CONSUMER))
        .otherwise(F.lit(C.ACTIVITY_LOW))
    )


def asset_concentration() -> Column:
    """Herfindahl index of the four balances over total assets squared (4 places).
    Null when the total is 0 or null or a balance is null; may exceed 1."""
    squares = None
    for c in C.BALANCE_COLUMNS:
        sq = F.col(c) * F.col(c)
        squares = sq if squares is None else squares + sq
    total = F.col("total_assets")
    return X.round_half_up(F.when(total != 0, F.try_divide(squares, total * total)), 4)


def product_diversity() -> Column:
    total = None
    for c in C.FLAG_COLUMNS:
        total = F.col(c) if total is None else total + F.col(c)
    return total


def diversification_score(rules: ScoringRules = ScoringRules()) -> Column:
    return X.lookup("investment_product_diversity", rules.diversification_scores, rules.diversification_default)


def customer_value_score(rules: ScoringRules = ScoringRules()) -> Column:
    wr, we, wd = rules.value_weights
    raw = (
        F.col("rfm_score") * F.lit(wr)
        + F.col("engagement_score") * F.lit(we)
        + F.col("diversification_score") * F.lit(wd)
    )
    return X.round_half_up(raw, 2)


def customer_tier(rules: ScoringRules = ScoringRules()) -> Column:
    return X.ladder("customer_value_score", rules.tier_steps, rules.tier_default)


def upgrade_scores(rules: ScoringRules = ScoringRules()) -> dict[str, Column]:
    eng = F.col("engagement_score")
    return {
        "financial_upgrade_score": F.when(
            (F.col("deposit_flag") == 1) & (F.col("financial_flag") == 0),
            X.round_half_up(eng * F.lit(rules.financial_upgrade_factor), 2),
        ).otherwise(F.lit(0.0)),
        "fund_upgrade_score": F.when(
            (F.col("financial_flag") == 1) & (F.col("fund_flag") == 0),
            X.round_half_up(eng * F.lit(rules.fund_upgrade_factor), 2),
        ).otherwise(F.lit(0.0)),
        "insurance_upgrade_score": F.when(
            F.col("insurance_flag") == 0,
            X.round_half_up(F.col("rfm_score") * eng / F.lit(100.0), 2),
        ).otherwise(F.lit(0.0)),
        "credit_card_upgrade_score": F.when(
            F.col("credit_card_monthly_expense") > 0,
            F.lit(rules.card_upgrade_base) + X.round_half_up(eng * F.lit(rules.card_upgrade_factor), 2),
        ).otherwise(F.lit(rules.card_upgrade_default)),
    }


def churn_risk_score(rules: ScoringRules = ScoringRules()) -> Column:
    expr = None
    for days, score in rules.churn_recency_steps:
        cond = F.col("recency_days") > days
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    refused = X.strip_spaces("contact_result") == C.CONTACT_REFUSED
    return expr.when(refused, F.lit(rules.churn_refusal_score)).otherwise(F.lit(rules.churn_default))


def is_at_risk(rules: ScoringRules = ScoringRules()) -> Column:
    return F.when(F.col("churn_risk_score") >= rules.at_risk_threshold, F.lit(1)).otherwise(F.lit(0))


def own_scores(snapshot: DataFrame, rules: ScoringRules = ScoringRules()) -> DataFrame:
    """The snapshot scores that depend on nothing but the customer's own row: activity,
    engagement, portfolio and churn risk."""
    measured = snapshot.withColumns(
        {
            "last_contact_date": F.to_date(F.col("last_contact_time")),
            "recency_days": recency_days(rules),
            "frequency_score": frequency_score(rules),
            "engagement_score": engagement_score(rules),
            "asset_concentration": asset_concentration(),
            "investment_product_diversity": product_diversity(),
            **activity_flags(rules),
        }
    )
    return measured.withColumns(
        {
            "activity_type": activity_type(),
            "diversification_score": diversification_score(rules),
            "churn_risk_score": churn_risk_score(rules),
        }
    ).withColumn("is_at_risk", is_at_risk(rules))


def score_snapshot(snapshot: DataFrame, rules: ScoringRules = ScoringRules(), cuts: DataFrame | None = None) -> DataFrame:
    """All snapshot scores on each latest-month row.

    ``cuts`` is a one-row table with p25, p50 and p75; by default the quartiles
    of this snapshot.  Fixed cuts make scoring incremental.
    """
    if cuts is None:
        cuts = asset_quartiles(snapshot, rules)
    df = own_scores(R.attach_scalars(snapshot, cuts), rules).withColumn("monetary_score", monetary_score(rules))
    df = df.withColumn("rfm_score", rfm_score(rules))
    df = df.withColumns({"customer_value_score": customer_value_score(rules), **upgrade_scores(rules)})
    return df.withColumn("customer_tier", customer_tier(rules)).drop("p25", "p50", "p75")


SNAPSHOT_FEATURE_COLUMNS = tuple(
    c
    for c in schemas.FEATURE_COLUMNS
    if c
    not in (
        "customer_id",
        "name",
        "age",
        "age_group",
        "gender",
        "occupation_type",
        "monthly_income",
        "marriage_status",
        "city_level",
        "lifecycle_stage",
        "days_as_customer",
        "months_as_customer",
        "income_score",
        "lifecycle_score",
    )
)


def customer_features(
    base: DataFrame,
    behavior: DataFrame | None,
    rules: ScoringRules = ScoringRules(),
    cuts: DataFrame | None = None,
    snapshot: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The 44-column customer feature table: one row per cleaned customer.

    ``behavior`` is the cleaned panel; its latest month per customer is scored
    (orphans included in the quartiles) and left-joined to the base features.
    A customer without behaviour gets null in every snapshot-derived column.
    A ready ``snapshot`` (one row per customer) may be given instead of ``behavior``.
    ``keep`` names further columns of the customer master or the snapshot to add.
    """
    if snapshot is None:
        snapshot = R.latest_snapshot(behavior)
    scored = score_snapshot(snapshot, rules, cuts).select(
        "customer_id", *SNAPSHOT_FEATURE_COLUMNS, *[c for c in keep if c in snapshot.columns]
    )
    based = base_features(base, rules)
    return R.join_left(based, scored, "customer_id").select(*schemas.FEATURE_COLUMNS, *keep)

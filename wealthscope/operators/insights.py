"""Business views over the feature table and the snapshot: distributions,
serving lists, recommendations, trends and transitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wealthscope import config as C
from wealthscope.functions import expressions as X
from wealthscope.operators import relational as R


def tier_distribution(features: DataFrame) -> DataFrame:
    """Customers per value tier; customers without behaviour form the null tier."""
    return features.groupBy("customer_tier").agg(F.count(F.lit(1)).alias("customers"))


def activity_distribution(features: DataFrame) -> DataFrame:
    """Customers per activity type, null type kept."""
    return features.groupBy("activity_type").agg(F.count(F.lit(1)).alias("customers"))


def activity_value(features: DataFrame) -> DataFrame:
    """Customer count and mean value score per activity type."""
    return features.groupBy("activity_type").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("customer_value_score").alias("avg_value_score")
    )


def vip_list(features: DataFrame) -> DataFrame:
    """Every VIP customer ranked by value score (ties by id); no cap.

    Customer ids are unique, so the order is total and the rank is computed
    distributed (range partitions plus per-partition offsets).
    """
    vips = features.where(F.col("customer_tier") == C.TIER_VIP).select(
        "customer_id", "name", "customer_value_score", "rfm_score", "engagement_score"
    )
    return R.global_rank(vips, [F.col("customer_value_score").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]).withColumn("rank", F.col("rank").cast("int"))


def at_risk_list(features: DataFrame) -> DataFrame:
    """Every at-risk customer, highest churn risk first (ties by id); no cap."""
    risky = features.where(F.col("is_at_risk") == 1).select("customer_id", "name", "churn_risk_score")
    return R.global_rank(risky, [F.col("churn_risk_score").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]).withColumn("rank", F.col("rank").cast("int"))


def top_upgrade_targets(features: DataFrame, score: str = "financial_upgrade_score", k: int = 100) -> DataFrame:
    """Top k positive scores, ties by customer id."""
    cands = features.where(F.col(score) > 0).select("customer_id", "name", score)
    return R.top_k(cands, [F.col(score).desc(), F.col("customer_id").asc_nulls_last()], k)


def branch_tier_summary(features: DataFrame) -> DataFrame:
    """Customers and mean value score per (branch, tier); nulls form groups."""
    return features.groupBy("branch_name", "customer_tier").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("customer_value_score").alias("avg_value_score")
    )


DRILLDOWN = ("branch_name", "customer_tier", "activity_type")


def branch_drilldown(features: DataFrame) -> DataFrame:
    """Customers, assets and risk at four levels, from one aggregate.

    ``level`` is 0 for the whole bank, 1 per branch, 2 per branch and tier, 3 per branch,
    tier and activity type.  Columns below the level are null; a null at it is a group of
    its own.  Level 0 is there even if there are no customers.
    """
    measures = ("total_assets", "is_at_risk", "customer_value_score")
    rows = features.select(*DRILLDOWN, *measures, F.lit(1).alias("_n"))
    nobody = features.sparkSession.range(1).select(F.lit(0).alias("_n"))  # an empty table would give no groups at all
    sets = [[F.col(c) for c in DRILLDOWN[:n]] for n in range(len(DRILLDOWN) + 1)]
    groups = rows.unionByName(nobody, allowMissingColumns=True).groupingSets(sets, *DRILLDOWN)
    out = groups.agg(
        (len(DRILLDOWN) - sum(F.grouping(c) for c in DRILLDOWN)).cast("int").alias("level"),
        F.sum("_n").alias("customers"),
        F.sum("total_assets").alias("total_assets"),
        F.count_if(F.col("is_at_risk") == 1).alias("at_risk_customers"),
        F.avg("customer_value_score").alias("avg_value_score"),
    )
    return out.where("customers > 0 or level = 0").select("level", *DRILLDOWN, "customers", "total_assets", "at_risk_customers", "avg_value_score")


UPGRADE_PRODUCTS = (
    ("credit_card", "credit_card_upgrade_score"),
    ("financial", "financial_upgrade_score"),
    ("fund", "fund_upgrade_score"),
    ("insurance", "insurance_upgrade_score"),
)


def product_recommendations(features: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per customer and product with a positive cross-sell score, ranked
    within the customer; customers whose ``marketing_cool_period`` ends after ``as_of`` are skipped."""
    eligible = features.where(
        F.col("marketing_cool_period").isNull() | (F.col("marketing_cool_period") <= F.lit(as_of))
    )
    stacked = eligible.select(
        "customer_id",
        F.explode(
            F.array(*[F.struct(F.lit(p).alias("product"), F.col(c).alias("score")) for p, c in UPGRADE_PRODUCTS])
        ).alias("c"),
    ).select("customer_id", "c.product", "c.score")
    positive = stacked.where(F.col("score") > 0)
    w = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("product").asc())
    return positive.withColumn("priority", F.row_number().over(w))


def monthly_kpi_trend(behavior: DataFrame) -> DataFrame:
    """Month-by-month customers, valid-asset mean, app activity, contact success and logins."""
    return (
        behavior.where(F.col("stat_month").isNotNull())
        .groupBy("stat_month")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg(F.when(F.col("total_assets_valid") == "valid", F.col("total_assets"))).alias("avg_total_assets"),
            F.count_if(F.col("app_login_count") > 0).alias("_active"),
            F.count_if(F.col("contact_result") == C.CONTACT_SUCCESS).alias("contact_success"),
            F.avg("app_login_count").alias("avg_logins"),
        )
        .select(
            "stat_month",
            "customers",
            "avg_total_assets",
            X.percent("_active", "customers").alias("active_app_percent"),
            "contact_success",
            "avg_logins",
        )
    )


def asset_level(col: str = "total_assets") -> Column:
    """Asset level recomputed from total assets, left-closed cuts; null stays null."""
    return _level_expr(col, lambda i, label: F.lit(label))


def asset_level_order(col: str = "total_assets") -> Column:
    """Position (1 = lowest) of the asset level of ``col``."""
    return _level_expr(col, lambda i, label: F.lit(i + 1))


def _level_expr(col: str, value) -> Column:
    c = F.col(col)
    expr = None
    for i in reversed(range(len(C.ASSET_LEVELS))):
        label, low = C.ASSET_LEVELS[i]
        cond = c.isNotNull() if low is None else c >= low
        expr = F.when(cond, value(i, label)) if expr is None else expr.when(cond, value(i, label))
    return expr


def asset_level_transitions(behavior: DataFrame) -> DataFrame:
    """Movements between asset levels from one calendar month to the next, per customer.

    Rows without a customer id belong to no customer and form no pairs.  The
    previous month comes from ``lag`` over each customer's months; after
    cleansing a customer has at most one row per month, so no window holds more
    than one customer's panel.
    """
    rows = behavior.where(
        F.col("stat_month").rlike(r"^[0-9]{4}-[0-9]{2}$")
        & F.col("total_assets").isNotNull()
        & F.col("customer_id").isNotNull()
    ).select(
        "customer_id",
        (F.substring("stat_month", 1, 4).cast("int") * 12 + F.substring("stat_month", 6, 2).cast("int")).alias("_m"),
        asset_level().alias("_level"),
    )
    w = Window.partitionBy("customer_id").orderBy("_m")
    paired = rows.select(
        "customer_id",
        "_m",
        "_level",
        F.lag("_m").over(w).alias("_pm"),
        F.lag("_level").over(w).alias("from_level"),
    ).where(F.col("_pm") == F.col("_m") - 1)
    return paired.groupBy("from_level", F.col("_level").alias("to_level")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("customer_id").alias("customers")
    )


def wealth_inequality(snapshot: DataFrame) -> DataFrame:
    """Gini coefficient and top-decile share of valid total assets.

    With x sorted ascending and rank i (1-based), the sum of |xi - xj| over
    ordered pairs is 2 * sum((2i - n - 1) * x_i), so gini = sum((2i - n - 1) * x_i)
    / (n^2 * mean).  A value held by c rows after s smaller ones contributes
    x * c * (2s + c - n).  The top decile is the ranks above n - ceil(n / 10).
    Exact, from rank blocks: no pairs and no single-task sort.
    """
    valid = snapshot.where(F.col("total_assets_valid") == "valid").select("total_assets")
    b = R.value_blocks(valid, "total_assets")
    x, c, s, n = F.col("total_assets"), F.col("_cnt"), F.col("_before"), F.col("_n")
    cut = n - F.ceil(n / 10.0)
    in_top = F.greatest(F.lit(0), (s + c) - F.greatest(s, cut))
    stats = b.agg(
        F.coalesce(F.sum("_cnt"), F.lit(0)).alias("customers"),
        F.sum(x * c).alias("_sum"),
        F.sum(x * (c * (2 * s + c - n)).cast("double")).alias("_g"),
        F.sum(x * in_top.cast("double")).alias("_top"),
    )
    cnt = F.col("customers").cast("double")
    return stats.select(
        F.col("customers").cast("bigint").alias("customers"),
        F.when((F.col("customers") > 0) & (F.col("_sum") != 0), F.col("_g") / (cnt * cnt * (F.col("_sum") / cnt))).alias("gini"),
        F.when(F.col("_sum") != 0, F.col("_top") / F.col("_sum") * 100.0).alias("top10_share"),
    )


def approx_distinct_customers(raw_behavior: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: exact row count and a HyperLogLog++ estimate of distinct customers."""
    cid = X.strip_spaces("customer_id")
    return (
        raw_behavior.where(F.col("stat_month").isNotNull())
        .groupBy("stat_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(F.when(cid != "", cid), rsd).cast("double").alias("approx_customers"),
        )
    )

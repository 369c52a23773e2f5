"""Purchase features from the order history: aggregates, spend tier and a churn flag."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wealthscope.config import PurchaseRules
from wealthscope.functions import expressions as X


def unique_orders(orders: DataFrame) -> DataFrame:
    """Orders with customer ids stripped of spaces; replayed copies of an order count once.

    Copies share the order id, so one row per order id is kept; the grouping
    combines map-side, so replays of a hot account never meet in one task whole.
    """
    return orders.withColumn("customer_id", X.strip_spaces("customer_id")).dropDuplicates(["order_id"])


def purchase_features(orders: DataFrame, as_of: dt.date = PurchaseRules().as_of, rules: PurchaseRules | None = None) -> DataFrame:
    """Per customer: order count, total and mean amount, last purchase date and days since it.

    Also carries ``purchased_recently``: an order in the ``recent_months`` before
    the as-of date (from its start, to the end of that day).
    """
    rules = rules or PurchaseRules(as_of=as_of)
    day = F.lit(rules.as_of).cast("date")
    since = F.add_months(day, -rules.recent_months).cast("timestamp")
    until = F.date_add(day, 1).cast("timestamp")
    recent = (F.col("order_ts") >= since) & (F.col("order_ts") < until)
    agg = unique_orders(orders).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_order_value"),
        F.to_date(F.max("order_ts")).alias("last_purchase_date"),
        F.max(F.when(recent, F.lit(True)).otherwise(F.lit(False))).alias("purchased_last_3_months"),
    )
    return agg.withColumn("days_since_last_purchase", F.datediff(day, F.col("last_purchase_date")))


def spend_tier(rules: PurchaseRules = PurchaseRules()) -> F.Column:
    amount = F.col("total_amount")
    expr = None
    for bound, label in rules.spend_tiers:
        expr = F.when(amount < bound, F.lit(label)) if expr is None else expr.when(amount < bound, F.lit(label))
    return expr.when(amount.isNotNull(), F.lit(rules.spend_top_tier))


def purchase_risk(feats: DataFrame, engagement: DataFrame, rules: PurchaseRules = PurchaseRules()) -> DataFrame:
    """Lapsed (over ``lapsed_days``), no purchase in the recent months, or low engagement.

    ``engagement`` has ``customer_id`` and ``engagement_score``; a missing score
    does not by itself make a customer at risk.
    """
    joined = feats.join(engagement.select("customer_id", "engagement_score"), "customer_id", "left")
    risk = (
        (F.col("days_since_last_purchase") > rules.lapsed_days)
        | ~F.col("purchased_last_3_months")
        | F.coalesce(F.col("engagement_score") < rules.low_engagement, F.lit(False))
    )
    return joined.withColumn("is_at_risk", F.when(risk, F.lit(1)).otherwise(F.lit(0)))

"""The monthly panel as a whole: gaps filled, months summarised, states compared between dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wealthscope import config as C
from wealthscope import schemas
from wealthscope.config import CleansingRules, ScoringRules
from wealthscope.functions import expressions as X
from wealthscope.operators import cleansing, features
from wealthscope.operators import relational as R

HOLDINGS = ("total_assets", *C.BALANCE_COLUMNS, *C.FLAG_COLUMNS, "product_count")


def fill_gaps(panel: DataFrame, carried: Sequence[str] = HOLDINGS, blank: Sequence[str] = ("contact_result",)) -> DataFrame:
    """One row per customer and calendar month, from the customer's first to the last.

    ``panel`` has one row per ``customer_id`` and ``stat_month``; rows without a customer or
    without a month written ``yyyy-MM`` are left out.  ``month_present`` tells real months
    from added ones.  Each ``carried`` column keeps its value or takes the latest earlier
    one, null if there is none; ``blank`` columns are blank where nothing is known.

    A month stands for itself and for the gap up to the customer's next month, so the panel
    is neither joined with a calendar nor read twice.
    """
    rows = panel.select("customer_id", X.month_start("stat_month").alias("_month"), *carried, *blank)
    rows = rows.where(F.col("customer_id").isNotNull() & F.col("_month").isNotNull())
    by_month = Window.partitionBy("customer_id").orderBy("_month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.add_months(F.coalesce(F.lead("_month").over(by_month), F.add_months("_month", 1)), -1)
    filled = rows.select(
        "customer_id", "_month", following.alias("_until"), *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in carried], *blank
    )
    months = filled.withColumn("_at", F.explode(F.sequence("_month", "_until", F.expr("interval 1 month"))))
    own = F.col("_at") == F.col("_month")
    grid = months.select(
        "customer_id", X.month_text("_at").alias("stat_month"), own.alias("month_present"), *carried, *[F.when(own, F.col(c)).alias(c) for c in blank]
    )
    return cleansing.fill_missing(grid, {c: "" for c in blank})


def two_snapshots(raw: DataFrame, before: str, rules: CleansingRules = CleansingRules()) -> DataFrame:
    """Each customer's newest cleaned month, and the newest up to month ``before``, in one pass.

    A customer gives up to three rows: the newest month after ``before``, the newest up to
    it, and one without a month.  ``is_newest`` marks the customer's latest snapshot and
    ``is_before`` the snapshot as of ``before``; one row can be both.
    """
    keyed = cleansing.dedup_keys(raw, rules)
    span = F.when(F.col("stat_month") > before, 2).when(F.col("stat_month").isNotNull(), 1).otherwise(0)
    order = [F.col("stat_month").desc_nulls_last(), F.col("last_app_login_time").desc_nulls_last(), F.col("id").asc_nulls_last()]
    tops = R.top_per_key(keyed.withColumn("_span", span), ["customer_id", "_span"], order)
    newest = F.col("_span") == F.max("_span").over(Window.partitionBy("customer_id"))
    marked = tops.withColumns({"is_newest": newest, "is_before": F.col("_span") == 1})
    return cleansing.typed_behavior(marked, rules, keep=("is_newest", "is_before"))


def new_churn_warnings(raw: DataFrame, before: dt.date, rules: ScoringRules = ScoringRules()) -> DataFrame:
    """Customers at risk now who were not at risk on the day ``before``, by the same rules.

    ``previous_score`` is null for a customer without behaviour by then.  Rows without a
    ``customer_id`` are left out.
    """
    rows = two_snapshots(raw.where(X.strip_spaces("customer_id").isNotNull()), before.strftime("%Y-%m"))

    def scored(df: DataFrame, as_of: ScoringRules) -> DataFrame:
        return df.withColumn("recency_days", features.recency_days(as_of)).withColumn("churn_risk_score", features.churn_risk_score(as_of))

    now = F.struct("churn_risk_score", "recency_days", "total_assets", features.is_at_risk(rules).alias("is_at_risk"))
    then = F.struct("churn_risk_score", features.is_at_risk(rules).alias("is_at_risk"))
    both = scored(rows, rules).withColumn("_now", F.when(F.col("is_newest"), now))
    both = scored(both, replace(rules, as_of=before)).withColumn("_then", F.when(F.col("is_before"), then))
    per = both.groupBy("customer_id").agg(F.max("_now").alias("now"), F.max("_then").alias("then"))
    fresh = (F.col("now.is_at_risk") == 1) & (F.coalesce(F.col("then.is_at_risk"), F.lit(0)) == 0)
    return per.where(fresh).select(
        "customer_id", "now.churn_risk_score", F.col("then.churn_risk_score").alias("previous_score"), "now.recency_days", "now.total_assets"
    )


# --- stored monthly summaries --------------------------------------------------------------

#: Log2 of the slots of a distinct-count sketch (error about 1.04 / sqrt(slots)).
DISTINCT_BITS = 13
#: Size parameter of a quantile sketch: ranks are off by 0.3% or so.
QUANTILE_SIZE = 800


def month_summaries(panel: DataFrame) -> DataFrame:
    """One small row per month: the row count and mergeable sketches of customers and assets."""
    return (
        panel.where(X.month_start("stat_month").isNotNull())
        .groupBy("stat_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.hll_sketch_agg("customer_id", F.lit(DISTINCT_BITS)).alias("customers"),
            F.kll_sketch_agg_double("total_assets", F.lit(QUANTILE_SIZE)).alias("assets"),
        )
    )


def summaries_to_date(summaries: DataFrame) -> DataFrame:
    """Customers and median assets of each month, and of all months up to it together.

    Reads only the stored summaries.  Each month's sketch goes to all later months and is
    merged there; there are as many rows as pairs of months, however large the panel was.
    """
    later = summaries.select(F.col("stat_month").alias("_of"), F.col("customers").alias("_customers"), F.col("assets").alias("_assets"))
    months = summaries.select("stat_month")
    merged = (
        months.join(F.broadcast(later), F.col("_of") <= F.col("stat_month"))
        .groupBy("stat_month")
        .agg(F.hll_union_agg("_customers").alias("all_customers"), F.kll_merge_agg_double("_assets").alias("all_assets"))
    )

    def median(sketch: str) -> F.Column:
        return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(0.5)))

    return summaries.join(merged, "stat_month").select(
        "stat_month",
        "rows",
        F.hll_sketch_estimate("customers").cast("double").alias("customers"),
        F.hll_sketch_estimate("all_customers").cast("double").alias("customers_to_date"),
        median("assets").alias("median_assets"),
        median("all_assets").alias("median_assets_to_date"),
    )


# --- training rows ----------------------------------------------------------------------------


def churn_training_rows(labels: DataFrame, panel: DataFrame, orders: DataFrame, window_months: int = 3, recent_days: int = 90) -> DataFrame:
    """Each observed outcome with only what was known before its outcome window.

    The window is the ``window_months`` months that end with ``observed_through``.  Behaviour
    comes from the newest panel month before it, purchases from orders before its first
    day (UTC).  Orders are first combined to one row per customer and day, so an account
    with a large share of them joins as few rows.
    """
    day = X.month_start("observed_through")
    outcomes = labels.select("customer_id", "churned", F.add_months(day, 1 - window_months).alias("window_start"), X.strip_spaces("customer_id").alias("_id"))
    starts = outcomes.select("_id", "window_start").where("_id is not null and window_start is not null").distinct()

    measures = ("total_assets", "app_login_count", "investment_monthly_count")
    months = panel.select(F.col("customer_id").alias("_id"), "stat_month", X.month_start("stat_month").alias("_month"), *measures)
    known = starts.join(months, "_id").where(F.col("_month") < F.col("window_start"))
    newest = known.groupBy("_id", "window_start").agg(
        F.max_by(F.struct("_month", "stat_month", *measures), "_month").alias("known"),
        # a panel has one row per month, so this stays as short as the panel is long
        F.map_from_entries(F.collect_list(F.struct("_month", "app_login_count"))).alias("logins"),
    )
    earlier = F.element_at("logins", F.add_months("known._month", -3))
    behavior = newest.select(
        "_id", "window_start", F.col("known.stat_month").alias("known_month"), *[F.col(f"known.{c}") for c in measures],
        (F.col("known.app_login_count") - earlier).alias("login_change"),
    )

    daily = (
        orders.select("order_id", X.strip_spaces("customer_id").alias("_id"), X.utc_date("order_ts").alias("_day"))
        .dropDuplicates(["order_id"]).groupBy("_id", "_day").agg(F.count(F.lit(1)).alias("_orders"))
    )
    bought = (
        starts.join(daily, "_id")
        .where(F.col("_day") < F.col("window_start"))
        .groupBy("_id", "window_start")
        .agg(
            F.sum(F.when(F.col("_day") >= F.date_sub("window_start", recent_days), F.col("_orders")).otherwise(0)).alias("_recent"),
            F.datediff("window_start", F.max("_day")).alias("days_since_purchase"),
        )
    )
    joined = outcomes.join(behavior, ["_id", "window_start"], "left").join(bought, ["_id", "window_start"], "left")
    purchases = F.when(F.col("window_start").isNotNull(), F.coalesce("_recent", F.lit(0)))
    return joined.select(
        "customer_id", "churned", "window_start", "known_month", *measures, "login_change", purchases.alias("purchases_90d"), "days_since_purchase"
    )

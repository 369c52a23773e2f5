"""Marketing campaigns: the funnel from contact to purchase, the return, and the best times to call."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wealthscope import config as C
from wealthscope.functions import expressions as X
from wealthscope.operators import relational as R
from wealthscope.operators.asof import DAY, attach_latest

REACHED = (C.CONTACT_SUCCESS, "考虑中", C.CONTACT_REFUSED)
INTERESTED = REACHED[:2]
STAGES = ("contacted", "reached", "interested", "successful", "purchased")


def distinct_contacts(contacts: DataFrame) -> DataFrame:
    """Each contact once, customer and result stripped of spaces."""
    trimmed = {"customer_id": X.strip_spaces("customer_id"), "contact_result": X.strip_spaces("contact_result")}
    return contacts.dropDuplicates(["contact_id"]).withColumns(trimmed)


def with_campaign(contacts: DataFrame, campaigns: DataFrame, *columns: str) -> DataFrame:
    """Contacts of registered campaigns with some of the campaign's columns."""
    return contacts.join(campaigns.select("campaign_id", *columns), "campaign_id")


def distinct_sales(orders: DataFrame) -> DataFrame:
    """Orders that were not cancelled, each once, with their time in microseconds as ``at``."""
    kept = orders.dropDuplicates(["order_id"]).where(~F.col("status").eqNullSafe("cancelled"))
    return kept.select("order_id", X.strip_spaces("customer_id").alias("customer_id"), "amount", F.unix_micros("order_ts").alias("at"))


def conversion_funnel(campaigns: DataFrame, contacts: DataFrame, orders: DataFrame, days: int = 30) -> DataFrame:
    """Leads per channel that reached each stage, from the first contact to a purchase.

    A lead is a customer in a registered campaign.  It counts as purchased if the customer
    ordered within ``days`` of the lead's first success, both ends included.  Stages build
    on each other, so leads never grow from one to the next; a channel has all five.
    """
    result = F.col("contact_result")
    leads = (
        with_campaign(contacts.select("campaign_id", "customer_id", "contacted_at", "contact_result"), campaigns, "channel")
        .groupBy("campaign_id", "channel", X.strip_spaces("customer_id").alias("customer_id"))
        .agg(
            *[F.max(X.strip_spaces(result).isin(list(kinds))).alias(name) for name, kinds in zip(STAGES[1:], (REACHED, INTERESTED, [C.CONTACT_SUCCESS]))],
            F.min(F.when(X.strip_spaces(result) == C.CONTACT_SUCCESS, F.unix_micros("contacted_at"))).alias("success"),
        )
    )
    # times are negated to find the next order instead of the latest one
    ahead = leads.withColumn("at", -F.col("success"))
    sales = distinct_sales(orders).select("customer_id", (-F.col("at")).alias("at"))
    followed = attach_latest(ahead, sales, "customer_id", "at", (), "next_order")
    purchased = F.col("successful") & (F.col("at") - F.col("next_order.at") <= days * DAY)
    flags = [F.lit(True), *[F.col(s) for s in STAGES[1:4]], purchased]
    counts = followed.groupBy("channel").agg(*[F.count_if(f).alias(s) for f, s in zip(flags, STAGES)])
    stages = F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.lit(i).alias("stage_order"), F.col(s).alias("leads")) for i, s in enumerate(STAGES, 1)]))
    long = counts.select("channel", F.col("contacted"), stages.alias("s"))
    return long.select("channel", "s.stage", "s.stage_order", "s.leads", X.percent("s.leads", "contacted").alias("percent_of_contacted"))


def campaign_return(campaigns: DataFrame, contacts: DataFrame, orders: DataFrame, days: int = 30) -> DataFrame:
    """Cost, attributed revenue and return of each registered campaign.

    An order belongs to its customer's latest successful contact in the ``days`` before it,
    so none counts twice; refunds lower the revenue.  Cost is the campaign's fixed cost plus
    that of its contacts, unknown costs counting as 0; the return is (revenue - cost) / cost,
    null without cost.
    """
    own = with_campaign(distinct_contacts(contacts), campaigns)
    success = own.where(F.col("contact_result") == C.CONTACT_SUCCESS).select("customer_id", F.unix_micros("contacted_at").alias("at"), "campaign_id")
    sales = attach_latest(distinct_sales(orders), success, "customer_id", "at", ("campaign_id",), "contact")
    revenue = (
        sales.where(F.col("at") - F.col("contact.at") < days * DAY)
        .groupBy("contact.campaign_id")
        .agg(F.sum("amount").alias("attributed_revenue"), F.count(F.lit(1)).alias("attributed_orders"))
    )
    reached = own.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if(F.col("contact_result") == C.CONTACT_SUCCESS).alias("successes"), F.sum("contact_cost").alias("_spent")
    )
    joined = campaigns.join(reached, "campaign_id", "left").join(revenue, "campaign_id", "left")
    joined = joined.fillna(0, ["contacts", "successes", "_spent", "fixed_cost", "attributed_revenue", "attributed_orders"])
    cost = F.col("fixed_cost") + F.col("_spent")
    return joined.select(
        "campaign_id", "product", "channel", "contacts", "successes", X.percent("successes", "contacts").alias("success_rate"), cost.alias("cost"),
        "attributed_orders", "attributed_revenue", F.try_divide(F.col("attributed_revenue") - cost, cost).alias("return_on_cost"),
    )


def _outcomes() -> list[Column]:
    result = F.col("contact_result")
    return [
        F.count(F.lit(1)).alias("contacts"), F.count_if(result.isin(list(REACHED))).alias("reached"), F.count_if(result == C.CONTACT_SUCCESS).alias("successes"),
    ]


def contact_time_windows(campaigns: DataFrame, contacts: DataFrame) -> DataFrame:
    """Reach and success rates per channel, weekday (1 Monday to 7 Sunday) and hour, both in UTC."""
    own = with_campaign(distinct_contacts(contacts), campaigns, "channel")
    weekday = F.weekday(X.utc_date("contacted_at")) + 1
    windows = own.groupBy("channel", weekday.alias("weekday"), X.utc_hour("contacted_at").alias("hour")).agg(*_outcomes())
    return windows.withColumns({"reach_percent": X.percent("reached", "contacts"), "success_percent": X.percent("successes", "contacts")})


def best_hours(campaigns: DataFrame, contacts: DataFrame, least_percent: float = 1.0) -> DataFrame:
    """Per product the UTC hour with the highest share of successes.

    Only hours with ``least_percent`` of the product's contacts compete; ties go to the hour
    with more contacts, then to the earlier one.
    """
    own = with_campaign(distinct_contacts(contacts), campaigns, "product").where("product is not null")
    hours = own.groupBy("product", X.utc_hour("contacted_at").alias("best_hour")).agg(*_outcomes())
    totals = hours.groupBy("product").agg(F.sum("contacts").alias("_all"))
    busy = hours.join(totals, "product").where(F.col("contacts") * 100 >= F.col("_all") * least_percent)
    share = F.col("successes") / F.col("contacts")
    return R.top_per_key(busy, ["product"], [share.desc(), F.col("contacts").desc(), F.col("best_hour")]).select("product", "best_hour")


def marketing_targets(recommendations: DataFrame, values: DataFrame, hours: DataFrame) -> DataFrame:
    """Recommendations with the customer's expected value and the product's best hour to call."""
    expected = values.select("customer_id", F.col("lifetime_value").alias("expected_value"))
    joined = recommendations.join(expected, "customer_id", "left").join(hours, "product", "left")
    return joined.select("customer_id", "product", "priority", "score", "expected_value", "best_hour")


def backfilled_results(panel: DataFrame, contacts: DataFrame) -> DataFrame:
    """The panel's contact results, missing ones taken from the customer's latest campaign contact of that month.

    ``result_source`` says where a result comes from: ``panel``, ``campaign`` or ``missing``.
    Months are compared by UTC date; rows without a customer or a month written ``yyyy-MM``
    are never filled.
    """
    known = distinct_contacts(contacts).where("contact_result <> ''")
    latest = (
        known.groupBy("customer_id", X.month_text(X.utc_date("contacted_at")).alias("stat_month"))
        .agg(F.max(F.struct("contacted_at", "contact_id", "contact_result"))["contact_result"].alias("_found"))
    )
    joined = panel.select("customer_id", "stat_month", "contact_result").join(latest, ["customer_id", "stat_month"], "left")
    own = F.coalesce(F.col("contact_result") != "", F.lit(False))
    source = F.when(own, "panel").when(F.col("_found").isNotNull(), "campaign").otherwise("missing")
    result = F.when(own, F.col("contact_result")).otherwise(F.coalesce("_found", "contact_result"))
    return joined.select("customer_id", "stat_month", result.alias("contact_result"), source.alias("result_source"))

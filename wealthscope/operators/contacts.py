"""The contact-detail feed: format validation, quality over load days and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wealthscope.functions import expressions as X
from wealthscope.operators import relational as R

# One '@' between a local part of letters, digits and . _ % + - and a domain of
# dot-separated labels of letters, digits and hyphens ending in a label of two or
# more letters; ASCII only (checked after lower-casing).
EMAIL_PATTERN = r"^[a-z0-9._%+-]+@([a-z0-9-]+\.)+[a-z]{2,}\z"
# A mainland mobile number: 11 digits starting with 1.
PHONE_PATTERN = r"^1[0-9]{10}\z"
PHONE_COUNTRY_PREFIX = r"^\+86"


def clean_email() -> F.Column:
    e = F.lower(X.strip_spaces("email"))
    return F.when(e.rlike(EMAIL_PATTERN), e)


def clean_phone() -> F.Column:
    p = F.regexp_replace(F.regexp_replace(F.col("phone"), r"[ -]", ""), PHONE_COUNTRY_PREFIX, "")
    return F.when(p.rlike(PHONE_PATTERN), p)


def validate_contact_formats(contacts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalised e-mail and phone with validity flags, one row per feed row."""
    out = contacts.select(
        X.strip_spaces("customer_id").alias("customer_id"),
        "updated_at",
        clean_email().alias("email_clean"),
        clean_phone().alias("phone_clean"),
        *keep,
    )
    return out.select(
        "customer_id",
        "updated_at",
        "email_clean",
        "phone_clean",
        F.col("email_clean").isNotNull().alias("email_valid"),
        F.col("phone_clean").isNotNull().alias("phone_valid"),
        *keep,
    )


def quarantine(validated: DataFrame) -> DataFrame:
    """Rows with an invalid e-mail or phone."""
    return validated.where(~F.col("email_valid") | ~F.col("phone_valid"))


def quality_trend(validated: DataFrame) -> DataFrame:
    """Per load day: rows, invalid e-mail and phone percentages and the change from
    the previous present day.  ``validated`` carries year, month and day.

    The day-over-day change is a window over the daily aggregate (one row per day).
    """
    daily = validated.groupBy(F.make_date("year", "month", "day").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("email_valid")).alias("_bad_email"),
        F.count_if(~F.col("phone_valid")).alias("_bad_phone"),
    )
    daily = daily.select(
        "load_date",
        "rows",
        X.percent("_bad_email", "rows").alias("invalid_email_percent"),
        X.percent("_bad_phone", "rows").alias("invalid_phone_percent"),
    )
    w = Window.orderBy("load_date")
    return daily.select(
        "*",
        (F.col("invalid_email_percent") - F.lag("invalid_email_percent").over(w)).alias("email_change"),
        (F.col("invalid_phone_percent") - F.lag("invalid_phone_percent").over(w)).alias("phone_change"),
    )


CONTACT_OUTPUT = ("customer_id", "name", "email", "phone", "created_at", "updated_at")


def upsert(existing: DataFrame, incoming: DataFrame, keys: list[str], version: str, columns: tuple[str, ...]) -> DataFrame:
    """One row per key: the greatest ``version``; on a tie the incoming row wins.

    Both batches are unioned with a source rank and the top row per key is kept
    (partial top-1 before the shuffle, so a hot key stays cheap).
    """
    tagged = existing.select(*columns, F.lit(0).alias("_src")).unionByName(incoming.select(*columns, F.lit(1).alias("_src")))
    order = [F.col(version).desc_nulls_last(), F.col("_src").desc()] + [F.col(c).asc_nulls_last() for c in columns if c not in keys and c != version]
    return R.top_per_key(tagged, keys, order).drop("_src")


def contacts_upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge a contact batch into the contact table, customer ids stripped of spaces."""
    trim = {"customer_id": X.strip_spaces("customer_id")}
    return upsert(existing.withColumns(trim), incoming.withColumns(trim), ["customer_id"], "updated_at", CONTACT_OUTPUT)

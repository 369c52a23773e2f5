"""Cleansing rules for the customer master and the monthly behaviour panel.

The value rules never drop a row: they fix, null or flag a value.  They are
kept apart from deduplication because the quality report counts violations on
every raw row, before one row per key is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wealthscope import schemas
from wealthscope.config import CleansingRules
from wealthscope.functions import expressions as X
from wealthscope.operators import relational as R

BASE_TEXT_COLUMNS = (
    "customer_id",
    "name",
    "gender",
    "occupation",
    "occupation_type",
    "lifecycle_stage",
    "marriage_status",
    "city_level",
    "branch_name",
)
BEHAVIOR_TEXT_COLUMNS = ("id", "customer_id", "contact_result")


def flag_domain(df: DataFrame, col: str, allowed: Sequence[str], flag: str) -> DataFrame:
    """Add ``flag``: 'valid' if ``col`` is one of ``allowed``, else 'invalid' (null included)."""
    return df.withColumn(flag, X.valid_flag(F.col(col).isin(list(allowed))))


def fill_missing(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls with constants, per column."""
    return df.fillna(values)


def bin_values(
    df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str], name: str, order_name: str | None = None
) -> DataFrame:
    """Label right-closed bins (a, b]; null or out-of-range input gives null.

    ``edges`` has one more entry than ``labels``; ``float('inf')`` is allowed as the last edge.
    """
    c = F.col(col)
    label = None
    order = None
    for i, lab in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        cond = c > lo if hi == float("inf") else (c > lo) & (c <= hi)
        label = F.when(cond, F.lit(lab)) if label is None else label.when(cond, F.lit(lab))
        order = F.when(cond, F.lit(i + 1)) if order is None else order.when(cond, F.lit(i + 1))
    out = df.withColumn(name, label)
    if order_name:
        out = out.withColumn(order_name, order)
    return out


# --- customer master -------------------------------------------------------------


def base_value_rules(raw: DataFrame, rules: CleansingRules = CleansingRules()) -> DataFrame:
    """All value rules of the customer master, one output row per raw row."""
    age_lo, age_hi = rules.age_range
    inc_lo, inc_hi = rules.income_range
    trimmed = {c: X.strip_spaces(c) for c in BASE_TEXT_COLUMNS}
    typed = raw.select(
        *[
            (trimmed[c] if c in trimmed else F.col(c)).alias(c)
            for c in schemas.BASE_COLUMNS
        ]
    )
    age = X.parse_integer("age")
    income = X.parse_decimal("monthly_income")
    open_date = X.parse_date("open_account_date", rules.date_format)
    out = typed.withColumns(
        {
            "age": F.when(age.between(age_lo, age_hi), age),
            "monthly_income": F.when(income.between(inc_lo, inc_hi), income),
            "open_account_date": open_date,
        }
    )
    out = out.withColumns(
        {
            "gender_flag": X.valid_flag(F.col("gender").isin(list(rules.valid_genders))),
            "open_account_year": F.year("open_account_date"),
            "open_account_month": F.month("open_account_date"),
        }
    )
    return out.select(*schemas.CLEAN_BASE_COLUMNS)


def clean_customer_base(raw: DataFrame, rules: CleansingRules = CleansingRules()) -> DataFrame:
    """Cleanse the customer master and keep one row per trimmed ``customer_id``.

    Null ids form one group and blank ids another.  When one id has rows that
    differ after cleaning, the smallest row under a total order of all columns
    is kept, so the choice is stable across runs and task retries.
    """
    return R.dedup_by_key(base_value_rules(raw, rules), ["customer_id"])


# --- behaviour panel -------------------------------------------------------------


def behavior_flags(df: DataFrame, rules: CleansingRules = CleansingRules()) -> DataFrame:
    """Clamp, null bad flags and add the three validity flags on typed behaviour rows."""
    lo, hi = rules.assets_range
    out = df.withColumns(
        {
            **{
                c: F.when(F.col(c) < 0, F.lit(0).cast(df.schema[c].dataType)).otherwise(F.col(c))
                for c in rules.clamp_columns
            },
            **{c: X.in_domain(c, rules.flag_domain) for c in rules.flag_columns},
        }
    )
    balance_sum = F.col("deposit_balance") + F.col("financial_balance") + F.col("fund_balance") + F.col("insurance_balance")
    return out.withColumns(
        {
            "total_assets_valid": X.valid_flag((F.col("total_assets") >= lo) & (F.col("total_assets") < hi)),
            "assets_balance_check": X.valid_flag(balance_sum > 0),
            "contact_result_flag": F.when(F.col("contact_result").isNull(), F.lit("missing")).otherwise(F.lit("present")),
        }
    )


def parse_behavior(
    raw: DataFrame, rules: CleansingRules = CleansingRules(), trim: bool = True, parsed: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Type the all-text behaviour export (no flag rules); with ``trim`` the id,
    customer id and contact result are stripped of spaces.  Columns named in
    ``parsed`` are already in their final form and pass through, as do those in ``keep``."""
    cols: dict[str, Column] = {}
    for c in schemas.BEHAVIOR_COLUMNS:
        if c in parsed:
            cols[c] = F.col(c)
        elif c in schemas.MONEY_COLUMNS:
            cols[c] = X.parse_decimal(c)
        elif c in schemas.COUNT_COLUMNS:
            cols[c] = X.parse_integer(c)
        elif c in schemas.TIMESTAMP_COLUMNS:
            cols[c] = X.parse_timestamp(c, rules.timestamp_format)
        elif c in schemas.DATE_COLUMNS:
            cols[c] = X.parse_date(c, rules.date_format)
        elif trim and c in BEHAVIOR_TEXT_COLUMNS:
            cols[c] = X.strip_spaces(c)
        else:
            cols[c] = F.col(c)
    return raw.select(*[cols[c].alias(c) for c in schemas.BEHAVIOR_COLUMNS], *keep)


def behavior_value_rules(raw: DataFrame, rules: CleansingRules = CleansingRules()) -> DataFrame:
    """All value rules of the behaviour panel, one output row per raw row."""
    return behavior_flags(parse_behavior(raw, rules), rules).select(*schemas.CLEAN_BEHAVIOR_COLUMNS)


DEDUP_COLUMNS = ("id", "customer_id", "last_app_login_time")


def dedup_keys(raw: DataFrame, rules: CleansingRules = CleansingRules()) -> DataFrame:
    """The raw panel with only the columns that deduplication needs cleaned."""
    return raw.withColumns(
        {
            "id": X.strip_spaces("id"),
            "customer_id": X.strip_spaces("customer_id"),
            "last_app_login_time": X.parse_timestamp("last_app_login_time", rules.timestamp_format),
        }
    )


def typed_behavior(rows: DataFrame, rules: CleansingRules = CleansingRules(), keep: Sequence[str] = ()) -> DataFrame:
    """The remaining value rules on rows from :func:`dedup_keys`; ``keep`` names further columns to pass on."""
    typed = parse_behavior(rows, rules, parsed=DEDUP_COLUMNS, keep=keep)
    return behavior_flags(typed, rules).select(*schemas.CLEAN_BEHAVIOR_COLUMNS, *keep)


def clean_customer_behavior(raw: DataFrame, rules: CleansingRules = CleansingRules()) -> DataFrame:
    """Cleanse the behaviour panel and keep one row per (customer_id, stat_month):
    the newest ``last_app_login_time`` (nulls last), ties to the smallest id.

    Only the key and ordering columns are cleaned before the deduplication; the
    other value rules are row-wise, so they run after the shuffle, on the rows
    that survive and spread over all shuffle partitions.
    """
    keyed = dedup_keys(raw, rules)
    latest = R.dedup_latest(keyed, ["customer_id", "stat_month"], "last_app_login_time", "id")
    return typed_behavior(latest, rules)


def panel_keys(raw: DataFrame) -> DataFrame:
    """Customer and month of each row that :func:`clean_customer_behavior` keeps, combined before the shuffle."""
    return raw.select(X.strip_spaces("customer_id").alias("customer_id"), "stat_month").distinct()


def clean_latest_snapshot(raw: DataFrame, rules: CleansingRules = CleansingRules()) -> DataFrame:
    """Each customer's newest cleaned month, straight from the raw panel.

    The cleaned row of a customer-month is its newest login (ties to the smallest
    id), and the snapshot is the customer's greatest month; so the snapshot row is
    the first raw row per customer ordered by month (text, null lowest), then
    login time, then id.  One top-1 window on customer_id does it, with one
    shuffle instead of two; the value rules then run on one row per customer.
    """
    keyed = dedup_keys(raw, rules)
    order = [
        F.col("stat_month").desc_nulls_last(),
        F.col("last_app_login_time").desc_nulls_last(),
        F.col("id").asc_nulls_last(),
    ]
    latest = R.top_per_key(keyed, ["customer_id"], order)
    return typed_behavior(latest, rules)


def flag_format(df: DataFrame, col: str, pattern: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: whether the value matches ``pattern`` (null is false)."""
    return df.withColumn(flag, F.coalesce(F.col(col).rlike(pattern), F.lit(False)))

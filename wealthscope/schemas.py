"""Declared schemas of the raw, cleaned and feature layers.

Schemas are declared, never inferred: inference turns the month ``2025-06``
into a timestamp and the id ``007`` into ``7``.  Raw exports are all text.
"""

from __future__ import annotations

from pyspark.sql import types as T

BASE_COLUMNS = (
    "customer_id",
    "name",
    "age",
    "gender",
    "occupation",
    "occupation_type",
    "monthly_income",
    "open_account_date",
    "lifecycle_stage",
    "marriage_status",
    "city_level",
    "branch_name",
)

BEHAVIOR_COLUMNS = (
    "id",
    "customer_id",
    "total_assets",
    "deposit_balance",
    "financial_balance",
    "fund_balance",
    "insurance_balance",
    "asset_level",
    "deposit_flag",
    "financial_flag",
    "fund_flag",
    "insurance_flag",
    "product_count",
    "financial_repurchase_count",
    "credit_card_monthly_expense",
    "investment_monthly_count",
    "app_login_count",
    "app_financial_view_time",
    "app_product_compare_count",
    "last_app_login_time",
    "last_contact_time",
    "contact_result",
    "marketing_cool_period",
    "stat_month",
)

RAW_BASE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in BASE_COLUMNS])
RAW_BEHAVIOR_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in BEHAVIOR_COLUMNS])

# Typed columns of the behaviour panel.
MONEY_COLUMNS = (
    "total_assets",
    "deposit_balance",
    "financial_balance",
    "fund_balance",
    "insurance_balance",
    "credit_card_monthly_expense",
)
COUNT_COLUMNS = (
    "deposit_flag",
    "financial_flag",
    "fund_flag",
    "insurance_flag",
    "product_count",
    "financial_repurchase_count",
    "investment_monthly_count",
    "app_login_count",
    "app_financial_view_time",
    "app_product_compare_count",
)
TIMESTAMP_COLUMNS = ("last_app_login_time", "last_contact_time")
DATE_COLUMNS = ("marketing_cool_period",)

CLEAN_BASE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("occupation_type", T.StringType()),
        T.StructField("monthly_income", T.DoubleType()),
        T.StructField("open_account_date", T.DateType()),
        T.StructField("lifecycle_stage", T.StringType()),
        T.StructField("marriage_status", T.StringType()),
        T.StructField("city_level", T.StringType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("gender_flag", T.StringType()),
        T.StructField("open_account_year", T.IntegerType()),
        T.StructField("open_account_month", T.IntegerType()),
    ]
)


def _behavior_type(name: str) -> T.DataType:
    if name in MONEY_COLUMNS:
        return T.DoubleType()
    if name in COUNT_COLUMNS:
        return T.IntegerType()
    if name in TIMESTAMP_COLUMNS:
        return T.TimestampType()
    if name in DATE_COLUMNS:
        return T.DateType()
    return T.StringType()


CLEAN_BEHAVIOR_SCHEMA = T.StructType(
    [T.StructField(c, _behavior_type(c)) for c in BEHAVIOR_COLUMNS]
    + [
        T.StructField("total_assets_valid", T.StringType()),
        T.StructField("assets_balance_check", T.StringType()),
        T.StructField("contact_result_flag", T.StringType()),
    ]
)

CLEAN_BASE_COLUMNS = tuple(CLEAN_BASE_SCHEMA.fieldNames())
CLEAN_BEHAVIOR_COLUMNS = tuple(CLEAN_BEHAVIOR_SCHEMA.fieldNames())

# The customer feature table, in output order.
FEATURE_COLUMNS = (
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
    "total_assets",
    "deposit_balance",
    "financial_balance",
    "fund_balance",
    "insurance_balance",
    "asset_concentration",
    "investment_product_diversity",
    "app_login_count",
    "credit_card_monthly_expense",
    "investment_monthly_count",
    "activity_type",
    "is_active_app",
    "is_active_investor",
    "is_active_consumer",
    "recency_days",
    "frequency_score",
    "monetary_score",
    "rfm_score",
    "engagement_score",
    "income_score",
    "lifecycle_score",
    "diversification_score",
    "customer_value_score",
    "customer_tier",
    "financial_upgrade_score",
    "fund_upgrade_score",
    "insurance_upgrade_score",
    "credit_card_upgrade_score",
    "churn_risk_score",
    "is_at_risk",
    "last_contact_date",
    "last_app_login_time",
)

# Numeric measures profiled on the behaviour panel and the snapshot.
BEHAVIOR_NUMERIC_COLUMNS = (
    "total_assets",
    "deposit_balance",
    "financial_balance",
    "fund_balance",
    "insurance_balance",
    "deposit_flag",
    "financial_flag",
    "fund_flag",
    "insurance_flag",
    "product_count",
    "financial_repurchase_count",
    "credit_card_monthly_expense",
    "investment_monthly_count",
    "app_login_count",
    "app_financial_view_time",
    "app_product_compare_count",
)

# Measures of the correlation matrix.
CORRELATION_COLUMNS = (
    "total_assets",
    "deposit_balance",
    "financial_balance",
    "fund_balance",
    "insurance_balance",
    "credit_card_monthly_expense",
    "app_login_count",
    "app_financial_view_time",
    "investment_monthly_count",
    "app_product_compare_count",
    "product_count",
)

CONTACT_COLUMNS = ("customer_id", "name", "email", "phone", "created_at", "updated_at")

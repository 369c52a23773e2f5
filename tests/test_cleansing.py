import datetime as dt

from pyspark.sql import functions as F

from wealthscope import schemas
from wealthscope.operators import cleansing


def base_rows(spark, rows):
    full = [{c: r.get(c) for c in schemas.BASE_COLUMNS} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in schemas.BASE_COLUMNS) for r in full], schemas.RAW_BASE_SCHEMA)


def behavior_rows(spark, rows):
    full = [{c: r.get(c) for c in schemas.BEHAVIOR_COLUMNS} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in schemas.BEHAVIOR_COLUMNS) for r in full], schemas.RAW_BEHAVIOR_SCHEMA)


def test_age_and_income_rules(spark):
    ages = ["17", "18", "100", "101", "25.7", "n/a", None, "NaN", "1.2e1"]
    incomes = ["-0.01", "0", "1000000", "1000000.01", "保密", "NaN", "", None, "8e4"]
    raw = base_rows(spark, [{"customer_id": f"C{i}", "age": a, "monthly_income": m} for i, (a, m) in enumerate(zip(ages, incomes))])
    got = {r.customer_id: (r.age, r.monthly_income) for r in cleansing.base_value_rules(raw).collect()}
    assert [got[f"C{i}"][0] for i in range(len(ages))] == [None, 18, 100, None, 25, None, None, None, None]
    assert [got[f"C{i}"][1] for i in range(len(ages))] == [None, 0.0, 1_000_000.0, None, None, None, None, None, 80_000.0]


def test_dates_gender_and_trimming(spark):
    raw = base_rows(
        spark,
        [
            {"customer_id": " C1 ", "open_account_date": "2024-02-29", "gender": " 男"},
            {"customer_id": "C2", "open_account_date": "2025-02-30", "gender": "M"},
            {"customer_id": "C3", "open_account_date": "2025-2-3", "gender": None},
            {"customer_id": "C4\t", "open_account_date": "2024/01/01", "gender": "女 "},
        ],
    )
    got = {r.customer_id: r for r in cleansing.base_value_rules(raw).collect()}
    assert got["C1"].open_account_date == dt.date(2024, 2, 29)
    assert (got["C1"].open_account_year, got["C1"].open_account_month) == (2024, 2)
    assert got["C1"].gender == "男" and got["C1"].gender_flag == "valid"
    assert got["C2"].open_account_date is None and got["C2"].gender_flag == "invalid"
    assert got["C3"].open_account_date is None and got["C3"].open_account_year is None
    assert got["C3"].gender_flag == "invalid"
    # a tab is not a space: the id keeps it
    assert "C4\t" in got and got["C4\t"].gender_flag == "valid"


def test_base_dedup_keeps_one_row_per_trimmed_id(spark):
    raw = base_rows(
        spark,
        [
            {"customer_id": "C1", "age": "30"},
            {"customer_id": " C1 ", "age": "30"},
            {"customer_id": "C1", "age": "41"},
            {"customer_id": None, "age": "50"},
            {"customer_id": None, "age": "51"},
            {"customer_id": "", "age": "52"},
            {"customer_id": "   ", "age": "53"},
        ],
    )
    out = cleansing.clean_customer_base(raw)
    ids = sorted((r.customer_id is None, r.customer_id or "") for r in out.collect())
    assert ids == [(False, ""), (False, "C1"), (True, "")]
    # the same row is kept on every run
    assert out.where(F.col("customer_id") == "C1").first().age == 30


def test_behavior_value_rules(spark):
    raw = behavior_rows(
        spark,
        [
            {"id": "B1", "customer_id": "C1", "total_assets": "-1", "deposit_balance": "0", "financial_balance": "0", "fund_balance": "0", "insurance_balance": "0", "app_login_count": "-3", "deposit_flag": "2", "contact_result": None},
            {"id": "B2", "customer_id": "C1", "total_assets": "0", "deposit_balance": "5", "financial_balance": "-1", "fund_balance": "0", "insurance_balance": "0", "app_login_count": None, "deposit_flag": "1.0", "contact_result": " "},
            {"id": "B3", "customer_id": "C1", "total_assets": "99999999.99", "deposit_balance": "5", "financial_balance": None, "fund_balance": "0", "insurance_balance": "0", "app_login_count": "abc", "deposit_flag": "-1", "contact_result": "成功 "},
            {"id": "B4", "customer_id": "C1", "total_assets": "100000000", "credit_card_monthly_expense": "-5.5", "investment_monthly_count": "1.2e8"},
            {"id": "B5", "customer_id": "C1", "total_assets": None, "last_app_login_time": "2025-01-23T03:20:55", "last_contact_time": "0000-00-00 00:00:00", "marketing_cool_period": "2025-01-25"},
        ],
    )
    got = {r.id: r for r in cleansing.behavior_value_rules(raw).collect()}
    assert [got[b].total_assets_valid for b in ["B1", "B2", "B3", "B4", "B5"]] == ["invalid", "valid", "valid", "invalid", "invalid"]
    assert [got[b].assets_balance_check for b in ["B1", "B2", "B3"]] == ["invalid", "valid", "invalid"]
    assert got["B1"].app_login_count == 0 and got["B2"].app_login_count is None and got["B3"].app_login_count is None
    assert got["B1"].deposit_flag is None and got["B2"].deposit_flag == 1 and got["B3"].deposit_flag is None
    assert got["B1"].contact_result_flag == "missing" and got["B2"].contact_result_flag == "present"
    assert got["B3"].contact_result == "成功"
    assert got["B4"].credit_card_monthly_expense == 0.0 and got["B4"].investment_monthly_count == 120_000_000
    assert got["B5"].last_app_login_time is None and got["B5"].last_contact_time is None
    assert got["B5"].marketing_cool_period == dt.date(2025, 1, 25)


def test_behavior_dedup_newest_login_then_smallest_id(spark):
    raw = behavior_rows(
        spark,
        [
            {"id": "B1", "customer_id": "C1", "stat_month": "2025-06", "last_app_login_time": "2025-06-01 00:00:00"},
            {"id": "B2", "customer_id": "C1", "stat_month": "2025-06", "last_app_login_time": "2025-06-20 00:00:00"},
            {"id": "B3", "customer_id": " C1", "stat_month": "2025-06", "last_app_login_time": None},
            {"id": "B0", "customer_id": "C1", "stat_month": "2025-06", "last_app_login_time": "2025-06-20 00:00:00"},
            {"id": "B9", "customer_id": "C1", "stat_month": None, "last_app_login_time": None},
            {"id": "B8", "customer_id": "C1", "stat_month": None, "last_app_login_time": None},
        ],
    )
    got = sorted((r.stat_month or "", r.id) for r in cleansing.clean_customer_behavior(raw).collect())
    assert got == [("", "B8"), ("2025-06", "B0")]


def test_cleansing_is_idempotent_on_its_output_keys(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/customer_behavior_raw.parquet")
    cleaned = cleansing.clean_customer_behavior(raw)
    assert cleaned.count() == cleaned.select("customer_id", "stat_month").distinct().count()
    assert cleaned.count() == cleaned.repartition(3).count()

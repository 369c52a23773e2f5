"""Profiling queries against independent DuckDB SQL."""

import pytest

from compare import duck, same_rows
from wealthscope.plans import profiling

CASES = [
    ("describe_numeric", profiling.describe_numeric, profiling.DESCRIBE_NUMERIC_SQL),
    ("value_counts", profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    ("income_by_occupation", profiling.income_by_occupation, profiling.INCOME_BY_OCCUPATION_SQL),
    ("product_holding", profiling.product_holding, profiling.PRODUCT_HOLDING_SQL),
    ("balance_stats", profiling.balance_stats, profiling.BALANCE_STATS_SQL),
    ("product_count_profile", profiling.product_count_profile, profiling.PRODUCT_COUNT_PROFILE_SQL),
    ("contact_outcomes", profiling.contact_outcomes, profiling.CONTACT_OUTCOMES_SQL),
    ("login_activity", profiling.login_activity, profiling.LOGIN_ACTIVITY_SQL),
    ("login_bands", profiling.login_bands, profiling.LOGIN_BANDS_SQL),
    ("assets_by_income_band", profiling.assets_by_income_band, profiling.ASSETS_BY_INCOME_BAND_SQL),
    ("assets_by_age_band", profiling.assets_by_age_band, profiling.ASSETS_BY_AGE_BAND_SQL),
    ("city_profile", profiling.city_profile, profiling.CITY_PROFILE_SQL),
    ("correlation_matrix", profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    ("top_correlations", profiling.top_correlations, profiling.TOP_CORRELATIONS_SQL),
    ("opportunity_summary", profiling.opportunity_summary, profiling.OPPORTUNITY_SUMMARY_SQL),
    ("asset_mix", profiling.asset_mix, profiling.ASSET_MIX_SQL),
    ("asset_level_profile", profiling.asset_level_profile, profiling.ASSET_LEVEL_PROFILE_SQL),
    ("opening_cohorts", profiling.opening_cohorts, profiling.OPENING_COHORTS_SQL),
    ("assets_by_login_count", profiling.assets_by_login_count, profiling.ASSETS_BY_LOGIN_COUNT_SQL),
    ("monthly_kpi_trend", profiling.monthly_kpi_trend, profiling.MONTHLY_KPI_TREND_SQL),
    ("asset_level_transitions", profiling.asset_level_transitions, profiling.ASSET_LEVEL_TRANSITIONS_SQL),
    ("wealth_inequality", profiling.wealth_inequality, profiling.WEALTH_INEQUALITY_SQL),
    ("kpi_summary", profiling.kpi_summary, profiling.KPI_SUMMARY_SQL),
]


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, small_dir, con, name, query, sql):
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) q LIMIT 0").description]
    same_rows(query(spark, small_dir).select(*cols).collect(), con.execute(sql).fetchall(), rel=1e-7)


def test_approx_distinct_within_five_percent(spark, small_dir, con):
    exact = {r[0]: (r[1], r[2]) for r in con.execute(profiling.APPROX_DISTINCT_EXACT_SQL).fetchall()}
    got = {r.stat_month: (r.rows, r.approx_customers) for r in profiling.approx_distinct_customers(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for k, (rows, approx) in got.items():
        assert rows == exact[k][0]
        assert abs(approx - exact[k][1]) <= 0.05 * exact[k][1]

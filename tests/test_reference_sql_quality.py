"""Cleansing and quality queries against independent DuckDB SQL."""

import pytest

from compare import duck, same_rows
from wealthscope.plans import cleansing

CASES = [
    ("clean_customer_base", cleansing.clean_customer_base, cleansing.CLEAN_CUSTOMER_BASE_SQL),
    ("clean_customer_behavior", cleansing.clean_customer_behavior, cleansing.CLEAN_CUSTOMER_BEHAVIOR_SQL),
    ("exact_duplicate_removal", cleansing.exact_duplicate_removal, cleansing.EXACT_DUPLICATE_REMOVAL_SQL),
    ("cleansing_job", cleansing.cleansing_job, cleansing.CLEANSING_JOB_SQL),
    ("cleansing_metrics", cleansing.cleansing_metrics, cleansing.CLEANSING_METRICS_SQL),
    ("feature_metrics", cleansing.feature_metrics, cleansing.FEATURE_METRICS_SQL),
    ("table_shape", cleansing.table_shape, cleansing.TABLE_SHAPE_SQL),
    ("require_non_empty", cleansing.require_non_empty, cleansing.REQUIRE_NON_EMPTY_SQL),
    ("rule_violations", cleansing.rule_violations, cleansing.RULE_VIOLATIONS_SQL),
    ("retention_rate", cleansing.retention_rate, cleansing.RETENTION_RATE_SQL),
    ("null_counts", cleansing.null_counts, cleansing.NULL_COUNTS_SQL),
    ("missing_profile", cleansing.missing_profile, cleansing.MISSING_PROFILE_SQL),
    ("completeness", cleansing.completeness, cleansing.COMPLETENESS_SQL),
    ("duplicate_rows", cleansing.duplicate_rows, cleansing.DUPLICATE_ROWS_SQL),
    ("distinct_customers", cleansing.distinct_customers, cleansing.DISTINCT_CUSTOMERS_SQL),
    ("threshold_alerts", cleansing.threshold_alerts, cleansing.THRESHOLD_ALERTS_SQL),
]


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, small_dir, con, name, query, sql):
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) q LIMIT 0").description]
    same_rows(query(spark, small_dir).select(*cols).collect(), con.execute(sql).fetchall())

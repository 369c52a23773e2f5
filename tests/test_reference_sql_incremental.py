"""Incremental queries against independent DuckDB SQL."""

import pytest

from compare import duck, same_rows
from wealthscope.plans import contacts, incremental, purchases, scoring

CASES = [
    ("behavior_correction_merge", incremental.behavior_correction_merge, incremental.BEHAVIOR_CORRECTION_MERGE_SQL),
    ("late_data_window", incremental.late_data_window, incremental.LATE_DATA_WINDOW_SQL),
    ("backfill_window", incremental.backfill_window, incremental.BACKFILL_WINDOW_SQL),
    ("rescore_after_corrections", incremental.rescore_after_corrections, incremental.RESCORE_AFTER_CORRECTIONS_SQL),
    ("point_in_time_features", scoring.point_in_time_features, incremental.POINT_IN_TIME_FEATURES_SQL),
    ("contacts_upsert", contacts.contacts_upsert, contacts.CONTACTS_UPSERT_SQL),
    ("purchase_feature_job", purchases.purchase_feature_job, purchases.PURCHASE_FEATURE_JOB_SQL),
    ("daily_partition_refresh", contacts.daily_partition_refresh, contacts.DAILY_PARTITION_REFRESH_SQL),
    ("schema_evolution_merge", incremental.schema_evolution_merge, incremental.SCHEMA_EVOLUTION_MERGE_SQL),
]


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, small_dir, con, name, query, sql):
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) q LIMIT 0").description]
    same_rows(query(spark, small_dir).select(*cols).collect(), con.execute(sql).fetchall())

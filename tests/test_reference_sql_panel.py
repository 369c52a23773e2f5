"""Panel, campaign and history queries against independent DuckDB SQL."""

import pytest

from compare import duck, same_rows
from wealthscope.plans import campaigns, contacts, incremental, panel, streams

CASES = [
    (panel.panel_gap_fill, panel.PANEL_GAP_FILL_SQL),
    (panel.new_churn_warnings, panel.NEW_CHURN_WARNINGS_SQL),
    (panel.churn_training_rows, panel.CHURN_TRAINING_ROWS_SQL),
    (panel.branch_drilldown, panel.BRANCH_DRILLDOWN_SQL),
    (campaigns.conversion_funnel, campaigns.CONVERSION_FUNNEL_SQL),
    (campaigns.contact_time_windows, campaigns.CONTACT_TIME_WINDOWS_SQL),
    (campaigns.contact_result_backfill, campaigns.CONTACT_RESULT_BACKFILL_SQL),
    (contacts.contact_detail_history, contacts.CONTACT_DETAIL_HISTORY_SQL),
    (streams.live_behavior_corrections, incremental.BEHAVIOR_CORRECTION_MERGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    con = duck(small_dir)
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) q LIMIT 0").description]
    same_rows(query(spark, small_dir).select(*cols).collect(), con.execute(sql).fetchall())

"""Purchase and contact-feed queries against independent DuckDB SQL."""

import pytest

from compare import duck, same_rows
from wealthscope.plans import contacts, purchases

CASES = [
    ("purchase_features", purchases.purchase_features, purchases.PURCHASE_FEATURES_SQL),
    ("spend_tier", purchases.spend_tier, purchases.SPEND_TIER_SQL),
    ("purchase_risk", purchases.purchase_risk, purchases.PURCHASE_RISK_SQL),
    ("validate_contact_formats", contacts.validate_contact_formats, contacts.VALIDATE_CONTACT_FORMATS_SQL),
    ("quality_trend", contacts.quality_trend, contacts.QUALITY_TREND_SQL),
]


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, small_dir, con, name, query, sql):
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) q LIMIT 0").description]
    same_rows(query(spark, small_dir).select(*cols).collect(), con.execute(sql).fetchall())

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wealthscope.operators import profiling
from wealthscope.operators import relational as R


def test_exact_quantiles_match_numpy_with_ties_and_groups(spark):
    rnd = random.Random(5)
    rows = []
    for g in ["a", "b", None]:
        n = rnd.randint(1, 60)
        rows += [(g, float(rnd.choice([1, 2, 2, 3, 5, 8, 13]) if rnd.random() < 0.5 else rnd.random() * 100)) for _ in range(n)]
    rows += [("a", None), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.p25, r.p50, r.p75) for r in R.exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"], ["p25", "p50", "p75"]).collect()}
    for g in ["a", "b", None]:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        exp = np.percentile(vals, [25, 50, 75])
        assert np.allclose(got[g], exp)
    assert "c" not in got  # a group without values yields no quantile row


def test_value_blocks_cover_every_rank_once(spark):
    # one value holds most rows, as a 0/1 flag does
    vals = [1.0] * 150 + [0.0] * 30 + [float(v) for v in range(2, 22)]
    df = spark.createDataFrame([(v,) for v in vals], "v double").repartition(5)
    blocks = sorted((r.v, r._cnt, r._before, r._n) for r in R.value_blocks(df, "v").collect())
    assert blocks[0] == (0.0, 30, 0, 200) and blocks[1] == (1.0, 150, 30, 200)
    starts = [b[2] for b in blocks]
    assert starts == sorted(starts) and sum(b[1] for b in blocks) == 200
    assert all(b2[2] == b1[2] + b1[1] for b1, b2 in zip(blocks, blocks[1:]))


def test_global_rank_is_a_permutation(spark):
    df = spark.createDataFrame([(i % 7, f"c{i:03d}") for i in range(200)], "score int, id string").repartition(4)
    out = R.global_rank(df, [F.col("score").desc(), F.col("id").asc()]).collect()
    ranks = {r.id: r["rank"] for r in out}
    assert sorted(ranks.values()) == list(range(1, 201))
    expected = sorted(((-(i % 7), f"c{i:03d}") for i in range(200)))
    assert [ranks[i] for _, i in expected] == list(range(1, 201))


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(0.0, 5.0), (1.0, 5.0), (2.5, 5.0), (10.0, 5.0), (None, None)], "x double, k double")
    got = {(r.column_name, r.bin): (r.lower, r.upper, r["count"]) for r in profiling.histogram(df, {"x": 4, "k": 3}).collect()}
    assert [got[("x", i)][2] for i in range(4)] == [2, 1, 0, 1]  # bins are [lo, hi); the maximum joins the last
    assert got[("x", 0)][:2] == (0.0, 2.5)
    assert [got[("k", i)][2] for i in range(3)] == [0, 4, 0]  # constant column widened by 0.5 each way
    assert got[("k", 0)][0] == pytest.approx(4.5)


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 3.0, 2.0), (2.0, 3.0, 4.0), (3.0, 3.0, 6.5)], "a double, b double, c double")
    got = {(r.column_a, r.column_b): r.correlation for r in profiling.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert got[("a", "b")] is None and got[("b", "b")] is None
    assert got[("a", "a")] == pytest.approx(1.0)
    assert got[("a", "c")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4, 6.5])[0, 1])
    assert got[("c", "a")] == got[("a", "c")]


def test_income_bands_are_right_closed(spark):
    df = spark.createDataFrame([(0.0, 1.0), (10_000.0, 2.0), (10_000.01, 3.0), (None, 4.0)], "monthly_income double, total_assets double")
    got = {r.band_order: (r.asset_count, r.avg_total_assets) for r in profiling.assets_by_band(df, "monthly_income", profiling.INCOME_EDGES, profiling.INCOME_BANDS).collect()}
    assert got[1] == (1, 2.0) and got[2] == (1, 3.0) and got[3] == (0, None)


def test_approx_describe_ranks_within_one_percent(spark, small_dir):
    from wealthscope.plans import layers, profiling as P

    approx = {r.column_name: r for r in P.approx_describe(spark, small_dir).collect()}
    beh = layers.cleaned_behavior(spark, small_dir)
    for col in ["total_assets", "app_login_count", "deposit_flag"]:
        vals = np.sort(np.array([r[0] for r in beh.select(col).collect() if r[0] is not None], dtype=float))
        n = len(vals)
        for p, name in [(0.25, "p25"), (0.5, "median"), (0.75, "p75")]:
            v = getattr(approx[col], name)
            lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
            target = int(np.ceil(p * n))
            assert lo - 0.01 * n <= target <= hi + 0.01 * n

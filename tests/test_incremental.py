import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wealthscope.operators import contacts as K
from wealthscope.operators import incremental
from wealthscope.plans import contacts, incremental as plans_incremental
from wealthscope.sources import io


def test_incremental_contacts_load_matches_a_simulation(spark, small_dir):
    got = contacts.incremental_contacts_load(spark, small_dir).toPandas()
    src = pd.read_parquet(os.path.join(small_dir, "customer_contacts.parquet"))
    src["updated_at"] = pd.to_datetime(src["updated_at"], utc=True).dt.tz_localize(None)
    src["created_at"] = pd.to_datetime(src["created_at"], utc=True).dt.tz_localize(None)
    mark = dt.datetime(2025, 6, 2) - dt.timedelta(days=7)
    expected = []
    for d in range(1, 31):
        run = dt.datetime(2025, 6, d) + dt.timedelta(days=1)
        visible = src[src.apply(lambda r: dt.date(r.year, r.month, r.day) <= dt.date(2025, 6, d), axis=1)]
        batch = visible[(visible.updated_at > mark) & (visible.updated_at <= run)].copy()
        batch["batch_mark"] = mark
        expected.append(batch)
        if len(batch):
            mark = batch.updated_at.max().to_pydatetime()
    exp = pd.concat(expected)
    cols = ["customer_id", "updated_at", "batch_mark", "email", "phone", "day"]

    def canon(df):
        out = df[cols].copy()
        out["updated_at"] = pd.to_datetime(out["updated_at"]).astype("datetime64[us]")
        out["batch_mark"] = pd.to_datetime(out["batch_mark"]).astype("datetime64[us]")
        return sorted(map(tuple, out.astype(str).values.tolist()))

    assert len(got) == len(exp)
    assert canon(got) == canon(exp)


def micros(*at):
    return int(dt.datetime(*at, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_load_since_mark_retry_and_empty_rerun(spark):
    root = tempfile.mkdtemp(prefix="mark-")
    rows = spark.createDataFrame(
        [("a", dt.datetime(2025, 6, 1, 10)), ("b", dt.datetime(2025, 6, 1, 12)), ("c", dt.datetime(2025, 6, 3, 8, 0, 0, 250_000))],
        "k string, ts timestamp",
    )
    sink, state = f"{root}/out", f"{root}/state"
    run = dt.datetime(2025, 6, 2)
    m1 = plans_incremental.load_since_mark(spark, rows, "ts", run, sink, state)
    assert m1 == micros(2025, 6, 1, 12)
    # a retry of the same batch (the state write is lost) rewrites the same folder
    io.write_parquet(spark.createDataFrame([], "run_time timestamp, mark timestamp, rows bigint"), f"{state}/run=00000000000000")
    # a later run with nothing new keeps the mark and adds no rows
    m2 = plans_incremental.load_since_mark(spark, rows, "ts", dt.datetime(2025, 6, 2, 23), sink, state)
    assert m2 == m1
    m3 = plans_incremental.load_since_mark(spark, rows, "ts", dt.datetime(2025, 6, 4), sink, state)
    assert m3 == micros(2025, 6, 3, 8) + 250_000
    out = sorted(r.k for r in spark.read.parquet(sink).collect())
    assert out == ["a", "b", "c"]
    # a fraction of a second in the mark does not load its row again
    assert plans_incremental.load_since_mark(spark, rows, "ts", dt.datetime(2025, 6, 5), sink, state) == m3
    assert spark.read.parquet(sink).count() == 3


def test_upsert_prefers_newest_then_incoming(spark):
    cols = "customer_id string, name string, email string, phone string, created_at timestamp, updated_at timestamp"
    t0, t1 = dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 2)
    old = spark.createDataFrame(
        [("C1", "old", None, None, None, t1), ("C2 ", "old", None, None, None, t1), ("C3", "old", None, None, None, t1)], cols
    )
    new = spark.createDataFrame(
        [("C1", "new", None, None, None, t0), ("C2", "new", None, None, None, t1), ("C3", "new", None, None, None, dt.datetime(2025, 6, 3)), ("C4", "new", None, None, None, t0)],
        cols,
    )
    got = {r.customer_id: r.name for r in K.contacts_upsert(old, new).collect()}
    # older incoming is ignored; equal version: incoming wins; newer incoming replaces
    assert got == {"C1": "old", "C2": "new", "C3": "new", "C4": "new"}


def test_lookback_bounds(spark):
    now = dt.datetime(2025, 7, 3)
    df = spark.createDataFrame(
        [(1, now - dt.timedelta(hours=24)), (2, now - dt.timedelta(hours=23, minutes=59)), (3, now), (4, now + dt.timedelta(seconds=1))],
        "k int, ts timestamp",
    )
    got = sorted(r.k for r in incremental.lookback(df, "ts", now, dt.timedelta(hours=24)).collect())
    assert got == [2, 3]


def test_partition_refresh_keeps_other_days(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    df = spark.createDataFrame([(2025, 6, 14, "a"), (2025, 6, 15, "b"), (2025, 6, 16, "c")], "year int, month int, day int, v string")
    io.write_partitioned(df, root, ["year", "month", "day"])
    fresh = spark.createDataFrame([(2025, 6, 15, "B")], "year int, month int, day int, v string")
    io.write_partitioned(fresh, root, ["year", "month", "day"], dynamic=True)
    got = sorted((r.day, r.v) for r in spark.read.parquet(root).collect())
    assert got == [(14, "a"), (15, "B"), (16, "c")]


def test_schema_drift_reports_and_keeps_columns(spark):
    old = spark.createDataFrame([("1", "x", "2.5")], "id string, gone string, amount string")
    new = spark.createDataFrame([(2, 3.5, "app")], "id int, amount double, channel string")
    changes = {(c.column, c.change) for c in incremental.schema_changes(old.schema, new.schema)}
    assert changes == {("gone", "removed"), ("channel", "added"), ("id", "retyped"), ("amount", "retyped")}
    merged = incremental.evolve_schema(old, new)
    rows = sorted((r.id, r.amount, r.gone, r.channel) for r in merged.collect())
    assert rows == [(1, 2.5, "x", None), (2, 3.5, None, "app")]


def test_contact_validation_rules(spark):
    # made-up contact details for the test; hosts are reserved example domains
    rows = [
        ("C1 ", " Li.Na+1@Mail.Example.com ", "+86 138-1234-5678"),
        ("C2", "li at mail.example", "13812345678"),
        ("C3", "li＠mail.example", "2381234567"),
        ("C4", "li@mail", "1381234567"),
        ("C5", None, ""),
        ("C6", "a@b.c", "+8613812345678"),
    ]
    df = spark.createDataFrame([(c, e, p, None) for c, e, p in rows], "customer_id string, email string, phone string, updated_at timestamp")
    got = {r.customer_id: (r.email_clean, r.phone_clean) for r in K.validate_contact_formats(df).collect()}
    assert got == {
        "C1": ("li.na+1@mail.example.com", "13812345678"),
        "C2": (None, "13812345678"),
        "C3": (None, None),
        "C4": (None, None),
        "C5": (None, None),
        "C6": (None, "13812345678"),
    }


def test_empty_input_stops_the_job_before_writing(spark):
    from wealthscope import schemas
    from wealthscope.operators.quality import EmptyInputError
    from wealthscope.plans import jobs

    out = tempfile.mkdtemp(prefix="empty-")
    base = spark.createDataFrame([], schemas.RAW_BASE_SCHEMA)
    beh = spark.createDataFrame([], schemas.RAW_BEHAVIOR_SCHEMA)
    with pytest.raises(EmptyInputError):
        jobs.run_cleansing(spark, base, beh, out)
    assert os.listdir(out) == []


def test_metrics_publish_failure_only_warns(spark, caplog):
    from wealthscope.plans import jobs

    metrics = spark.createDataFrame([("X", 1.0, "Count")], "metric string, value double, unit string")
    jobs.publish_metrics(spark, metrics, "/proc/forbidden/metrics", "test")
    assert any("failed" in r.message for r in caplog.records)

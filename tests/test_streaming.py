import os
import tempfile

from pyspark.sql import functions as F

from wealthscope import schemas
from wealthscope.operators import cleansing
from wealthscope.streaming import ingest, outcomes


def _pieces(spark, small_dir, parts=3):
    raw = spark.read.parquet(os.path.join(small_dir, "customer_behavior_raw.parquet"))
    return raw, raw.randomSplit([1.0] * parts, seed=3)


def _arrive(piece, land):
    """New export files land in the watched folder."""
    piece.coalesce(1).write.mode("append").parquet(land)


def _store(spark, path):
    return spark.read.schema(schemas.CLEAN_BEHAVIOR_SCHEMA).parquet(path).select(*schemas.CLEAN_BEHAVIOR_COLUMNS)


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_is_exactly_once_across_restarts(spark, small_dir):
    raw, pieces = _pieces(spark, small_dir)
    land = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="ingest-")
    sink, ckpt = f"{root}/store", f"{root}/ckpt"

    def run():
        return ingest.ingest_files(spark, land, schemas.RAW_BEHAVIOR_SCHEMA, cleansing.behavior_value_rules, sink, ckpt, 1)

    _arrive(pieces[0], land)
    assert run() >= 1
    assert _same(_store(spark, sink), cleansing.behavior_value_rules(pieces[0]))
    _arrive(pieces[1], land)
    _arrive(pieces[2], land)
    assert run() >= 2  # one file per micro-batch
    assert run() == 0  # a restart with no new files adds nothing
    assert _same(_store(spark, sink), cleansing.behavior_value_rules(raw))


def test_ingest_single_file_table_round_trip(spark, small_dir):
    root = tempfile.mkdtemp(prefix="ingest1-")
    path = os.path.join(small_dir, "customer_behavior_raw.parquet")
    ingest.ingest_files(spark, path, schemas.RAW_BEHAVIOR_SCHEMA, cleansing.behavior_value_rules, f"{root}/s", f"{root}/c")
    again = ingest.ingest_files(spark, path, schemas.RAW_BEHAVIOR_SCHEMA, cleansing.behavior_value_rules, f"{root}/s", f"{root}/c")
    assert again == 0  # nothing new: nothing processed
    assert _same(_store(spark, f"{root}/s"), cleansing.behavior_value_rules(spark.read.parquet(path)))


def test_outcome_counts_survive_batches_and_restarts(spark, small_dir):
    raw, pieces = _pieces(spark, small_dir)
    land = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="outcomes-")
    sink, ckpt = f"{root}/counts", f"{root}/ckpt"

    def run():
        outcomes.run_outcome_counts(spark, land, schemas.RAW_BEHAVIOR_SCHEMA, sink, ckpt, max_files_per_trigger=1)

    _arrive(pieces[0], land)
    run()
    _arrive(pieces[1], land)
    _arrive(pieces[2], land)
    run()  # resumes from the checkpointed counts
    run()  # nothing new: no double counting
    got = {(r.stat_month, r.contact_result): r.contacts for r in outcomes.current_counts(spark, sink).collect()}
    exp = {
        (r.stat_month, r.contact_result): r.n
        for r in raw.groupBy("stat_month", F.btrim("contact_result", F.lit(" ")).alias("contact_result"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    assert got == exp

"""Mix document sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wealthscope.llm.common import documents, running_total, staged, words


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: int) -> DataFrame:
    """Words that each source should give: ``source``, ``source_size``, ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``budget`` times all words.  A target stops at ``most`` times its source's size;
    what it leaves is shared again by weight until no target is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.lit(1).alias("one"))
    placed = running_total(totals, ["source"], "one", "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    sources = staged(placed.select("source", "source_size", weight.alias("weight"), (most * F.col("source_size")).alias("cap")), "sources")
    level, full = 0.0, None
    while True:
        at_cap = F.col("cap") <= F.lit(level) * F.col("weight")
        row = sources.agg(
            F.sum("source_size").alias("all"),
            F.coalesce(F.sum(F.when(at_cap, F.col("cap"))), F.lit(0)).alias("given"),
            F.sum(F.when(~at_cap, F.col("weight"))).alias("open"),
            F.count_if(at_cap).alias("full"),
        ).first()
        if not row["open"] or row["full"] == full:
            break
        level, full = (budget * row["all"] - row["given"]) / row["open"], row["full"]
    return sources.select("source", "source_size", F.least(F.col("cap").cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def mixed(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, most: int = 2, seed: int = 7
) -> DataFrame:
    """How many words the mix takes of each document.

    Returns ``doc_id``, ``size`` (words of the text), ``source_size``, ``target`` (of
    its source) and ``taken`` (0, or the size times the copies taken, ``most`` at
    most).  Each source queues its documents in a shuffled order that reruns repeat,
    ``most`` times over.  A copy's finish time is the words its source has queued up
    to it, over the source's target; all copies are sorted by finish time and taken
    until the budget is reached, so every source ends within about a document of its
    target.  Null, empty and blank texts have size 0 and are never taken.  A null
    source is a source.  Repeated rows are separate documents.
    """
    sizes = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"), F.xxhash64("text").alias("content"))
    # only equal rows are numbered, so the order does not depend on how the input is split
    equal = Window.partitionBy("doc_id", "source", "content").orderBy("size")
    sizes = sizes.withColumn("copy_of", F.row_number().over(equal))
    turn = [F.xxhash64(F.lit(seed + k), "doc_id", "source", "content", "copy_of").alias(n) for k, n in enumerate(("turn", "row"))]
    sizes = staged(sizes.select("doc_id", "source", "size", *turn), "sizes")
    targets = staged(source_targets(sizes, weights, budget, most), "targets")
    queued = running_total(sizes, ["turn", "row"], "size", "queued", ["source"])
    given = queued.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    given = staged(given, "queued")
    copies = given.where("size > 0").withColumn("copy", F.explode(F.array(*[F.lit(i) for i in range(most)])))
    finish = (F.col("copy") * F.col("source_size") + F.col("queued")) / F.col("target")
    line = running_total(copies.select("turn", "row", "copy", "size", finish.alias("finish")), ["finish", "turn", "row", "copy"], "size", "total")
    end = budget * (sizes.agg(F.sum("size")).first()[0] or 0)
    taken = line.where(F.col("total") - F.col("size") / 2 <= F.lit(end)).groupBy("turn", "row").agg(F.sum("size").alias("taken"))
    return given.join(taken, ["turn", "row"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document by a mix of 150% of all words, sources weighing 5, 2, 1 in turn."""
    return mixed(documents(spark, folder))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``, the times each is to be read."""
    taken = mixed(docs).where("taken > 0").groupBy("doc_id").agg(F.max(F.expr("taken div size")).cast("int").alias("copies"))
    return docs.drop("copies").join(taken, "doc_id").select(*[c for c in docs.columns if c != "copies"], "copies")

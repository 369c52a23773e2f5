"""Quality rules whose limits follow each language and source.

Every document is measured once.  Quantile sketches of the measures, one per language
and source, set the limits in place of fixed ones; sketches of a language's sources
merge into the limits for its sources with few documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wealthscope.llm.common import documents, let, staged, words

WINDOW = 8
#: Measures under limits, with the least spread that a limit allows for.
MEASURES = {
    "symbol_rate": ("n_symbols / n_words", 0.05),
    "word_length": ("word_chars / n_words", 0.5),
    # over 30% fails everywhere, so the least limit (reach times this) has to lie well below
    "repeat_rate": ("n_repeat_words / n_words", 0.05),
    "line_repeat_rate": ("n_dup_lines / n_lines", 0.1),
}


def repeated_words(text_words: Column, window: int = WINDOW) -> Column:
    """Number of words inside runs of ``window`` words that the text holds twice or more."""

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(p: Column) -> Column:
            again = F.filter(p, lambda x, j: (F.get(p, j - 1)["h"] == x["h"]) | (F.get(p, j + 1)["h"] == x["h"]))
            return F.sort_array(F.transform(again, lambda x: x["i"]))

        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(
            let(placed, twice),
            start,
            lambda a, i: F.struct((i + window).alias("end"), (a["n"] + window - F.greatest(a["end"] - i, F.lit(0))).alias("n")),
            lambda a: a["n"],
        )

    def count(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(w) - window + 1), lambda i: F.xxhash64(F.slice(w, i, window)))
        return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))

    return let(text_words, lambda w: F.when(F.size(w) <= window, 0).otherwise(count(w)))


def measured(docs: DataFrame) -> DataFrame:
    """The counts of every document; all are 0 for a null, empty or blank text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        )

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))

    return docs.select(
        "doc_id",
        "lang",
        "source",
        let(words(F.col("text")), of_words).alias("w"),
        let(lines, of_lines).alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    ).select(
        "doc_id", "lang", "source", "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines"
    )


def _limits(quartiles: Callable[[str, float], Column], name: str, spread: float, reach: float) -> tuple[Column, Column]:
    low, high = quartiles(name, 0.25), quartiles(name, 0.75)
    room = reach * F.greatest(high - low, F.lit(spread))
    return low - room, high + room


def quality_verdicts(docs: DataFrame, reach: float = 3.0, least: int = 200) -> DataFrame:
    """Judge every document by limits learned from its language and source.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` and ``kept``.  A document fails the base rules
    with fewer than 20 words or over 30% repeated words; null and empty texts do.  The
    others set the limits: for each measure the quartiles, widened by ``reach`` times
    their distance.  Groups with fewer than ``least`` such documents take the limits of
    their language.  Null languages and sources are groups of their own.
    """
    bad = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = staged(measured(docs).withColumn("base_failed", bad), "measures")
    sound = stats.where("not base_failed").select("lang", "source", *[F.expr(m).cast("double").alias(k) for k, (m, _) in MEASURES.items()])
    sketches = staged(sound.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(k).alias(k) for k in MEASURES]), "sketches")
    merged = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(k).alias(f"{k}_all") for k in MEASURES])
    joined = sketches.join(merged.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")))
    large = F.kll_sketch_get_n_double(next(iter(MEASURES))) >= least

    def quartiles(name: str, at: float) -> Column:
        own, whole = (F.kll_sketch_get_quantile_double(c, F.lit(at)) for c in (name, f"{name}_all"))
        return F.when(large, own).otherwise(whole)

    bounds = [x for k, (_, s) in MEASURES.items() for x in zip(_limits(quartiles, k, s, reach), (f"{k}_lo", f"{k}_hi"))]
    limits = joined.select(F.col("lang").alias("_l"), F.col("source").alias("_s"), *[c.alias(n) for c, n in bounds])
    judged = stats.join(limits, F.col("lang").eqNullSafe(F.col("_l")) & F.col("source").eqNullSafe(F.col("_s")), "left")
    within = F.lit(True)
    for name, (measure, _) in MEASURES.items():
        within = within & F.when(F.col("n_words") > 0, F.expr(measure)).between(F.col(f"{name}_lo"), F.col(f"{name}_hi"))
    return judged.select(
        *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"),
        F.when(F.col("base_failed"), False).otherwise(within).alias("kept"),
    )


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return quality_verdicts(documents(spark, folder))

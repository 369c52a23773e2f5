"""Near-duplicate documents by MinHash, banding and connected components.

A document is the set of its distinct word shingles, A-Z lower-cased.  Many
universal hash functions each keep the smallest value over the set; the share of
functions on which two documents agree estimates their Jaccard similarity.  Bands
of minima find the pairs worth testing, the whole signature discards most false
ones, and every link is confirmed on the full sets.  Where many documents share a band
without being alike enough, as those from one template do, their rarest shingles find
the pairs instead.

With 32 bands of 5 minima a pair of similarity 0.8 shares a band with probability
0.999997; more similar pairs are missed even less often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wealthscope.llm.common import by_batch, documents, staged
from wealthscope.llm.components import bucket_links, components
from wealthscope.llm.rarity import commonness, rare_first
from wealthscope.llm.textarrays import Texts, mix, slices

BANDS, ROWS = 32, 5
_SKETCH = "doc_id long, n_shingles long, same string, minima binary, bands array<long>"


def shingle_sets(texts: Texts, size: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its ``size``-word shingles.  A text
    with fewer words is one shingle, its whole sequence; one without words is empty."""
    starts, ends, first = texts.words()
    hashes = texts.prefix_hash(fold_case=True).ranges(starts, ends)
    runs = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for k in range(size):
        runs = mix(runs + np.uint64(k + 1) + hashes[k : k + len(runs)])
    for lo, hi in zip(first[:-1], first[1:]):
        if hi - lo >= size:
            yield np.unique(runs[lo : hi - size + 1])
        else:
            short = np.zeros(min(1, hi - lo), dtype=np.uint64)
            for k, h in enumerate(hashes[lo:hi]):
                short = mix(short + np.uint64(k + 1) + h)
            yield short


def _sketcher(size: int, seed: int = 20250630):
    n = BANDS * ROWS
    rng = np.random.default_rng(seed)
    factor = rng.integers(1 << 31, size=(n, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shift = rng.integers(1 << 32, size=(n, 1), dtype=np.uint32)
    salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64))

    def minima(shingles: np.ndarray) -> np.ndarray:
        """The smallest value of each function ``factor * x + shift`` modulo 2**32."""
        x, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(n, 0xFFFFFFFF, dtype=np.uint32)
        for at in range(0, len(x), 1024):
            np.minimum(least, (factor * x[at : at + 1024] + shift).min(axis=1), out=least)
        return least

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                counts, same, signs, bands = [], [], [], []
                for shingles in shingle_sets(texts, size):
                    least = minima(shingles)
                    key = salt.copy()
                    for k in range(ROWS):
                        key = mix(key + least[k::ROWS])
                    counts.append(len(shingles))
                    same.append(hashlib.md5(shingles.tobytes()).hexdigest())
                    signs.append((least >> np.uint32(8)).astype(np.uint8).tobytes())
                    bands.append(key.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").cast(pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array(same, pa.string()),
                        pa.array(signs, pa.binary()),
                        pa.ListArray.from_arrays(np.arange(0, BANDS * len(bands) + 1, BANDS, dtype=np.int32), np.concatenate(bands)),
                    ],
                    names=["doc_id", "n_shingles", "same", "minima", "bands"],
                )

    return sketch


def _shingle_rows(size: int):
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch):
                sets = [s.view(np.int64) for s in shingle_sets(texts, size)]
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(sets))],
                    names=["doc_id", "shingles"],
                )

    return rows_of


def _rare_shingles(nodes: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """The rarest shingles of some documents, as :func:`pairs_in_parts` takes them: any two
    of the documents that are similar enough share one of these."""
    texts = docs.join(nodes.select(F.col("node").alias("doc_id")), "doc_id")
    levels = commonness(texts, lambda t: np.concatenate([np.zeros(0, dtype=np.uint64), *shingle_sets(t, size)]))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, part in slices(batch):
                sets = list(shingle_sets(part, size))
                found = [rare_first(s, levels, len(s) - int(np.ceil(similarity * len(s) - 1e-6)) + 1) for s in sets]
                of = np.repeat(np.arange(len(sets)), [len(at) for _, at in found])
                count = np.array([len(s) for s in sets])[of]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([s for s, _ in found]).view(np.int64)),
                        rows.column("doc_id").cast(pa.int64()).take(pa.array(of)),
                        pa.array(count * (similarity / (1 + similarity)) - 1e-6),
                        pa.array(count - np.concatenate([at for _, at in found])),
                    ],
                    names=["bucket", "node", "need", "rest"],
                )

    return by_batch(texts, rarest, "bucket long, node long, need double, rest long")


def _agreeing(similarity: float):
    """Whether two signatures agree often enough: five standard errors below the threshold."""
    n = BANDS * ROWS
    least = n * similarity - 5 * (n * similarity * (1 - similarity)) ** 0.5

    @F.pandas_udf("boolean")
    def agreeing(a, b):
        x, y = (np.frombuffer(b"".join(s), dtype=np.uint8).reshape(-1, n) for s in (a, b))
        return pd.Series((x == y).sum(axis=1) >= least)

    return agreeing


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    # once written, its size is known: Spark then broadcasts it if small, and the texts stay where they are
    needed = staged(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "needed")
    sets = staged(
        by_batch(docs.select("doc_id", "text").join(needed, "doc_id"), _shingle_rows(size), "doc_id long, shingles array<long>"),
        "shingles",
    )
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    share = F.lit(round(100 * similarity)) * (F.size("sa") + F.size("sb") - both)
    return pairs.join(left, "a").join(right, "b").where(100 * both >= share).select("a", "b")


def near_duplicates(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """Class every document with those it is linked to, directly or through others.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest document of its class) and ``kept`` (true for that document).  Null,
    empty and blank texts have no shingles and stand alone; rows sharing a
    ``doc_id`` are copies of one document.  Other columns are ignored.

    Equal sets meet first by a digest, so a thousand copies cost one signature from
    there on; the others meet in the buckets of their bands.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sketch = staged(by_batch(docs, _sketcher(size), _SKETCH), "sketches")
    filled = sketch.where("n_shingles > 0")
    copies = filled.select("same", "doc_id").distinct()
    firsts = copies.groupBy("same").agg(F.min("doc_id").alias("first"))
    equal = copies.join(firsts, "same").where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    single = filled.join(firsts.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")

    entries = single.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("node"))
    signs = filled.select("doc_id", "minima").dropDuplicates(["doc_id"])

    def tested(pairs: DataFrame) -> DataFrame:
        a = signs.select(F.col("doc_id").alias("a"), F.col("minima").alias("ma"))
        b = signs.select(F.col("doc_id").alias("b"), F.col("minima").alias("mb"))
        alike = staged(pairs.join(a, "a").join(b, "b").where(_agreeing(similarity)("ma", "mb")).select("a", "b"), "pairs")
        return _confirmed(alike, docs, size, similarity)

    links = equal.unionByName(bucket_links(entries, tested, lambda nodes: _rare_shingles(nodes, docs, size, similarity)))
    classes = components(links).select(F.col("node").alias("doc_id"), "component")
    return (
        sketch.select("doc_id", "n_shingles")
        .join(classes, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents, on two-word shingles."""
    return near_duplicates(documents(spark, folder), size=2)


def first_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class, on five-word shingles, with all its columns."""
    copies = staged(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti")

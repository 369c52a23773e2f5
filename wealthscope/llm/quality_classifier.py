"""A document quality score learned from labelled documents.

The inputs are statistics of the whole text (shares of character kinds, word and
line shape, repetition); the model is a set of boosted trees.  Identifiers, source,
language and labels are never inputs of a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wealthscope.llm.boosted_trees import fit
from wealthscope.llm.common import by_batch, documents, staged
from wealthscope.llm.textarrays import Texts, mix, slices

#: Kinds of bytes whose share of the text is an input.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".", b",;:", b"!", b"?", b"#*$%&|<>", b"\"'()[]{}", b"/\\@=_~^+-")
#: Labelled documents that a model learns from, at most; the fit runs in one process.
MOST_LABELLED = 50_000
#: Scores from here on count as good.
ACCEPTED = 0.7


def _distinct(hashes: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """Number of distinct hashes in each text."""
    keys = np.sort((text_of.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=texts)


def statistics(texts: Texts) -> np.ndarray:
    """One row of inputs per text; zeros where a text has no bytes or words to measure."""
    n, size = len(texts), np.diff(texts.bounds)
    bytes_ = np.maximum(size, 1)

    def share(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return (sums[texts.bounds[1:]] - sums[texts.bounds[:-1]]) / bytes_

    columns = [np.log1p(size), share(texts.data >= 128)]
    for kind in KINDS:
        table = np.zeros(256, dtype=bool)
        table[list(kind)] = True
        columns.append(share(table[texts.data]))
    prefix = texts.prefix_hash()

    def of(starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(texts.bounds, starts, side="right") - 1

    starts, ends, first = texts.words()
    hashes, owner, words = prefix.ranges(starts, ends), of(starts), np.maximum(np.diff(first), 1)
    length = (ends - starts).astype(float)
    mean = np.bincount(owner, length, n) / words
    columns += [mean, np.sqrt(np.maximum(np.bincount(owner, length**2, n) / words - mean**2, 0))]
    columns += [np.bincount(owner, length >= 20, n) / words, _distinct(hashes, owner, n) / words]
    for size_ in (2, 5):
        inside = owner[size_ - 1 :] == owner[: len(owner) - size_ + 1] if len(owner) >= size_ else np.zeros(0, dtype=bool)
        runs = np.zeros(len(inside), dtype=np.uint64)
        for k in range(size_):
            runs = mix(runs + hashes[k : k + len(runs)])
        at = owner[: len(inside)][inside]
        columns.append(_distinct(runs[inside], at, n) / np.maximum(np.bincount(at, minlength=n), 1))
    breaks = np.flatnonzero(texts.data == 10)
    starts, ends = (np.union1d(texts.bounds[i], breaks + j) for i, j in ((slice(None, -1), 1), (slice(1, None), 0)))
    starts = starts[starts < len(texts.data)]
    ends = ends[np.searchsorted(ends, starts)] if len(starts) else starts
    owner = of(starts)
    lines = np.maximum(np.bincount(owner, minlength=n), 1)
    columns += [np.log1p(lines), np.log1p(np.diff(first)) - np.log1p(lines), _distinct(prefix.ranges(starts, ends), owner, n) / lines]
    return np.stack(columns, axis=1).astype(np.float32)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in slices(batch):
            x = statistics(texts)
            ends = np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(ends, x.ravel())], names=["doc_id", "x"])


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """Score every document: ``doc_id`` and ``score`` (0 to 1, higher is better).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); the model learns from
    the labelled documents for which ``learn_from`` (over ``doc_id``) holds, at most
    ``most_labelled`` of them, taken in order of a hash of their id.  Null labels are
    left out.  Null and empty texts are scored like any other.  Without usable labels
    every score is 0.5.  Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = staged(by_batch(docs.select("doc_id", "text"), _measure, f"doc_id {kind}, x array<float>"), "statistics")
    known = labels.where(F.col("quality").isin(0, 1) & learn_from).select("doc_id", F.col("quality").cast("int").alias("y"))
    sample = measured.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(most_labelled).select("x", "y").toPandas()
    rows = np.stack(sample["x"]).astype(np.float32) if len(sample) else np.zeros((0, 1), dtype=np.float32)
    model = fit(rows, sample["y"].to_numpy(dtype=float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("x").flatten().to_numpy(zero_copy_only=False)
            scores = model.scores(values.reshape(batch.num_rows, -1)) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return by_batch(measured, score, f"doc_id {kind}, score double")


def held_out() -> Column:
    """A fixed quarter of all documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with the verdict at the accepted score."""
    scored = quality_scores(documents(spark, folder), documents(spark, folder, "labels"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose quality score is accepted, with all their columns."""
    scored = quality_scores(docs, documents(spark, folder, "labels"), ~held_out())
    return docs.join(scored.where(F.col("score") >= ACCEPTED).select("doc_id").distinct(), "doc_id", "left_semi")

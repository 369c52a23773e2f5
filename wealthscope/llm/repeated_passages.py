"""Remove passages of bytes that the corpus holds before, wherever they start.

A byte goes if some string of ``length`` bytes over it also starts earlier in the
corpus.  That asks for all suffixes sorted to a depth of ``length`` bytes, which is done
one bucket of suffixes at a time:

* A suffix belongs to the bucket of the least-hashed short piece in its leading
  ``length`` bytes.  Equal strings have the same least piece and meet in one bucket;
  neighbouring suffixes mostly share it, so they travel as one run of text.
* Each bucket is sorted on its own by the 64-bit fingerprint of the leading bytes, and
  by place.  Every suffix but the first of its string is a repeat.

Runs that a task holds twice are sent once, so a passage in a third of all documents
costs a bucket one run for some megabytes of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wealthscope.llm.common import by_batch, documents, staged
from wealthscope.llm.textarrays import PrefixHash, Texts, mix, slices

#: Bytes of the pieces that buckets are chosen by.
PIECE = 20
#: Text bytes that a task cuts into runs at once.
BLOCK_BYTES = 4 << 20
#: Text bytes per bucket on average; the runs of a bucket take a few times as much, its sort 150 MB or so.
BUCKET_BYTES = 1 << 20


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return values if done == width else np.minimum(values[: len(values) - width + done], values[width - done :])


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of some ranges, one after another."""
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def suffix_runs(texts: Texts, prefix: PrefixHash, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring suffixes with one least piece: first start, number of suffixes, bucket hash."""
    n = len(texts.data) - length + 1
    if n <= 0:
        return (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64),)
    least = _least_ahead(prefix.windows(PIECE), length - PIECE + 1)
    size = np.diff(texts.bounds)
    whole = np.arange(n) + length <= np.repeat(texts.bounds[1:], size)[:n]  # does not cross into the next text
    new = whole.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
    starts = np.flatnonzero(new)
    ends = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True)) + 1
    return starts, ends - starts, mix(least[starts])


def _sender(length: int, buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, most_bytes=BLOCK_BYTES):
                ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
                prefix = texts.prefix_hash()
                starts, counts, place = suffix_runs(texts, prefix, length)
                owner = np.searchsorted(texts.bounds, starts, side="right") - 1
                docs, at = ids[owner], starts - texts.bounds[owner]
                same = prefix.ranges(starts, starts + counts + length - 1)
                order = np.lexsort((at, docs, same))
                again = np.zeros(len(order), dtype=bool)
                again[order[1:]] = same[order[1:]] == same[order[:-1]]
                bucket = (place % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((again, bucket))
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                out = []
                for lo, hi in zip(cuts, [*cuts[1:], len(order)]):
                    own = order[lo:hi]
                    sent = own[~again[own]]
                    text = _gather(texts.data, starts[sent], counts[sent] + length - 1)
                    arrays = (docs[own], at[own].astype(np.int32), counts[own].astype(np.int32))
                    packed = [pa.compress(a.tobytes(), "zstd", asbytes=True) for a in (*arrays, text)]
                    out.append((int(bucket[own[0]]), len(own), len(text), *packed))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=_RUNS_NAMES)

    return send


_RUNS = "bucket long, runs long, bytes long, docs binary, places binary, counts binary, text binary"
_RUNS_NAMES = [c.split()[0] for c in _RUNS.split(", ")]


def _sorter(length: int):
    """Sort one bucket; the stretches of text that its repeated suffixes cover."""

    def repeats(table: pa.Table) -> pa.Table:
        def joined(name: str, kind: type, width: int, sizes: str) -> list[np.ndarray]:
            pairs = zip(table[name], table[sizes].to_pylist())
            return [np.frombuffer(pa.decompress(x.as_buffer(), n * width, "zstd"), dtype=kind) for x, n in pairs]

        docs, places, counts = (joined(*a, "runs") for a in (("docs", np.int64, 8), ("places", np.int32, 4), ("counts", np.int32, 4)))
        text = joined("text", np.uint8, 1, "bytes")
        # the runs of a row that have text come first; the others repeat one of them
        sent = [int(np.searchsorted(np.cumsum(c + np.int64(length - 1)), len(t), side="right")) if len(t) else 0 for c, t in zip(counts, text)]
        found = [np.concatenate([a[k:] for a, k in zip(x, sent)]) for x in (docs, places, counts)]
        docs, places, counts = (np.concatenate([a[:k] for a, k in zip(x, sent)]) for x in (docs, places, counts))
        sizes = counts + np.int64(length - 1)
        begins = np.cumsum(sizes) - sizes
        order = np.lexsort((places, docs))
        docs, places, counts, begins = docs[order], places[order], counts[order].astype(np.int64), begins[order]
        first = np.cumsum(counts) - counts
        run = np.repeat(np.arange(len(counts)), counts)
        inside = np.arange(len(run)) - first[run]
        prints = Texts(np.concatenate(text), np.zeros(1, dtype=np.int64)).prefix_hash().windows(length)[begins[run] + inside]
        order = np.argsort(prints, kind="stable")
        again = np.zeros(len(order) + 1, dtype=bool)
        again[order[1:]] = prints[order[1:]] == prints[order[:-1]]
        again, edge = again[:-1], inside == 0
        starts = np.flatnonzero(again & (edge | ~np.append(False, again[:-1])))
        ends = np.flatnonzero(again & np.append(edge[1:] | ~again[1:], True))
        begin = np.concatenate([places[run[starts]] + inside[starts], found[1]])
        end = np.concatenate([places[run[ends]] + inside[ends] + length, found[1] + found[2] + length - 1])
        return pa.table({"doc_id": np.concatenate([docs[run[starts]], found[0]]), "begin": begin.astype(np.int32), "end": end.astype(np.int32)})

    return repeats


def repeated_stretches(docs: DataFrame, length: int = 100) -> DataFrame:
    """Stretches of bytes to remove: ``doc_id``, ``begin`` and ``end`` (exclusive); they may overlap."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, total // BUCKET_BYTES)
    runs = by_batch(docs.select(F.col("doc_id").cast("long"), "text"), _sender(length, buckets), _RUNS)
    return runs.groupBy("bucket").applyInArrow(_sorter(length), "doc_id long, begin int, end int")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in slices(batch):
            out = []
            for i, stretches in enumerate(rows.column("stretches").to_pylist()):
                text, kept, at, removed, spans = texts.text(i), [], 0, 0, 0
                for s in sorted(stretches or [], key=lambda s: s["begin"]):
                    if s["begin"] > at or not spans:
                        kept.append(text[at : s["begin"]])
                        at, spans = s["begin"], spans + 1
                    if s["end"] > at:
                        removed += s["end"] - at
                        at = s["end"]
                kept.append(text[at:])
                out.append((len(text), removed, spans, b"".join(kept)))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every document without its repeated bytes.

    Returns ``doc_id``, ``n_bytes`` (of the UTF-8 text), ``n_removed``, ``n_spans``
    (stretches removed that do not touch) and ``kept``, the bytes left, which may cut
    through a character.  Strings are compared as the input has them, never across
    documents; "earlier" means a smaller ``doc_id``, or an earlier start in the same
    one.  ``doc_id`` must be a unique integer.  A null text counts as empty.  Texts
    shorter than ``length`` stay whole.  Other columns are ignored.
    """
    found = staged(repeated_stretches(docs, length), "stretches")
    stretches = found.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("stretches"))
    joined = docs.select(F.col("doc_id").cast("long"), "text").join(stretches, "doc_id", "left")
    return by_batch(joined, _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated, with a digest of what is left."""
    left = without_repeats(documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

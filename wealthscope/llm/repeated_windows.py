"""Remove passages of words that the corpus holds before, found by FM-indexes of shards.

A word goes if some window of words over it also starts earlier in the corpus.  Windows
are dealt to shards by the least-hashed short piece in them: equal windows have the same
piece and meet in one shard, and neighbours mostly share it, so they travel as one run of
text.  Each shard builds an FM-index of its runs and streams them against it from right to
left.  The match at every position, as long as the window, leads to the first place of that
string; windows that stand elsewhere are repeats.

A phrase that stands in many documents between different words would fill one shard.
Windows of such a shard are dealt again by a hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wealthscope.llm.common import by_batch, documents, staged
from wealthscope.llm.fm_index import FMIndex
from wealthscope.llm.textarrays import Texts, mix, slices

#: Words of the pieces that shards are chosen by.
PIECE = 3
#: Text bytes that a task cuts into runs at once.
BLOCK_BYTES = 4 << 20
#: Windows per shard on average.  Its runs hold some three times as many words, each taking 200 bytes or so.
SHARD_WINDOWS = 1 << 18


def _combined(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row."""
    found = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for k in range(size):
        found = mix(found + np.uint64(k + 1) + hashes[k : k + len(found)])
    return found


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return values if done == width else np.minimum(values[: len(values) - width + done], values[width - done :])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of some ranges, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class _Runs:
    """Runs of neighbouring windows that share their least piece, in the texts of a slice:
    the first word, the number of windows and the shard of each."""

    def __init__(self, texts: Texts, length: int, shards: int):
        self.word_starts, self.word_ends, self.first = texts.words()
        self.bytes = texts.prefix_hash()
        self.hashes = self.bytes.ranges(self.word_starts, self.word_ends)
        n = max(0, len(self.hashes) - length + 1)
        pieces = _combined(self.hashes, PIECE)
        pieces = pieces & np.uint64(0xFFFFFFFF00000000) | np.arange(len(pieces), dtype=np.uint64)  # of equal ones the first
        least = _least_ahead(pieces, length - PIECE + 1) if n else pieces[:0]
        whole = np.arange(n) + length <= np.repeat(self.first[1:], np.diff(self.first))[:n]  # does not cross into the next text
        new, after = whole.copy(), np.append(whole[1:], False)
        new[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
        self.starts = np.flatnonzero(new)
        self.counts = np.flatnonzero(whole & (np.append(new[1:], True) | ~after)) + 1 - self.starts
        self.shard = (mix(least[self.starts] >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)


def _shard_sizes(length: int, shards: int):
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch, most_bytes=BLOCK_BYTES):
                runs = _Runs(texts, length, shards)
                shard, at = np.unique(runs.shard, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(np.bincount(at, runs.counts, len(shard)).astype(np.int64))], names=["shard", "n"])

    return sizes


_RUNS = "shard long, part long, runs long, bytes long, docs binary, places binary, counts binary, text binary"
_RUNS_NAMES = [c.split()[0] for c in _RUNS.split(", ")]


def _sender(length: int, shards: int, large: np.ndarray, parts: np.ndarray):
    """Pack the runs of every slice for their shards.  ``large`` shards, sorted, are cut into ``parts``."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, most_bytes=BLOCK_BYTES):
                runs = _Runs(texts, length, shards)
                starts, counts, shard = runs.starts, runs.counts, runs.shard
                part = np.zeros(len(starts), dtype=np.int64)
                if len(large):
                    at = np.minimum(np.searchsorted(large, shard), len(large) - 1)
                    split = large[at] == shard
                    single = _ranges(starts[split], counts[split])
                    of, into = (np.repeat(x[split], counts[split]) for x in (shard, parts[at]))
                    whole = np.zeros(len(single), dtype=np.uint64)
                    for k in range(length):
                        whole = mix(whole + np.uint64(k + 1) + runs.hashes[single + k])
                    starts, counts = np.concatenate([starts[~split], single]), np.concatenate([counts[~split], np.ones(len(single), dtype=np.int64)])
                    shard, part = np.concatenate([shard[~split], of]), np.concatenate([part[~split], (whole % into.astype(np.uint64)).astype(np.int64)])
                if not len(starts):
                    continue
                owner = np.searchsorted(runs.first, starts, side="right") - 1
                docs, places = rows.column("doc_id").to_numpy(zero_copy_only=False)[owner], starts - runs.first[owner]
                begins, ends = runs.word_starts[starts], runs.word_ends[starts + counts + length - 2]
                same = runs.bytes.ranges(begins, ends)
                order = np.lexsort((places, docs, same))
                again = np.zeros(len(order), dtype=bool)
                again[order[1:]] = same[order[1:]] == same[order[:-1]]
                # a run that the slice holds before is a repeat already: it goes to a group of its own, without text
                shard[again], part[again] = -1 - int(same[0] >> np.uint64(1)), 0
                data = np.append(texts.data, np.uint8(0x20))
                order = np.lexsort((part, shard))
                cuts = np.flatnonzero((np.diff(shard[order], prepend=shard[order[0]] - 1) != 0) | (np.diff(part[order], prepend=0) != 0))
                out = []
                for lo, hi in zip(cuts, [*cuts[1:], len(order)]):
                    own = order[lo:hi]
                    text = data[:0]
                    if not again[own[0]]:
                        sizes = ends[own] - begins[own] + 1
                        text = data[_ranges(begins[own], sizes)]
                        text[np.cumsum(sizes) - 1] = 0x20
                    arrays = (docs[own].astype(np.int64), places[own].astype(np.int32), counts[own].astype(np.int32), text)
                    out.append((int(shard[own[0]]), int(part[own[0]]), len(own), len(text), *[pa.compress(a.tobytes(), "zstd", asbytes=True) for a in arrays]))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=_RUNS_NAMES)

    return send


def _searcher(length: int):
    """Index the runs of one shard and find their repeated windows."""

    def repeats(table: pa.Table) -> pa.Table:
        def joined(name: str, kind: type, sizes: str) -> np.ndarray:
            width = np.dtype(kind).itemsize
            return np.concatenate([np.frombuffer(pa.decompress(x.as_buffer(), n * width, "zstd"), dtype=kind) for x, n in zip(table[name], table[sizes].to_pylist())])

        docs, places, counts = joined("docs", np.int64, "runs"), joined("places", np.int32, "runs"), joined("counts", np.int32, "runs").astype(np.int64)
        if table["shard"][0].as_py() < 0:
            begin, end = places, places + counts + length - 1
        else:
            data = joined("text", np.uint8, "bytes")
            texts = Texts(data, np.array([0, len(data)]))
            words = texts.prefix_hash().ranges(*texts.words()[:2])
            sizes = counts + length - 1
            begins = np.cumsum(sizes) - sizes
            # a run whose piece no other run has cannot hold a repeat
            pieces = np.append(_combined(words, PIECE) >> np.uint64(32), np.zeros(PIECE, dtype=np.uint64))
            least = np.minimum.reduceat(pieces, np.stack([begins, begins + length - PIECE + 1], axis=1).ravel())[::2]
            _, at, often = np.unique(least, return_inverse=True, return_counts=True)
            several = np.flatnonzero(often[at] > 1)
            several = several[np.lexsort((places[several], docs[several]))]
            docs, places, counts, sizes, begins = (x[several] for x in (docs, places, counts, sizes, begins))
            symbols = np.unique(words[_ranges(begins, sizes)], return_inverse=True)[1] + 1
            starts = np.cumsum(sizes + 1) - sizes - 1
            text = np.zeros(int((sizes + 1).sum()), dtype=np.int64)
            text[_ranges(starts, sizes)] = symbols
            again = np.zeros(len(text) + 1, dtype=bool)
            if len(text):
                first = FMIndex(text, length).first_places(starts, starts + sizes)
                again[:-1] = (first >= 0) & (first < np.arange(len(text)))
            begin = np.flatnonzero(again[:-1] & ~np.append(False, again[:-2])) if len(text) else starts
            end = np.flatnonzero(again[:-1] & ~again[1:])
            run = np.searchsorted(starts, begin, side="right") - 1
            docs, begin, end = docs[run], places[run] + begin - starts[run], places[run] + end - starts[run] + length
        return pa.table({"doc_id": docs, "begin": begin.astype(np.int32), "end": end.astype(np.int32)})

    return repeats


def repeated_stretches(docs: DataFrame, length: int = 20) -> DataFrame:
    """Stretches of words to remove: ``doc_id``, ``begin`` and ``end`` (without), counted from 0; they may overlap."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    characters = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, characters // 6 // SHARD_WINDOWS)
    sizes = by_batch(docs, _shard_sizes(length, shards), "shard long, n long").groupBy("shard").agg(F.sum("n").alias("n"))
    # all shards together hold the corpus, so few can be this large
    large = sizes.where(F.col("n") > 3 * SHARD_WINDOWS).orderBy("shard").toArrow()
    parts = -(-large["n"].to_numpy() // SHARD_WINDOWS)
    runs = by_batch(docs, _sender(length, shards, large["shard"].to_numpy(), parts), _RUNS)
    return runs.groupBy("shard", "part").applyInArrow(_searcher(length), "doc_id long, begin int, end int")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in slices(batch):
            out = []
            for i, stretches in enumerate(rows.column("stretches").to_pylist()):
                words, kept, at = texts.text(i).split(), [], 0
                for begin, end in sorted((s["begin"], s["end"]) for s in stretches or []):
                    kept += words[at:begin]
                    at = max(at, end)
                kept += words[at:]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], names=["doc_id", "n_words", "n_removed", "kept"])


def without_repeated_windows(docs: DataFrame, length: int = 20) -> DataFrame:
    """Every document without the words that repeated windows cover.

    A window is ``length`` words in a row (at least three) of one document; words are parted by ASCII
    white space and compared as they are.  A window is a repeat if the same words also start
    earlier: in a document of smaller ``doc_id``, or further ahead in the same one.  Windows
    are compared as the input has them.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by
    single spaces.  ``doc_id`` must be a unique integer; rows without one are returned whole.
    A null text counts as empty.  Texts with fewer words than a window stay whole.  Other
    columns are ignored.
    """
    found = staged(repeated_stretches(docs, length), "stretches")
    stretches = found.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("stretches"))
    joined = docs.select(F.col("doc_id").cast("long"), "text").join(stretches, "doc_id", "left")
    return by_batch(joined, _cut, "doc_id long, n_words long, n_removed long, kept string")


def document_windows(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in repeated windows of 20, with a digest of what is left."""
    left = without_repeated_windows(documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

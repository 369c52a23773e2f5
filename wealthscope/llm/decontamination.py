"""Find test items inside training documents, with words substituted or not.

Each fixed mask picks five words out of a stretch and ignores the others.  Where a masked
hash of an item occurs in a document, the two texts are laid over each other at that
offset and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wealthscope.llm.common import by_batch, documents, staged
from wealthscope.llm.textarrays import Texts, mix, slices

#: Word offsets that count.  Some mask meets every stretch of 8 to 13 words with a fifth of them substituted.
MASKS = ((0, 1, 2, 3, 5), (0, 1, 4, 5, 6), (0, 1, 3, 6, 7))
#: Shorter items are no evidence.
LEAST_WORDS = 8
#: Words of test items sent to the tasks at once (16 bytes or so each and mask); more items take more passes.
BLOCK_WORDS = 1_000_000


def masked_hashes(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The hash of the masked words at every position where the mask fits."""
    out = np.zeros(max(0, len(words) - mask[-1]), dtype=np.uint64)
    for offset in mask:
        out = mix(out + np.uint64(1) + words[offset : offset + len(out)])
    return out


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = texts.words()
    return texts.prefix_hash(fold_case=True).ranges(starts, ends), first


@dataclass
class Items:
    """Some test items: their words, and per mask the sorted hashes with their places."""

    ids: list[int]
    words: np.ndarray
    first: np.ndarray
    seeds: list[tuple[np.ndarray, np.ndarray]]
    present: np.ndarray  # by the low 20 bits of a hash: whether any seed has them

    @staticmethod
    def of(rows: list[tuple[int, str]]) -> Items:
        encoded = [(text or "").encode() for _, text in rows]
        bounds = np.cumsum([0, *map(len, encoded)])
        words, first = _words(Texts(np.frombuffer(b"".join(encoded), dtype=np.uint8), bounds))
        seeds, present = [], np.zeros(1 << 20, dtype=bool)
        for mask in MASKS:
            inside = _inside(first, len(words), mask)
            hashes = masked_hashes(words, mask)[inside]
            order = np.argsort(hashes, kind="stable")
            seeds.append((hashes[order], inside[order]))
            present[hashes & np.uint64(0xFFFFF)] = True
        return Items([i for i, _ in rows], words, first, seeds, present)

    def found(self, words: np.ndarray, first: np.ndarray, stretch: int, share: float) -> list[set[int]]:
        """Per text the ids of the items found in it."""
        out: list[set[int]] = [set() for _ in first[1:]]
        pairs = []
        for mask, (hashes, places) in zip(MASKS, self.seeds):
            inside = _inside(first, len(words), mask)
            own = masked_hashes(words, mask)[inside]
            maybe = np.flatnonzero(self.present[own & np.uint64(0xFFFFF)])
            lo, hi = (np.searchsorted(hashes, own[maybe], side=s) for s in ("left", "right"))
            count = hi - lo
            hit = np.repeat(np.arange(len(maybe)), count)
            place = places[np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count) + lo[hit]]
            at = inside[maybe[hit]]
            item = np.searchsorted(self.first, place, side="right") - 1
            pairs.append(np.stack([np.searchsorted(first, at, side="right") - 1, item, at - place], axis=1))
        for text, item, shift in np.unique(np.concatenate(pairs), axis=0).tolist():
            if self.ids[item] in out[text]:
                continue
            begin, end = int(self.first[item]), int(self.first[item + 1])
            least = min(stretch, end - begin)
            lo, hi = max(begin, int(first[text]) - shift), min(end, int(first[text + 1]) - shift)
            equal = np.concatenate([[0], np.cumsum(self.words[lo:hi] == words[lo + shift : hi + shift])])
            if hi - lo >= least >= LEAST_WORDS and (equal[least:] - equal[:-least]).max() >= share * least:
                out[text].add(self.ids[item])
        return out


def _inside(first: np.ndarray, words: int, mask: tuple[int, ...]) -> np.ndarray:
    """Word positions at which the mask stays within one text."""
    at = np.arange(max(0, words - mask[-1]))
    return at[first[np.searchsorted(first, at, side="right")] - at > mask[-1]]


def _blocks(items: DataFrame) -> Iterator[Items]:
    rows, size = [], 0
    for row in items.select("item_id", "text").where("item_id is not null and text is not null").distinct().toLocalIterator():
        rows.append((row[0], row[1]))
        size += len(row[1]) // 2 + 1
        if size >= BLOCK_WORDS:
            yield Items.of(rows)
            rows, size = [], 0
    if rows:
        yield Items.of(rows)


def contaminated(docs: DataFrame, items: DataFrame, stretch: int = 13, share: float = 0.8) -> DataFrame:
    """The documents that hold test items: ``doc_id`` and ``items``, sorted ``item_id`` s.

    An item is in a document if some ``stretch`` words of it (all, if it has fewer)
    lie in the text in the same places with at least ``share`` of them equal, A-Z
    lower-cased.  Items and texts under eight words, null ones included, never match.
    Rows sharing a ``doc_id`` are answered together.  Other columns are ignored.

    The items go to the tasks in blocks of bounded size, each compared with all
    documents, so documents are never shuffled and any number of items works.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    context = docs.sparkSession.sparkContext

    def search(block: Items) -> DataFrame:
        shared = context.broadcast(block)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, texts in slices(batch):
                    found = shared.value.found(*_words(texts), stretch, share)
                    hits = [i for i, ids in enumerate(found) if ids]
                    ids = pa.array([sorted(found[i]) for i in hits], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(hits, pa.int64())), ids], names=["doc_id", "items"])

        return by_batch(docs.select("doc_id", "text"), find, f"doc_id {kind}, items array<long>")

    parts = [search(block) for block in _blocks(items)]
    if not parts:
        return docs.select("doc_id", F.array().cast("array<long>").alias("items")).limit(0)
    hits = reduce(DataFrame.unionByName, parts)
    return hits.groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold items of the benchmark, with the items."""
    return contaminated(documents(spark, folder), documents(spark, folder, "benchmark"))


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no item of the benchmark, with all their columns."""
    leaks = staged(contaminated(docs, documents(spark, folder, "benchmark")).select("doc_id"), "leaks")
    return docs.join(leaks, "doc_id", "left_anti")

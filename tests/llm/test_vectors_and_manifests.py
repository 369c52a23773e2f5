"""Hard negatives, Merkle manifests and repeated windows on small rows that the tests make up."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wealthscope.llm import repeated_windows
from wealthscope.llm.fm_index import FMIndex
from wealthscope.llm.hard_negatives import hard_negatives, packed_products
from wealthscope.llm.merkle import folded, manifest, row_digest, siblings


@pytest.mark.parametrize("largest", [1, 300, 70_000, 2**29])
def test_packed_products_are_exact(largest):
    r = np.random.default_rng(3)
    a, b = r.integers(-largest, largest + 1, (7, 5)), r.integers(-largest, largest + 1, (23, 5))
    assert (packed_products(a, b) == a @ b.T).all()
    assert packed_products(a, b[:0]).shape == (7, 0)


VECTORS = "id long, label int, vector array<float>, score int, row string, place int"


def made_up_vectors():
    """Three labels, many equal vectors, and rows with missing or odd values."""
    r = random.Random(2)
    rows = [(i, r.randrange(3), [round(r.gauss(0.3, 0.4), 1) for _ in range(4)]) for i in range(200)]
    rows += [(i, i % 3, [0.5, 0.5, 0.1, 0.0]) for i in range(200, 300)]
    rows += [(300, 1, None), (301, None, [0.1] * 4), (302, 1, [0.1, None, 0.2, 0.3]), (303, 1, [float("nan")] * 4), (304, 2, [float("inf")] * 4)]
    return rows + [(305, 1, [0.9]), (306, 2, []), (None, 1, [0.5] * 4)]


def test_hard_negatives_match_a_full_search(spark):
    rows = made_up_vectors()
    good = [x for x in rows if None not in x and all(v is not None and math.isfinite(v) for v in x[2])]
    ids, labels = np.array([x[0] for x in good]), np.array([x[1] for x in good])
    vectors = np.zeros((len(good), 4), dtype=np.int64)
    for i, x in enumerate(good):
        vectors[i, : len(x[2])] = [math.floor(256 * float(np.float32(v))) for v in x[2]]
    expected = []
    for i in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            near = [j for j in order if labels[j] != labels[i] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            expected += [(ids[i], ids[p], k, ids[j], scores[p], scores[j]) for k, j in enumerate(near[:10], 1)]
    df = spark.createDataFrame([(*x, 1, "x", 2) for x in rows + rows[:50]], VECTORS).repartition(5)
    got = hard_negatives(df, F.col("id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(expected) and expected


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], VECTORS), F.col("id") == 0).count() == 0


def joined_digest(*digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [joined_digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def test_manifest_roots_and_proofs(spark):
    sizes = {None: 1, "a": 8, "b": 9, "ü": 130, "z": 65}
    rows = [(i, g, f"text {i}", "x", 1) for g, n in sizes.items() for i in range(n)] + [(None, "a", None, None, None), (3, "b", "text 3", "x", 1)]
    schema = "doc_id long, lang string, text string, root string, tree int"
    df = spark.createDataFrame(rows, schema).repartition(4)
    leaves = df.select("*", row_digest(["doc_id", "text"]).alias("leaf"))
    got = manifest(leaves, "lang", "doc_id").withColumns({"fold": folded("leaf", "path"), "beside": siblings("path")}).collect()
    assert len(got) == len(rows)

    def leaf(doc_id, text):
        return joined_digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))

    groups = {}
    for doc_id, lang, text, *_ in sorted(rows, key=lambda x: (x[0] is None, x[0] or 0)):
        groups.setdefault(lang, []).append(leaf(doc_id, text))
    subroots = {g: root_of(groups[g]) for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))}
    assert {r.lang: r.subroot for r in got} == subroots
    assert {r.root for r in got} == {r.fold for r in got} == {root_of(list(subroots.values()))}
    alone = next(r for r in got if r.lang is None)
    assert alone.beside == "".join(list(subroots.values())[1:]) and alone.subroot == alone.leaf


def test_manifest_finds_a_changed_row_and_takes_an_empty_table(spark):
    df = spark.range(100).select("id", F.lit("g").alias("g"), row_digest(["id"]).alias("leaf"), row_digest([F.abs(F.col("id") - 5)]).alias("now"))
    got = manifest(df, "g", "id").where(folded("now", "path") == F.col("root"))
    assert got.count() == 0
    assert manifest(df.where("id < 0"), "g", "id").count() == 0


@pytest.mark.parametrize("depth", [2, 3, 7])
def test_index_finds_the_first_place_of_every_string(depth):
    r = np.random.default_rng(depth)
    pieces = [r.integers(1, 4, r.integers(0, 40)) for _ in range(30)]
    text, sizes = np.concatenate([np.append(p, 0) for p in pieces]), np.array([len(p) for p in pieces])
    starts = np.cumsum(sizes + 1) - sizes - 1
    first, expected = {}, np.full(len(text), -1)
    for s, n in zip(starts, sizes):
        for i in range(s, s + n - depth + 1):
            expected[i] = first.setdefault(tuple(text[i : i + depth]), i)
    assert (FMIndex(text, depth).first_places(starts, starts + sizes) == expected).all()


@pytest.mark.parametrize("shard", [1 << 18, 50])
def test_repeated_windows_match_a_scan(spark, monkeypatch, shard):
    r = random.Random(4)
    words = [f"w{i}" for i in range(50)] + ["é", "W1"]
    line = lambda n: [r.choice(words) for _ in range(n)]
    phrase, passage = line(15), line(60)
    texts = [" ".join(line(r.randint(0, 60)) + r.choice([phrase, passage[r.randint(0, 30) :], []]) + line(r.randint(0, 30))) for _ in range(80)]
    texts += [texts[0], texts[1].replace(" ", " \n\t"), "a " * 50, None, "", " \t", "one", "x\x00y " * 25, " ".join(line(30_000))]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        own = (text or "").encode().split()
        gone = set()
        for k in range(len(own) - 19):
            window = tuple(own[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    monkeypatch.setattr(repeated_windows, "SHARD_WINDOWS", shard)
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, begin int, shard string").repartition(3)
    got = repeated_windows.without_repeated_windows(df).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected
    assert repeated_windows.without_repeated_windows(df.where("doc_id < 0")).count() == 0

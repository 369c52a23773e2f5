"""Corpus operators on small rows that the tests make up, against plain brute-force versions."""

import base64
import gzip
import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from wealthscope.llm import decontamination, licences, near_duplicates, quality_classifier
from wealthscope.llm import quality_rules, repeated_passages, source_mix, token_counts, warc
from wealthscope.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, items string"
WORDS = [f"w{i}" for i in range(60)]


def made_up_texts():
    """Random word lines with copies, edited copies, odd and missing texts."""
    r = random.Random(5)
    line = lambda n: " ".join(r.choice(WORDS) for _ in range(n))
    texts = ["\n".join(line(r.randint(5, 30)) for _ in range(r.randint(1, 8))) for _ in range(30)]
    texts += [texts[0], texts[1], texts[2] + " more", texts[3].replace("w1", "w2", 1), texts[4].upper()]
    return texts + [None, "", " \t\n", "one", "one", "é" * 300, "a" * 500, "  #$% \x00 end", line(4000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, None, 0.5, "x") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_components_are_the_smallest_reachable_node(spark):
    r = random.Random(1)
    edges = [(r.randrange(80), r.randrange(80)) for _ in range(60)] + [(i, i + 1) for i in range(100, 130)]
    least = {n: n for e in edges for n in e}
    for _ in least:
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {n: c for n, c in least.items() if any(a != b and n in (a, b) for a, b in edges)}


def test_near_duplicates_match_all_pairs(docs, texts):
    def shingles(text):
        w = text.encode().lower().split()
        return {tuple(w[i : i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set())

    sets, of = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    for _ in range(len(links)):
        for a, b in links:
            of[a] = of[b] = min(of[a], of[b])
    got = near_duplicates.near_duplicates(docs, size=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {k: (len(sets[k]), of[k], of[k] == k) for k in sets}


def test_pairs_in_a_large_template_family_are_found(spark):
    template = " ".join(f"t{i}" for i in range(176))
    own = lambda i: " ".join([f"both{i // 2}x{k}" for k in range(5)] + [f"own{i}x{k}" for k in range(19)])
    rows = [(i, f"{template} {own(i)}") for i in range(300)]  # 0.83 alike in twos, 0.79 otherwise
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(300)}


def test_repeated_passages_match_a_scan_of_all_strings(docs, texts):
    seen, want = set(), {}
    for k in sorted(texts):
        text = texts[k].encode()
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            if text[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(text[i : i + 100])
        want[k] = (len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(c for c, g in zip(text, gone) if not g))
    got = repeated_passages.without_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_quality_counts_match_plain_counting(docs, texts):
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(docs, least=5).collect()}
    for k, text in texts.items():
        w = split_words(text)
        runs = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        inside = {i + j for i, x in enumerate(runs) if runs.count(x) > 1 for j in range(8)} if len(runs) < 500 else set()
        lines = [x for x in text.split("\n") if split_words(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert tuple(got[k][1:6]) == want
        assert got[k].base_failed == (len(w) < 20 or 100 * len(inside) > 30 * len(w))
        assert not (got[k].base_failed and got[k].kept)


def test_each_quality_measure_can_reject_a_document(spark):
    plain = lambda k: [f"{k}w{i:03}"[-5:] for i in range(100)]
    usual = ["\n".join([" ".join(plain(k)), "end"]) for k in range(10, 40)]
    odd = {
        "symbols": " ".join(plain(50) + ["#"] * 7 + ["$$$$$"] * 5),
        "long words": " ".join(w * 3 for w in plain(51)),
        "repeated words": " ".join(plain(52)[:86] + plain(52)[:14]),
        "repeated lines": " ".join(plain(53)) + "\nend" * 5,
    }
    rows = [(i, t, "en", "s") for i, t in enumerate([*usual, *odd.values()])]
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), least=5).collect()}
    assert not any(r.base_failed for r in got.values())
    assert [got[i].kept for i in range(len(rows))] == [True] * len(usual) + [False] * len(odd)


def test_substituted_test_items_are_found(spark):
    r = random.Random(2)
    item = [f"t{i}" for i in range(40)]
    edited = [w if i % 6 else "other" for i, w in enumerate(item)]
    noise = lambda n: [r.choice(WORDS) for _ in range(n)]
    rows = [(1, noise(50) + item + noise(9)), (2, noise(5) + edited), (3, item[10:23]), (4, noise(300)), (5, item[:7]), (6, item[::-1])]
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in rows] + [(7, None), (8, "")], "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "t0 t1")], "item_id long, text string")
    assert {x.doc_id: x["items"] for x in decontamination.contaminated(docs, items).collect()} == {1: [9], 2: [9], 3: [9]}
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_licences_need_their_sentences_in_order(spark):
    bsd = [licences.SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-no-endorsement")]
    rows = [
        (1, "Some text\nReleased under the MIT License.\nmore"),
        (2, " ".join(bsd).replace(" and ", "\n  and ")),
        (3, " ".join(reversed(bsd))),
        (4, None),
        (5, "No licence here."),
        (6, " ".join(bsd[:3])),
    ]
    got = {r.doc_id: r.licences for r in licences.licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: ["BSD-3-Clause"], 3: [], 4: [], 5: [], 6: ["BSD-2-Clause"]}
    assert all(any(re.search(licences.MARKERS, licences.SENTENCES[s]) for s in rule) for _, rule in licences.RULES)


def test_licences_are_named_in_many_ways(spark):
    bsd = " ".join(licences.SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-no-endorsement"))
    cases = [
        (bsd.format("Example Org", "its contributors"), ["BSD-3-Clause"]),
        ("# SPDX-License-Identifier: MIT\ncode", ["MIT"]),
        ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR Apache-2.0 */", ["Apache-2.0", "GPL-2.0-only"]),
        ("This project is licensed under the MIT license - see the LICENSE file for details.", ["MIT"]),
        ("The licence: text is available under CC BY 3.0.", ["CC-BY-3.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file", ["Apache-2.0"]),
        ("Licensed under the GNU General Public License, version 2 or later.", ["GPL-2.0-or-later"]),
        (
            "   GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C)\n\nHow to Apply These Terms to Your New Programs\n"
            + licences.SENTENCES["gpl3-terms"],
            ["GPL-3.0-only"],
        ),
        (
            "Apache License\nVersion 2.0, January 2004\n\n   1. Definitions.\n\n      \"License\" shall mean the terms and conditions for use,"
            " reproduction,\n      and distribution as defined by Sections 1 through 9 of this document.\n",
            ["Apache-2.0"],
        ),
        ("This library is free software; " + " ".join(licences.SENTENCES[s] for s in ("lgpl-terms", "version-2.1-or-later")), ["LGPL-2.1-or-later"]),
        ("The mitten was released under the mittens licence.", []),
    ]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.licences(rows).collect()}
    assert [(cases[i][0], got[i]) for i in got] == [(cases[i][0], cases[i][1]) for i in got]


def test_every_licence_rule_holds_for_its_own_text(spark):
    rows = [(i, "Some text.\n" + " ".join(licences.SENTENCES[s] for s in rule) + "\nMore.") for i, (_, rule) in enumerate(licences.RULES)]
    got = {r.doc_id: r.licences for r in licences.licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: [name] for i, (name, _) in enumerate(licences.RULES)}


def test_mix_comes_near_its_targets(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 17).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 7 == 0, "b").when(F.col("id") % 11 > 0, "c").alias("source"),
    )
    got = source_mix.mixed(docs).collect()
    assert got and sorted(got) == sorted(source_mix.mixed(docs).collect())
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in got)
    for size, target in {(r.source_size, r.target) for r in got}:
        assert target <= 2 * size and abs(sum(r.taken for r in got if r.source_size == size) - target) <= 17
    assert sum({r.source_size: r.target for r in got}.values()) == pytest.approx(1.5 * sum(r["size"] for r in got))


def _lines_alike_in_a_common_phrase_only():
    """Made-up lines, each with a copy edited in every third word after the phrase that all of them share."""
    r = random.Random(9)
    phrase = "share this with all of your friends and family today"
    own = [[f"x{r.randrange(10**6)}" for _ in range(10)] for _ in range(100)]
    edited = [[f"y{r.randrange(10**6)}" if at % 3 == 0 else x for at, x in enumerate(w)] for w in own]
    return [(i, f"{phrase} {' '.join(w)}") for i, w in enumerate(own + edited)]


def test_the_mix_does_not_depend_on_how_its_input_is_split(spark, docs):
    rows = docs.unionByName(docs.where("doc_id < 5"))
    first, second = (sorted(map(str, source_mix.mixed(rows.repartition(n, by)).collect())) for n, by in ((2, "text"), (7, "doc_id")))
    assert first == second


def test_archives_come_back_whole(spark, tmp_path):
    rows = [(3, "http://a.example/ x", "<p>é\r\n\r\nWARC/1.1\r\n"), (1, None, "same"), (2, "http://b.example", "same"), (4, "u", None), (5, "u", "")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/archives")
    got = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/archives").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("response", None), 5: ("revisit", 4)
    }
    for k, _, html in rows:
        payload = (html or "").encode()
        assert got[k].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[k].payload_bytes == len(payload) and (got[k].refers_to or bytes(got[k].payload) == payload)


def test_each_archived_record_is_a_gzip_member(spark, tmp_path):
    rows = [(1, "long " * (7 << 19)), (2, "a"), (3, "b"), (None, "a"), (None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'u' AS url", "1 AS record")
    warc.write_archives(pages, f"{tmp_path}/archives")
    records = 0
    for file in (tmp_path / "archives").glob("part-*"):
        left = file.read_bytes()
        while left:
            member = zlib.decompressobj(wbits=31)
            plain = member.decompress(left)
            assert not plain or plain.startswith(b"WARC/1.1\r\n") and plain.endswith(b"\r\n\r\n")
            records, left = records + bool(plain), member.unused_data
    assert records == len(rows)
    got = warc.read_archives(spark, f"{tmp_path}/archives").select("page_id", F.decode("payload", "utf-8"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(str((k, html or "")) for k, html in rows)


def test_archives_of_other_writers_are_read(spark, tmp_path):
    # records made up for this test, in the form that web crawlers write
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>hello</p>"
    made_up = [
        (b"WARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Type: application/warc-fields", b"software: none\r\n"),
        (b"WARC-Type: response\r\nWARC-Record-ID: <urn:uuid:2>\r\nContent-Type: application/http; msgtype=response", page),
        (b"WARC-Type: revisit\r\nWARC-Record-ID: <urn:uuid:3>\r\nWARC-Refers-To: <urn:uuid:2>", b""),
    ]
    records = [b"WARC/1.0\r\n%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (head, len(block), block) for head, block in made_up]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    got = warc.read_archives(spark, str(tmp_path)).select("record_id", "record_type", "refers_to_id", F.decode("payload", "utf-8"))
    assert sorted(map(tuple, got.collect())) == [
        x
        for x in [
            ("urn:uuid:1", "warcinfo", None, "software: none\r\n"),
            ("urn:uuid:2", "response", None, "<p>hello</p>"),
            ("urn:uuid:3", "revisit", "urn:uuid:2", None),
        ]
        for _ in range(2)
    ]


def test_token_counts_match_the_greedy_split():
    r = random.Random(3)
    for _ in range(300):
        pieces = {"".join(r.choice("abcé") for _ in range(r.randint(1, 6))) for _ in range(r.randint(1, 14))}
        match = token_counts.LongestMatch(pieces)
        for _ in range(10):
            text, at, n = "".join(r.choice("abcéx") for _ in range(r.randint(0, 14))), 0, 0
            while at < len(text):
                size = next((k for k in range(6, 0, -1) if text[at : at + k] in pieces and at + k <= len(text)), 0)
                n, at = n + (1 if size else len(text[at].encode())), at + (size or 1)
            assert match.count(text) == n


def test_classifier_tells_held_out_documents_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = quality_classifier.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    held = scored.where("held_out and quality is not null").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert held > 0.97

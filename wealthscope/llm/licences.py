"""Find licences in documents: known sentences first, then their order."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wealthscope.llm.common import documents, let
from wealthscope.llm.licence_rules import NAMES, REPLACES, RULES, SENTENCES

#: Every rule has a sentence with one of these words, so a text without them needs no closer look.
MARKERS = r"(?i)licen[cs]e|permi(?:ssion|tted)|redistribut|warrant|public domain"
#: A sentence ends at its stop, or where a blank line follows.
_STOPS = r"(?<=[.:;!?])[\x20\x09-\x0D]+|\n[\x20\x09\x0D]*\n"
#: Notices also stand on lines of their own, without a stop before them.
_LINES = rf"{_STOPS}|\n"


#: A notice puts a text under a licence by its name.
_NOTICE = (
    r"\b(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the terms (?:and conditions )?of )?(?:the |an? )?("
    + "|".join(sorted(NAMES, key=len, reverse=True))
    + r")\b"
)
#: A tag names licences by their identifiers, as in "MIT OR (Apache-2.0 AND Zlib)".
_TAG = r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9.+-]+\)*)*)"
#: The GNU texts end in a sample notice, which puts nothing under a licence.
_SAMPLE = r"(?s)How to Apply These Terms to Your New (?:Programs|Libraries).*?(?:<https?://www\.gnu\.org/licenses/>|\z)"
_NOTICES = sorted(set(NAMES.values()))
_IDENTIFIERS = [*SENTENCES, *(f"notice {name}" for name in _NOTICES)]


def normal_sentence(text: str) -> str:
    """Lower case with single spaces for everything but ASCII letters and digits, without a leading number."""
    return re.sub(r"^[0-9]{1,2} (?=[a-z])", "", re.sub(r"[^a-z0-9]+", " ", text.lower()).strip())


def _position(sentence: Column) -> Column:
    """Position in _IDENTIFIERS of a normalised sentence, null if it isn't known."""
    known = F.array(*[F.lit(normal_sentence(s)) for s in SENTENCES.values()])
    found = F.when(sentence.isin([normal_sentence(s) for s in SENTENCES.values()]), F.array_position(known, sentence).cast("int"))
    for at, text in enumerate(SENTENCES.values(), 1):
        if "{}" in text:
            parts = [normal_sentence(part) for part in text.split("{}")]
            found = found.when(sentence.startswith(parts[0]) & sentence.rlike("^" + r"\b.*\b".join(parts) + "$"), at)
    places = F.create_map(*[F.lit(x) for name, of in NAMES.items() for x in (name, len(SENTENCES) + 1 + _NOTICES.index(of))])
    return found.when(sentence.contains(" under "), F.try_element_at(places, F.regexp_extract(sentence, _NOTICE, 1)))


def _identifiers(text: Column, ends: str) -> Column:
    """Positions in _IDENTIFIERS of the known sentences of a text, in order.

    A known sentence may have a stop inside, as "v. 2.0" does, where a text is cut too: a
    piece that begins such a sentence is compared together with the next one."""
    cut = [re.split(_STOPS, s) for s in SENTENCES.values()]
    begins = [normal_sentence(pieces[0]) for pieces in cut if len(pieces) > 1]
    normal = lambda s: F.regexp_replace(F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")), "^[0-9]{1,2} (?=[a-z])", "")

    def positions(pieces: Column) -> Column:
        whole = lambda s, i: F.when(s.isin(begins), F.concat_ws(" ", s, F.get(pieces, i + 1))).otherwise(s)
        return F.transform(F.transform(pieces, whole), _position)

    return F.filter(let(F.transform(F.split(text, ends), normal), positions), lambda i: i.isNotNull())


def _tagged(text: Column) -> Column:
    """Licences that identifier tags name; exceptions to them are left out."""
    plain = lambda tag: F.regexp_replace(F.regexp_replace(tag, r"[ \t]+WITH[ \t]+[^ \t]+", ""), r"[()]", "")
    tags = F.regexp_extract_all(text, F.lit(_TAG), F.lit(1))
    return F.flatten(F.transform(tags, lambda tag: F.split(plain(tag), r"[ \t]+(?:AND|OR)[ \t]+")))


def _matching(found: Column) -> Column:
    """Licences named in notices, and those whose rule's sentences come in this order among those found."""
    order = {name: i for i, name in enumerate(SENTENCES, 1)}
    rules = F.array(*[F.struct(F.lit(n).alias("licence"), F.array(*[F.lit(order[s]) for s in r]).alias("ids")) for n, r in RULES])

    def holds(rule: Column) -> Column:
        reached = F.aggregate(found, F.lit(0), lambda k, i: F.when(F.get(rule["ids"], k) == i, k + 1).otherwise(k))
        return reached == F.size(rule["ids"])

    named = F.transform(F.filter(found, lambda i: i > len(SENTENCES)), lambda i: F.get(F.array(*map(F.lit, _NOTICES)), i - len(SENTENCES) - 1))
    return F.when(F.size(found) > 0, F.concat(named, F.transform(F.filter(rules, holds), lambda r: r["licence"]))).otherwise(F.array().cast("array<string>"))


def licences(docs: DataFrame) -> DataFrame:
    """Licences named or granted in each document.

    Returns per document ``doc_id``, ``licences`` (SPDX identifiers, sorted, each
    once), ``sentences`` (identifiers of the licence sentences found, in order) and
    ``licensed``.  Case, punctuation and line breaks inside a sentence do not matter.
    Licences come from known texts, from notices that name one ("released under the
    MIT License") and from SPDX tags, which are taken as written.
    Both lists are empty for a null or empty text.  Other columns are ignored.
    """
    text = F.when(F.col("text").rlike(MARKERS), F.regexp_replace("text", _SAMPLE, "")).otherwise("")
    none = F.array().cast("array<int>")
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        _tagged(F.col("text")).alias("tagged"),
        F.when(F.col("text") != "", _identifiers(F.col("text"), _STOPS)).otherwise(none).alias("flowing"),
        F.when(F.col("text") != "", _identifiers(F.col("text"), _LINES)).otherwise(none).alias("lined"),
    )
    all_found = F.array_sort(F.array_distinct(F.concat("tagged", _matching(F.col("flowing")), _matching(F.col("lined")))))
    for longer, shorter in REPLACES.items():
        all_found = F.when(F.array_contains(all_found, longer), F.array_remove(all_found, shorter)).otherwise(all_found)
    longest = F.when(F.size("lined") > F.size("flowing"), F.col("lined")).otherwise(F.col("flowing"))
    names = F.array(*map(F.lit, _IDENTIFIERS))
    return found.select(
        "doc_id", all_found.alias("licences"), F.transform(longest, lambda i: F.get(names, i - 1)).alias("sentences")
    ).withColumn("licensed", F.size("licences") > 0)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and licence sentences of every document."""
    return licences(documents(spark, folder))

"""Licence notices in texts: exact phrases, and text blocks that contain most of a known notice."""

from __future__ import annotations

import json
import re
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.license_texts import NOTICES

#: Phrases whose words, standing next to each other, name a licence.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LINE_BREAK = r"(?>\r\n|\r|\n)"
#: Sentence ends, and lines that have no words, such as blank ones in a comment. Other line breaks wrap.
BLOCK_ENDS = rf"(?<=[.!?])[\x20\x09\r\n]+|{LINE_BREAK}[^\r\n0-9a-z\x80-\x{{10FFFF}}]*{LINE_BREAK}"
#: The same for the notices' own texts.
NOTICE_ENDS = r"(?<=[.!?])\s+|\n\s*\n"
#: Shorter sentences of a notice name no licence by themselves.
LEAST_WORDS = 5
#: A long block is read in parts that overlap by half: this many words, or more for long notices.
PART_WORDS = 128
#: A larger table of notices is joined by shuffling, not by sending it to every executor.
BROADCAST_BYTES = 16 << 20


def spaced_words(text: Column) -> Column:
    """The text's words, A-Z lower-cased, with one space between two words."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.trim(F.regexp_replace(lower, BETWEEN_WORDS, " "))


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _places(words: Column, phrase: str) -> Column:
    """Count, first and last start word of a phrase, from ``spaced_words``; null if it is absent.

    Cut before each place, every part but the first starts with the phrase, and the spaces in front
    of a place number its first word. The leading dot keeps a first part where the phrase comes first.
    """
    padded = F.concat(F.lit(". "), words, F.lit(" "))
    parts = F.split(padded, f"(?= {phrase} )")
    found = F.struct(
        (F.size(parts) - 1).cast("long").alias("places"),
        _spaces(F.element_at(parts, 1)).alias("first"),
        (_spaces(padded) - _spaces(F.element_at(parts, -1))).alias("last"),
    )
    return F.when(padded.contains(f" {phrase} "), found)


def notice_sentences(notices=NOTICES) -> list[tuple[str, list[str]]]:
    """Each notice's sentences as ``(label, words)``; a notice is known by any one of them."""
    sentences = []
    for label, text in notices:
        for sentence in re.split(NOTICE_ENDS, text.strip()):
            words = re.sub(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ", sentence)
            words = words.translate(str.maketrans(UPPER, LOWER)).split(" ")
            words = [word for word in words if word]
            if len(words) >= LEAST_WORDS:
                sentences.append((label, words))
    return sentences


def frequency_order(words: DataFrame, tokens: set[str]) -> list[str]:
    """``tokens`` from the rarest to the most frequent in all texts; ties by the token.

    ``words`` has a column ``words``. Only the templates' own words are counted, so the result is
    as small as the templates.
    """
    counts = (
        words.select(F.explode(F.split("words", " ")).alias("token"))
        .where(F.col("token").isin(sorted(tokens)))
        .groupBy("token")
        .count()
    )
    seen = {r["token"]: r["count"] for r in counts.collect()}
    return sorted(tokens, key=lambda t: (seen.get(t, 0), t))


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table from values in the plan."""
    contents = json.dumps(rows)
    table = spark.range(1).select(F.inline(F.from_json(F.lit(contents), f"array<struct<{schema}>>")))
    return F.broadcast(table) if len(contents) < BROADCAST_BYTES else table.hint("merge")


def _parts(words: Column, spans: list[int]) -> Column:
    """What notices are compared with: the block whole, and in overlapping parts if it is long.

    A notice with a ``span`` from ``low`` to ``high`` is compared with a part. Each block is whole
    for notices whose span it doesn't exceed, and in parts of ``span`` words for the others.
    """
    def part(words: Column, low: Column, high: Column) -> Column:
        return F.struct(F.array_distinct(words).alias("words"), low.cast("int").alias("low"), high.cast("int").alias("high"))

    def part_from(span: int):
        # Takes the start only: Spark would give a second parameter the start's number.
        return lambda start: part(F.slice(words, start, span), F.lit(span), F.lit(span))

    size = F.size(words)
    none = F.array().cast("array<struct<words:array<string>,low:int,high:int>>")
    parts = [F.when(size <= spans[-1], F.array(part(words, size, F.lit(spans[-1])))).otherwise(none)]
    for span in spans:
        starts = F.sequence(F.lit(1), size - span // 2, F.lit(span // 2))
        parts.append(F.when(size > span, F.transform(starts, part_from(span))).otherwise(none))
    return F.concat(*parts)


def contained_notices(rows: DataFrame, notices=NOTICES, threshold: float = 0.8) -> DataFrame:
    """``label`` and ``score`` of every notice that some block of a text mostly contains.

    ``rows`` has a column ``text``; its other columns are kept. A block is a sentence, or what stands
    between blank lines, however its lines are wrapped or marked as comments; ``score`` is the share
    of a notice sentence's distinct words in it, at least ``threshold``.

    Blocks and notices are joined by their words. With all notice words in one order, rare ones
    first, a block that reaches the threshold must share one of the sentence's first few words
    (prefix filter) and be long enough (length filter). From the first shared word on, both sides must
    have enough words left (positional filter). What passes is counted in full, so nothing is missed.
    """
    spark = rows.sparkSession
    sentences = notice_sentences(notices)
    order = frequency_order(
        rows.select(spaced_words(F.col("text")).alias("words")), {w for _, words in sentences for w in words}
    )
    place = {word: i for i, word in enumerate(order)}
    known, prefixes, spans = [], [], {PART_WORDS}
    for number, (label, words) in enumerate(sentences):
        ranked = sorted(set(words), key=place.__getitem__)
        least, span = ceil(threshold * len(ranked)), PART_WORDS
        while span < 2 * len(words):
            span *= 2
        spans.add(span)
        known.append({"notice": number, "label": label, "ranked": ranked, "least": least})
        prefixes += [
            {"token": word, "notice": number, "least_words": least, "span": span}
            for word in ranked[:len(ranked) - least + 1]
        ]
    if not known:
        return rows.drop("text").select("*", F.lit("").alias("label"), F.lit(0.0).alias("score")).limit(0)
    known = _table(spark, known, "notice:int,label:string,ranked:array<string>,least:int")
    prefixes = _table(spark, prefixes, "token:string,notice:int,least_words:int,span:int")

    others = [c for c in rows.columns if c != "text"]
    lower = F.translate(F.coalesce(F.col("text"), F.lit("")), UPPER, LOWER)
    parts = (
        rows.select(*others, F.explode(F.split(lower, BLOCK_ENDS)).alias("block"))
        .select(*others, F.split(spaced_words(F.col("block")), " ").alias("block"))
        .select(*others, F.inline(_parts(F.col("block"), sorted(spans))))
    )
    candidates = (
        parts.select("*", F.explode("words").alias("token"))
        .join(prefixes, "token")
        .where(F.col("span").between(F.col("low"), F.col("high")) & (F.size("words") >= F.col("least_words")))
        .join(known, "notice")
        .withColumn("own", F.array_intersect(F.array(*map(F.lit, order)), "words"))
    )
    left = F.least(
        F.size("ranked") - F.array_position("ranked", F.col("token")),
        F.size("own") - F.array_position("own", F.col("token")),
    )
    return (
        candidates.withColumn("shared", F.array_intersect("ranked", "words"))
        .where((F.get("shared", F.lit(0)) == F.col("token")) & (left + 1 >= F.col("least")))
        .where(F.size("shared") >= F.col("least"))
        .select(*others, "label", (F.size("shared") / F.size("ranked")).alias("score"))
    )


def license_labels(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    phrases=PHRASES, notices=NOTICES, threshold: float = 0.8,
) -> DataFrame:
    """Per row: its licences by phrase (``base_labels``) and by phrase or notice (``labels``).

    ``n_words`` counts the text's words and ``n_base`` the places of all phrases; ``first_word`` and
    ``last_word`` are the smallest and largest word number at which one starts, or null. ``score`` is
    1 for a phrase, else the largest share of a notice's words in one block, or 0. Labels are distinct,
    sorted and joined by commas; without any they are empty strings. A null text is an empty one.
    Rows that repeat an id are judged by their own texts.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.md5(text_col).alias("digest"))
    noticed = (
        contained_notices(rows, notices, threshold)
        .groupBy("doc_id", "digest")
        .agg(F.collect_set("label").alias("noticed"), F.max("score").alias("notice_score"))
        .withColumnsRenamed({"doc_id": "noticed_id", "digest": "noticed_digest"})
    )
    found = rows.select("doc_id", "digest", spaced_words(F.col("text")).alias("words")).select(
        "doc_id", "digest", "words",
        *[_places(F.col("words"), phrase).alias(f"p{i}") for i, (phrase, _) in enumerate(phrases)],
    )
    places = [F.col(f"p{i}") for i in range(len(phrases))]
    base = F.array_compact(F.array(*[F.when(p.isNotNull(), F.lit(label)) for p, (_, label) in zip(places, phrases)]))
    judged = found.select(
        "doc_id", "digest",
        F.when(F.col("words") == "", 0).otherwise(_spaces(F.col("words")) + 1).cast("long").alias("n_words"),
        sum((F.coalesce(p["places"], F.lit(0)) for p in places), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(F.array(*[p["first"] for p in places])).alias("first_word"),
        F.array_max(F.array(*[p["last"] for p in places])).alias("last_word"),
        F.array_distinct(base).alias("base"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("noticed_id")) & F.col("digest").eqNullSafe(F.col("noticed_digest"))
    labels = F.array_union("base", F.coalesce("noticed", F.array().cast("array<string>")))
    return judged.join(noticed, same, "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("notice_score", F.lit(0.0))).alias("score"),
    )

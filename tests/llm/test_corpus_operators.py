"""Corpus operators against plain versions over made-up documents, odd rows included."""

import hashlib
import os
import random
import re
import statistics
import sys
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from faregrid.llm import (
    byte_bpe, exact_dedup, language_id, license_scan, order_minhash, packing, simhash, suffix_dedup,
    token_counts, tokens, url_filter,
)
from faregrid.llm.tokens import WordEncoder, tokenizer_file

sys.path.insert(0, os.path.dirname(__file__))

from made_up_documents import TEXTS, docs

__all__ = ["docs"]
PLAIN = [(i, t or "") for i, t in TEXTS]


def test_exact_duplicates_compare_texts_behind_equal_hashes(docs):
    clean = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t)) for i, t in PLAIN]
    sizes = Counter(t for _, t in clean)
    expected = Counter((i, min((j for j, u in clean if u == t and j), default=None), sizes[t]) for i, t in clean)
    for content_hash in (F.md5, lambda text: F.substring(text, 1, 1)):
        got = exact_dedup.exact_duplicates(docs, content_hash=content_hash).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == expected
    assert exact_dedup.without_exact_duplicates(docs).count() == len(sizes)
    assert exact_dedup.without_exact_duplicates(docs).columns == docs.columns


def test_near_duplicate_groups_equal_all_pairs(docs):
    prints = [(i, simhash.fingerprint(t.encode())) for i, t in PLAIN]
    group = {p: {p} for _, p in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[a]:
                    group[p] = group[a]
    expected = Counter((i, min((j for j, q in prints if q in group[p] and j), default=None)) for i, p in prints)
    got = simhash.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == expected


def test_rows_per_block_key_are_never_broadcast(spark, tmp_path):
    many = spark.range(2000).select(F.xxhash64("id").alias("fingerprint"))
    many.write.parquet(f"{tmp_path}/prints")  # judged by such a small file, all rows would be broadcast
    links = simhash.linked_pairs(spark.read.parquet(f"{tmp_path}/prints"))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_any_three_differing_bits_leave_a_block_key_equal():
    keys = simhash.block_keys(3)
    for bits in ((0, 1, 2), (0, 20, 40), (12, 13, 63), (5, 33, 62)):
        changed = sum(1 << b for b in bits)
        assert any(not changed & (k & (1 << 64) - 1) for k in keys)


def test_byte_pairs_equal_the_library(spark, docs):
    import tiktoken

    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    # Made-up words: random letters, repeated pairs, and letters and numbers new to Unicode.
    draw = random.Random(2)
    odd = ["".join(draw.choices(letters, k=draw.randint(2, 40))) for letters in ("ab", "etaoin shr", "\u00e4\u4e2d\u6587z!") for _ in range(60)]
    odd += ["\U00031350y \U000323AFz", "a\U0001E4F01", "!\u0870! ?\U000116D0", "x" * 700]
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(None, t) for t in odd], "doc_id long, text string"))
    got = Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in byte_bpe.token_ids(table).collect())
    assert got == Counter((i, tuple(library.encode_ordinary(t)), t.encode()) for i, t in [*PLAIN, *((None, t) for t in odd)])


@pytest.mark.parametrize("size", [400, 250])
def test_repeated_passages_equal_brute_force(docs, size):
    windows = Counter(t.encode()[k:k + size] for _, t in PLAIN for k in range(len(t.encode()) - size + 1))
    expected = Counter()
    for i, text in PLAIN:
        data = text.encode()
        gone = set()
        for k in range(len(data) - size + 1):
            if windows[data[k:k + size]] > 1:
                gone.update(range(k, k + size))
        expected[i, bytes(b for k, b in enumerate(data) if k not in gone)] += 1
    got = suffix_dedup.without_repeats(docs, window=size).select("doc_id", "repeats.kept").collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in got) == expected


def test_pipeline_cuts_passages_of_51_words(spark):
    # Made-up words: a shared passage of 51 words, shorter than 400 bytes, between texts of their own.
    shared = " ".join(f"w{i * 37 % 1000:03}x" for i in range(51))
    own = [" ".join(f"{name}{i}" for i in range(80)) for name in ("one", "two", "three", "four")]
    rows = [(1, f"{own[0]}. {shared} {own[1]}", 0), (2, f"{own[2]}; {shared} {own[3]}", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {1: f"{own[0]}.{own[1]}", 2: f"{own[2]};{own[3]}"}


def test_words_in_use_are_learnt_once(monkeypatch):
    monkeypatch.setattr(tokens, "WORDS_KEPT", 20)
    learnt = []
    words = tokens.Remembered(lambda new: [learnt.append(w) or w for w in new])
    for i in range(100):
        assert words.join([b"often", b"%d" % i, b"often"]) == b"often%doften" % i
    assert learnt.count(b"often") == 1 and len(words.known) + len(words.older) <= 24


def test_byte_pairs_split_every_character_like_the_library():
    import tiktoken

    contents = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    pairs = byte_bpe.BytePairCodec(byte_bpe.read_ranks(contents))
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=pairs.ranks, special_tokens={})
    # Beside a letter, a number and a sign: the last byte of some characters would merge with "a".
    for first in range(0, 0x110000, 64):
        near = "".join(f"a{c}a1{c}1!{c}! {c} " for c in map(chr, range(first, first + 64)) if not "\ud800" <= c <= "\udfff")
        assert np.frombuffer(pairs.encode(near), np.int32).tolist() == library.encode_ordinary(near)


def test_byte_pairs_merge_long_words_quickly():
    import tiktoken

    pairs = byte_bpe.BytePairCodec(byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    library = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=pairs.ranks, special_tokens={})
    word = "".join(random.Random(3).choices("etaoinshr", k=100_000))  # made up; quadratic work would take hours
    assert pairs.merge(word.encode()) == library.encode_ordinary(word)


def test_packing_is_whole_and_best_fit(docs):
    encoder, capacity = WordEncoder(tokenizer_file("word_bpe_49k.json")), 64
    whole = [len(encoder.encode(t.encode())) // 4 + 1 for _, t in PLAIN]
    rows = packing.packed(docs, capacity=capacity).collect()
    assert sum(r.length for r in rows) == sum(whole)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    room = []
    for length in sorted((r.length for r in rows), reverse=True):
        fits = [x for x in room if x >= length]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else capacity) - length)
    assert len(ends) == len(room) and max(ends.values()) <= capacity


def test_totals_by_limit(spark):
    lengths = [0, 3, 3, 7, 2000, 5000]
    rows = token_counts.totals_by_limit(spark.createDataFrame([(n,) for n in lengths], "length long")).collect()
    assert {r.length: r.tokens_at_limit for r in rows} == {c: sum(min(n, c) for n in lengths) for c in lengths}
    assert {r.length: r.documents_from for r in rows} == {c: sum(n >= c for n in lengths) for c in lengths}


def test_languages_of_held_out_documents(spark):
    tables = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    found = language_id.languages(tables).join(tables.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


def test_texts_without_letters_have_no_language(docs):
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.languages(docs).collect()}
    assert got[4] == got[5] == got[12] == ("und", 0.0) and got[7][0] == "en"


#: Openings of well-known licence notices, as they stand in source files.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
           "including without limitation the rights to use, copy and modify.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met:",
    "gpl-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "General Public License as published by the Free Software Foundation, either version 3 of the "
             "License, or (at your option) any later version.",
}


def test_wrapped_licence_notices(spark):
    rows = []
    for label, notice in NOTICES.items():
        for width in (70, 75, 80):
            for mark, end in (("", "\n"), (" * ", "\r\n"), ("# ", "\r"), ("// ", "\n")):
                lines = ["Copyright the authors", "", *textwrap.wrap(notice, width - len(mark)), "", "import os"]
                rows.append((label, end.join(mark + line for line in lines)))
    got = license_scan.license_labels(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(got) == len(rows) and all(r.labels == r.doc_id for r in got)


def test_blank_lines_part_licence_blocks(spark):
    # Made-up text: the notice's words are spread over paragraphs that have nothing to do with each other.
    for gap in ("\n\n", "\r\n\r\n", "\n#\n"):
        text = gap.join(("Redistribution and use in source", "binary forms with or without", "modification are permitted",
                         "provided that the following", "conditions are met"))
        row = license_scan.license_labels(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
        assert row.labels == ""


def test_edited_copies_follow_descending_ids(docs):
    got = order_minhash.fingerprints_with_edits(docs).collect()
    order = sorted(PLAIN, key=lambda r: (-(r[0] or -1), hashlib.md5(r[1].encode()).hexdigest()))
    expected = Counter()
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        expected[i, len(text), hashlib.sha256(order_minhash.edited(text, after).encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == expected
    assert order_minhash.likeness(*map(order_minhash.signature, ("same text", "same text"))) == 1


@pytest.mark.parametrize("size, spread", [(15, 0.065), (40, 0.065), (200, 0.065)])
def test_likeness_of_short_texts_is_steady(size, spread):
    # Made-up letters: the last third of each text is replaced.
    draw = random.Random(5)
    found = []
    for _ in range(400):
        text, other = ("".join(draw.choices("abcdefghijklmnopqrstuvwxyz  ", k=size)) for _ in range(2))
        found.append(order_minhash.likeness(*map(order_minhash.signature, (text, order_minhash.edited(text, other)))))
    assert statistics.stdev(found) < spread


def test_signatures_equal_a_plain_version():
    text = "a text with some words, and some words again, and some words again"
    codes = [int(c) for c in order_minhash.numbered_pieces(text)]
    wide = 1 << 64

    def mix(x):
        x = (x ^ (x >> 31)) * int(order_minhash._FACTOR) % wide
        return x ^ (x >> 29)

    expected = []
    for sketch, factor in enumerate(map(int, order_minhash.FACTORS)):
        smallest = sorted(range(len(codes)), key=lambda i: (codes[i] >> 32) * factor % (1 << 32))[:order_minhash.TUPLE]
        for place in sorted(smallest):
            sketch = mix((sketch * int(order_minhash._FACTOR) + codes[place]) % wide)
        expected.append(sketch >> 32)
    assert order_minhash.signature(text).tolist() == expected


@pytest.mark.parametrize("text, base, labels", [
    ("Released under the MIT License.", "mit", "mit"),
    ("This work is licensed under GNU General Public License, version 3.", "", "gpl-3"),
    ("cc by-nc cc BY nc", "cc-by-nc", "cc-by-nc"), ("under the permit", "", ""), (None, "", ""),
])
def test_licences(spark, text, base, labels):
    row = license_scan.license_labels(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.base_labels, row.labels) == (base, labels)


def plain_licences(text, notices, threshold=0.8):
    """All columns of a text without long blocks, found by comparing every block with every notice."""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places, base, labels, score = [], set(), set(), 0.0
    for phrase, label in license_scan.PHRASES:
        phrase = phrase.split()
        found = [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
        places += found
        base |= {label} if found else set()
    for block in re.split(r"(?<=[.!?])\s+|\n[^\n0-9a-z\x80-\U0010FFFF]*\n", lower):
        block = set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", block))
        for label, sentence in license_scan.notice_sentences(notices):
            share = len(block & set(sentence)) / len(set(sentence))
            if share >= threshold:
                labels.add(label)
                score = max(score, share)
    return (
        len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
        ",".join(sorted(base | labels)), 1.0 if base else score,
    )


def test_licence_columns_equal_a_plain_version(spark):
    # Made-up documents: notices with some words left out or replaced, between other sentences.
    draw = random.Random(3)
    texts = [None, "", "under the MIT license under the MIT license", "Cc by NC. Apache License, version 2!"]
    for _ in range(150):
        _, notice = draw.choice(license_scan.NOTICES)
        lost = draw.choice((0, 0.1, 0.2, 0.3))
        words = [draw.choice(("", "other")) if draw.random() < lost else w for w in notice.split(" ")]
        texts.append(f"Some words stand here. {' '.join(words)}\n\nThe license of the software is free to use.")
    table = spark.createDataFrame(list(enumerate(texts)) + [(None, texts[9]), (9, texts[9])], "doc_id long, text string")
    got = Counter(tuple(r) for r in license_scan.license_labels(table).collect())
    plain = [(i, *plain_licences(t, license_scan.NOTICES)) for i, t in enumerate(texts)]
    assert got == Counter([*plain, (None, *plain[9][1:]), plain[9]])


def test_long_notices_in_long_blocks(spark):
    # Made-up notice of 1,000 words without a sentence end, alone and within a longer text.
    notice = " ".join(f"term{i * 7919 % 1000}" for i in range(1000))
    around = " ".join(f"word{i}" for i in range(3000))
    texts = [(1, notice), (2, f"{around} {notice} {around}"), (3, around), (4, notice[:len(notice) // 2])]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    got = license_scan.license_labels(table, notices=[("own", notice), ("mit", "Released under the MIT License")])
    assert {r.doc_id: r.labels for r in got.collect()} == {1: "own", 2: "own", 3: "", 4: ""}


def test_url_rules_and_trust(spark):
    # Made-up hosts: one links to a blocked host, one is linked from an allowed host.
    pages = spark.createDataFrame([
        (1, "http://good.org/a", '<a href="http://friend.net/">x</a>'), (2, "http://bad.com/de/1", ""),
        (3, "http://linker.net/x", '<a href="//bad.com/de/1">x</a>'), (4, "HTTP://Friend.NET/x?y", None),
        (5, None, None), (6, "no scheme", ""), (7, "http://www.example.org/en/12#a", ""), (8, "http://a.org", ""),
    ], "page_id int, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got == {
        1: ("good.org", "/a", "org/", "allow"), 2: ("bad.com", "/de/1", "com/de/", "block"),
        3: ("linker.net", "/x", None, "block"), 4: ("friend.net", "/x", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("www.example.org", "/en/12", "example.org/en/1", "block"), 8: ("a.org", "", None, "allow"),
    }


def test_distrust_reaches_hosts_many_links_away(spark):
    # Made-up hosts: each links only to the next, and the last one is blocked.
    hosts = [f"h{i}.net" for i in range(13)] + ["bad.com/de"]
    pages = [(i, f"http://{a}/", f'<a href="http://{b}/">x</a>') for i, (a, b) in enumerate(zip(hosts, hosts[1:]))]
    pages.append((13, "http://bad.com/de/1", ""))
    got = url_filter.judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    assert len(got) == 14 and {(r.verdict, r.trust) for r in got} == {("block", 0.0)}


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_duplicates, exact_dedup.without_exact_duplicates, simhash.near_duplicate_groups,
    suffix_dedup.documents_without_repeats, packing.packed, order_minhash.fingerprints_with_edits,
    language_id.languages, license_scan.license_labels, byte_bpe.token_ids,
])
def test_empty_tables_give_no_rows(docs, operator):
    assert operator(docs.limit(0)).collect() == []

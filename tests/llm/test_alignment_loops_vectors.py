"""Token alignment, periodic runs and near-duplicate embeddings against plain versions."""

import os
import sys
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from faregrid.llm import alignment, embedding_dedup, periodic_runs

sys.path.insert(0, os.path.dirname(__file__))

from made_up_documents import TEXTS, docs

__all__ = ["docs"]
PLAIN = [(i, t or "") for i, t in TEXTS]


def plain_runs(words):
    """Every run by trying all periods at all places."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - q:
            end = at
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            part = words[at:end + q]
            smallest = all(part[p:] != part[:-p] for p in range(1, q))
            if end > at and len(part) >= max(6, 4 * q) and smallest:
                found.append((at, len(part), q))
            at = max(end, at + 1)
    return sorted(found)


def plain_collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_a_plain_search(spark):
    rng = np.random.default_rng(7)
    texts = [None, "", " \n ", "a " * 50, "x y " * 9 + "x z z z z z z z", "a b c d e f"]
    for _ in range(60):
        words = rng.integers(0, rng.integers(2, 6), rng.integers(10, 120)).tolist()
        at = int(rng.integers(0, len(words)))
        period = 1 + (len(words) - at) // int(rng.integers(3, 9))
        texts.append(" ".join(f"w{words[at + (i - at) % period] if i > at else words[i]}" for i in range(len(words))))
    rows = spark.createDataFrame(list(enumerate(texts)) + [(3, texts[3]), (None, "no id")], "doc_id long, text string")
    rows = rows.withColumn("words", F.lit(1)).withColumn("_row", F.lit("x"))
    expected = Counter()
    for r in rows.collect():
        words = (r.text or "").split()
        runs = plain_runs(words)
        expected[r.doc_id, tuple(runs), plain_collapsed(words, runs)] += 1
    for tile in (1 << 18, 40):
        got = periodic_runs.periodic_runs(rows, tile_words=tile).collect()
        assert Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in got) == expected
    assert periodic_runs.periodic_runs(rows.limit(0)).count() == 0


def test_long_loops_need_no_quadratic_time():
    for words, period in (([b"a"] * 300_000, 1), ([b"%d" % (i % 70_001) for i in range(300_000)], 70_001)):
        found = periodic_runs.merged(np.array(periodic_runs.fragments_of([words])[0]))
        assert found.tolist() == [[period, 0, len(words) - period]]


def test_alignment_equals_overlaps_of_whole_texts(spark, docs):
    odd = [(20, "two  spaces \n and <|endoftext|> <s> "), (21, " "), (22, "a▁b"), (23, "\x1c \x85 x")]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    known = alignment.aligner(
        alignment.tokenizer_file("byte_bpe_50k.json"),
        open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read(),
    )
    plain, total = [], Counter()
    for i, text in PLAIN + odd:
        a = known.first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = known.second.encode(text) if text else []
        a_bytes, b_bytes = [known.first_bytes[t] for t in a], [known.second_bytes[t] for t in b]
        if b"".join(b_bytes) != (" " + text).encode():
            a = b = a_bytes = b_bytes = []
        a_ends, b_ends = np.cumsum([0, *map(len, a_bytes)]), np.cumsum([0, *map(len, b_bytes)])
        links = [
            (a[x], b[y]) for x in range(len(a)) for y in range(len(b))
            if max(a_ends[x], b_ends[y]) < min(a_ends[x + 1], b_ends[y + 1])
        ]
        groups = []
        cuts = sorted(set(a_ends.tolist()) & set(b_ends.tolist()))
        for start, end in zip(cuts, cuts[1:]):
            sides = (
                ",".join(str(t) for t, e in zip(ids, ends[1:]) if start < e <= end)
                for ids, ends in ((a, a_ends), (b, b_ends))
            )
            groups.append("|".join(sides))
        total.update(links)
        plain.append((i, ";".join(groups) or None, len(a), len(b), len(groups), links))
    highest = defaultdict(int)
    for (_, b), n in total.items():
        highest[b] = max(highest[b], n)
    expected = Counter(
        (*row, len(links), sum(total[x] == highest[x[1]] for x in links), sum(total[x] for x in links))
        for *row, links in plain
    )
    got = alignment.link_strength(alignment.aligned_tokens(table)).collect()
    assert Counter(map(tuple, got)) == expected
    assert alignment.link_strength(alignment.aligned_tokens(table.limit(0))).count() == 0


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = []
    for group in range(60):
        centre = rng.normal(size=16)
        for _ in range(rng.integers(1, 9)):
            rows.append((len(rows), (centre + rng.normal(size=16) * 0.1).tolist(), int(group % 3)))
    copy = rows[0][1]
    rows += [(900, copy, 0), (901, copy, 0), (901, copy, 0), (902, copy, None), (903, None, 0), (904, [0.0] * 16, 0)]
    rows += [(905, [float("nan")] * 16, 0), (906, [None] * 16, 0), (907, [], 0), (None, copy, 0), (908, copy[:5], 0)]
    rows += [(909, [x * 1e30 for x in copy], 0), (910, [x * 2 for x in copy[:5]], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit("x"))
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]

    def direction(row):
        v = np.array([np.nan if x is None else x for x in row[1] or []], dtype=float)
        if row[2] is None or not len(v) or not np.isfinite(v).all() or not v.any():
            return None
        return v / np.linalg.norm(v)

    units = [direction(r) for r in rows]
    near = [
        [j for j in range(len(rows)) if j != i and units[i] is not None and units[j] is not None
         and rows[i][2] == rows[j][2] and len(units[i]) == len(units[j]) and units[i] @ units[j] >= 0.98]
        for i in range(len(rows))
    ]
    expected = Counter()
    for i, row in enumerate(rows):
        reached, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - reached
            reached |= new
            todo += new
        first = min((rows[j][0] for j in reached if rows[j][0] is not None), default=None)
        expected[row[0], len(near[i]), first, row[0] is not None and row[0] == first] += 1
    got = embedding_dedup.near_duplicate_vectors(table).collect()
    assert Counter(map(tuple, got)) == expected
    parts, embedding_dedup.PART = embedding_dedup.PART, 4
    try:
        got = embedding_dedup.near_duplicate_vectors(table).collect()
    finally:
        embedding_dedup.PART = parts
    assert Counter(map(tuple, got)) == expected
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0

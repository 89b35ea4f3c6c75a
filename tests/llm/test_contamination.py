"""Benchmark passages against a direct search of every window.  All texts are made up."""

from __future__ import annotations

import random
import re

from tablefit.llm import contamination


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, items, size=10):
    out = {}
    for i, text in docs:
        own, hit, names = words(text), set(), set()
        for name, item in items:
            item = words(item)
            n = min(size, len(item))
            for k in range(len(item) - n + 1) if n else ():
                for a in range(len(own) - n + 1):
                    if own[a:a + n] == item[k:k + n]:
                        hit.update(range(a, a + n))
                        names |= {name} - {None}
        out[i] = len(own), len(hit), sorted(names)
    return out


def test_matches_direct_search(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(30)] + ["É", "the", "The", "a", "x-y"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [("10", text(25)), ("2", text(12)), ("3", "w1 W2"), ("4", None), ("5", " ... "), (None, text(14)), ("2", text(11)), ("7", "zz")]
    docs = [(1, None), (2, ""), (3, "w1, w2! w1"), (4, "..."), (5, "zz")]
    for i in range(6, 60):
        own = text(rng.randrange(0, 60)).split()
        item = (rng.choice(items)[1] or "").split()
        cut = rng.randrange(5)
        docs.append((i, ", ".join(own[:9] + item[cut:cut + rng.randrange(8, 20)] + own[9:])))
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, items int").repartition(3)
    bench = spark.createDataFrame(items, "item_id string, text string")
    for limit in (contamination.ITEM_BYTES, 60):
        monkeypatch.setattr(contamination, "ITEM_BYTES", limit)
        got = {r.doc_id: (r.n_words, sum((x & 0xFFFFFFFF) - (x >> 32) for x in r.runs), r.items)
               for r in contamination.find_contamination(frame, bench).collect()}
        assert got == expected(docs, items)
    assert {tuple(r.items) for r in contamination.find_contamination(frame, bench.limit(0)).collect()} == {()}
    assert contamination.find_contamination(frame.limit(0), bench).count() == 0

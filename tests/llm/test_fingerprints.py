"""Winnowed fingerprints against a direct search of every window.  All texts are made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tablefit.llm.fingerprints import document_fingerprints, likeness, winnowed, written


def brute(words, hashes, window):
    """Places of the smallest key of every window, the last one of equals."""
    keys = [h >> 30 for h in hashes]
    places = []
    for i in range(max(1, len(keys) - window + 1)):
        own = keys[i:i + window]
        at = i + max(j for j, k in enumerate(own) if k == min(own))
        if not places or places[-1] != at:
            places.append(at)
    return places


@pytest.mark.parametrize("gram,window", [(5, 8), (3, 5), (1, 1), (2, 13)])
def test_marks_are_the_last_least_hash_of_every_window(spark, gram, window):
    rng = random.Random(gram)
    texts = ["", "one", "one two three", "a " * 40, *[" ".join(rng.choice("abcdef") for _ in range(n)) for n in (5, 12, 60, 300)]]
    rows = [(i, " ".join(t.split()[a:a + gram]), a) for i, t in enumerate(texts) for a in range(max(1, len(t.split()) - gram + 1))]
    hashes = {}
    for r in spark.createDataFrame(rows, "id long, gram string, at long").select(
            "id", "at", F.xxhash64(F.split("gram", " ")).alias("h")).collect():
        hashes.setdefault(r.id, {})[r.at] = r.h
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in document_fingerprints(docs, gram=gram, window=window).collect():
        words = texts[r.doc_id].split()
        own = [hashes[r.doc_id][a] for a in range(max(1, len(words) - gram + 1))]
        want = brute(words, own, window) if words else []
        assert [(m.position, m.hash) for m in r.fingerprint] == [(p, own[p]) for p in want]


def test_shared_passages_leave_a_shared_mark(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(10**6)}"
    pairs = []
    for i in range(40):
        passage = [word() for _ in range(12)]
        one, other = ([word() for _ in range(rng.randrange(50))] + passage + [word() for _ in range(rng.randrange(50))]
                      for _ in range(2))
        pairs.append((i, " ".join(one), "  ".join(other), " ".join(word() for _ in range(60))))
    frame = spark.createDataFrame(pairs, "id long, a string, b string, c string")
    a, b, c = (winnowed(F.col(x)) for x in "abc")
    for r in frame.select(likeness(a, b).alias("near"), likeness(a, a).alias("same"), likeness(a, c).alias("far")).collect():
        assert r.near > 0 and r.same == 1 and r.far == 0


def test_odd_texts(spark):
    long = " ".join(f"w{i % 977}" for i in range(300_000))
    unspaced = "".join(chr(0x4E00 + i * 37 % 500) for i in range(200))
    rows = [(None, None), (1, " \n\t"), (2, "once"), (2, "once"), (3, long), (4, unspaced), (5, "x y " + unspaced)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit(0))
    got = document_fingerprints(docs).select("doc_id", "fingerprint", written(F.col("fingerprint")).alias("s")).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == 7 and by_id[None].fingerprint == [] and by_id[1].s == ""
    assert len(by_id[2].fingerprint) == 1 and re.fullmatch(r"0:[0-9a-f]+", by_id[2].s)
    assert by_id[3].fingerprint[-1].position > 299_000
    assert len({m.hash for m in by_id[4].fingerprint} & {m.hash for m in by_id[5].fingerprint}) > 20
    assert document_fingerprints(docs.limit(0)).count() == 0

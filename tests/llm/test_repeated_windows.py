"""Repeated word windows against a direct search over all windows.  All texts are made up."""

from __future__ import annotations

import random

import pytest

from tablefit.llm import segments
from tablefit.llm.repeated_windows import remove_repeated_windows, window_search
from tests.llm.buckets import largest_bucket

SCHEMA = "doc_id long, text string, version string, bucket int"


def expected(rows, window):
    words = {i: (t or "").split() for i, t in rows}
    first = {}
    for i, own in sorted(words.items()):
        for k in range(len(own) - window + 1):
            first.setdefault(tuple(own[k:k + window]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k:k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = (" ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone))
    return out


def made_up_rows(seed):
    rng = random.Random(seed)
    passage = [f"p{k}" for k in range(40)]
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "short text"), (5, " ".join(passage))]
    for i in range(6, 80):
        own = [rng.choice(["a", "bb", "é", "the", f"w{rng.randrange(500)}"]) for _ in range(rng.randrange(0, 90))]
        if i % 3 == 0:
            cut = rng.randrange(20)
            own[5:5] = passage[cut:cut + rng.randrange(10, 30)]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(own)))
    rows.append((90, "again and " * 400))
    rows.append((91, "again and " * 300))
    rows += [(i, rows[20][1]) for i in range(100, 140)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("window", [4, 13])
def test_matches_direct_search(spark, window):
    rows = made_up_rows(window)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(5)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed)
           for r in remove_repeated_windows(docs, window=window).collect()}
    assert got == expected(rows, window)


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (7, "other"), (9, text)],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_windows(docs).collect())
    assert got == [(0, 0), (7, 0), (7, 0), (7, 0), (9, 30)]


def test_empty_table(spark):
    assert remove_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_shared_passage_does_not_fill_one_bucket(spark, monkeypatch):
    monkeypatch.setattr(segments, "BUCKET_BYTES", 20_000)
    rng = random.Random(3)
    own = lambda: [f"w{rng.randrange(10 ** 6)}" for _ in range(14)]
    footer = "all rights reserved under the internationalisation licence".split()
    rows = [(i, " ".join(own() + footer + own())) for i in range(2000)]
    rows += [(5000 + i, rows[i][1]) for i in range(0, 2000, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert largest_bucket(docs, window_search(13), 2.7) < 60_000
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_windows(docs).collect()}
    assert got == expected(rows, 13)

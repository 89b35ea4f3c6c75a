"""Repeated byte strings against a direct search over all positions.  All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tablefit.llm import segments
from tablefit.llm.repeated_bytes import byte_search, remove_repeated_bytes, repeated_starts
from tests.llm.buckets import largest_bucket


def expected(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    count = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - length + 1):
            if count[t[k:k + length]] > 1:
                gone[k:k + length] = True
        left = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i, left, len(t), len(t) - len(left), int((gone[1:] < gone[:-1]).sum())))
    return sorted(out)


def made_up_rows(seed):
    rng = random.Random(seed)
    passage = "".join(rng.choice("abcdefgh é") for _ in range(300))
    rows = [(1, None), (2, ""), (3, "short"), (4, passage), (5, "x" * 450), (6, "ab" * 130)]
    for i in range(7, 60):
        own = "".join(rng.choice("abcdefgh é") for _ in range(rng.randrange(0, 700)))
        if i % 3 == 0:
            cut = rng.randrange(100)
            own = own[:50] + passage[cut:cut + rng.randrange(20, 260)] + own[50:]
        rows.append((i, own))
    rows += [(i, rows[12][1]) for i in range(100, 120)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("length", [30, 200])
def test_matches_direct_search(spark, length):
    rows = made_up_rows(length)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, run int").repartition(5)
    got = sorted((r.doc_id, bytes(r.text), r.n_bytes, r.n_removed, r.n_spans)
                 for r in remove_repeated_bytes(docs, length=length).collect())
    assert got == expected(rows, length)


@pytest.mark.parametrize("gram", [1, 3, 8, 20])
def test_refinement_reaches_any_depth(gram):
    rng = np.random.default_rng(gram)
    data, offsets = rng.integers(0, 2, 3000).astype(np.uint8), np.array([0, 700, 715, 3000])
    strings = {p: data[p:p + 20].tobytes() for a, b in zip(offsets, offsets[1:]) for p in range(a, b - 19)}
    count = Counter(strings.values())
    assert repeated_starts(data, offsets, 20, gram).tolist() == [p for p, s in sorted(strings.items()) if count[s] > 1]


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "y" * 300), (1, "z" * 199), (2, "z" * 199)], "doc_id long, text string")
    assert {r.n_removed for r in remove_repeated_bytes(docs).collect()} == {0}
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


def test_a_shared_passage_does_not_fill_one_bucket(spark, monkeypatch):
    monkeypatch.setattr(segments, "BUCKET_BYTES", 50_000)
    rng = random.Random(4)
    own = lambda: "".join(rng.choice("abcdefgh é") for _ in range(60))
    footer = own()
    rows = [(i, own() + footer + own()) for i in range(1500)]
    rows += [(5000 + i, rows[i][1]) for i in range(0, 1500, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert largest_bucket(docs, byte_search(100, 16), 3.2) < 150_000
    got = sorted((r.doc_id, bytes(r.text), r.n_bytes, r.n_removed, r.n_spans)
                 for r in remove_repeated_bytes(docs, length=100).collect())
    assert got == expected(rows, 100)

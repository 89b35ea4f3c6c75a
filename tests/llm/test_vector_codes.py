"""Vector codes against a full comparison of every part with every entry.  All vectors are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest

from tablefit.llm import vector_codes as vc


def brute(vectors, parts, entries, rounds, scale=256):
    """Codes and errors by id, and the codebooks, of {id: vector}."""
    ints = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    width = len(next(iter(ints.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in ints.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    for step in range(rounds + 1):
        near = {i: [min((sum((a - b) ** 2 for a, b in zip(v[p], e)), k) for k, e in enumerate(books[p]))
                    for p in range(parts)] for i, v in cut.items()}
        for p in range(parts if step < rounds else 0):
            for k in range(len(books[p])):
                own = [cut[i][p] for i in cut if near[i][p][1] == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    return {i: (bytes(k for _, k in n), sum(d for d, _ in n)) for i, n in near.items()}, books


@pytest.mark.parametrize("parts,entries,rounds", [(2, 5, 0), (4, 8, 1), (2, 6, 6), (8, 64, 2)])
def test_matches_full_comparison(spark, parts, entries, rounds):
    rng = random.Random(parts)
    vectors = {i: [rng.choice([-1.5, -0.25, 0.0, 0.3, 2.0]) + rng.random() * (i % 3) for _ in range(8)] for i in range(50)}
    frame = spark.createDataFrame([(i, v) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    found = vc.compress_vectors(spark, frame.repartition(4), parts=parts, entries=entries, rounds=rounds)
    want, books = brute(vectors, parts, entries, rounds)
    assert {r.vec_id: (bytes(r.code), r.error) for r in found.rows.collect()} == want
    assert found.books.tolist() == books


def test_reassignment_equals_a_full_search():
    rng = np.random.default_rng(4)
    for _ in range(200):
        values, old = rng.integers(-3, 4, (60, 2)), rng.integers(-3, 4, (7, 2))
        new = np.where(rng.random((7, 1)) < 0.4, rng.integers(-3, 4, (7, 2)), old)
        entry, distance = vc.reassign(values, *vc._nearest(values, old), old, new)
        want = vc._nearest(values, new)
        assert (entry == want[0]).all() and (distance == want[1]).all()


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0], "a"), (1, [1.0, 2.0], "b"), (2, None, "c"), (3, [1.0, None], "d"), (4, [1.0, math.nan], "e"),
            (5, [math.inf, 0.0], "f"), (6, [1.0, 2.0, 3.0], "g"), (7, [], "h"), (None, [1e300, -1e300], "i")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string")
    found = vc.compress_vectors(spark, frame.withColumnRenamed("code", "item"), keep=["item"], parts=2, entries=4)
    got = {r["item"]: (r.code and bytes(r.code), r.error) for r in found.rows.collect()}
    assert got.keys() == set("abghi") and got["g"] == got["h"] == (None, None)
    assert got["a"] == got["b"] and got["a"][1] == 0
    none = vc.compress_vectors(spark, frame.limit(0), parts=2)
    assert none.rows.count() == 0 and none.books.size == 0


def test_report_adds_up_labels(spark, odd_dir):
    rows = vc.vector_code_report(spark, odd_dir).collect()
    raw = spark.read.parquet(os.path.join(odd_dir, "embeddings.parquet")).collect()
    vectors = {r.vec_id: r.embedding for r in raw if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    want, books = brute(vectors, 16, 64, 2)
    label, totals = {r.vec_id: r.label for r in raw}, {}
    for i, (_, error) in want.items():
        totals[label[i]] = totals.get(label[i], 0) + error
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    assert {tuple(r) for r in rows} == {(i, c.hex(), e, totals[label[i]], digest) for i, (c, e) in want.items()}

"""SimHash groups against a comparison of all pairs.  All texts are made up."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tablefit.llm import near_duplicates as nd


def fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance=3):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for (a, x), (b, y) in combinations(prints.items(), 2):
        if (x ^ y).bit_count() <= distance:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: find(i) for i in prints}


def test_matches_all_pairs(spark):
    rng = random.Random(5)
    rows = [(1, None), (2, ""), (3, "One"), (4, "one  TWO"), (5, "É a b c")]
    for i in range(10, 120):
        rows.append((i, " ".join(f"w{rng.randrange(50)}" for _ in range(rng.randrange(3, 400)))))
    for i in range(200, 260):
        words = rows[rng.randrange(60, 110)][1].split()
        words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, key int")
    got = nd.near_duplicate_groups(spark, docs).collect()
    prints = {i: fingerprint(t) for i, t in rows}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    want = components(prints)
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id for r in nd.keep_one_of_each_group(spark, docs).collect()} == set(want.values())


def test_dense_groups_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(nd, "GROUP_ROWS", 16)
    rng = random.Random(9)
    values = {0} | {1 << a | 1 << b for a, b in combinations(range(20), 2)} | {rng.getrandbits(64) for _ in range(200)}
    prints = dict(enumerate(sorted(values)))
    frame = spark.createDataFrame([(i, x - (1 << 64) if x >> 63 else x) for i, x in prints.items()],
                                  "id long, fingerprint long")
    links = [(r.a, r.b) for r in nd.near_links(frame, 3).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= 3 for a, b in links)
    from tablefit.llm.components import connected_components
    from tablefit.sinks.store import TableStore
    roots = {r.node: r.root for r in connected_components(
        spark, spark.createDataFrame(links, "a long, b long"), TableStore(spark)).collect()}
    assert {i: roots.get(i, i) for i in prints} == components(prints)


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_probes_miss_no_close_pair(distance):
    rng = np.random.default_rng(distance)
    for n in (100, 10**7, 10**10):
        mean = rng.uniform(0.2, 0.8, 64)
        both = np.outer(mean, mean) * n
        np.fill_diagonal(both, mean * n)
        masks = nd.plan_probes(n, both, distance)
        for _ in range(300):
            flips = sum(1 << int(b) for b in rng.choice(64, distance, replace=False))
            assert any(not flips & m for m in masks)


def test_empty_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in nd.near_duplicate_groups(spark, docs).collect()) == [
        (0, 0), (4, 4), (4, 4)]
    assert nd.near_duplicate_groups(spark, docs.limit(0)).count() == 0


def test_removal_tells_rows_apart_by_text(spark):
    first, other = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))
    rows = [(1, first, "a"), (4, first, "b"), (4, other, "c"), (5, "only once", "d"), (5, "only once", "d"), (6, None, "e"),
            (7, "", "f"), (None, first, "g"), (None, first, "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_hash string")
    kept = nd.keep_one_of_each_group(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.text_hash for r in kept.collect()) == ["a", "c", "d", "e", "g", "h"]
    assert nd.keep_one_of_each_group(spark, docs.limit(0)).count() == 0

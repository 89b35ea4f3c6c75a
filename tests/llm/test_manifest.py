"""Manifests against a level-by-level build of the same trees.  All records are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tablefit.llm import manifest as mf

COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def levels(nodes):
    """Root of the nodes and, per node, its siblings left and right on every level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes), 2):
            for at in range(i, min(i + 2, len(nodes))):
                for m in members[at]:
                    paths[m].append(("".join(nodes[i:at]), "".join(nodes[at + 1:i + 2])))
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        members = [sum(members[i:i + 2], []) for i in range(0, len(members), 2)]
    return nodes[0], paths


def brute(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([leaf(r) for r in groups[g]]) for g in order}
    root, tops = levels([trees[g][0] for g in order])
    return sorted(((r[0] or 0, leaf(r), trees[g][0], root, path + top) for g, top in zip(order, tops)
                   for r, path in zip(groups[g], trees[g][1])), key=repr)


@pytest.mark.parametrize("levels_per_block", [1, 2, 10])
def test_matches_level_by_level_build(spark, monkeypatch, levels_per_block):
    monkeypatch.setattr(mf, "BLOCK_LEVELS", levels_per_block)
    sizes = {None: 1, "": 2, "é": 5, "en": 37, "z": 16}
    rows, i = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            i += 1
            rows.append((i * 7 % 101, lang, None if i % 9 == 0 else f"text {i} ü"))
    rows += [(3, "en", "again"), (3, "en", "again"), (None, "en", "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("digest", F.lit(1))
    got = mf.dataset_manifest(spark, docs.repartition(5), COLUMNS, keep=["digest"])
    found = sorted(((r.doc_id or 0, r.leaf, r.subroot, r.root, [tuple(s) for s in r.witness]) for r in got.collect()), key=repr)
    assert found == brute(rows)
    assert got.where(mf.folded_root(F.col("leaf"), F.col("witness")) != F.col("root")).count() == 0
    assert got.where("digest = 1").count() == len(rows)


def test_changed_rows_do_not_verify(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit("t").alias("text"),
                                  mf.record_digest([F.col("id"), F.lit("en"), F.lit("T")]).alias("other"))
    got = mf.dataset_manifest(spark, docs, COLUMNS, keep=["other"])
    assert got.where(mf.folded_root(F.col("other"), F.col("witness")) == F.col("root")).count() == 0
    assert len({r[0] for r in got.select(mf.siblings_digest(F.col("witness"))).collect()}) == 50


def test_single_rows_and_empty_tables(spark):
    one = spark.createDataFrame([(1, None, None)], "doc_id long, lang string, text string")
    row = mf.dataset_manifest(spark, one, COLUMNS).first()
    assert row.leaf == row.subroot == row.root == leaf((1, None, None)) and row.witness == []
    assert mf.dataset_manifest(spark, one.limit(0), COLUMNS).count() == 0

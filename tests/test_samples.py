"""Sampling, shaping and mini-batch fits: exact sizes, permutations and path agreement."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from tablefit.operators.cleaning import clean_features, clean_labelled
from tablefit.plans import samples
from tablefit.plans.minibatch import minibatch_fit
from tests.compare import assert_same, duck_rows
from tests.conftest import duck
from tablefit.sources.tables import Tables

CASES = [
    (samples.head_rows, samples.HEAD_ROWS_SQL, ["dataset_id", "rank"]),
    (samples.union_labelled, samples.UNION_LABELLED_SQL, None),
    (samples.assemble_features, samples.ASSEMBLED_FEATURES_SQL, ["row_id"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql, key):
    base = request.getfixturevalue(folder)
    assert_same(query(spark, base), duck_rows(duck(base), sql), key=key)


def test_shuffle_is_a_seeded_permutation(spark, odd_dir):
    a = samples.shuffle_rows(spark, odd_dir).collect()
    b = samples.shuffle_rows(spark, odd_dir).collect()
    c = samples.shuffle_rows(spark, odd_dir, seed=7).collect()
    t = Tables(spark, odd_dir)
    clean = {r.row_id: (r.dataset_id, r.x, r.label)
             for r in clean_labelled(t.labelled_points, t.datasets).collect()}
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert {r.row_id for r in a} == set(clean) and len(a) == len(clean)
    for r in a:
        assert clean[r.row_id] == (r.dataset_id, r.x, r.label)
    by_ds: dict = {}
    for r in a:
        by_ds.setdefault(r.dataset_id, []).append(r.position)
    for pos in by_ds.values():
        assert sorted(pos) == list(range(len(pos)))
    assert {r.row_id: r.position for r in a} != {r.row_id: r.position for r in c}


def test_sample_batch_is_exact_and_distinct(spark, odd_dir):
    t = Tables(spark, odd_dir)
    pool = {r.row_id: r for r in clean_features(t.feature_rows, t.datasets).collect()}
    got = samples.sample_batch(spark, odd_dir).collect()
    sizes = {r.start_id: (r.batch_size, r.dataset_id) for r in
             t.model_starts.where("model = 'linear' AND batch_size IS NOT NULL").collect()}
    n_of: dict = {}
    for r in pool.values():
        n_of[r.dataset_id] = n_of.get(r.dataset_id, 0) + 1
    per: dict = {}
    for r in got:
        per.setdefault(r.start_id, []).append(r.row_id)
        assert list(pool[r.row_id].features) == list(r.features) and pool[r.row_id].y == r.y
    for sid, (m, ds) in sizes.items():
        if m <= n_of.get(ds, 0):
            assert len(per[sid]) == m == len(set(per[sid]))
            assert all(pool[i].dataset_id == ds for i in per[sid])
        else:
            assert sid not in per


@pytest.mark.parametrize("logistic", [False, True])
def test_memory_bound_does_not_change_a_fit(spark, small_dir, logistic):
    """Steps run at once, in short runs, or as distributed sums use the same batches."""
    t = Tables(spark, small_dir)
    if logistic:
        rows = clean_labelled(t.labelled_points, t.datasets).select(
            "row_id", "dataset_id", F.array("x").alias("features"), F.col("label").cast("double").alias("y"))
        starts = t.model_starts.where("model = 'logistic'")
    else:
        rows = clean_features(t.feature_rows, t.datasets).select("row_id", "dataset_id", "features", "y")
        starts = t.model_starts.where("model = 'linear'").withColumn("gradient", F.lit(None).cast("string"))
    starts = (starts.withColumn("steps", F.least("steps", F.lit(5))).withColumn("log_every", F.lit(3))
              .withColumn("batch_size", F.lit(5)).orderBy("start_id").limit(4))
    width = max(len(r.w) for r in starts.collect())
    a, b, c = ({(r.start_id, r.step, r.is_final): r
                for r in minibatch_fit(spark, rows, starts, logistic, **bound).collect()}
               for bound in ({}, {"chunk_bytes": 8 * (width + 2) * 12}, {"chunk_bytes": 0}))
    assert a.keys() == b.keys() == c.keys()
    _assert_close(a, b)
    _assert_close(a, c)


def _assert_close(a, b):
    for k, x in a.items():
        y = b[k]
        assert x.status == y.status
        if x.w is not None:
            assert all(math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-12) for p, q in zip(x.w, y.w))
            assert math.isclose(x.b, y.b, rel_tol=1e-9, abs_tol=1e-12)

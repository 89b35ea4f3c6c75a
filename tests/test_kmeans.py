"""k-means checked against a NumPy brute force and the hand-worked renumbering case."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefit.operators.cleaning import clean_points
from tablefit.plans import clustering
from tablefit.plans.clustering import run_kmeans
from tablefit.sources.tables import Tables


def brute(P, ids, C, max_iter, renumber=True):
    order = np.argsort(ids)
    P, ids = P[order], ids[order]
    iters = []
    converged = False
    for _ in range(max_iter):
        D = np.sqrt(((P[:, None, :] - C[None, :, :]) ** 2).mean(axis=2))
        lab = D.argmin(axis=1)
        k = len(C)
        occ = list(dict.fromkeys(lab.tolist())) if renumber else [i for i in range(k) if (lab == i).any()]
        means = {i: P[lab == i].mean(axis=0) for i in occ}
        order_ = (occ + [i for i in range(k) if i not in means]) if renumber else list(range(k))
        new = np.array([means[i] if i in means else C[i] for i in order_])
        iters.append((C, lab, ids))
        if not np.any(np.abs(new - C) > 1e-12 * np.maximum(1.0, np.abs(C))):
            converged = True
            C = new
            break
        C = new
    return iters, C, converged


@pytest.mark.parametrize("renumber", [True, False])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_runs_match_brute_force(spark, request, folder, renumber):
    t = Tables(spark, request.getfixturevalue(folder))
    pts = clean_points(t.cluster_points, t.datasets).select("point_id", "dataset_id", "coords")
    pdf = pts.toPandas()
    runs = run_kmeans(spark, pts, t.centroid_starts, renumber=renumber)
    for run in runs:
        g = pdf[pdf.dataset_id == run.dataset_id]
        if len(g) == 0:
            assert not run.iterations
            continue
        P = np.vstack(g.coords.to_numpy())
        iters, final, converged = brute(P, g.point_id.to_numpy(), run.start, run.max_iter, renumber)
        assert len(iters) == len(run.iterations)
        assert converged == run.converged
        np.testing.assert_allclose(run.iterations[-1].new, final, rtol=1e-9, atol=1e-9)
        for (C, lab, _), it in zip(iters, run.iterations):
            np.testing.assert_allclose(it.used, C, rtol=1e-9, atol=1e-9)
            assert it.sizes == [int((lab == i).sum()) for i in range(len(C))]


def test_hand_worked_renumbering(spark):
    """(0,0), (0,2), (10,0), (10,2) from (9,1), (1,1): clusters 1,1,0,0 then renumbered, stop."""
    pts = spark.createDataFrame([(i, 7, c) for i, c in enumerate([[0.0, 0.0], [0.0, 2.0], [10.0, 0.0],
                                                                   [10.0, 2.0]])],
                                "point_id long, dataset_id long, coords array<double>")
    starts = spark.createDataFrame([(1, 7, 0, [9.0, 1.0], 100), (1, 7, 1, [1.0, 1.0], 100),
                                    (2, 7, 0, [9.0, 1.0], 1), (2, 7, 1, [1.0, 1.0], 1)],
                                   "start_id long, dataset_id long, cluster int, centroid array<double>, "
                                   "max_iter int")
    runs = {r.start_id: r for r in run_kmeans(spark, pts, starts)}
    full = runs[1]
    assert [it.sizes for it in full.iterations] == [[2, 2], [2, 2]]
    np.testing.assert_allclose(full.iterations[0].new, [[0.0, 1.0], [10.0, 1.0]])
    assert full.converged and len(full.iterations) == 2
    capped = runs[2]
    assert len(capped.iterations) == 1 and not capped.converged


def test_empty_cluster_is_kept_after_occupied(spark):
    """A third centroid at (100, 100) attracts nothing and stays in place as cluster 2."""
    pts = spark.createDataFrame([(i, 7, c) for i, c in enumerate([[0.0, 0.0], [0.0, 2.0], [10.0, 0.0],
                                                                   [10.0, 2.0]])],
                                "point_id long, dataset_id long, coords array<double>")
    starts = spark.createDataFrame([(1, 7, 0, [9.0, 1.0], 100), (1, 7, 1, [1.0, 1.0], 100),
                                    (1, 7, 2, [100.0, 100.0], 100)],
                                   "start_id long, dataset_id long, cluster int, centroid array<double>, "
                                   "max_iter int")
    run = run_kmeans(spark, pts, starts)[0]
    np.testing.assert_allclose(run.iterations[-1].new[2], [100.0, 100.0])
    assert run.iterations[-1].new_sizes[2] == 0


def test_init_centroids_lie_in_box(spark, small_dir):
    t = Tables(spark, small_dir)
    pts = clean_points(t.cluster_points, t.datasets)
    box = {(r.dataset_id, r.j): (r.lo, r.hi) for r in
           pts.select("dataset_id", F.posexplode("coords").alias("j", "v")).groupBy("dataset_id", "j")
           .agg(F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
    got = clustering.init_centroids(spark, small_dir).collect()
    again = clustering.init_centroids(spark, small_dir).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    ks = {r.dataset_id: r.k for r in t.datasets.where("kind = 'blobs'").collect()}
    for ds in {r.dataset_id for r in got}:
        assert sorted(r.cluster for r in got if r.dataset_id == ds) == list(range(ks[ds]))
    for r in got:
        for j, v in enumerate(r.centroid):
            lo, hi = box[(r.dataset_id, j)]
            assert lo <= v <= hi


SQL_CASES = [
    (clustering.centroid_distances, clustering.CENTROID_DISTANCES_SQL, ["start_id", "point_id"]),
    (clustering.assign_clusters, clustering.ASSIGNED_CLUSTERS_SQL, ["start_id", "point_id"]),
    (clustering.cluster_members, clustering.CLUSTER_MEMBERS_SQL, ["start_id", "point_id"]),
    (clustering.occupied_clusters, clustering.OCCUPIED_CLUSTERS_SQL, ["start_id", "cluster"]),
    (clustering.density_grid, clustering.DENSITY_GRID_SQL, ["dataset_id", "cx", "cy"]),
    (clustering.expand_features, clustering.EXPANDED_FEATURES_SQL, ["point_id"]),
]


@pytest.mark.parametrize("query,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql, key):
    from tests.compare import assert_same, duck_rows
    from tests.conftest import duck
    base = request.getfixturevalue(folder)
    assert_same(query(spark, base), duck_rows(duck(base), sql), key=key)


def test_inertia_never_rises(spark, mid_dir):
    hist = {}
    for r in clustering.kmeans_inertia_history(spark, mid_dir).collect():
        hist.setdefault(r.start_id, {})[r.iteration] = r.inertia
    assert hist
    for its in hist.values():
        vals = [its[i] for i in sorted(its)]
        assert all(b <= a * (1 + 1e-12) + 1e-12 for a, b in zip(vals, vals[1:])), vals

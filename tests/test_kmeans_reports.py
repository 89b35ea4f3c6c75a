"""Every k-means report against one brute-force run per start, over clean and odd points."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefit.operators import kmeans as ops
from tablefit.operators.cleaning import clean_points
from tablefit.plans import clustering
from tablefit.plans.clustering import run_kmeans
from tablefit.sources.tables import Tables
from tests.conftest import data_dir
from tests.test_kmeans import brute

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(spark, request):
    """Folder, and per start with points: its ids, points, iterations, end, and whether it converged."""
    folder = data_dir(request.param)
    t = Tables(spark, folder)
    points = clean_points(t.cluster_points, t.datasets).toPandas().sort_values("point_id")
    starts = {}
    for r in t.centroid_starts.orderBy("start_id", "cluster").collect():
        starts.setdefault(r.start_id, (r.dataset_id, r.max_iter, []))[2].append(r.centroid)
    runs = {}
    for sid, (ds, cap, cents) in starts.items():
        own = points[points.dataset_id == ds]
        if len(own):
            ids, P = own.point_id.to_numpy(), np.vstack(own.coords)
            runs[sid] = ids, P, *(brute(P, ids, np.array(cents), cap, renumber) for renumber in (True, False))
    return folder, runs


def near(a, b):
    return np.allclose(a, b, rtol=1e-9, atol=1e-9)


def by_key(frame, *key):
    rows = frame.collect()
    out = {tuple(r[k] for k in key): r for r in rows}
    assert len(out) == len(rows)
    return out


def test_single_update(spark, case):
    folder, runs = case
    updated = by_key(clustering.update_centroids(spark, folder), "start_id", "cluster")
    shifts = by_key(clustering.centroid_shift(spark, folder), "start_id", "cluster")
    assert {k[0] for k in updated} == {k[0] for k in shifts} == set(runs)
    for sid, (ids, P, *_) in runs.items():
        cents, labels, _ = brute(P, ids, runs[sid][2][0][0][0], 1)[0][0]
        order = list(dict.fromkeys(labels.tolist()))
        order += [c for c in range(len(cents)) if c not in order]
        means = [P[labels == c].mean(0) if (labels == c).any() else cents[c] for c in order]
        for at, c in enumerate(order):
            r = updated[sid, at]
            assert (r.old_cluster, r.size) == (c, (labels == c).sum()) and near(r.centroid, means[at])
            assert near(shifts[sid, c]["shift"], np.abs(means[at] - cents[c]).max())
        still = all(near(means[at], cents[at]) for at in range(len(cents)))
        assert shifts[sid, 0].converged == still


def test_ends_and_history(spark, case):
    folder, runs = case
    finals = by_key(clustering.kmeans_final_centroids(spark, folder), "start_id", "cluster")
    history = clustering.kmeans_centroid_history(spark, folder)
    recorded = by_key(history, "start_id", "iteration", "cluster")
    assert len(recorded) == sum(len(cents) for _, _, (its, _, _), _ in runs.values() for cents, _, _ in its)
    for sid, (_, _, (its, end, converged), _) in runs.items():
        sizes = sorted(np.bincount(its[-1][1], minlength=len(end)).tolist())
        own = [finals[sid, c] for c in range(len(end))]
        assert near([r.centroid for r in own], end) and sorted(r["size"] for r in own) == sizes
        assert {(r.iterations, r.converged) for r in own} == {(len(its), converged)}
        for i, (cents, labels, _) in enumerate(its, start=1):
            for c in range(len(cents)):
                assert near(recorded[sid, i, c].centroid, cents[c]) and recorded[sid, i, c]["size"] == (labels == c).sum()
    for iteration in (1, 3):
        resumed = by_key(clustering.continue_kmeans(spark, folder, history, iteration), "start_id", "iteration", "cluster")
        last = {sid: min(iteration, len(its)) for sid, (_, _, (its, _, _), _) in runs.items()}
        assert resumed.keys() == {k for k in recorded if k[1] >= last[k[0]]}
        assert all(near(r.centroid, recorded[k].centroid) and r["size"] == recorded[k]["size"] for k, r in resumed.items())


def test_labels_of_all_iterations(spark, case):
    folder, runs = case
    got = {tuple(r)[:3]: r.cluster for r in clustering.kmeans_trace(spark, folder).collect()}
    want = {(sid, i, int(p)): int(c) for sid, (ids, _, (its, _, _), _) in runs.items()
            for i, (_, labels, _) in enumerate(its, start=1) for p, c in zip(ids, labels)}
    assert got == want
    fitted = by_key(clustering.kmeans_fit_job(spark, folder), "start_id", "point_id")
    scored = by_key(clustering.kmeans_transform(spark, folder), "start_id", "point_id")
    stable = by_key(clustering.kmeans_fit_stable_numbering(spark, folder), "start_id", "point_id")
    for sid, (ids, P, (its, end, _), (fixed, _, _)) in runs.items():
        for rows, cents in ((fitted, its[-1][0]), (scored, end), (stable, fixed[-1][0])):
            found = np.sqrt(((P[:, None] - cents[None]) ** 2).mean(2))
            own = [rows[sid, int(p)] for p in ids]
            assert [r.cluster for r in own] == found.argmin(1).tolist()
            assert near([r.distances for r in own], found) if rows is fitted else near([r.distance for r in own], found.min(1))


def test_empty_clusters(spark, case):
    folder, runs = case
    want = {(sid, i, len(c) - len(set(lab.tolist())), len(set(lab.tolist()))) for sid, (_, _, (its, _, _), _) in runs.items()
            for i, (c, lab, _) in enumerate(its, start=1) if len(set(lab.tolist())) < len(c)}
    assert {tuple(r) for r in clustering.kmeans_empty_cluster_report(spark, folder).collect()} == want


def test_bounds_spare_distances_but_change_no_label(spark, monkeypatch):
    """Made-up clouds, one pair of them overlapping, with ties on a grid; measured in several small blocks."""
    rng = np.random.default_rng(8)
    P = np.vstack([rng.normal(c, 1.2, (700, 2)) for c in ((0, 0), (3, 1), (20, 5), (9, 30))] + [rng.integers(0, 9, (600, 2))])
    frame = spark.createDataFrame([(i, 5, p.tolist()) for i, p in enumerate(P.astype(float))],
                                  "point_id long, dataset_id long, coords array<double>")
    cents = [[1.0, 1.0], [2.0, 2.0], [2.5, 1.0], [10.0, 10.0], [500.0, 0.0]]
    starts = spark.createDataFrame([(1, 5, i, c, 60) for i, c in enumerate(cents)],
                                   "start_id long, dataset_id long, cluster int, centroid array<double>, max_iter int")
    packed = ops.packed_points
    monkeypatch.setattr(clustering, "packed_points", lambda points: packed(points, 4000))
    run = run_kmeans(spark, frame.repartition(3), starts)[0]
    its, end, converged = brute(P.astype(float), np.arange(len(P)), np.array(cents), 60)
    assert len(its) == len(run.iterations) > 5 and run.converged == converged
    assert all(it.sizes == np.bincount(lab, minlength=5).tolist() for (_, lab, _), it in zip(its, run.iterations))
    assert sum(it.measured for it in run.iterations) < len(P) * len(its) / 2

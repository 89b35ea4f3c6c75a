"""k-means jobs: Lloyd iterations from stored starting centroids, and their reports.

Every iteration is one distributed job for all unfinished starts: each task
labels its own points and folds them into member counts and coordinate sums,
and a grouped aggregate merges those.  The driver only receives at most k rows
per start and renumbers them.  Bounds kept with the points spare most of them
their distances; they follow from the points and one iteration's centroids, so
lineage stays that deep.

Numbering rule: after an update, occupied clusters are
renumbered by their smallest member point_id, and unoccupied centroids are
kept unchanged after them in their old order.  A run stops when no coordinate
moves by more than 1e-12 * max(1, |old|) or after max_iter iterations.  The
stable variant keeps each centroid's index instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.columns import argmin_first, hash_uniform
from tablefit.operators.cleaning import bounded_broadcast, clean_points
from tablefit.operators.kmeans import (STALE, Fit, assign, bounded_points, cache_spread, cluster_sums, distances,
                                       label_runs, packed_points)
from tablefit.sinks.store import TableStore
from tablefit.sources.tables import Tables

TOLERANCE = 1e-12


@dataclass
class Iteration:
    number: int
    used: np.ndarray          # centroids used for assignment (k, d)
    sizes: list[int]          # members per used centroid
    first_ids: list           # smallest member point_id per used centroid (None if empty)
    new: np.ndarray           # centroids computed by this iteration (k, d)
    new_sizes: list[int]      # members behind each new centroid (0 for kept ones)
    old_index: list[int]      # used-centroid index each new centroid came from
    measured: int = 0         # points whose distances were measured


@dataclass
class KMeansRun:
    start_id: int
    dataset_id: int
    max_iter: int
    start: np.ndarray
    iterations: list[Iteration] = field(default_factory=list)
    converged: bool = False
    first: int = 1            # number of the first iteration


def _moved(new: np.ndarray, old: np.ndarray) -> bool:
    return bool(np.any(np.abs(new - old) > TOLERANCE * np.maximum(1.0, np.abs(old))))


def _update(used: np.ndarray, sizes, sums, first_ids, renumber: bool):
    k = used.shape[0]
    means = {i: sums[i] / sizes[i] for i in range(k) if sizes[i] > 0}
    if renumber:
        occupied = sorted(means, key=lambda i: first_ids[i])
        order = occupied + [i for i in range(k) if sizes[i] == 0]
    else:
        order = list(range(k))
    new = np.array([means[i] if i in means else used[i] for i in order])
    new_sizes = [sizes[i] for i in order]
    return new, new_sizes, order


def run_kmeans(spark: SparkSession, points: DataFrame, starts: DataFrame, renumber: bool = True,
               max_iter_cap: int | None = None) -> list[KMeansRun]:
    """Run every start in ``starts`` (centroid_starts rows) on its dataset's clean ``points``.

    All unfinished starts share one job per iteration.  A start whose dataset
    has no points gets no iterations.  An optional column ``iteration`` numbers
    a start's first iteration; ``max_iter`` counts from iteration 1 all the same.
    """
    runs: dict[int, KMeansRun] = {}
    cents: dict[int, dict[int, list]] = {}
    for r in starts.collect():
        sid = int(r["start_id"])
        cents.setdefault(sid, {})[int(r["cluster"])] = r["centroid"]
        if sid not in runs:
            cap = int(r["max_iter"]) if max_iter_cap is None else min(int(r["max_iter"]), max_iter_cap)
            runs[sid] = KMeansRun(sid, int(r["dataset_id"]), cap, None,
                                  first=int(r["iteration"]) if "iteration" in starts.columns else 1)
    for sid, run in runs.items():
        run.start = np.array([cents[sid][c] for c in sorted(cents[sid])], dtype=np.float64)
    live = {sid: Fit(sid, run.dataset_id, run.start) for sid, run in runs.items() if run.first <= run.max_iter}
    repeated = any(runs[s].max_iter > runs[s].first for s in live)
    blocks = packed_points(points)
    plain = cache_spread(blocks, "ids") if repeated else blocks
    bounded, stale = None, False
    try:
        while live:
            if stale:
                for f in live.values():
                    f.snapshot, f.origin = f.cents, np.arange(len(f.cents))
                fresh = bounded_points(plain, live.values()).persist(StorageLevel.MEMORY_AND_DISK)
                if bounded is not None:
                    bounded.unpersist()
                bounded = fresh
            found, measured = cluster_sums(plain if bounded is None else bounded, list(live.values()))
            for s in list(live):
                if s not in found:            # no points for this dataset: nothing to iterate
                    del live[s]
                    continue
                run, fit = runs[s], live[s]
                k, d = fit.cents.shape
                sizes, first_ids, sums = [0] * k, [None] * k, np.zeros((k, d))
                for c, (size, first_id, total) in found[s].items():
                    sizes[c], first_ids[c], sums[c] = size, first_id, total
                new, new_sizes, order = _update(fit.cents, sizes, sums, first_ids, renumber)
                number = run.first + len(run.iterations)
                run.iterations.append(Iteration(number, fit.cents, sizes, first_ids, new, new_sizes, order, measured[s]))
                run.converged = not _moved(new, fit.cents)
                if run.converged or number >= run.max_iter:
                    del live[s]
                elif fit.origin is not None:
                    fit.origin = fit.origin[order]
                fit.cents = new
            stale = any(measured[s] > STALE * sum(runs[s].iterations[-1].sizes) for s in live)
    finally:
        for cached in (plain, bounded):
            if repeated and cached is not None:
                cached.unpersist()
    return list(runs.values())


def resumed_starts(starts: DataFrame, history: DataFrame, iteration: int) -> DataFrame:
    """Starts that go on from ``iteration`` of a recorded centroid history, or from their last one before it.

    The centroids used in an iteration are all that the rest of a run depends on, so
    :func:`run_kmeans` continues each run exactly as it went.
    """
    last = (history.where(F.col("iteration") <= iteration).groupBy("start_id")
            .agg(F.max("iteration").alias("iteration")))
    caps = starts.groupBy("start_id", "dataset_id").agg(F.max("max_iter").alias("max_iter"))
    return (history.join(bounded_broadcast(last), ["start_id", "iteration"]).join(bounded_broadcast(caps), "start_id")
            .select("start_id", "dataset_id", "cluster", "centroid", "max_iter", "iteration"))


def _blob_inputs(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    return t, clean_points(t.cluster_points, t.datasets).select("point_id", "dataset_id", "coords")


def _cents_frame(spark: SparkSession, items) -> DataFrame:
    """(start_id, dataset_id, cents) rows from (start, dataset, array) triples."""
    return spark.createDataFrame([(s, d, np.asarray(c).tolist()) for s, d, c in items],
                                 "start_id long, dataset_id long, cents array<array<double>>")


def _starting(spark: SparkSession, t: Tables) -> DataFrame:
    """Every start's centroids as one array ordered by cluster (built on the executors)."""
    cs = t.centroid_starts
    grouped = (cs.groupBy("start_id", "dataset_id")
               .agg(F.array_sort(F.collect_list(F.struct("cluster", "centroid"))).alias("_c")))
    return bounded_broadcast(grouped.select("start_id", "dataset_id",
                                            F.transform("_c", lambda s: s["centroid"]).alias("cents")))


def centroid_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of every clean point to each starting centroid of every start on its dataset."""
    t, pts = _blob_inputs(spark, base_dir)
    return assign(pts, _starting(spark, t)).select("start_id", "point_id", "distances")


def assign_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest starting centroid of every clean point, per start."""
    t, pts = _blob_inputs(spark, base_dir)
    return assign(pts, _starting(spark, t)).select(
        "start_id", "point_id", "cluster",
        F.concat(F.lit("centroid_"), F.col("cluster").cast("string")).alias("new_centroid"))


def cluster_members(spark: SparkSession, base_dir: str, cluster: int = 0) -> DataFrame:
    """Points attracted by starting centroid ``cluster`` of each start, coordinates unchanged."""
    t, pts = _blob_inputs(spark, base_dir)
    return (assign(pts, _starting(spark, t)).where(F.col("cluster") == cluster)
            .select("start_id", "point_id", "coords"))


def _fit_inputs(spark: SparkSession, base_dir: str):
    """Tables and the clean points written once, for jobs that pass over the points repeatedly.

    Sizing, fitting and scoring then read one table instead of each redoing
    the current-version shuffle of the largest observation table, and a lost
    executor re-reads its files instead of recomputing them.
    """
    t, pts = _blob_inputs(spark, base_dir)
    return t, TableStore(spark).write(pts, "kmeans_points")


def _first_iterations(spark: SparkSession, base_dir: str) -> list[KMeansRun]:
    """One pass over the points, so they are neither written nor cached first."""
    t, pts = _blob_inputs(spark, base_dir)
    return run_kmeans(spark, pts, t.centroid_starts, max_iter_cap=1)


def occupied_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Starting centroids with at least one member, ranked by their smallest member point_id."""
    rows = []
    for run in _first_iterations(spark, base_dir):
        for it in run.iterations[:1]:
            occ = sorted((i for i in range(len(it.sizes)) if it.sizes[i] > 0), key=lambda i: it.first_ids[i])
            rows += [(run.start_id, i, it.first_ids[i], rank, it.sizes[i]) for rank, i in enumerate(occ)]
    return spark.createDataFrame(rows, "start_id long, cluster int, first_point_id long, rank int, "
                                       "members long")


def update_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """One update per start: member means in first-appearance order, then kept centroids."""
    rows = []
    for run in _first_iterations(spark, base_dir):
        for it in run.iterations[:1]:
            rows += [(run.start_id, j, it.old_index[j], it.new[j].tolist(), it.new_sizes[j])
                     for j in range(len(it.old_index))]
    return spark.createDataFrame(rows, "start_id long, cluster int, old_cluster int, "
                                       "centroid array<double>, size long")


def centroid_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far one update moves each starting centroid, and whether the start has converged."""
    rows = []
    for run in _first_iterations(spark, base_dir):
        for it in run.iterations[:1]:
            converged = not _moved(it.new, it.used)
            moved_to = {it.old_index[j]: it.new[j] for j in range(len(it.old_index))}
            for i in range(it.used.shape[0]):
                shift = float(np.max(np.abs(moved_to[i] - it.used[i]))) if it.sizes[i] > 0 else 0.0
                rows.append((run.start_id, i, shift, converged))
    return spark.createDataFrame(rows, "start_id long, cluster int, shift double, converged boolean")


def init_centroids(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """k uniform random centroids per blob dataset inside the box its clean points span.

    The box is one grouped aggregate over the points; each coordinate is a
    repeatable hash uniform of (seed, dataset, cluster, coordinate).
    """
    t, pts = _blob_inputs(spark, base_dir)
    box = (pts.select("dataset_id", F.posexplode("coords").alias("j", "v"))
           .groupBy("dataset_id", "j").agg(F.min("v").alias("lo"), F.max("v").alias("hi")))
    ks = bounded_broadcast(t.datasets.where(F.col("kind") == "blobs").select("dataset_id", "k"))
    cells = (box.join(ks, "dataset_id")
             .select("dataset_id", "j", "lo", "hi",
                     F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("cluster")))
    key = F.concat_ws(":", F.col("dataset_id").cast("string"), F.col("cluster").cast("string"),
                      F.col("j").cast("string"))
    u = hash_uniform(F.lit(seed), F.lit("init_centroids"), key)
    val = F.col("lo") + u * (F.col("hi") - F.col("lo"))
    return (cells.select("dataset_id", "cluster", "j", F.least(val, F.col("hi")).alias("v"))
            .groupBy("dataset_id", "cluster")
            .agg(F.array_sort(F.collect_list(F.struct("j", "v"))).alias("_c"))
            .select("dataset_id", F.col("cluster").cast("int").alias("cluster"),
                    F.transform("_c", lambda s: s["v"]).alias("centroid")))


def _full_runs(spark: SparkSession, base_dir: str, renumber: bool = True):
    t, pts = _fit_inputs(spark, base_dir)
    return t, pts, run_kmeans(spark, pts, t.centroid_starts, renumber=renumber)


def _last_used(spark, runs: list[KMeansRun]) -> DataFrame:
    return _cents_frame(spark, [(r.start_id, r.dataset_id, r.iterations[-1].used)
                                for r in runs if r.iterations])


def _final(spark, runs: list[KMeansRun]) -> DataFrame:
    return _cents_frame(spark, [(r.start_id, r.dataset_id, r.iterations[-1].new)
                                for r in runs if r.iterations])


def kmeans_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every start's clustering: per point, distances and cluster from the last iteration run.

    Writes the assignments and the final centroids as tables.
    """
    t, pts, runs = _full_runs(spark, base_dir)
    store = TableStore(spark)
    store.write(_final_centroid_rows(spark, runs), "kmeans_final_centroids")
    out = assign(pts, _last_used(spark, runs)).select(
        "start_id", "point_id", "distances", "cluster",
        F.concat(F.lit("centroid_"), F.col("cluster").cast("string")).alias("new_centroid"))
    return store.write(out, "kmeans_assignments")


def kmeans_start_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of point pairs that two starts of a dataset treat alike: together in both, or apart in both.

    Both starts label a point in one pass, and only the counts of their label combinations are
    shuffled; pairs of points are counted from those, never formed.
    """
    t, pts, runs = _full_runs(spark, base_dir)
    cents = _last_used(spark, runs)
    sides = [cents.select("dataset_id", F.col("start_id").alias(f"start_{s}"), F.col("cents").alias(f"cents_{s}"))
             for s in "ab"]
    pairs = bounded_broadcast(sides[0].join(sides[1], "dataset_id").where("start_a < start_b"))
    labels = [argmin_first(distances(F.col("coords"), F.col(f"cents_{s}"))).alias(s) for s in "ab"]
    cells = TableStore(spark).write(pts.join(pairs, "dataset_id").select("start_a", "start_b", *labels)
                                    .groupBy("start_a", "start_b", "a", "b").count(), "kmeans_label_counts")

    def squares(name: str, *by: str) -> DataFrame:
        """Sum of squared group sizes per pair of starts, in exact arithmetic."""
        size = F.col("size").cast("decimal(19,0)")
        return (cells.groupBy("start_a", "start_b", *by).agg(F.sum("count").alias("size"))
                .groupBy("start_a", "start_b").agg(F.sum(size * size).alias(name)))

    n = F.coalesce("n_points", F.lit(0).cast("long"))
    found = (cells.groupBy("start_a", "start_b").agg(F.sum("count").alias("n_points"))
             .join(squares("in_a", "a"), ["start_a", "start_b"]).join(squares("in_b", "b"), ["start_a", "start_b"])
             .join(squares("in_both", "a", "b"), ["start_a", "start_b"]))
    starts = t.centroid_starts.select("dataset_id", "start_id").distinct()
    stored = (starts.withColumnRenamed("start_id", "start_a")
              .join(starts.withColumnRenamed("start_id", "start_b"), "dataset_id").where("start_a < start_b"))
    unlike = (F.col("in_a") + F.col("in_b") - 2 * F.col("in_both")).cast("double")
    every = F.col("n_points").cast("double") * (F.col("n_points") - 1)
    return stored.join(found, ["start_a", "start_b"], "left").select(
        "dataset_id", "start_a", "start_b", n.alias("n_points"),
        F.when(F.col("n_points") > 1, 1 - unlike / every).alias("agreement"))


def _final_centroid_rows(spark, runs: list[KMeansRun]) -> DataFrame:
    rows = []
    for r in runs:
        if not r.iterations:
            continue
        last = r.iterations[-1]
        rows += [(r.start_id, j, last.new[j].tolist(), last.new_sizes[j], len(r.iterations), r.converged)
                 for j in range(last.new.shape[0])]
    return spark.createDataFrame(rows, "start_id long, cluster int, centroid array<double>, size long, "
                                       "iterations int, converged boolean")


def kmeans_final_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroids each start ends with, their sizes, iterations run and convergence."""
    _, _, runs = _full_runs(spark, base_dir)
    return _final_centroid_rows(spark, runs)


_HISTORY = "start_id long, iteration int, cluster int, centroid array<double>, size long"


def _history_rows(runs: list[KMeansRun]):
    return [(r.start_id, it.number, c, it.used[c].tolist(), it.sizes[c])
            for r in runs for it in r.iterations for c in range(it.used.shape[0])]


def kmeans_centroid_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroids used in every iteration of every start, with their member counts (written as a table).

    :func:`continue_kmeans` takes a run up again from any iteration of that table.
    """
    _, _, runs = _full_runs(spark, base_dir)
    return TableStore(spark).write(spark.createDataFrame(_history_rows(runs), _HISTORY), "kmeans_centroid_history")


def continue_kmeans(spark: SparkSession, base_dir: str, history: DataFrame, iteration: int) -> DataFrame:
    """Centroid history from ``iteration`` on, run anew from a recorded ``history`` and the points alone."""
    t, pts = _fit_inputs(spark, base_dir)
    runs = run_kmeans(spark, pts, resumed_starts(t.centroid_starts, history, iteration))
    return spark.createDataFrame(_history_rows(runs), _HISTORY)


def kmeans_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every point's cluster at every iteration of every start, under that iteration's numbering.

    One pass over the points finds the runs of iterations in which a point keeps its label, measuring
    only points that may have changed; the runs are then expanded.
    """
    _, pts, runs = _full_runs(spark, base_dir)
    paths = []
    for r in runs:
        origin, path = np.arange(len(r.start)), []
        for it in r.iterations:
            path.append(Fit(r.start_id, r.dataset_id, it.used, origin=origin))
            origin = origin[it.old_index]
        paths.append((r.start_id, r.dataset_id, r.first, path))
    return label_runs(packed_points(pts), paths).select(
        "start_id", F.explode(F.sequence("first", "last")).alias("iteration"), "point_id", "cluster")


def kmeans_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest final centroid of every clean point, and the distance to it."""
    _, pts, runs = _full_runs(spark, base_dir)
    a = assign(pts, _final(spark, runs))
    return a.select("start_id", "point_id", "cluster",
                    F.element_at("distances", F.col("cluster") + 1).alias("distance"))


def kmeans_fit_stable_numbering(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-means where every centroid keeps its index; per point, cluster and distance."""
    _, pts, runs = _full_runs(spark, base_dir, renumber=False)
    a = assign(pts, _last_used(spark, runs))
    return a.select("start_id", "point_id", "cluster",
                    F.element_at("distances", F.col("cluster") + 1).alias("distance"))


def kmeans_empty_cluster_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Iterations of every start in which some centroid attracted no point and was kept."""
    _, _, runs = _full_runs(spark, base_dir)
    rows = []
    for r in runs:
        for it in r.iterations:
            empty = sum(1 for s in it.sizes if s == 0)
            if empty:
                rows.append((r.start_id, it.number, empty, len(it.sizes) - empty))
    return spark.createDataFrame(rows, "start_id long, iteration int, empty int, occupied int")


def density_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean two-dimensional points per unit grid cell and dataset."""
    _, pts = _blob_inputs(spark, base_dir)
    two = pts.where(F.size("coords") == 2)
    return (two.groupBy("dataset_id",
                        F.floor(F.col("coords")[0]).cast("bigint").alias("cx"),
                        F.floor(F.col("coords")[1]).cast("bigint").alias("cy"))
            .agg(F.count(F.lit(1)).alias("points")))


def expand_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-dimensional clean points as named columns x0 and x1."""
    _, pts = _blob_inputs(spark, base_dir)
    return pts.where(F.size("coords") == 2).select(
        "point_id", "dataset_id", F.col("coords")[0].alias("x0"), F.col("coords")[1].alias("x1"))



# DuckDB SQL stating what the single-pass clustering queries return.

_CLEAN_POINTS = """
WITH pts AS (
  SELECT p.point_id, p.dataset_id, p.coords
  FROM (SELECT * FROM cluster_points
        QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY loaded_at DESC) = 1) p
  JOIN datasets d USING (dataset_id)
  WHERE d.kind = 'blobs' AND coalesce(len(p.coords) = d.n_features, false)
    AND coalesce(list_bool_and(list_transform(p.coords, lambda v: coalesce(isfinite(v), false))), false)
)
"""

_ASSIGNED = _CLEAN_POINTS + """
, dist AS (
  SELECT c.start_id, p.point_id, c.cluster,
         sqrt(list_sum(list_transform(list_zip(p.coords, c.centroid),
                                      lambda q: (q[1] - q[2]) * (q[1] - q[2]))) / len(p.coords)) AS d
  FROM pts p JOIN centroid_starts c USING (dataset_id)
), per_point AS (
  SELECT start_id, point_id, list(d ORDER BY cluster) AS distances FROM dist GROUP BY 1, 2
), assigned AS (
  SELECT start_id, point_id, distances,
         (list_position(distances, list_min(distances)) - 1)::INTEGER AS cluster
  FROM per_point
)
"""

CENTROID_DISTANCES_SQL = _ASSIGNED + "SELECT start_id, point_id, distances FROM assigned"

ASSIGNED_CLUSTERS_SQL = _ASSIGNED + """
SELECT start_id, point_id, cluster, 'centroid_' || cluster::VARCHAR AS new_centroid FROM assigned
"""

CLUSTER_MEMBERS_SQL = _ASSIGNED + """
SELECT a.start_id, a.point_id, p.coords FROM assigned a JOIN pts p USING (point_id) WHERE a.cluster = 0
"""

OCCUPIED_CLUSTERS_SQL = _ASSIGNED + """
SELECT start_id, cluster, min(point_id) AS first_point_id,
       (row_number() OVER (PARTITION BY start_id ORDER BY min(point_id)) - 1)::INTEGER AS rank,
       count(*)::BIGINT AS members
FROM assigned GROUP BY start_id, cluster
"""

DENSITY_GRID_SQL = _CLEAN_POINTS + """
SELECT dataset_id, floor(coords[1])::BIGINT AS cx, floor(coords[2])::BIGINT AS cy, count(*)::BIGINT AS points
FROM pts WHERE len(coords) = 2 GROUP BY 1, 2, 3
"""

EXPANDED_FEATURES_SQL = _CLEAN_POINTS + """
SELECT point_id, dataset_id, coords[1] AS x0, coords[2] AS x1 FROM pts WHERE len(coords) = 2
"""


def kmeans_inertia_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per start and iteration: the mean squared rms distance of points to their assigned centroid.

    This is the k-means objective (divided by the width) at each iteration's
    assignment; Lloyd's iterations never increase it, so a rise flags a bug or
    bad input.  One projection over points joined to the broadcast centroid
    history, then one grouped aggregate.
    """
    _, pts, runs = _full_runs(spark, base_dir)
    hist = spark.createDataFrame(
        [(r.start_id, r.dataset_id, it.number, it.used.tolist()) for r in runs for it in r.iterations],
        "start_id long, dataset_id long, iteration int, cents array<array<double>>")
    d = F.array_min(distances(F.col("coords"), F.col("cents")))
    return (pts.join(bounded_broadcast(hist), "dataset_id")
            .groupBy("start_id", "iteration")
            .agg(F.count(F.lit(1)).alias("points"), F.avg(d * d).alias("inertia")))

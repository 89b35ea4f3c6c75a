"""k-means assignment and update as DataFrame expressions.

Distances are root-mean-square: sqrt(mean((p - c)^2)), the Euclidean
distance divided by sqrt(width).  Assignments equal the Euclidean ones; a tie
goes to the lowest centroid index.

Centroids of every start travel as one small array-of-arrays column joined
to the points of their dataset, so assignment is a projection that never
shuffles the points.  For the update every task folds its points into one row
of sums per (start, cluster) with NumPy, and a grouped aggregate merges them.

Iterations pass over packed blocks of points.  Once in a while each point's
distances to its nearest and second nearest centroid are kept with the block;
later iterations only measure the points for which the centroids have moved
too far since to be sure of the nearest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.functions.columns import argmin_first, rms_distance
from tablefit.operators.cleaning import bounded_broadcast

BLOCKS = "dataset_id long, width int, ids binary, coords binary"
BOUNDS = "bounds array<struct<start_id:long,labels:binary,near:binary,next:binary>>"
_BOUNDED = pa.schema([("dataset_id", pa.int64()), ("width", pa.int32()), ("ids", pa.binary()), ("coords", pa.binary()),
                      ("bounds", pa.list_(pa.struct([("start_id", pa.int64()), ("labels", pa.binary()),
                                                     ("near", pa.binary()), ("next", pa.binary())])))])

#: Share of points to measure from which on new bounds are worth a pass.
STALE = 0.4

#: Relative slack of bounds, far above the rounding of a distance.
ROUNDING = 1e-9

_SUMS_SCHEMA = "start_id long, cluster int, size long, first_point_id long, sums array<double>, measured long"
_SUMS_ARROW = pa.schema([("start_id", pa.int64()), ("cluster", pa.int32()), ("size", pa.int64()),
                         ("first_point_id", pa.int64()), ("sums", pa.list_(pa.float64())), ("measured", pa.int64())])


def distances(coords: Column, cents: Column) -> Column:
    """Array of rms distances from a point to every centroid, in centroid order."""
    return F.transform(cents, lambda c: rms_distance(coords, c))


def assign(points: DataFrame, cents: DataFrame, cents_rows: int | None = None) -> DataFrame:
    """Pair points with the centroids of every start on their dataset and label them.

    ``cents`` holds (start_id, dataset_id, cents array<array<double>>) plus
    any extra columns; it must be small (one row per start).  ``cents_rows``
    is its row count when the caller already knows it.
    """
    joined = points.join(bounded_broadcast(cents, rows=cents_rows), "dataset_id")
    return (joined.withColumn("distances", distances(F.col("coords"), F.col("cents")))
                  .withColumn("cluster", argmin_first(F.col("distances"))))


def _nearest(X: np.ndarray, cents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distances to all centroids and the index of the nearest, summed in coordinate order as :func:`distances` does."""
    acc = np.zeros((len(X), len(cents)))
    for j in range(X.shape[1]):
        diff = X[:, j:j + 1] - cents[None, :, j]
        acc += diff * diff
    found = np.sqrt(acc / X.shape[1])
    return found, np.argmin(found, axis=1)


def _packed(block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner = batch.column("dataset_id").to_numpy(zero_copy_only=False)
            for ds in np.unique(owner):
                own = batch.take(pa.array(np.flatnonzero(owner == ds)))
                width = len(own.column("coords")[0])
                step = max(1, block_bytes // (8 * (width + 1)))
                for a in range(0, len(own), step):
                    part = own.slice(a, step)
                    ids, X = part.column("point_id").to_numpy(), part.column("coords").flatten().to_numpy()
                    yield pa.record_batch({
                        "dataset_id": pa.array([ds], pa.int64()), "width": pa.array([width], pa.int32()),
                        "ids": pa.array([ids.tobytes()], pa.binary()), "coords": pa.array([X.tobytes()], pa.binary())})
    return run


def packed_points(points: DataFrame, block_bytes: int = 1 << 20) -> DataFrame:
    """Points (point_id, dataset_id, coords) as blocks of plain numbers, one dataset each, where they lie."""
    return points.select("point_id", "dataset_id", "coords").mapInArrow(_packed(block_bytes), BLOCKS)


@dataclass
class Fit:
    """Centroids of an unfinished start, and the snapshot that its points' bounds refer to.

    ``origin`` gives, for each of ``cents``, the snapshot centroid that it developed from.
    """

    start_id: int
    dataset_id: int
    cents: np.ndarray
    snapshot: np.ndarray | None = None
    origin: np.ndarray | None = None


def _by_dataset(fits: Iterable[Fit]) -> dict[int, list[Fit]]:
    out: dict[int, list[Fit]] = {}
    for f in fits:
        out.setdefault(f.dataset_id, []).append(f)
    return out


def _points(block: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(block["ids"], np.int64), np.frombuffer(block["coords"]).reshape(-1, block["width"])


def _with_bounds(fits: dict[int, list[Fit]]):
    """Adds, per start of the block's dataset, each point's nearest snapshot centroid and how near it and the next are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                X, bounds = _points(block)[1], []
                for f in fits.get(block["dataset_id"], []):
                    found, labels = _nearest(X, f.snapshot)
                    near = found[np.arange(len(X)), labels]
                    found[np.arange(len(X)), labels] = np.inf
                    bounds.append({"start_id": f.start_id, "labels": labels.astype(np.int32).tobytes(),
                                   "near": near.tobytes(), "next": found.min(1).tobytes()})
                yield pa.RecordBatch.from_pylist([{**block, "bounds": bounds}], schema=_BOUNDED)
    return run


def bounded_points(blocks: DataFrame, fits: Iterable[Fit]) -> DataFrame:
    """``blocks`` with every point's bounds to the snapshot centroids of ``fits``."""
    return blocks.mapInArrow(_with_bounds(_by_dataset(fits)), f"{BLOCKS}, {BOUNDS}")


def current_labels(X: np.ndarray, f: Fit, labels: np.ndarray, near: np.ndarray,
                   following: np.ndarray) -> tuple[np.ndarray, int]:
    """Nearest of the current centroids for every point, and how many points had to be measured again.

    A centroid that moved by m since the snapshot is at most m nearer or farther.  While a point's own
    centroid stays nearer than any other can have come, no distance is needed.
    """
    moved = np.empty(len(f.cents))
    moved[f.origin] = np.sqrt(((f.cents - f.snapshot[f.origin]) ** 2).mean(1))
    others = np.array([np.delete(moved, i).max(initial=0.0) for i in range(len(moved))])
    now = np.empty(len(f.cents), np.int64)
    now[f.origin] = np.arange(len(f.cents))
    farthest = near + moved[labels]
    open_ = np.flatnonzero(~(farthest * (1 + ROUNDING) < following - others[labels]))
    out = now[labels]
    out[open_] = _nearest(X[open_], f.cents)[1]
    return out, len(open_)


def _bounds_of(block: dict) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    return {b["start_id"]: (np.frombuffer(b["labels"], np.int32), np.frombuffer(b["near"]), np.frombuffer(b["next"]))
            for b in block["bounds"]}


def _label_runs(paths: dict[int, list[tuple[int, int, list[Fit]]]]):
    """Per point, its labels over all iterations as runs: start_id, point_id, cluster, first and last iteration."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids, X = _points(block)
                for start, number, path in paths.get(block["dataset_id"], []):
                    labels, since, bounds, base = np.full(len(X), -1), np.zeros(len(X), np.int32), None, None
                    for at, f in enumerate([*path, None], start=number):
                        if f is None:
                            now = np.full(len(X), -1)
                        elif bounds is None:
                            found, now = _nearest(X, f.cents)
                            near = found[np.arange(len(X)), now]
                            found[np.arange(len(X)), now] = np.inf
                            bounds, base = (now, near, found.min(1)), f
                        else:
                            known = Fit(start, f.dataset_id, f.cents, base.cents, _origin(base.origin, f.origin))
                            now, measured = current_labels(X, known, *bounds)
                            bounds = bounds if measured < len(X) * STALE else None
                        new = np.flatnonzero(now != labels)
                        ended = new[labels[new] >= 0]
                        if len(ended):
                            yield pa.record_batch({
                                "start_id": pa.array(np.full(len(ended), start)), "point_id": pa.array(ids[ended]),
                                "cluster": pa.array(labels[ended].astype(np.int32)), "first": pa.array(since[ended]),
                                "last": pa.array(np.full(len(ended), at - 1, np.int32))})
                        labels, since[new] = now, at
    return run


def _origin(base: np.ndarray, now: np.ndarray) -> np.ndarray:
    """For each current centroid, the place that its ancestor had when ``base`` was current."""
    place = np.empty(len(base), np.int64)
    place[base] = np.arange(len(base))
    return place[now]


def label_runs(blocks: DataFrame, paths: list[tuple[int, int, int, list[Fit]]]) -> DataFrame:
    """Every point's cluster over the iterations of its starts, one row per run of equal labels.

    ``paths`` holds start_id, dataset_id, the first iteration's number and the centroids of each
    iteration, whose ``origin`` names the starting centroid that each developed from.
    """
    own: dict[int, list[tuple[int, int, list[Fit]]]] = {}
    for start, ds, number, path in paths:
        own.setdefault(ds, []).append((start, number, path))
    return blocks.mapInArrow(_label_runs(own), "start_id long, point_id long, cluster int, first int, last int")


def _partial_sums(fits: dict[int, list[Fit]]):
    """Folds a task's blocks into one row per start and cluster, and counts the points measured."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[tuple[int, int], list] = {}
        for batch in batches:
            for block in batch.to_pylist():
                own = fits.get(block["dataset_id"], [])
                if not own:
                    continue
                ids, X = _points(block)
                bounds = _bounds_of(block) if "bounds" in block else {}
                for f in own:
                    if X.shape[1] != f.cents.shape[1]:
                        raise ValueError(f"centroids have {f.cents.shape[1]} coordinates, points {X.shape[1]}")
                    if f.start_id in bounds:
                        labels, measured = current_labels(X, f, *bounds[f.start_id])
                    else:
                        labels, measured = _nearest(X, f.cents)[1], len(X)
                    for c in np.flatnonzero(np.bincount(labels, minlength=len(f.cents))):
                        mine = labels == c
                        part = [int(mine.sum()), int(ids[mine].min()), X[mine].sum(axis=0), measured]
                        old = acc.get((f.start_id, int(c)))
                        acc[f.start_id, int(c)] = part if old is None else [
                            old[0] + part[0], min(old[1], part[1]), old[2] + part[2], old[3] + measured]
                        measured = 0
        rows = [{"start_id": s, "cluster": c, "size": n, "first_point_id": i, "sums": v.tolist(), "measured": m}
                for (s, c), (n, i, v, m) in acc.items()]
        yield pa.RecordBatch.from_pylist(rows, schema=_SUMS_ARROW)
    return run


def cluster_sums(blocks: DataFrame, fits: list[Fit]) -> tuple[dict[int, dict[int, tuple]], dict[int, int]]:
    """Label packed points by the nearest centroid of every start and sum each cluster's members.

    Returns, per start and occupied cluster, the member count, smallest member point_id and coordinate
    sums; and per start the number of points whose distances were measured.  Tasks emit one row per
    start and cluster, whatever the number of points.
    """
    partial = blocks.mapInArrow(_partial_sums(_by_dataset(fits)), _SUMS_SCHEMA)
    # One row per coordinate keeps the plan the same for every width and iteration.
    merged = (partial.select("start_id", "cluster", "size", "first_point_id", "measured", F.posexplode("sums").alias("at", "v"))
              .groupBy("start_id", "cluster", "at").agg(
                  F.sum("size").alias("size"), F.min("first_point_id").alias("first_point_id"),
                  F.sum("measured").alias("measured"), F.sum("v").alias("v")))
    widths = {f.start_id: f.cents.shape[1] for f in fits}
    found: dict[int, dict[int, tuple]] = {}
    measured: dict[int, int] = {}
    for r in merged.collect():
        s, c = r["start_id"], r["cluster"]
        own = found.setdefault(s, {})
        if c not in own:
            own[c] = r["size"], r["first_point_id"], np.zeros(widths[s])
            measured[s] = measured.get(s, 0) + r["measured"]
        own[c][2][r["at"]] = r["v"]
    return found, measured


def cache_spread(points: DataFrame, key: str) -> DataFrame:
    """Persist ``points`` for repeated passes, with at least one partition per task slot.

    Every pass of an iterative fit is CPU-bound per row.  When the points
    arrive in fewer partitions than the cluster has task slots (a small table
    whose shuffle output adaptive execution coalesced), they are hash-spread
    by ``key`` once so that every slot works on each pass.  A large table
    already has more partitions than slots and is cached as it is, with no
    extra shuffle.
    """
    cached = points.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    slots = cached.sparkSession.sparkContext.defaultParallelism
    if cached.rdd.getNumPartitions() >= slots:
        return cached
    spread = points.repartition(slots, key).persist(StorageLevel.MEMORY_AND_DISK)
    spread.count()
    cached.unpersist()
    return spread

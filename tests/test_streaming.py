"""Streaming jobs: results equal their batch statements, and a stopped stream resumes exactly."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tablefit.plans import clustering
from tablefit.sinks.store import TableStore
from tablefit.streaming import jobs
from tablefit.streaming.log import EpochLog
from tests.compare import assert_same, duck_rows
from tests.conftest import duck

CURRENT_WITH_VALID_SQL = """
SELECT row_id, dataset_id, x, y, observed_at, loaded_at,
       coalesce(isfinite(x), false) AND coalesce(isfinite(y), false) AS valid
FROM regression_rows QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
"""

STATS_SQL = """
SELECT dataset_id, count(*)::BIGINT AS n, avg(x) AS mean_x, avg(y) AS mean_y, min(x) AS min_x, max(x) AS max_x
FROM (SELECT * FROM regression_rows
      QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1)
WHERE coalesce(isfinite(x), false) AND coalesce(isfinite(y), false)
GROUP BY dataset_id
"""

DEVICE_SQL = """
WITH cur AS (SELECT * FROM cluster_points
             QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY loaded_at DESC) = 1)
SELECT lower(trim(c.device)) AS device, CAST(c.observed_at AS DATE) AS obs_date, count(*)::BIGINT AS points,
       count(*) FILTER (WHERE NOT (coalesce(len(c.coords) = d.n_features, false) AND
         coalesce(list_bool_and(list_transform(c.coords, lambda v: coalesce(isfinite(v), false))), false)))::BIGINT AS bad
FROM cur c LEFT JOIN datasets d USING (dataset_id)
GROUP BY 1, 2
"""


def split_copy(src: str, table: str, parts: int) -> tuple[str, list[str]]:
    """Copy the catalogue tables and split ``table`` by loaded_at into ``parts`` arrival files.

    The split files are made up for the test: the same rows, cut into arrivals.
    """
    out = tempfile.mkdtemp(prefix="tablefit-arrivals-")
    for name in ("datasets", "model_starts", "centroid_starts"):
        pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")), os.path.join(out, f"{name}.parquet"))
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    order = pc.sort_indices(data, sort_keys=[("loaded_at", "ascending")])
    data = data.take(order)
    cuts = np.linspace(0, data.num_rows, parts + 1).astype(int)
    files = []
    for i in range(parts):
        path = os.path.join(out, f"{table}-{i:03d}.parquet")
        files.append((path, data.slice(cuts[i], cuts[i + 1] - cuts[i])))
    return out, files


def test_latest_versions_match_sql(spark, odd_dir):
    got = jobs.stream_load_regression_rows(spark, odd_dir)
    assert_same(got, duck_rows(duck(odd_dir), CURRENT_WITH_VALID_SQL), key=["row_id"])


def test_stopped_stream_resumes_without_loss_or_repeat(spark, odd_dir):
    folder, files = split_copy(odd_dir, "regression_rows", 4)
    store = TableStore(spark, run="resume-test")
    for path, part in files[:2]:
        pq.write_table(part, path)
    first = jobs.stream_dataset_stats(spark, folder, store=store, files_per_batch=1).count()
    assert first > 0
    for path, part in files[2:]:
        pq.write_table(part, path)
    got = jobs.stream_dataset_stats(spark, folder, store=store, files_per_batch=1)
    assert_same(got, duck_rows(duck(odd_dir), STATS_SQL), key=["dataset_id"])
    again = jobs.stream_load_regression_rows(spark, folder, store=TableStore(spark, run="split-once"), files_per_batch=1)
    assert_same(again, duck_rows(duck(odd_dir), CURRENT_WITH_VALID_SQL), key=["row_id"])


ARRIVALS = [
    (jobs.stream_load_cluster_points, "cluster_points", "_checkpoint_points", ["point_id"]),
    (jobs.stream_cluster_assign, "cluster_points", "_checkpoint_assign", ["start_id", "point_id"]),
    (jobs.device_point_counts, "cluster_points", "_checkpoint_devices", ["device", "obs_date"]),
    (jobs.stream_load_regression_rows, "regression_rows", "_checkpoint_regression", ["row_id"]),
    (jobs.stream_dataset_stats, "regression_rows", "_checkpoint_regression", ["dataset_id"]),
    (jobs.windowed_loss_monitor, "regression_rows", "_checkpoint_windows", ["start_id", "window_start"]),
]


@pytest.mark.parametrize("job,table,checkpoint,key", ARRIVALS, ids=[c[0].__name__ for c in ARRIVALS])
def test_a_table_in_many_files_is_one_arrival(spark, odd_dir, job, table, checkpoint, key):
    folder, files = split_copy(odd_dir, table, 3)
    for i, (path, part) in enumerate(files):
        pq.write_table(part, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    store = TableStore(spark)
    got = job(spark, folder, store=store)
    commits = os.listdir(os.path.join(store.path(checkpoint), "commits"))
    assert [c for c in commits if c.isdigit()] == ["0"]
    by_file = job(spark, folder, store=TableStore(spark), files_per_batch=1)
    assert_same(got, (by_file.columns, [tuple(r) for r in by_file.collect()]), key=key)


def test_device_counts_match_sql(spark, odd_dir):
    assert_same(jobs.device_point_counts(spark, odd_dir), duck_rows(duck(odd_dir), DEVICE_SQL),
                key=["device", "obs_date"])


def test_stream_assignments_equal_batch_assignments(spark, odd_dir):
    got = {(r.start_id, r.point_id): r.cluster for r in jobs.stream_cluster_assign(spark, odd_dir).collect()}
    want = {(r.start_id, r.point_id): r.cluster for r in clustering.assign_clusters(spark, odd_dir).collect()}
    assert got == want


def brute_windows(spark, folder):
    rows = spark.read.parquet(os.path.join(folder, "regression_rows.parquet")).toPandas()
    starts = spark.read.parquet(os.path.join(folder, "model_starts.parquet")).toPandas()
    starts = starts[starts.model == "simple"]
    rows["window_start"] = rows.observed_at.dt.floor("h")
    rows["in_time"] = rows.loaded_at <= rows.window_start + pd.Timedelta(hours=7)
    out = {}
    for (ds, ws), g in rows.groupby(["dataset_id", "window_start"]):
        dropped = sum(1 for _, v in g.groupby("row_id") if not v.in_time.any())
        ok = g[g.in_time].sort_values("loaded_at").groupby("row_id").tail(1)
        ok = ok[np.isfinite(ok.x) & np.isfinite(ok.y)]
        if len(ok) == 0:
            continue
        for s in starts[starts.dataset_id == ds].itertuples():
            r = ok.x.to_numpy() * s.w[0] + s.b - ok.y.to_numpy()
            out[(s.start_id, ws.to_pydatetime())] = (len(ok), float(np.mean(r * r) / 2), dropped)
    return out


def test_window_monitor_matches_brute_force(spark, odd_dir):
    got = {(r.start_id, r.window_start): (r.n, r.loss, r.dropped)
           for r in jobs.windowed_loss_monitor(spark, odd_dir).collect()}
    want = brute_windows(spark, odd_dir)
    assert got.keys() == want.keys()
    for k, (n, loss, dropped) in want.items():
        assert got[k][0] == n and got[k][2] == dropped
        assert math.isclose(got[k][1], loss, rel_tol=1e-9, abs_tol=1e-12)


def test_window_monitor_counts_rows_that_come_after_their_window_closed(spark, odd_dir):
    folder, files = split_copy(odd_dir, "regression_rows", 24)
    for i, (path, part) in enumerate(files):
        pq.write_table(part, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    store = TableStore(spark)
    got = {(r.start_id, r.window_start): (r.n, r.loss, r.dropped)
           for r in jobs.windowed_loss_monitor(spark, folder, store=store, files_per_batch=1).collect()}
    want = brute_windows(spark, odd_dir)
    assert got.keys() == want.keys() and sum(v[2] for v in want.values()) > 0
    for k, (n, loss, dropped) in want.items():
        assert (got[k][0], got[k][2]) == (n, dropped) and math.isclose(got[k][1], loss, rel_tol=1e-9, abs_tol=1e-12)
    emitted = EpochLog(store, "window_results").read()
    assert emitted.count() == emitted.select("start_id", "window_start").distinct().count()
    assert EpochLog(store, "window_arrivals").read().count() < sum(part.num_rows for _, part in files) / 4


def test_online_fit_takes_one_step_per_batch(spark, odd_dir):
    got = jobs.stream_online_linear_fit(spark, odd_dir).collect()
    assert got and all(r.batches <= 1 for r in got)


RESTARTED = [
    (jobs.windowed_loss_monitor, "regression_rows", "window_results", ["start_id", "window_start"]),
    (jobs.windowed_loss_monitor, "regression_rows", "window_arrivals", ["start_id", "window_start"]),
    (jobs.stream_online_linear_fit, "regression_rows", "online_params", ["start_id"]),
    (jobs.stream_cluster_assign, "cluster_points", "assignments_log", ["start_id", "point_id"]),
]


@pytest.mark.parametrize("job,table,log,key", RESTARTED, ids=[f"{c[0].__name__}-{c[2]}" for c in RESTARTED])
def test_restarts_give_the_single_pass_result(spark, odd_dir, monkeypatch, job, table, log, key):
    """Three arrivals over three runs, one of them stopped after its write and before its commit."""
    folder, files = split_copy(odd_dir, table, 3)
    store, write, stopped = TableStore(spark), EpochLog.write, []

    def write_then_stop(self, df, epoch):
        write(self, df, epoch)
        if self.name == log and epoch == 1 and not stopped:
            stopped.append(epoch)
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(EpochLog, "write", write_then_stop)
    for i, (path, part) in enumerate(files):
        pq.write_table(part, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        if i == 1:
            with pytest.raises(Exception, match="stopped for the test"):
                job(spark, folder, store=store)
        pieces = job(spark, folder, store=store)
    assert stopped
    once = job(spark, folder, store=TableStore(spark))
    assert_same(pieces, (once.columns, [tuple(r) for r in once.collect()]), key=key)


def test_stats_follow_retractions_and_recount_ranges(spark):
    """Arrivals made up for the test: the minimum's row is corrected upward, a row turns invalid,
    a row moves to another dataset, an older version arrives late and a copy is delivered again."""
    import datetime as dt

    import pyarrow as pa

    folder = tempfile.mkdtemp(prefix="tablefit-stats-")
    t0 = dt.datetime(2026, 5, 1)

    def at(minutes):
        return t0 + dt.timedelta(minutes=minutes)

    batches = [
        [(1, 10, 1.0, 2.0, at(1)), (2, 10, 5.0, 1.0, at(1)), (3, 10, 9.0, 0.5, at(1)), (4, 20, -3.0, 4.0, at(1))],
        [(1, 10, 4.0, 2.5, at(5)), (3, 10, float("nan"), 0.5, at(5)), (5, 20, 7.0, 1.0, at(5))],
        [(6, 10, 2.0, None, at(12)), (7, 10, 6.5, 3.0, at(12))],
        [(2, 20, 5.0, 1.0, at(9)), (4, 20, -9.0, 9.0, at(0)), (4, 20, -3.0, 4.0, at(1))],
    ]
    for i, rows in enumerate(batches):
        table = pa.table({
            "row_id": pa.array([r[0] for r in rows], pa.int64()),
            "dataset_id": pa.array([r[1] for r in rows], pa.int64()),
            "x": pa.array([r[2] for r in rows], pa.float64()),
            "y": pa.array([r[3] for r in rows], pa.float64()),
            "source": pa.array(["feed"] * len(rows), pa.string()),
            "observed_at": pa.array([t0] * len(rows), pa.timestamp("us")),
            "loaded_at": pa.array([r[4] for r in rows], pa.timestamp("us")),
        })
        pq.write_table(table, os.path.join(folder, f"regression_rows-{i:03d}.parquet"))
        os.utime(os.path.join(folder, f"regression_rows-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    stats = jobs.stream_dataset_stats(spark, folder, store=TableStore(spark), files_per_batch=1)
    got = {r.dataset_id: r for r in stats.collect()}

    every = pd.DataFrame([r for b in batches for r in b], columns=["row_id", "dataset_id", "x", "y", "loaded_at"])
    cur = every.sort_values("loaded_at").groupby("row_id").tail(1)
    cur = cur[np.isfinite(cur.x.astype(float)) & np.isfinite(cur.y.astype(float))]
    want = {ds: g for ds, g in cur.groupby("dataset_id")}
    assert set(got) == set(want)
    for ds, g in want.items():
        r = got[ds]
        assert r.n == len(g)
        assert math.isclose(r.mean_x, g.x.mean(), rel_tol=1e-12)
        assert math.isclose(r.mean_y, g.y.mean(), rel_tol=1e-12)
        assert (r.min_x, r.max_x) == (g.x.min(), g.x.max())

"""Tables updated in place, against the latest version of every id.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tablefit.sinks.keyed import KeyedTable
from tablefit.sinks.store import TableStore
from tablefit.streaming import jobs
from tests.test_streaming import split_copy

SCHEMA = "id long, v double, tags array<string>, loaded_at timestamp_ntz"


def batches(seed):
    rng, t0 = random.Random(seed), dt.datetime(2026, 1, 1)
    return [[(rng.randrange(60), rng.choice([None, float(i)]), [str(i)], t0 + dt.timedelta(minutes=100 * b + i))
             for i in range(n)] for b, n in enumerate((50, 3, 0, 40))]


def test_table_follows_every_batch(spark):
    store, latest = TableStore(spark), {}
    for rows in batches(1):
        KeyedTable(store, "t", "id", buckets=7).upsert(spark.createDataFrame(rows, SCHEMA))
        for r in rows:
            latest[r[0]] = max(r, latest.get(r[0], r), key=lambda x: x[3])
        got = KeyedTable(store, "t", "id").read().select("id", "v", "tags", "loaded_at").collect()
        assert sorted(tuple(r) for r in got) == sorted(latest.values())


def test_old_versions_and_repeated_batches_change_nothing(spark):
    table, (rows, *_) = KeyedTable(TableStore(spark), "t", "id"), batches(2)
    frame = spark.createDataFrame(rows, SCHEMA)
    table.upsert(frame)
    before = sorted(map(tuple, table.read().collect()))
    table.upsert(frame)
    table.upsert(frame.withColumns({"v": F.lit(-1.0), "loaded_at": F.lit("2025-01-01").cast("timestamp_ntz")}))
    assert sorted(map(tuple, table.read().collect())) == before


def test_small_batches_rewrite_few_buckets_and_stopped_ones_none(spark, monkeypatch):
    store = TableStore(spark)
    table = KeyedTable(store, "t", "id", buckets=16)
    table.upsert(spark.createDataFrame(batches(3)[0], SCHEMA))
    before = sorted(map(tuple, table.read().collect()))
    new = spark.createDataFrame([(1, 9.0, [], dt.datetime(2027, 1, 1))], SCHEMA)
    with monkeypatch.context() as m:
        m.setattr(spark, "createDataFrame", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped for the test")))
        with pytest.raises(RuntimeError):
            table.upsert(new)
    assert sorted(map(tuple, table.read().collect())) == before
    table.upsert(new)
    rewritten = os.listdir(os.path.join(store.path("t"), "rows", "_version=2"))
    assert len([d for d in rewritten if d.startswith("_bucket")]) == 1
    assert table.read().where("id = 1 and v = 9").count() == 1


def test_rows_written_do_not_grow_with_the_square_of_the_batches(spark):
    store, t0 = TableStore(spark), dt.datetime(2026, 1, 1)
    for b in range(8):
        ids = [*range(20 * b, 20 * b + 20)] + [0] * (b > 0)
        rows = [(i, float(b), [], t0 + dt.timedelta(minutes=b)) for i in ids]
        KeyedTable(store, "t", "id", buckets=1).upsert(spark.createDataFrame(rows, SCHEMA))
    got = {r["id"]: r["v"] for r in KeyedTable(store, "t", "id").read().collect()}
    assert got == {i: 7.0 if i == 0 else float(i // 20) for i in range(160)}
    assert KeyedTable(store, "t", "id").read().count() == 160
    written = spark.read.parquet(os.path.join(store.path("t"), "rows")).count()
    assert written <= 3 * 167  # 20 or 21 rows a batch; rewriting the whole table each time makes 720


def test_streamed_points_are_current_after_every_run(spark, odd_dir):
    import pyarrow.parquet as pq
    folder, files = split_copy(odd_dir, "cluster_points", 3)
    store = TableStore(spark)
    for i, (path, part) in enumerate(files):
        pq.write_table(part, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        got = jobs.stream_load_cluster_points(spark, folder, store=store)
        seen = [pq.read_table(p) for p, _ in files[:i + 1]]
        assert got.count() == len({v for t in seen for v in t.column("point_id").to_pylist()})
    want = jobs.stream_load_cluster_points(spark, odd_dir)
    key = lambda r: (r.point_id, r.loaded_at, r.status, r.device, str(r.coords))
    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))
    from tablefit.plans import loading
    loaded = {r.point_id: r.status for r in loading.load_cluster_points(spark, odd_dir).collect()}
    assert {r.point_id: r.status for r in got.collect()} == loaded

"""Streaming jobs over observation tables read as file streams in arrival order.

Each job is a Structured Streaming query whose micro-batches are handled by
``foreachBatch`` into epoch-partitioned logs (:mod:`tablefit.streaming.log`),
with its progress in a checkpoint folder, so a stopped job resumes where it
left off.  The functions run the stream over everything available and return
the job's current result table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.functions.columns import is_finite, utc_date, utc_timestamp, valid_array
from tablefit.operators.cleaning import bounded_broadcast, current_rows
from tablefit.operators.kmeans import assign
from tablefit.sinks.keyed import KeyedTable
from tablefit.sinks.store import TableStore
from tablefit.sources.tables import Tables
from tablefit.streaming.log import EpochLog, run_available

_REG_COLS = ["row_id", "dataset_id", "x", "y", "observed_at", "loaded_at"]
_PT_COLS = ["point_id", "dataset_id", "coords", "device", "observed_at", "loaded_at"]


def _regression_versions(spark: SparkSession, base_dir: str, store: TableStore, files_per_batch: int | None = None,
                       on_batch=None) -> EpochLog:
    """Stream regression_rows into a log of per-batch latest versions."""
    t = Tables(spark, base_dir)
    log = EpochLog(store, "regression_versions")

    def handle(batch: DataFrame, epoch: int):
        log.write(current_rows(batch.select(*_REG_COLS), "row_id"), epoch)
        if on_batch is not None:
            on_batch(batch, epoch, log)

    run_available(spark, t.stream("regression_rows", files_per_batch), handle,
                  store.path("_checkpoint_regression"))
    return log


def stream_load_regression_rows(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Latest version of every one-feature sample; ``valid`` when x and y are finite.

    The table is up to date after every micro-batch, which rewrites only the parts that its samples
    are in.  A replayed batch changes nothing.
    """
    store = store or TableStore(spark)
    table = KeyedTable(store, "regression_current", "row_id")

    def handle(batch: DataFrame, epoch: int):
        valid = is_finite(F.col("x")) & is_finite(F.col("y"))
        table.upsert(batch.select(*_REG_COLS).withColumn("valid", valid))

    run_available(spark, Tables(spark, base_dir).stream("regression_rows", files_per_batch), handle,
                  store.path("_checkpoint_regression"))
    return table.read()


def _valid_regression(df: DataFrame) -> DataFrame:
    return df.where(is_finite(F.col("x")) & is_finite(F.col("y")))


def _dataset_stats(cur: DataFrame) -> DataFrame:
    return (_valid_regression(cur).groupBy("dataset_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y"),
                 F.min("x").alias("min_x"), F.max("x").alias("max_x")))


def stream_dataset_stats(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Per-dataset count and feature summaries over the latest valid version of every sample.

    After every micro-batch the summaries of the datasets it touched (those of
    its samples and those its samples were in before) are recomputed from the
    merged latest versions and written for that epoch; a correction replaces
    its earlier version, an invalid later version removes the row, and a
    sample that moves leaves its old dataset.  The result holds each dataset's
    most recent summary.
    """
    store = store or TableStore(spark)
    stats = EpochLog(store, "dataset_stats")

    def on_batch(batch: DataFrame, epoch: int, log: EpochLog):
        # A sample may move between datasets: the ones it left change too.
        ids = batch.select("row_id").distinct()
        left = (log.read().where(F.col("_epoch") < epoch).join(ids, "row_id", "left_semi")
                .select("dataset_id"))
        touched = batch.select("dataset_id").unionByName(left).distinct().cache()
        fresh = _dataset_stats(log.latest(["row_id"]).join(bounded_broadcast(touched), "dataset_id"))
        # A dataset that has no valid row left gets a summary of zero rows.
        stats.write(touched.join(fresh, "dataset_id", "left").fillna(0, "n").withColumn("epoch", F.lit(epoch)), epoch)
        touched.unpersist()

    _regression_versions(spark, base_dir, store, files_per_batch, on_batch)
    latest = (stats.read().drop("_epoch").groupBy("dataset_id")
              .agg(F.max_by(F.struct("n", "mean_x", "mean_y", "min_x", "max_x"), "epoch").alias("s")))
    out = latest.select("dataset_id", "s.*").where(F.col("n") > 0)
    return store.write(out, "dataset_stats_current")


def _point_status(points: DataFrame, datasets: DataFrame) -> DataFrame:
    cat = bounded_broadcast(datasets.select("dataset_id", F.col("kind").alias("_kind"),
                                            F.col("n_features").alias("_width")))
    p = points.join(cat, "dataset_id", "left")
    ok = F.coalesce(F.col("_kind") == "blobs", F.lit(False)) & valid_array(F.col("coords"), F.col("_width"))
    bad_width = F.col("coords").isNull() | F.coalesce(F.size("coords") != F.col("_width"), F.lit(False))
    return p.withColumn("status", F.when(ok, "ok").when(bad_width, "bad_width").otherwise("invalid"))


def stream_load_cluster_points(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Latest version of every clustering point with its status: 'ok', 'bad_width' or 'invalid'.

    Every micro-batch brings the table up to date; its clean and quarantined points lie in separate
    folders, and a later version moves a point between them.  Nothing is dropped for lateness.
    """
    t = Tables(spark, base_dir)
    store = store or TableStore(spark)
    table = KeyedTable(store, "points_current", "point_id", split_by="clean")
    datasets = t.datasets

    def handle(batch: DataFrame, epoch: int):
        checked = _point_status(batch.select(*_PT_COLS), datasets)
        table.upsert(checked.select(*_PT_COLS, "status", (F.col("status") == "ok").alias("clean")))

    run_available(spark, t.stream("cluster_points", files_per_batch), handle,
                  store.path("_checkpoint_points"))
    return table.read().select(*_PT_COLS, "status")


def stream_cluster_assign(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Nearest starting centroid of every streamed point, per start on its dataset.

    Each micro-batch assigns its latest valid versions and marks every version
    it saw; the result keeps the assignments of each point's latest version.
    """
    t = Tables(spark, base_dir)
    store = store or TableStore(spark)
    log = EpochLog(store, "assignments_log")
    datasets = t.datasets
    cs = t.centroid_starts
    starts = bounded_broadcast(cs.groupBy("start_id", "dataset_id")
                               .agg(F.array_sort(F.collect_list(F.struct("cluster", "centroid"))).alias("_c"))
                               .select("start_id", "dataset_id",
                                       F.transform("_c", lambda s: s["centroid"]).alias("cents")))
    starts = starts.cache()

    def handle(batch: DataFrame, epoch: int):
        latest = _point_status(current_rows(batch.select(*_PT_COLS), "point_id"), datasets)
        pts = latest.select("point_id", "dataset_id", "coords", "loaded_at", "status").cache()
        scored = assign(pts.where(F.col("status") == "ok"), starts).select(
            "start_id", "point_id", "loaded_at", F.lit(True).alias("valid"), "cluster",
            F.element_at("distances", F.col("cluster") + 1).alias("distance"))
        # Every version leaves a marker, so one that is invalid or in another dataset ends older assignments.
        seen = pts.select(
            F.lit(None).cast("long").alias("start_id"), "point_id", "loaded_at", F.lit(False).alias("valid"),
            F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
        log.write(scored.unionByName(seen), epoch)
        pts.unpersist()

    try:
        run_available(spark, t.stream("cluster_points", files_per_batch), handle,
                      store.path("_checkpoint_assign"))
    finally:
        starts.unpersist()
    # Dealt out by point once, which serves both steps; a copy that came again left the same assignment twice.
    last = F.max("loaded_at").over(Window.partitionBy("point_id"))
    out = (log.read().withColumn("_last", last).where("valid and loaded_at = _last")
           .dropDuplicates(["start_id", "point_id"]).select("start_id", "point_id", "cluster", "distance"))
    return store.write(out, "stream_assignments")


WINDOW_SECONDS = 3600
CLOSE_AFTER_SECONDS = 6 * 3600


_WINDOW_ROW = ["dataset_id", "window_start", "row_id"]


def _window_losses(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """Per simple start and hour window: its finite rows and their loss."""
    r = F.col("x") * F.element_at("w", 1) + F.col("b") - F.col("y")
    return (_valid_regression(rows).join(bounded_broadcast(starts), "dataset_id")
            .groupBy("start_id", "dataset_id", "window_start")
            .agg(F.count(F.lit(1)).alias("n"), (F.avg(r * r) / 2).alias("loss")))


def windowed_loss_monitor(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                          files_per_batch: int | None = None, flush_at_end: bool = True) -> DataFrame:
    """Loss of every one-feature start per hour of observation, each hour emitted once when it closes.

    A window [h, h + 1 hour) closes six hours after it ends, by the arrival clock (greatest loaded_at so
    far).  Between micro-batches only the current rows of open windows are kept, in two folders that are
    written by turns, so a replayed batch finds what it started from.  Of closed windows only row ids
    stay: rows that arrive too late are counted against them whenever the table is read.  With
    ``flush_at_end`` the returned table also has the windows still open, as far as they have come; they
    are not emitted, and later runs complete them.
    """
    t = Tables(spark, base_dir)
    store = store or TableStore(spark)
    current = EpochLog(store, "window_arrivals")
    emitted = EpochLog(store, "window_results")
    counted = EpochLog(store, "window_counted_ids")
    late = EpochLog(store, "window_late_ids")
    starts = bounded_broadcast(t.model_starts.where(F.col("model") == "simple")
                               .select("start_id", "dataset_id", "w", "b")).cache()
    closes = F.col("window_start") + F.expr(f"INTERVAL {WINDOW_SECONDS + CLOSE_AFTER_SECONDS} SECONDS")

    def handle(batch: DataFrame, epoch: int):
        rows = batch.select(*_WINDOW_ROW[::2], F.date_trunc("hour", "observed_at").alias("window_start"), "x", "y", "loaded_at")
        clock = None
        kept = rows.limit(0)
        if epoch:
            before = current.read_epoch((epoch - 1) % 2)
            clock = before.agg(F.max("loaded_at")).first()[0]
            kept = before.where(F.col("window_start").isNotNull())
        now = max(c for c in (clock, rows.agg(F.max("loaded_at")).first()[0], datetime.min) if c is not None)
        in_time = F.col("loaded_at") <= closes
        if clock is not None:  # what belongs to an emitted window comes too late, whatever it says
            in_time = in_time & (closes >= utc_timestamp(str(clock)))
        late.write(rows.where(~in_time).select(*_WINDOW_ROW).distinct(), epoch)
        merged = (kept.unionByName(rows.where(in_time)).groupBy(*_WINDOW_ROW)
                  .agg(*[F.max_by(c, "loaded_at").alias(c) for c in ("x", "y", "loaded_at")]).cache())
        closed = merged.where(closes < utc_timestamp(str(now)))
        emitted.write(_window_losses(closed, starts), epoch)
        counted.write(closed.select(*_WINDOW_ROW), epoch)
        mark = spark.createDataFrame([(None, None, None, None, None, now)], merged.schema)
        current.write(merged.where(closes >= utc_timestamp(str(now))).unionByName(mark), epoch % 2)
        merged.unpersist()

    try:
        run_available(spark, t.stream("regression_rows", files_per_batch), handle,
                      store.path("_checkpoint_windows"))
        if not emitted.exists():
            return spark.createDataFrame([], "start_id long, window_start timestamp_ntz, n bigint, loss double, "
                                             "dropped bigint")
        still_open = current.read_epoch(max(emitted.epochs()) % 2).where(F.col("window_start").isNotNull())
        losses = emitted.read().drop("_epoch")
        if flush_at_end:
            losses = losses.unionByName(_window_losses(still_open, starts))
        known = counted.read().select(*_WINDOW_ROW).unionByName(still_open.select(*_WINDOW_ROW))
        dropped = (late.read().select(*_WINDOW_ROW).distinct().join(known, _WINDOW_ROW, "left_anti")
                   .groupBy("dataset_id", "window_start").agg(F.count(F.lit(1)).alias("dropped")))
        return store.write(losses.join(dropped, ["dataset_id", "window_start"], "left").select(
            "start_id", "window_start", "n", "loss", F.coalesce("dropped", F.lit(0).cast("long")).alias("dropped")),
            "window_table")
    finally:
        starts.unpersist()


def device_point_counts(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Points per sending device (trimmed, lower case) and UTC day, and how many were malformed.

    Only the latest version of each point counts, valid or not.
    """
    t = Tables(spark, base_dir)
    store = store or TableStore(spark)
    log = EpochLog(store, "device_versions")

    def handle(batch: DataFrame, epoch: int):
        log.write(current_rows(batch.select(*_PT_COLS), "point_id"), epoch)

    run_available(spark, t.stream("cluster_points", files_per_batch), handle,
                  store.path("_checkpoint_devices"))
    cur = log.latest(["point_id"])
    cat = bounded_broadcast(t.datasets.select("dataset_id", F.col("n_features").alias("_width")))
    p = cur.join(cat, "dataset_id", "left")
    bad = ~valid_array(F.col("coords"), F.col("_width"))
    out = (p.groupBy(F.lower(F.trim(F.col("device"))).alias("device"), utc_date(F.col("observed_at")).alias("obs_date"))
           .agg(F.count(F.lit(1)).alias("points"), F.count(F.when(bad, 1)).alias("bad")))
    return store.write(out, "device_counts")


def stream_online_linear_fit(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                             files_per_batch: int = 1) -> DataFrame:
    """Update every one-feature start by one gradient step per arriving micro-batch.

    The step uses the batch's latest valid rows of the start's dataset
    (half-MSE gradients at the parameters before the step).  Parameters after
    every batch are written for that epoch, so a restart continues from the
    last committed batch.
    """
    t = Tables(spark, base_dir)
    store = store or TableStore(spark)
    params = EpochLog(store, "online_params")
    starts = t.model_starts.where(F.col("model") == "simple").select(
        "start_id", "dataset_id", F.element_at("w", 1).alias("w"), "b", "lr").collect()
    kinds = t.datasets.select("dataset_id", "kind")
    state = {int(s["start_id"]): [float(s["w"]), float(s["b"]), 0, 0] for s in starts}

    def restore(before: int | None = None) -> None:
        """Take up the parameters after the last epoch, or after the last one before a given epoch."""
        if not any(before is None or e < before for e in params.epochs()):
            return
        for r in (params.read().where(F.lit(True) if before is None else F.col("_epoch") < before).groupBy("start_id")
                  .agg(F.max_by(F.struct("w", "b", "batches", "rows_seen"), "_epoch").alias("p")).collect()):
            state[int(r["start_id"])] = [r["p"]["w"], r["p"]["b"], r["p"]["batches"], r["p"]["rows_seen"]]
    info = {int(s["start_id"]): s for s in starts}
    begun = []

    def handle(batch: DataFrame, epoch: int):
        if not begun:  # a replayed epoch must not build on its own earlier result
            restore(before=epoch)
            begun.append(epoch)
        rows = _valid_regression(current_rows(batch.select(*_REG_COLS), "row_id"))
        rows = rows.join(bounded_broadcast(kinds.where(F.col("kind") == "simple")), "dataset_id")
        cur = spark.createDataFrame([(sid, int(info[sid]["dataset_id"]), st[0], st[1]) for sid, st in state.items()],
                                    "start_id long, dataset_id long, pw double, pb double")
        r = F.col("x") * F.col("pw") + F.col("pb") - F.col("y")
        grads = {int(g["start_id"]): g for g in
                 rows.join(bounded_broadcast(cur), "dataset_id").groupBy("start_id")
                 .agg(F.avg(r * F.col("x")).alias("gw"), F.avg(r).alias("gb"), F.count(F.lit(1)).alias("n"))
                 .collect()}
        for sid, g in grads.items():
            st, lr = state[sid], float(info[sid]["lr"])
            st[0], st[1] = st[0] - lr * g["gw"], st[1] - lr * g["gb"]
            st[2] += 1
            st[3] += int(g["n"])
        params.write(spark.createDataFrame(
            [(sid, int(info[sid]["dataset_id"]), st[0], st[1], st[2], st[3]) for sid, st in state.items()],
            "start_id long, dataset_id long, w double, b double, batches int, rows_seen long"), epoch)

    run_available(spark, t.stream("regression_rows", files_per_batch), handle,
                  store.path("_checkpoint_online"))
    if not begun:
        restore()
    out = spark.createDataFrame(
        [(sid, int(info[sid]["dataset_id"]), st[2], st[3], st[0], st[1]) for sid, st in state.items()],
        "start_id long, dataset_id long, batches int, rows_seen long, w double, b double")
    return store.write(out, "online_fit")


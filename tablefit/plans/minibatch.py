"""Mini-batch gradient descent: one random batch of rows per step.

Each step draws ``batch_size`` distinct rows of the start's dataset (by
position, repeatable from the start's seed and the step), computes the
gradients on that batch with the parameters before the step, logs the batch
loss every ``log_every`` steps, and updates weight and intercept together.
A batch larger than the dataset is an error for that start; no early stop.

Steps are sequential by nature, but the rows they touch are bounded by
steps x batch_size, not by the table.  The positions a run of steps draws are
found on the executors and joined to the numbered pool; one task per start
then folds those steps over the drawn rows alone.  A run is as long as its rows
fit CHUNK_BYTES.  A single batch above that bound is never gathered: its
gradient is a distributed sum, one job per step.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.operators.sampling import STEPS_PER_BLOCK, BatchDraws, per_group_tasks, pool_index
from tablefit.sinks.store import TableStore

#: Bytes of drawn rows (features and targets as doubles) one fold task may hold.
CHUNK_BYTES = 64 * 1024 * 1024

STEP_SCHEMA = ("start_id long, step int, w array<double>, b double, loss double, is_final boolean, "
               "status string, n_rows long, steps_done int")
STEP_ARROW_SCHEMA = pa.schema([
    ("start_id", pa.int64()), ("step", pa.int32()), ("w", pa.list_(pa.float64())), ("b", pa.float64()),
    ("loss", pa.float64()), ("is_final", pa.bool_()), ("status", pa.string()), ("n_rows", pa.int64()),
    ("steps_done", pa.int32())])
BLOCK_SCHEMA = "start_id long, dataset_id long, seed long, n long, m long, lo int, hi int"
POSITION_SCHEMA = "start_id long, dataset_id long, idx long"


def _batch_update(X, y, w, b, logistic: bool, squared: bool, want_loss: bool):
    z = X @ w + b
    if logistic:
        p = 1.0 / (1.0 + np.exp(-z))
        g = (p - y) * p * (1.0 - p) if squared else p - y
        loss = float(np.mean(np.maximum(z, 0.0) - y * z + np.log1p(np.exp(-np.abs(z))))) if want_loss else None
    else:
        g = z - y
        loss = float(np.mean(g * g) / 2.0) if want_loss else None
    return (g[:, None] * X).mean(axis=0), float(np.mean(g)), loss


def _finite(w, b) -> bool:
    return bool(np.all(np.isfinite(w))) and math.isfinite(b)


def _descend(p: dict, lo: int, hi: int, w, b, gradient_of, out: list):
    """Run steps [lo, hi) of start ``p``; returns (w, b, status, steps done) and logs to ``out``.

    ``gradient_of(step, w, b, want_loss)`` gives the batch's (gw, gb, loss) at w and b.
    """
    with np.errstate(all="ignore"):
        for s in range(lo, hi):
            want = bool(p["log_every"]) and s % p["log_every"] == 0
            gw, gb, loss = gradient_of(s, w, b, want)
            if want and _finite(w, b) and math.isfinite(loss):
                out.append((p["start_id"], s, w.tolist(), b, loss, False, None, p["n"], None))
            if not (_finite(w, b) and _finite(gw, gb)):
                return w, b, "diverged", s
            w, b = w - p["lr"] * gw, b - p["lr"] * gb
    return w, b, "ok", hi


def _positions_of_steps(seed: int, n: int, m: int, lo: int, hi: int) -> np.ndarray:
    """Distinct positions that steps [lo, hi) draw, in order, without holding more draws than there are rows."""
    if m == n:
        return np.arange(n)
    draws = BatchDraws(seed, n, m)
    if m * (hi - lo) <= n:
        return np.unique(np.concatenate([draws.positions(s) for s in range(lo, hi)]))
    seen = np.zeros(n, dtype=bool)
    for s in range(lo, hi):
        seen[draws.positions(s)] = True
    return np.flatnonzero(seen)


def _drawn_positions(blocks):
    """Distinct positions drawn by each block of steps: rows (start_id, dataset_id, idx)."""
    for pdf in blocks:
        for r in pdf.itertuples(index=False):
            seen = _positions_of_steps(r.seed, r.n, r.m, r.lo, r.hi)
            yield pd.DataFrame({"start_id": r.start_id, "dataset_id": r.dataset_id, "idx": seen.astype(np.int64)})


def _fold_steps(runs: dict[int, dict], logistic: bool):
    """Folds a run of steps of one start over the rows those steps draw, held as plain numbers."""
    def fold(rows: pa.Table) -> pa.Table:
        p = runs[rows["start_id"][0].as_py()]
        order = np.argsort(rows["idx"].to_numpy())
        idx, y = rows["idx"].to_numpy()[order], rows["y"].to_numpy()
        X = rows["features"].combine_chunks().flatten().to_numpy().reshape(len(order), -1)
        draws = BatchDraws(p["seed"], p["n"], p["m"])

        def gradient_of(s, w, b, want):
            at = order[np.searchsorted(idx, draws.positions(s))]
            return _batch_update(X[at], y[at], w, b, logistic, p["squared"], want)

        out: list = []
        w, b, status, done = _descend(p, p["lo"], p["hi"], np.array(p["w"]), p["b"], gradient_of, out)
        out.append((p["start_id"], done, w.tolist(), b, None, True, status, p["n"], done))
        return pa.Table.from_pylist([dict(zip(STEP_ARROW_SCHEMA.names, r)) for r in out], STEP_ARROW_SCHEMA)
    return fold


def _summed_gradient(spark: SparkSession, pool: DataFrame, p: dict, logistic: bool):
    """Gradients of batches too large for one task, as sums over every partition's share."""
    own = pool.where(F.col("dataset_id") == p["dataset_id"])
    width = len(p["w"])

    def gradient_of(s, w, b, want):
        rows = own
        if p["m"] < p["n"]:
            block = spark.createDataFrame([(p["start_id"], p["dataset_id"], p["seed"], p["n"], p["m"], s, s + 1)],
                                          BLOCK_SCHEMA)
            rows = own.join(block.mapInPandas(_drawn_positions, POSITION_SCHEMA), ["dataset_id", "idx"])

        def share(batches):
            for pdf in batches:
                if len(pdf):
                    gw, gb, loss = _batch_update(np.vstack(pdf["features"].to_numpy()), pdf["y"].to_numpy(np.float64),
                                                 w, b, logistic, p["squared"], True)
                    yield pd.DataFrame({"part": [np.append(gw, [gb, loss]) * len(pdf)]})

        sums = rows.select("features", "y").mapInPandas(share, "part array<double>").agg(
            *[F.sum(F.get("part", F.lit(j))) for j in range(width + 2)]).first()
        means = np.array(sums, dtype=np.float64) / p["m"]
        return means[:width], float(means[width]), float(means[width + 1])
    return gradient_of


def _run_length(p: dict, chunk_bytes: int) -> int:
    """Steps whose drawn rows fit ``chunk_bytes``; 0 when a single batch does not."""
    rows = chunk_bytes // (8 * (len(p["w"]) + 2))
    return p["steps"] if p["n"] <= rows else rows // p["m"]


def minibatch_fit(spark: SparkSession, rows: DataFrame, starts: DataFrame, logistic: bool,
                  first_step: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Mini-batch fits of ``starts`` on clean ``rows`` (row_id, dataset_id, features, y).

    Returns logged steps (is_final false) and one final row per start with
    status 'ok', 'diverged', 'empty' (no rows) or 'error' (batch larger than
    the dataset).  A null batch_size means the whole dataset every step.
    A resumed fit passes the steps already done as ``first_step``, so it draws
    the batches that follow.  ``chunk_bytes`` bounds the rows a task holds; it
    does not change which rows a step uses.
    """
    # The numbered rows are written once: every run of steps then reads the
    # table instead of recomputing how it was derived (a shuffle per use).
    store = TableStore(spark)
    rows = store.write(rows.select("row_id", "dataset_id", "features", "y"), "minibatch_rows")
    counts = {int(r["dataset_id"]): int(r["count"]) for r in rows.groupBy("dataset_id").count().collect()}
    pool = store.write(pool_index(rows).drop("row_id"), "minibatch_pool")
    fits, final = {}, []
    for s in starts.collect():
        n = counts.get(int(s["dataset_id"]), 0)
        m = n if s["batch_size"] is None else int(s["batch_size"])
        if n == 0 or m > n:
            final.append((int(s["start_id"]), 0, None, None, None, True, "empty" if n == 0 else "error", n, 0))
            continue
        fits[int(s["start_id"])] = {
            "start_id": int(s["start_id"]), "dataset_id": int(s["dataset_id"]), "w": [float(v) for v in s["w"]],
            "b": float(s["b"]), "lr": float(s["lr"]), "steps": first_step + int(s["steps"]),
            "log_every": int(s["log_every"] or 0), "squared": s["gradient"] != "log_loss",
            "seed": int(s["seed"]), "n": n, "m": m, "done": first_step, "status": "ok"}
    logged, gathered = [], []
    for p in fits.values():
        if _run_length(p, chunk_bytes) == 0:
            out: list = []
            w, p["b"], p["status"], p["done"] = _descend(
                p, first_step, p["steps"], np.array(p["w"]), p["b"], _summed_gradient(spark, pool, p, logistic), out)
            p["w"] = w.tolist()
            logged += out
        else:
            gathered.append(p)
    parts = []
    while live := [p for p in gathered if p["status"] == "ok" and p["done"] < p["steps"]]:
        steps = store.write(_next_steps(spark, pool, live, logistic, chunk_bytes), f"minibatch_steps_{len(parts)}")
        parts.append(steps.where(~F.col("is_final")))
        for r in steps.where("is_final").collect():
            fits[r["start_id"]].update(w=list(r["w"]), b=r["b"], status=r["status"], done=r["steps_done"])
    for p in fits.values():
        ok = p["status"] == "ok"
        final.append((p["start_id"], p["done"], p["w"] if ok else None, p["b"] if ok else None, None, True,
                      p["status"], p["n"], p["done"]))
    out = spark.createDataFrame(logged + final, STEP_SCHEMA)
    for part in parts:
        out = out.unionByName(part)
    return out


def _next_steps(spark: SparkSession, pool: DataFrame, live: list[dict], logistic: bool,
                chunk_bytes: int) -> DataFrame:
    """The next run of steps of every unfinished start: logged steps and one row with its state."""
    runs, blocks = {}, []
    for p in live:
        lo, hi = p["done"], min(p["steps"], p["done"] + _run_length(p, chunk_bytes))
        runs[p["start_id"]] = {**p, "lo": lo, "hi": hi}
        cuts = [lo, *range((lo // STEPS_PER_BLOCK + 1) * STEPS_PER_BLOCK, hi, STEPS_PER_BLOCK), hi]
        blocks += [(p["start_id"], p["dataset_id"], p["seed"], p["n"], p["m"], a, b) for a, b in zip(cuts, cuts[1:])]
    drawn = (spark.createDataFrame(blocks, BLOCK_SCHEMA).mapInPandas(_drawn_positions, POSITION_SCHEMA).distinct())
    rows = drawn.join(pool, ["dataset_id", "idx"]).select("start_id", "idx", "features", "y")
    return (per_group_tasks(rows, "start_id", len(live))
            .groupBy("start_id").applyInArrow(_fold_steps(runs, logistic), STEP_SCHEMA))

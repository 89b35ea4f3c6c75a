"""Histories, logs, boundaries, scores and mini-batch fits against row-by-row NumPy descents."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefit.operators.cleaning import clean_features, clean_labelled, clean_regression
from tablefit.plans import  samples
from tablefit.sources.tables import SCHEMAS, Tables
from tests.conftest import data_dir


def descent(X, y, s, model):
    """{step: (w, b, loss)} at logged steps and at the end, and whether all values stayed finite."""
    w, b, out = np.array(s["w"], float), s["b"], {}
    with np.errstate(all="ignore"):
        for step in range(s["steps"] + 1):
            z = X @ w + b
            if model == "logistic":
                p = 1 / (1 + np.exp(-z))
                g = p - y if s["gradient"] == "log_loss" else (p - y) * p * (1 - p)
                loss = np.mean(np.maximum(z, 0) - y * z + np.log1p(np.exp(-np.abs(z))))
            else:
                g = z - y
                loss = np.mean(g * g) / 2
            if not (np.isfinite(w).all() and math.isfinite(b) and math.isfinite(loss)):
                return out, False
            if step == s["steps"] or step % s["log_every"] == 0:
                out[step] = w, b, loss
            w, b = w - s["lr"] * (g @ X) / len(y), b - s["lr"] * g.mean()
    return out, True


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(spark, request):
    """Folder, start rows by id, and the descent of every start whose dataset has clean rows."""
    folder = data_dir(request.param)
    t = Tables(spark, folder)
    rows = {"simple": clean_regression(t.regression_rows, t.datasets).select("dataset_id", "row_id", F.array("x").alias("f"), "y"),
            "linear": clean_features(t.feature_rows, t.datasets).select("dataset_id", "row_id", F.col("features").alias("f"), "y"),
            "logistic": clean_labelled(t.labelled_points, t.datasets).select("dataset_id", "row_id", F.array("x").alias("f"),
                                                                          F.col("label").cast("double").alias("y"))}
    rows = {model: r.toPandas() for model, r in rows.items()}
    starts = {s["start_id"]: s.asDict() for s in t.model_starts.collect()}
    runs = {}
    for sid, s in starts.items():
        own = rows[s["model"]][rows[s["model"]].dataset_id == s["dataset_id"]]
        if len(own):
            runs[sid] = descent(np.vstack(own.f), own.y.to_numpy(), s, s["model"])
    return folder, starts, runs, rows


def close(a, b, rel=1e-6):
    return np.allclose(a, b, rtol=rel, atol=1e-8)


def test_batches_of_all_rows_train_like_full_batches(spark, tmp_path, case):
    """With every row in every batch, mini-batch fits must end where full-batch fits do, whatever is drawn."""
    folder, starts, runs, rows = case
    for name in SCHEMAS:
        if name != "model_starts":
            os.symlink(os.path.join(folder, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    sizes = {model: r.groupby("dataset_id").size() for model, r in rows.items()}
    changed = [{**s, "steps": min(s["steps"], 40), "log_every": 8, "batch_size": None if i % 3 == 0 else int(
        sizes[s["model"]].get(s["dataset_id"], 0)) + (i % 3 == 2)} for i, s in enumerate(starts.values())]
    spark.createDataFrame(changed, SCHEMAS["model_starts"]).coalesce(1).write.parquet(str(tmp_path / "model_starts.parquet"))
    base = str(tmp_path)
    for model, fit, log in (("linear", samples.linear_fit_minibatch, samples.linear_fit_minibatch_history),
                            ("logistic", samples.logistic_fit_minibatch, samples.logistic_fit_minibatch_history)):
        ends = {r.start_id: r for r in fit(spark, base).collect()}
        logged = {(r.start_id, r.step): r for r in log(spark, base).collect()}
        for i, s in enumerate(changed):
            if s["model"] != model:
                continue
            r, own = ends[s["start_id"]], rows[model][rows[model].dataset_id == s["dataset_id"]]
            if i % 3 == 2:
                assert r.status == ("error" if len(own) else "empty") and r.w is None
                continue
            run, finite = descent(np.vstack(own.f), own.y.to_numpy(), s, model)
            assert finite and (r.status, r.n_rows, r.steps_done) == ("ok", len(own), s["steps"])
            w, b, _ = run[s["steps"]]
            assert close([*np.atleast_1d(r.w), r.b], [*w, b])
            for step in range(0, s["steps"], 8):
                w, b, loss = run[step]
                h = logged[s["start_id"], step]
                assert close([*np.atleast_1d(h.w), h.b, h.loss], [*w, b, loss])

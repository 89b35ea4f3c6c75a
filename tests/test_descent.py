"""Full-batch descent checked against a row-by-row NumPy descent and hand-worked cases."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F


def brute_linear(X, y, w, b, lr, steps):
    w = np.array(w, dtype=float)
    with np.errstate(all="ignore"):
        for _ in range(steps):
            r = X @ w + b - y
            gw, gb = (r[:, None] * X).mean(axis=0), r.mean()
            if not (np.all(np.isfinite(w)) and np.isfinite(b) and np.all(np.isfinite(gw)) and np.isfinite(gb)):
                return None
            w, b = w - lr * gw, b - lr * gb
    return w, b


def _close(a, b, rel=1e-7):
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def brute_logistic(x, y, w, b, lr, steps, squared):
    with np.errstate(all="ignore"):
        for _ in range(steps):
            z = w * x + b
            p = 1 / (1 + np.exp(-z))
            g = (p - y) * p * (1 - p) if squared else p - y
            w, b = w - lr * np.mean(g * x), b - lr * np.mean(g)
    return w, b


def logistic_case(x, y, w, b, lr, steps, log_every, gradient):
    """History and end of a row-by-row descent: {step: (w, b, loss)}."""
    out = {}
    with np.errstate(all="ignore"):
        for step in range(steps + 1):
            z = w * x + b
            if step == steps or step % log_every == 0:
                out[step] = w, b, np.mean(np.maximum(z, 0) - y * z + np.log1p(np.exp(-np.abs(z))))
            if step < steps:
                w, b = brute_logistic(x, y, w, b, lr, 1, gradient != "log_loss")
    return out


START_SCHEMA = ("start_id long, dataset_id long, w array<double>, b double, lr double, steps int, log_every int, "
                "gradient string")


def brute_features(X, y, w, b, lr, steps, squared):
    w = np.array(w, dtype=float)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-(X @ w + b)))
        g = (p - y) * p * (1 - p) if squared else p - y
        w, b = w - lr * (g @ X) / len(y), b - lr * g.mean()
    z = X @ w + b
    return w, b, np.mean(np.maximum(z, 0) - y * z + np.log1p(np.exp(-np.abs(z))))


def test_printed_rounding(spark):
    from tablefit.functions.columns import round_half_even
    df = spark.createDataFrame([(2.5,), (1.015,)], "v double")
    got = [r[0] for r in df.select(round_half_even(F.col("v"), 0)).collect()]
    assert got[0] == 2.0
    assert [r[0] for r in df.select(round_half_even(F.col("v"), 2)).collect()][1] == 1.01

"""Properties: results survive repartitioning, gradients match finite differences, fits converge to least squares."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tablefit.functions.columns import sigmoid
from tablefit.models import LinearRegression
from tablefit.operators.cleaning import clean_labelled, clean_regression
from tablefit.plans import scoring
from tablefit.sources.tables import Tables


def _objective(rows, w, b):
    """Half the mean squared error of the probability: what the default logistic mode descends."""
    p = sigmoid(F.col("x") * F.lit(w) + F.lit(b))
    e = p - F.col("label").cast("double")
    return rows.agg(F.avg(e * e / 2).alias("o")).first()["o"]


def test_logistic_gradients_match_finite_differences(spark, small_dir):
    t = Tables(spark, small_dir)
    rows = clean_labelled(t.labelled_points, t.datasets).cache()
    starts = {r.start_id: r for r in t.model_starts.where("model = 'logistic'").collect()}
    got = scoring.logistic_gradients(spark, small_dir).collect()
    h = 1e-6
    for g in got[:6]:
        s = starts[g.start_id]
        ds = rows.where(F.col("dataset_id") == s.dataset_id)
        w, b = s.w[0], s.b
        dw = (_objective(ds, w + h, b) - _objective(ds, w - h, b)) / (2 * h)
        db = (_objective(ds, w, b + h) - _objective(ds, w, b - h)) / (2 * h)
        assert g.grad_w == pytest.approx(dw, rel=1e-4, abs=1e-8)
        assert g.grad_b == pytest.approx(db, rel=1e-4, abs=1e-8)
    rows.unpersist()


def test_converged_fit_equals_least_squares(spark, mid_dir):
    t = Tables(spark, mid_dir)
    rows = clean_regression(t.regression_rows, t.datasets)
    ds = rows.groupBy("dataset_id").count().orderBy(F.desc("count")).first()["dataset_id"]
    data = rows.where(F.col("dataset_id") == ds).cache()
    ls = data.agg(F.regr_slope("y", "x").alias("w"), F.regr_intercept("y", "x").alias("b")).first()
    stats = data.agg(F.avg(F.col("x") * F.col("x")).alias("m2")).first()
    lr = 1.0 / (1.0 + stats["m2"])
    fit = LinearRegression((0.0,), 0.0).fit(data, lr=lr, steps=3000, features="x", label="y", log_every=0)
    assert fit.w[0] == pytest.approx(ls["w"], rel=1e-6, abs=1e-8)
    assert fit.b == pytest.approx(ls["b"], rel=1e-6, abs=1e-8)
    data.unpersist()

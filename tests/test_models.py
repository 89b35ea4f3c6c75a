"""The model interface on hand-worked cases."""

from __future__ import annotations

import math

import pytest

from tablefit.models import KMeans, LinearRegression, LogisticRegression


def test_simple_linear_two_steps(spark):
    df = spark.createDataFrame([(0, 1.0, 3.0), (1, 2.0, 5.0), (2, 3.0, 7.0)], "id long, x double, y double")
    m = LinearRegression((0.0,), 0.0)
    assert m.loss(df, "x") == pytest.approx(13.833333, abs=1e-6)
    dw, db = m.gradients(df, "x")
    assert dw[0] == pytest.approx(-11.333333, abs=1e-6) and db == pytest.approx(-5.0)
    fitted = m.fit(df, lr=0.1, steps=2, features="x")
    assert fitted.w[0] == pytest.approx(1.637778, abs=1e-6) and fitted.b == pytest.approx(0.723333, abs=1e-6)
    assert fitted.steps_done == 2
    assert [r.step for r in fitted.history.orderBy("step").collect()] == [0, 1]
    resumed = m.fit(df, lr=0.1, steps=1, features="x").fit(df, lr=0.1, steps=1, features="x")
    assert resumed.w[0] == pytest.approx(fitted.w[0]) and resumed.steps_done == 2


def test_two_feature_batch_of_all_rows_and_oversized_batch(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 3.0), (1, [0.0, 1.0], 0.0), (2, [1.0, 1.0], 2.0),
                                (3, [2.0, 1.0], 4.0)], "id long, features array<double>, y double")
    m = LinearRegression((0.0, 0.0), 0.0)
    one = m.fit(df, lr=0.1, steps=1, batch_size=4, id_col="id")
    assert list(one.w) == pytest.approx([0.325, 0.15]) and one.b == pytest.approx(0.225)
    with pytest.raises(ValueError):
        m.fit(df, lr=0.1, steps=1, batch_size=5, id_col="id")


def test_logistic_one_step_both_modes(spark):
    df = spark.createDataFrame([(i, float(x), y) for i, (x, y) in
                                enumerate([(1, 0), (2, 0), (10, 1), (12, 1), (15, 1)])], "id long, x double, y int")
    m = LogisticRegression((0.0,), 0.0)
    assert m.loss(df) == pytest.approx(math.log(2))
    sq = m.fit(df, lr=0.01, steps=1, batch_size=None)
    assert sq.w[0] == pytest.approx(0.0085) and sq.b == pytest.approx(0.00025)
    ll = LogisticRegression((0.0,), 0.0, gradient="log_loss").fit(df, lr=0.01, steps=1, batch_size=5, id_col="id")
    assert ll.w[0] == pytest.approx(0.034) and ll.b == pytest.approx(0.001)


def test_kmeans_renumbers_and_lags_one_update(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate([[0.0, 0.0], [0.0, 2.0], [10.0, 0.0], [10.0, 2.0]])],
                               "point_id long, coords array<double>")
    km = KMeans(((9.0, 1.0), (1.0, 1.0)))
    capped = km.fit(df, max_iter=1)
    assert [r.cluster for r in capped.assignments().orderBy("point_id").collect()] == [1, 1, 0, 0]
    assert [r.cluster for r in capped.final_model().transform(df).orderBy("point_id").collect()] == [0, 0, 1, 1]
    full = km.fit(df)
    assert full.converged and full.iterations == 2
    row0 = km.transform(df).orderBy("point_id").first()
    assert row0.distances == pytest.approx([6.403124, 1.0], abs=1e-6)
    with pytest.raises(ValueError):
        KMeans(((9.0, 1.0), (1.0, 1.0), (100.0, 100.0)), on_empty="error").fit(df)
    tie = spark.createDataFrame([(0, [5.0, 1.0])], "point_id long, coords array<double>")
    assert km.transform(tie).first().cluster == 0


def test_one_feature_kmeans(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0.0, 1.0, 10.0, 11.0])], "point_id long, v double")
    res = KMeans(((0.0,), (5.0,))).fit(df, features="v")
    assert sorted(c[0] for c in res.centroids.tolist()) == pytest.approx([0.5, 10.5])


def test_resumed_batches_continue_the_draws(spark):
    df = spark.createDataFrame([(i, i / 50, 3 * i / 50 + 1) for i in range(200)], "row_id long, x double, y double")
    fit = dict(lr=0.05, batch_size=10, seed=4, features="x", label="y", id_col="row_id")
    whole = LinearRegression((0.0,), 0.0).fit(df, steps=20, **fit)
    halves = LinearRegression((0.0,), 0.0).fit(df, steps=10, **fit).fit(df, steps=10, **fit)
    assert halves.w == whole.w and halves.b == whole.b and halves.steps_done == 20


@pytest.mark.parametrize("bad", [(1.0, 2), (None, 1), (float("nan"), 0)])
def test_rows_that_cannot_be_trained_on_raise(spark, bad):
    df = spark.createDataFrame([(0.5, 1), (0.1, 0), bad], "x double, y int")
    with pytest.raises(ValueError):
        LogisticRegression((0.0,), 0.0).fit(df, steps=2, batch_size=None)

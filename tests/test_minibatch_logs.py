"""Logs of mini-batch fits and the agreement of k-means starts, against the clean rows."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from tablefit.operators.cleaning import clean_labelled
from tablefit.plans import clustering, samples
from tablefit.sources.tables import Tables


def _losses(x, y, w, b):
    z = w * x + b
    return np.maximum(z, 0) - y * z + np.log1p(np.exp(-np.abs(z)))


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_every_logistic_batch_is_logged(spark, name, request):
    folder = request.getfixturevalue(name)
    t = Tables(spark, folder)
    rows = clean_labelled(t.labelled_points, t.datasets).toPandas()
    history = samples.logistic_fit_minibatch_history(spark, folder).toPandas()
    printed = samples.printed_minibatch_log(spark, folder).toPandas()
    assert not history.duplicated(["start_id", "step"]).any()
    for s in t.model_starts.where("model = 'logistic'").collect():
        pool = rows[rows.dataset_id == s["dataset_id"]]
        own = history[history.start_id == s["start_id"]].sort_values("step")
        if not len(pool) or (s["batch_size"] or 0) > len(pool):
            assert own.empty
            continue
        assert own.step.tolist() == list(range(s["steps"]))
        assert (own.w.iloc[0], own.b.iloc[0]) == (s["w"][0], s["b"])
        for r in own.iloc[:: max(1, len(own) // 20)].itertuples():
            each = _losses(pool.x.to_numpy(), pool.label.to_numpy(), r.w, r.b)
            assert each.min() - 1e-9 <= r.loss <= each.max() + 1e-9
        log = printed[printed.start_id == s["start_id"]].sort_values("step")
        same = own[own.step % s["log_every"] == 0]
        assert log.step.tolist() == same.step.tolist()
        assert np.allclose(log.loss, np.rint(same.loss * 1e4) / 1e4, atol=1e-12)


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_agreement_counts_pairs_treated_alike(spark, name, request):
    folder = request.getfixturevalue(name)
    fits = clustering.kmeans_fit_job(spark, folder).toPandas()
    found = clustering.kmeans_start_agreement(spark, folder).collect()
    assert found
    for r in found:
        a, b = (fits[fits.start_id == s].sort_values("point_id").cluster.to_numpy() for s in (r["start_a"], r["start_b"]))
        assert r["n_points"] == len(a) == len(b)
        if len(a) < 2:
            assert r["agreement"] is None
            continue
        alike = (a[:, None] == a) == (b[:, None] == b)
        assert r["agreement"] == pytest.approx((alike.sum() - len(a)) / (len(a) * (len(a) - 1)), abs=1e-12)

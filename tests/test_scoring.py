"""Scoring, losses and gradients at the starting parameters against their SQL statements."""

from __future__ import annotations

import pytest

from tablefit.plans import scoring
from tests.compare import assert_same, duck_rows
from tests.conftest import duck

CASES = [
    (scoring.simple_predict, scoring.SIMPLE_PREDICTIONS_SQL, ["start_id", "row_id"]),
    (scoring.linear_predict, scoring.LINEAR_PREDICTIONS_SQL, ["start_id", "row_id"]),
    (scoring.sigmoid_scores, scoring.SIGMOID_SCORES_SQL, ["row_id"]),
    (scoring.logistic_predict, scoring.LOGISTIC_PREDICTIONS_SQL, ["start_id", "row_id"]),
    (scoring.simple_loss, scoring.SIMPLE_LOSS_SQL, ["start_id"]),
    (scoring.simple_gradients, scoring.SIMPLE_GRADIENTS_SQL, ["start_id"]),
    (scoring.linear_loss, scoring.LINEAR_LOSS_SQL, ["start_id"]),
    (scoring.linear_grad_b, scoring.LINEAR_GRAD_B_SQL, ["start_id"]),
    (scoring.linear_grad_w, scoring.LINEAR_GRAD_W_SQL, ["start_id", "j"]),
    (scoring.gradient_step, scoring.GRADIENT_STEP_SQL, ["start_id"]),
    (scoring.logistic_loss, scoring.LOGISTIC_LOSS_SQL, ["start_id"]),
    (scoring.logistic_gradients, scoring.LOGISTIC_GRADIENTS_SQL, ["start_id"]),
    (scoring.save_model_params, scoring.MODEL_PARAMS_SQL, ["start_id", "term"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql, key):
    base = request.getfixturevalue(folder)
    assert_same(query(spark, base), duck_rows(duck(base), sql), key=key)


def test_saturated_log_loss_is_finite(spark):
    """Cross-entropy at (z, y) = (40, 0), (-800, 1), (40, 1) is 40, 800 and about 4.2e-18."""
    from pyspark.sql import functions as F

    from tablefit.functions.columns import log_loss
    df = spark.createDataFrame([(40.0, 0.0), (-800.0, 1.0), (40.0, 1.0)], "z double, y double")
    got = [r[0] for r in df.select(log_loss(F.col("z"), F.col("y"))).collect()]
    assert got[0] == pytest.approx(40.0)
    assert got[1] == pytest.approx(800.0)
    assert 0 < got[2] < 1e-17

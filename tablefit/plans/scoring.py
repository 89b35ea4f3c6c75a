"""Scoring jobs and the loss and gradients of every stored start at its starting parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.columns import sigmoid
from tablefit.operators.cleaning import (bounded_broadcast, clean_features, clean_labelled, clean_regression,
                                         current_rows)
from tablefit.operators.scoring import (linear_score, logistic_terms, per_start, simple_score,
                                        starts_of, with_starts)
from tablefit.sinks.store import TableStore
from tablefit.sources.tables import Tables


def simple_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """x*w[0] + b for every current one-feature row and each 'simple' start of its dataset."""
    t = Tables(spark, base_dir)
    cur = current_rows(t.regression_rows.select("row_id", "dataset_id", "x", "loaded_at"), "row_id")
    starts = starts_of(t.model_starts, "simple")
    paired = with_starts(cur, starts, ["start_id", "w", "b"])
    return paired.select("start_id", "row_id",
                         simple_score(F.col("x"), F.col("w"), F.col("b")).alias("prediction"))


def linear_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """features·w + b for every current feature array and each 'linear' start of its dataset."""
    t = Tables(spark, base_dir)
    cur = current_rows(t.feature_rows.select("row_id", "dataset_id", "features", "loaded_at"), "row_id")
    starts = starts_of(t.model_starts, "linear")
    paired = with_starts(cur, starts, ["start_id", "w", "b"])
    return paired.select("start_id", "row_id",
                         linear_score(F.col("features"), F.col("w"), F.col("b")).alias("prediction"))


def sigmoid_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The logistic function of every current two-class feature value."""
    t = Tables(spark, base_dir)
    cur = current_rows(t.labelled_points.select("row_id", "x", "loaded_at"), "row_id")
    return cur.select("row_id", sigmoid(F.col("x")).alias("s"))


def logistic_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and class-1 probability of every current two-class row under each logistic start."""
    t = Tables(spark, base_dir)
    cur = current_rows(t.labelled_points.select("row_id", "dataset_id", "x", "loaded_at"), "row_id")
    starts = starts_of(t.model_starts, "logistic")
    paired = with_starts(cur, starts, ["start_id", "w", "b"])
    z = F.col("x") * F.element_at("w", 1) + F.col("b")
    return paired.select("start_id", "row_id", z.alias("z"), sigmoid(z).alias("probability"))


def _simple_rows(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    starts = starts_of(t.model_starts, "simple")
    rows = clean_regression(t.regression_rows, t.datasets)
    paired = with_starts(rows, starts, ["start_id", "w", "b"])
    r = simple_score(F.col("x"), F.col("w"), F.col("b")) - F.col("y")
    return paired.withColumn("_r", r), starts


def simple_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half the mean squared error of every 'simple' start at its starting parameters."""
    rows, starts = _simple_rows(spark, base_dir)
    return per_start(rows, [(F.avg(F.col("_r") * F.col("_r")) / 2).alias("loss")], starts)


def simple_gradients(spark: SparkSession, base_dir: str) -> DataFrame:
    """dw = mean(r*x) and db = mean(r) of every 'simple' start at its starting parameters."""
    rows, starts = _simple_rows(spark, base_dir)
    return per_start(rows, [F.avg(F.col("_r") * F.col("x")).alias("dw"), F.avg("_r").alias("db")],
                     starts)


def _linear_rows(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    starts = starts_of(t.model_starts, "linear")
    rows = clean_features(t.feature_rows, t.datasets)
    paired = with_starts(rows, starts, ["start_id", "w", "b", "lr"])
    r = linear_score(F.col("features"), F.col("w"), F.col("b")) - F.col("y")
    return paired.withColumn("_r", r), starts


def linear_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half the mean squared error of every 'linear' start at its starting parameters."""
    rows, starts = _linear_rows(spark, base_dir)
    return per_start(rows, [(F.avg(F.col("_r") * F.col("_r")) / 2).alias("loss")], starts)


def linear_grad_b(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept gradient mean(r) of every 'linear' start."""
    rows, starts = _linear_rows(spark, base_dir)
    return per_start(rows, [F.avg("_r").alias("grad_b")], starts)


def _weight_gradients(rows: DataFrame) -> DataFrame:
    """mean(r * features[j]) per start and feature index j.

    Rows are exploded into (start, j) terms inside the map stage and averaged
    by a partial aggregate, so the shuffle carries one row per start, index
    and map task.
    """
    terms = rows.select("start_id", F.posexplode("features").alias("j", "_v"), "_r")
    return (terms.groupBy("start_id", "j")
            .agg(F.avg(F.col("_r") * F.col("_v")).alias("grad"))
            .select("start_id", F.col("j").cast("int").alias("j"), "grad"))


def linear_grad_w(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight gradient mean(r*features[j]) of every 'linear' start, one row per index j."""
    rows, _ = _linear_rows(spark, base_dir)
    return _weight_gradients(rows)


def gradient_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """One full-batch update of every 'linear' start: loss before it, parameters after it."""
    rows, starts = _linear_rows(spark, base_dir)
    rows = rows.cache()
    try:
        scalar = per_start(rows, [(F.avg(F.col("_r") * F.col("_r")) / 2).alias("loss"),
                                  F.avg("_r").alias("gb")], starts, keep_empty=False)
        grads = (_weight_gradients(rows).groupBy("start_id")
                 .agg(F.array_sort(F.collect_list(F.struct("j", "grad"))).alias("_g")))
        params = starts.select("start_id", "w", "b", "lr")
        out = (scalar.join(grads, "start_id").join(bounded_broadcast(params), "start_id")
               .select("start_id", "loss",
                       F.zip_with("w", "_g", lambda w, g: w - F.col("lr") * g["grad"]).alias("w"),
                       (F.col("b") - F.col("lr") * F.col("gb")).alias("b")))
        return TableStore(spark).write(out, "gradient_step")
    finally:
        rows.unpersist()


def _logistic_rows(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    starts = starts_of(t.model_starts, "logistic")
    rows = clean_labelled(t.labelled_points, t.datasets)
    paired = with_starts(rows, starts, ["start_id", "w", "b"])
    terms = logistic_terms(F.col("x"), F.col("label").cast("double"), F.element_at("w", 1), F.col("b"))
    return paired.select("start_id", "x", *[v.alias("_" + k) for k, v in terms.items()]), starts


def logistic_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean cross-entropy of every logistic start at its starting parameters (stable form)."""
    rows, starts = _logistic_rows(spark, base_dir)
    return per_start(rows, [F.avg("_loss").alias("loss")], starts)


def logistic_gradients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squared-error gradients (the default descent mode) and the cross-entropy gradients."""
    rows, starts = _logistic_rows(spark, base_dir)
    x = F.col("x")
    return per_start(rows, [F.avg(F.col("_se") * x).alias("grad_w"), F.avg("_se").alias("grad_b"),
                            F.avg(F.col("_ll") * x).alias("log_grad_w"), F.avg("_ll").alias("log_grad_b")],
                     starts)


def save_model_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every regression start's parameters as a long (term, value) table.

    Terms are w0, w1, ... in order, then b, then step (updates already done,
    0 for a stored start).  Reading the table back gives the same doubles.
    """
    t = Tables(spark, base_dir)
    starts = t.model_starts.select("start_id", "dataset_id", "model", "w", "b")
    return TableStore(spark).write(params_table(starts, F.lit(0.0)), "model_params")


def params_table(starts: DataFrame, step) -> DataFrame:
    """(start_id, dataset_id, model, term, value) rows from a frame with w array and b."""
    wterms = starts.select("start_id", "dataset_id", "model",
                           F.posexplode("w").alias("_j", "value")).select(
        "start_id", "dataset_id", "model", F.concat(F.lit("w"), F.col("_j").cast("string")).alias("term"),
        "value")
    bterm = starts.select("start_id", "dataset_id", "model", F.lit("b").alias("term"),
                          F.col("b").alias("value"))
    sterm = starts.select("start_id", "dataset_id", "model", F.lit("step").alias("term"),
                          step.cast("double").alias("value"))
    return wterms.unionByName(bterm).unionByName(sterm)


# DuckDB SQL stating what the scoring queries return.

_CURRENT = """
  SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
"""

_CLEAN_REG = """
  SELECT r.* FROM ({cur}) r JOIN datasets d USING (dataset_id)
  WHERE d.kind = 'simple' AND coalesce(isfinite(r.x), false) AND coalesce(isfinite(r.y), false)
""".format(cur=_CURRENT.format(table="regression_rows"))

_CLEAN_FEAT = """
  SELECT f.* FROM ({cur}) f JOIN datasets d USING (dataset_id)
  WHERE d.kind = 'vector' AND coalesce(len(f.features) = d.n_features, false)
    AND coalesce(list_bool_and(list_transform(f.features, lambda v: coalesce(isfinite(v), false))), false)
    AND coalesce(isfinite(f.y), false)
""".format(cur=_CURRENT.format(table="feature_rows"))

_CLEAN_LAB = """
  SELECT l.* FROM ({cur}) l JOIN datasets d USING (dataset_id)
  WHERE d.kind = 'two_class' AND coalesce(isfinite(l.x), false) AND coalesce(l.label IN (0, 1), false)
""".format(cur=_CURRENT.format(table="labelled_points"))

SIMPLE_PREDICTIONS_SQL = """
SELECT s.start_id, r.row_id, r.x * s.w[1] + s.b AS prediction
FROM ({cur}) r JOIN model_starts s ON s.dataset_id = r.dataset_id AND s.model = 'simple'
""".format(cur=_CURRENT.format(table="regression_rows"))

LINEAR_PREDICTIONS_SQL = """
SELECT s.start_id, r.row_id,
       CASE WHEN len(r.features) = len(s.w)
            THEN list_reduce(list_transform(list_zip(r.features, s.w), lambda p: p[1] * p[2]),
                             lambda a, b: a + b, 0.0) + s.b END AS prediction
FROM ({cur}) r JOIN model_starts s ON s.dataset_id = r.dataset_id AND s.model = 'linear'
""".format(cur=_CURRENT.format(table="feature_rows"))

SIGMOID_SCORES_SQL = """
SELECT row_id, 1 / (1 + exp(-x)) AS s FROM ({cur})
""".format(cur=_CURRENT.format(table="labelled_points"))

LOGISTIC_PREDICTIONS_SQL = """
SELECT s.start_id, r.row_id, r.x * s.w[1] + s.b AS z, 1 / (1 + exp(-(r.x * s.w[1] + s.b))) AS probability
FROM ({cur}) r JOIN model_starts s ON s.dataset_id = r.dataset_id AND s.model = 'logistic'
""".format(cur=_CURRENT.format(table="labelled_points"))

SIMPLE_LOSS_SQL = """
SELECT s.start_id, count(r.row_id)::BIGINT AS n_rows,
       avg((r.x * s.w[1] + s.b - r.y) ^ 2) / 2 AS loss
FROM model_starts s LEFT JOIN ({clean}) r USING (dataset_id)
WHERE s.model = 'simple' GROUP BY s.start_id
""".format(clean=_CLEAN_REG)

SIMPLE_GRADIENTS_SQL = """
SELECT s.start_id, count(r.row_id)::BIGINT AS n_rows,
       avg((r.x * s.w[1] + s.b - r.y) * r.x) AS dw, avg(r.x * s.w[1] + s.b - r.y) AS db
FROM model_starts s LEFT JOIN ({clean}) r USING (dataset_id)
WHERE s.model = 'simple' GROUP BY s.start_id
""".format(clean=_CLEAN_REG)

_LIN_RESID = """
  SELECT s.start_id, s.lr, s.w, s.b, r.row_id, r.features,
         list_reduce(list_transform(list_zip(r.features, s.w), lambda p: p[1] * p[2]),
                     lambda a, b: a + b, 0.0) + s.b - r.y AS res
  FROM model_starts s JOIN ({clean}) r USING (dataset_id) WHERE s.model = 'linear'
""".format(clean=_CLEAN_FEAT)

LINEAR_LOSS_SQL = """
SELECT s.start_id, count(q.row_id)::BIGINT AS n_rows, avg(q.res ^ 2) / 2 AS loss
FROM model_starts s LEFT JOIN ({resid}) q USING (start_id)
WHERE s.model = 'linear' GROUP BY s.start_id
""".format(resid=_LIN_RESID)

LINEAR_GRAD_B_SQL = """
SELECT s.start_id, count(q.row_id)::BIGINT AS n_rows, avg(q.res) AS grad_b
FROM model_starts s LEFT JOIN ({resid}) q USING (start_id)
WHERE s.model = 'linear' GROUP BY s.start_id
""".format(resid=_LIN_RESID)

LINEAR_GRAD_W_SQL = """
SELECT start_id, (j - 1)::INTEGER AS j, avg(res * features[j]) AS grad
FROM ({resid}) q, range(1, len(q.features) + 1) t(j)
GROUP BY start_id, j
""".format(resid=_LIN_RESID)

GRADIENT_STEP_SQL = """
WITH q AS ({resid}),
g AS (SELECT start_id, j, avg(res * features[j]) AS grad
      FROM q, range(1, len(q.features) + 1) t(j) GROUP BY start_id, j),
s AS (SELECT start_id, any_value(w) AS w, any_value(b) AS b, any_value(lr) AS lr,
             avg(res ^ 2) / 2 AS loss, avg(res) AS gb FROM q GROUP BY start_id)
SELECT s.start_id, s.loss,
       list(s.w[g.j] - s.lr * g.grad ORDER BY g.j) AS w, s.b - s.lr * s.gb AS b
FROM s JOIN g USING (start_id)
GROUP BY s.start_id, s.loss, s.b, s.lr, s.gb
""".format(resid=_LIN_RESID)

_LOG_TERMS = """
  SELECT s.start_id, r.row_id, r.x, r.label::DOUBLE AS y, r.x * s.w[1] + s.b AS z,
         1 / (1 + exp(-(r.x * s.w[1] + s.b))) AS p
  FROM model_starts s JOIN ({clean}) r USING (dataset_id) WHERE s.model = 'logistic'
""".format(clean=_CLEAN_LAB)

LOGISTIC_LOSS_SQL = """
SELECT s.start_id, count(q.row_id)::BIGINT AS n_rows,
       avg(greatest(q.z, 0) - q.y * q.z + ln(1 + exp(-abs(q.z)))) AS loss
FROM model_starts s LEFT JOIN ({terms}) q USING (start_id)
WHERE s.model = 'logistic' GROUP BY s.start_id
""".format(terms=_LOG_TERMS)

LOGISTIC_GRADIENTS_SQL = """
SELECT s.start_id, count(q.row_id)::BIGINT AS n_rows,
       avg((q.p - q.y) * q.p * (1 - q.p) * q.x) AS grad_w, avg((q.p - q.y) * q.p * (1 - q.p)) AS grad_b,
       avg((q.p - q.y) * q.x) AS log_grad_w, avg(q.p - q.y) AS log_grad_b
FROM model_starts s LEFT JOIN ({terms}) q USING (start_id)
WHERE s.model = 'logistic' GROUP BY s.start_id
""".format(terms=_LOG_TERMS)

MODEL_PARAMS_SQL = """
SELECT start_id, dataset_id, model, 'w' || (j - 1)::VARCHAR AS term, w[j] AS value
FROM model_starts, range(1, len(w) + 1) t(j)
UNION ALL SELECT start_id, dataset_id, model, 'b', b FROM model_starts
UNION ALL SELECT start_id, dataset_id, model, 'step', 0.0 FROM model_starts
"""

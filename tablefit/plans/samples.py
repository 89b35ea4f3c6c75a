"""Sampling, shaping and mini-batch training jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions.columns import round_half_even
from tablefit.operators.cleaning import bounded_broadcast, clean_features, clean_labelled, clean_regression
from tablefit.operators.sampling import draw_batches, random_permutation, smallest_per_group
from tablefit.operators.scoring import starts_of
from tablefit.plans.minibatch import minibatch_fit
from tablefit.sinks.store import TableStore
from tablefit.sources.tables import Tables

SHUFFLE_SEED = 42


def _two_class_rows(t: Tables) -> DataFrame:
    return clean_labelled(t.labelled_points, t.datasets).select("row_id", "dataset_id", "x", "label")


def shuffle_rows(spark: SparkSession, base_dir: str, seed: int = SHUFFLE_SEED) -> DataFrame:
    """A seeded random permutation of each two-class dataset's clean rows, positions from zero."""
    t = Tables(spark, base_dir)
    perm = random_permutation(_two_class_rows(t), seed)
    return perm.select("dataset_id", "position", "row_id", "x", "label")


def head_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five clean rows with the smallest row_id of each two-class dataset."""
    t = Tables(spark, base_dir)
    top = smallest_per_group(_two_class_rows(t), "dataset_id", "row_id", 5)
    return top.select("dataset_id", "rank", "row_id", "x", "label")


def union_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored one-feature samples of both tables, tagged with their origin, repeats kept."""
    t = Tables(spark, base_dir)
    reg = t.regression_rows.select(F.lit("regression").alias("origin"), "row_id", "dataset_id", "x")
    two = t.labelled_points.select(F.lit("two_class").alias("origin"), "row_id", "dataset_id", "x")
    return reg.unionByName(two)


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean one-feature samples as training rows: id, one-element feature array and target."""
    t = Tables(spark, base_dir)
    rows = clean_regression(t.regression_rows, t.datasets)
    return rows.select("row_id", "dataset_id", F.array("x").alias("features"), "y")


def _vector_rows(t: Tables) -> DataFrame:
    return clean_features(t.feature_rows, t.datasets).select("row_id", "dataset_id", "features", "y")


def sample_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """One mini-batch per 'linear' start with a batch size: exactly batch_size distinct clean rows.

    The same seed draws the same rows.  Starts whose batch exceeds their
    dataset get no rows and are written to an error table.
    """
    t = Tables(spark, base_dir)
    store = TableStore(spark)
    starts = starts_of(t.model_starts, "linear").where(F.col("batch_size").isNotNull()).select(
        "start_id", "dataset_id", "seed", "batch_size")
    largest = starts.agg(F.max("batch_size")).first()[0] or 0
    drawn = store.write(draw_batches(_vector_rows(t), starts, largest), "drawn_rows")
    sizes = drawn.groupBy("start_id").agg(F.count(F.lit(1)).alias("drawn"))
    n_rows = F.coalesce("drawn", F.lit(0).cast("long"))
    errors = store.write(starts.join(bounded_broadcast(sizes), "start_id", "left").where(n_rows < F.col("batch_size")).select(
        "start_id", "dataset_id", F.col("batch_size").cast("long").alias("batch_size"), n_rows.alias("n_rows")),
        "sample_batch_errors")
    return drawn.join(bounded_broadcast(errors), "start_id", "left_anti").select("start_id", "row_id", "features", "y")


def _linear_minibatch(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    starts = starts_of(t.model_starts, "linear").withColumn("gradient", F.lit(None).cast("string"))
    return TableStore(spark).write(minibatch_fit(spark, _vector_rows(t), starts, logistic=False),
                                   "linear_minibatch_steps")


def linear_fit_minibatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final weights of every multi-feature start trained on one random batch per step."""
    t = Tables(spark, base_dir)
    fin = _linear_minibatch(spark, base_dir).where("is_final")
    meta = t.model_starts.select("start_id", "dataset_id", "batch_size")
    return fin.join(bounded_broadcast(meta), "start_id").select(
        "start_id", "dataset_id", "n_rows", "batch_size", "steps_done", "w", "b", "status")


def linear_fit_minibatch_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch loss and parameters every log_every steps of each multi-feature mini-batch fit."""
    return _linear_minibatch(spark, base_dir).where(~F.col("is_final")).select(
        "start_id", "step", "w", "b", "loss")


def _logistic_minibatch(spark: SparkSession, base_dir: str, every_step: bool = False) -> DataFrame:
    t = Tables(spark, base_dir)
    rows = _two_class_rows(t).select("row_id", "dataset_id", F.array("x").alias("features"),
                                     F.col("label").cast("double").alias("y"))
    starts = starts_of(t.model_starts, "logistic")
    if every_step:
        starts = starts.withColumn("log_every", F.lit(1))
    return TableStore(spark).write(minibatch_fit(spark, rows, starts, logistic=True), "logistic_minibatch_steps")


def logistic_fit_minibatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final weight and intercept of every logistic start trained on one random batch per step."""
    steps = _logistic_minibatch(spark, base_dir)
    meta = Tables(spark, base_dir).model_starts.select("start_id", "dataset_id", "batch_size")
    return (steps.where("is_final").join(bounded_broadcast(meta), "start_id")
            .select("start_id", "dataset_id", "n_rows", "batch_size", "steps_done",
                    F.element_at("w", 1).alias("w"), "b", "status"))


def logistic_fit_minibatch_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-entropy of every batch of each logistic fit, and the parameters before its update.

    Starts whose batch exceeds their dataset have no steps; they are written to an error table.
    """
    steps = _logistic_minibatch(spark, base_dir, every_step=True)
    TableStore(spark).write(steps.where("is_final and status = 'error'").select("start_id", "n_rows"),
                            "logistic_minibatch_errors")
    return steps.where(~F.col("is_final")).select("start_id", "step", F.element_at("w", 1).alias("w"), "b", "loss")


def printed_minibatch_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged batch losses of all mini-batch fits as printed: 2 places for linear, 4 for logistic models."""
    logged = _linear_minibatch(spark, base_dir).unionByName(_logistic_minibatch(spark, base_dir))
    meta = Tables(spark, base_dir).model_starts.select("start_id", "model", "steps")
    loss = F.when(F.col("model") == "linear", round_half_even(F.col("loss"), 2)).otherwise(
        round_half_even(F.col("loss"), 4))
    return logged.where(~F.col("is_final")).join(bounded_broadcast(meta), "start_id").select(
        "start_id", "step", "model", "steps", loss.alias("loss"))


HEAD_ROWS_SQL = """
WITH cur AS (
  SELECT l.* FROM (SELECT * FROM labelled_points
                   QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1) l
  JOIN datasets d USING (dataset_id)
  WHERE d.kind = 'two_class' AND coalesce(isfinite(l.x), false) AND coalesce(l.label IN (0, 1), false)
)
SELECT dataset_id, (row_number() OVER (PARTITION BY dataset_id ORDER BY row_id) - 1)::INTEGER AS rank,
       row_id, x, label
FROM cur QUALIFY rank < 5
"""

UNION_LABELLED_SQL = """
SELECT 'regression' AS origin, row_id, dataset_id, x FROM regression_rows
UNION ALL SELECT 'two_class', row_id, dataset_id, x FROM labelled_points
"""

ASSEMBLED_FEATURES_SQL = """
SELECT r.row_id, r.dataset_id, [r.x] AS features, r.y
FROM (SELECT * FROM regression_rows
      QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1) r
JOIN datasets d USING (dataset_id)
WHERE d.kind = 'simple' AND coalesce(isfinite(r.x), false) AND coalesce(isfinite(r.y), false)
"""

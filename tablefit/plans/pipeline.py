"""The end-to-end training job.

Loads every raw table with its declared schema, validates and quarantines
rows, trains every stored start of every model, and writes parameters and
clusterings.  Every stage writes its result as a table under the run's folder.
Calling an unfinished run again by its name resumes it: stages already written
to their end are kept.  Calling a finished run again starts over from the raw
tables and replaces its outputs, so they follow changed input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.operators.cleaning import bounded_broadcast, clean_features, clean_labelled, clean_points, clean_regression
from tablefit.operators.moments import dataset_moments
from tablefit.operators.scoring import starts_of
from tablefit.plans import loading
from tablefit.plans.clustering import _final_centroid_rows, _last_used, run_kmeans
from tablefit.plans.descent import fit_linear_starts, logistic_full_batch, results_frame
from tablefit.plans.minibatch import minibatch_fit
from tablefit.plans.scoring import params_table
from tablefit.operators.kmeans import assign
from tablefit.sinks.store import TableStore
from tablefit.sources.tables import Tables

RESULT_SCHEMA = "start_id long, dataset_id long, model string, n_rows long, status string"


def train_all_models(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """Train every start; one row per start with the rows used and the outcome.

    Writes: quarantined rows, clean training tables, a (term, value) parameter
    table per regression model, k-means assignments and final centroids.
    """
    t = Tables(spark, base_dir)
    store = TableStore(spark, run=run)
    finished = store.exists("training_summary")

    def stage(name: str, build) -> DataFrame:
        if store.exists(name) and not finished:
            return store.read(name)
        return store.write(build(), name)

    stage("quarantine", lambda: loading.quarantine_invalid_rows(spark, base_dir))
    reg = stage("clean_regression", lambda: clean_regression(t.regression_rows, t.datasets)
                .select("row_id", "dataset_id", F.array("x").alias("features"), "y"))
    vec = stage("clean_features", lambda: clean_features(t.feature_rows, t.datasets)
                .select("row_id", "dataset_id", "features", "y"))
    lab = stage("clean_labelled", lambda: clean_labelled(t.labelled_points, t.datasets)
                .select("row_id", "dataset_id", F.array("x").alias("features"),
                        F.col("label").cast("double").alias("y")))
    pts = stage("clean_points", lambda: clean_points(t.cluster_points, t.datasets)
                .select("point_id", "dataset_id", "coords"))
    starts = t.model_starts

    def simple_fits():
        return results_frame(spark, fit_linear_starts(starts_of(starts, "simple").collect(),
                                                      dataset_moments(reg)))

    def linear_fits():
        full = starts_of(starts, "linear").where(F.col("batch_size").isNull())
        mini = (starts_of(starts, "linear").where(F.col("batch_size").isNotNull())
                .withColumn("gradient", F.lit(None).cast("string")))
        parts = [_minibatch_results(minibatch_fit(spark, vec, mini, logistic=False), mini)]
        if full.count():
            parts.append(results_frame(spark, fit_linear_starts(full.collect(), dataset_moments(vec))))
        return _union(parts)

    def logistic_fits():
        full = starts_of(starts, "logistic").where(F.col("batch_size").isNull())
        mini = starts_of(starts, "logistic").where(F.col("batch_size").isNotNull())
        parts = [_minibatch_results(minibatch_fit(spark, lab, mini, logistic=True), mini)]
        if full.count():
            rows = lab.select("row_id", "dataset_id", F.element_at("features", 1).alias("x"), "y")
            fin = logistic_full_batch(spark, rows, full).where("is_final")
            ds = full.select("start_id", "dataset_id")
            parts.append(fin.join(bounded_broadcast(ds), "start_id").select(
                "start_id", "dataset_id", "n_rows", "steps_done", F.array("w").alias("w"), "b", "loss",
                "status"))
        return _union(parts)

    fits = {}
    for model, build in (("simple", simple_fits), ("linear", linear_fits), ("logistic", logistic_fits)):
        fits[model] = stage(f"{model}_fits", build)
        stage(f"{model}_params", lambda f=fits[model], m=model: params_table(
            f.where(F.col("status") == "ok").select("start_id", "dataset_id", F.lit(m).alias("model"),
                                                    "w", "b", "steps_done"), F.col("steps_done")))

    def kmeans_results():
        runs = run_kmeans(spark, pts, t.centroid_starts)
        store.write(_final_centroid_rows(spark, runs), "kmeans_centroids")
        store.write(assign(pts, _last_used(spark, runs)).select("start_id", "point_id", "cluster", "distances"),
                    "kmeans_assignments")
        counts = {int(r["dataset_id"]): int(r["count"]) for r in pts.groupBy("dataset_id").count().collect()}
        rows = [(r.start_id, r.dataset_id, "kmeans", counts.get(r.dataset_id, 0),
                 "ok" if counts.get(r.dataset_id, 0) else "empty") for r in runs]
        return spark.createDataFrame(rows, RESULT_SCHEMA)

    km = stage("kmeans_fits", kmeans_results)
    regs = [fits[m].select("start_id", "dataset_id", F.lit(m).alias("model"), "n_rows", "status")
            for m in ("simple", "linear", "logistic")]
    return store.write(_union(regs + [km]), "training_summary")


def _minibatch_results(steps: DataFrame, starts: DataFrame) -> DataFrame:
    fin = steps.where("is_final").join(bounded_broadcast(starts.select("start_id", "dataset_id")), "start_id")
    return fin.select("start_id", "dataset_id", "n_rows", "steps_done", "w", "b", "loss", "status")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Model objects over any DataFrame: predict, loss, gradients and fit.

These give the familiar object interface (a model built from starting
parameters, then ``fit``) on top of the same Spark engines the jobs use.
Models are immutable: ``fit`` returns a new model carrying its training
history as a DataFrame and the number of updates done, so training resumes by
fitting the returned model again.

Inputs are any DataFrame with a feature column (a double or an array of
doubles), a target or label column, and, for batch draws and cluster
numbering, a unique id column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.functions.columns import all_finite, dot, is_finite, log_loss, rms_distance, sigmoid
from tablefit.operators.kmeans import assign
from tablefit.operators.moments import dataset_moments
from tablefit.plans.clustering import KMeansRun, run_kmeans
from tablefit.plans.descent import linear_descent, logistic_full_batch
from tablefit.plans.minibatch import minibatch_fit

_ONE = 0


def _features(df: DataFrame, col: str) -> Column:
    kind = df.schema[col].dataType.typeName()
    return F.col(col).cast("array<double>") if kind == "array" else F.array(F.col(col).cast("double"))


def _training_rows(df: DataFrame, features: str, label: str, id_col: str | None,
                   batch_size: int | None = None) -> DataFrame:
    """Rows as (row_id, dataset_id, features, y); batch draws need a stable unique id column."""
    if batch_size is not None and id_col is None:
        raise ValueError("mini-batch fits need id_col: a unique, stable row id")
    rid = F.col(id_col) if id_col else F.monotonically_increasing_id()
    return df.select(rid.cast("bigint").alias("row_id"), F.lit(_ONE).cast("bigint").alias("dataset_id"),
                     _features(df, features).alias("features"), F.col(label).cast("double").alias("y"))


def _history_frame(spark, rows) -> DataFrame:
    return spark.createDataFrame(rows, "step int, w array<double>, b double, loss double")


def _check_rows(rows: DataFrame, width: int, labels: bool = False) -> None:
    """Raise ValueError if a row can't be trained on: missing or infinite values, a wrong width, an unknown label."""
    good = (F.size("features") == width) & all_finite(F.col("features")) & is_finite(F.col("y"))
    good = good & F.col("y").isin(0.0, 1.0) if labels else good
    bad = rows.where(~F.coalesce(good, F.lit(False))).count()
    if bad:
        raise ValueError(f"{bad} rows have missing values, another width or unknown labels")


@dataclass(frozen=True)
class LinearRegression:
    """Linear model x·w + b trained by gradient descent on half the mean squared error."""

    w: tuple
    b: float
    steps_done: int = 0
    history: DataFrame | None = field(default=None, compare=False)

    def score(self, df: DataFrame, features: str = "features") -> Column:
        return dot(_features(df, features), F.array(*[F.lit(float(v)) for v in self.w])) + F.lit(float(self.b))

    def predict(self, df: DataFrame, features: str = "features", output: str = "prediction") -> DataFrame:
        """Adds x·w + b; null features give null, rows are never dropped."""
        return df.withColumn(output, self.score(df, features))

    def loss(self, df: DataFrame, features: str = "features", label: str = "y") -> float:
        r = self.score(df, features) - F.col(label)
        return df.agg((F.avg(r * r) / 2).alias("loss")).first()["loss"]

    def gradients(self, df: DataFrame, features: str = "features", label: str = "y"):
        """(dL/dw per feature, dL/db) of half the mean squared error, from one aggregate."""
        r = self.score(df, features) - F.col(label)
        x = _features(df, features)
        row = df.agg(*[F.avg(r * x[j]).alias(f"g{j}") for j in range(len(self.w))],
                     F.avg(r).alias("gb")).first()
        return [row[f"g{j}"] for j in range(len(self.w))], row["gb"]

    def fit(self, df: DataFrame, lr: float, steps: int, batch_size: int | None = None, seed: int = 0,
            log_every: int = 1, features: str = "features", label: str = "y",
            id_col: str | None = None) -> "LinearRegression":
        """``steps`` updates from this model; full batch when ``batch_size`` is None.

        With a batch size every step uses ``batch_size`` distinct rows drawn
        at random (``id_col`` must then identify rows uniquely); a batch
        larger than the data raises ValueError.
        """
        spark = df.sparkSession
        rows = _training_rows(df, features, label, id_col, batch_size)
        _check_rows(rows, len(self.w))
        if batch_size is None:
            m = dataset_moments(rows).get(_ONE)
            if m is None:
                raise ValueError("no rows to fit")
            status, w, b, done, hist = linear_descent(m, list(self.w), self.b, lr, steps, log_every,
                                                      start_step=self.steps_done)
            if status != "ok":
                raise ArithmeticError(f"descent diverged after {done} updates")
            return LinearRegression(tuple(w), b, self.steps_done + done, _history_frame(spark, hist))
        return self._fit_batches(spark, rows, lr, steps, batch_size, seed, log_every, logistic=False)

    def _fit_batches(self, spark, rows, lr, steps, batch_size, seed, log_every, logistic, gradient=None):
        start = spark.createDataFrame(
            [(1, _ONE, [float(v) for v in self.w], float(self.b), float(lr), int(steps), int(log_every),
              int(batch_size), gradient, int(seed))],
            "start_id long, dataset_id long, w array<double>, b double, lr double, steps int, log_every int, "
            "batch_size int, gradient string, seed long")
        out = minibatch_fit(spark, rows, start, logistic=logistic, first_step=self.steps_done).collect()
        final = [r for r in out if r["is_final"]][0]
        if final["status"] == "error":
            raise ValueError("batch_size exceeds the number of rows")
        if final["status"] != "ok":
            raise ArithmeticError(f"descent {final['status']} after {final['steps_done']} updates")
        hist = [(r["step"], list(r["w"]), r["b"], r["loss"]) for r in out if not r["is_final"]]
        cls = type(self)
        extra = {"gradient": gradient} if logistic else {}
        return cls(tuple(final["w"]), final["b"], steps_done=final["steps_done"],
                   history=_history_frame(spark, hist), **extra)


@dataclass(frozen=True)
class LogisticRegression:
    """One-feature binary model sigmoid(w*x + b).

    ``gradient='squared_error'`` descends half the mean squared error of the
    probability (gradients carry an extra p(1 - p)); ``'log_loss'`` descends
    the cross-entropy.  The reported loss is always the cross-entropy.
    """

    w: tuple
    b: float
    steps_done: int = 0
    history: DataFrame | None = field(default=None, compare=False)
    gradient: str = "squared_error"

    def score(self, x: Column) -> Column:
        return x * F.lit(float(self.w[0])) + F.lit(float(self.b))

    def predict(self, df: DataFrame, feature: str = "x", output: str = "probability") -> DataFrame:
        """Adds the class-1 probability; no threshold or class is produced."""
        return df.withColumn(output, sigmoid(self.score(F.col(feature))))

    def loss(self, df: DataFrame, feature: str = "x", label: str = "y") -> float:
        z = self.score(F.col(feature))
        return df.agg(F.avg(log_loss(z, F.col(label).cast("double"))).alias("l")).first()["l"]

    def gradients(self, df: DataFrame, feature: str = "x", label: str = "y"):
        z = self.score(F.col(feature))
        p, y = sigmoid(z), F.col(label).cast("double")
        g = (p - y) * p * (F.lit(1.0) - p) if self.gradient != "log_loss" else p - y
        row = df.agg(F.avg(g * F.col(feature)).alias("gw"), F.avg(g).alias("gb")).first()
        return row["gw"], row["gb"]

    def fit(self, df: DataFrame, lr: float = 0.01, steps: int = 10000, batch_size: int | None = 100,
            seed: int = 0, log_every: int = 500, feature: str = "x", label: str = "y",
            id_col: str | None = None) -> "LogisticRegression":
        spark = df.sparkSession
        rows = _training_rows(df, feature, label, id_col, batch_size)
        _check_rows(rows, 1, labels=True)
        if batch_size is not None:
            return LinearRegression._fit_batches(self, spark, rows, lr, steps, batch_size, seed, log_every,
                                                 logistic=True, gradient=self.gradient)
        start = spark.createDataFrame(
            [(1, _ONE, [float(self.w[0])], float(self.b), float(lr), int(steps), int(log_every), self.gradient)],
            "start_id long, dataset_id long, w array<double>, b double, lr double, steps int, log_every int, "
            "gradient string")
        flat = rows.select("row_id", "dataset_id", F.element_at("features", 1).alias("x"), "y")
        out = logistic_full_batch(spark, flat, start).collect()
        final = [r for r in out if r["is_final"]][0]
        if final["status"] != "ok":
            raise ArithmeticError(f"descent {final['status']} after {final['steps_done']} updates")
        hist = [(r["step"] + self.steps_done, [r["w"]], r["b"], r["loss"]) for r in out if not r["is_final"]]
        return LogisticRegression((final["w"],), final["b"], self.steps_done + final["steps_done"],
                                  _history_frame(spark, hist), self.gradient)


@dataclass(frozen=True)
class KMeans:
    """Lloyd's k-means from given centroids with root-mean-square distances.

    ``renumber=True`` numbers clusters by first appearance (smallest member
    id) after every update; ``on_empty='keep'`` keeps an unoccupied centroid
    in place after the occupied ones, ``'error'`` raises instead.
    """

    centroids: tuple
    renumber: bool = True
    on_empty: str = "keep"

    def transform(self, df: DataFrame, features: str = "coords") -> DataFrame:
        """Adds distances to every centroid, the nearest cluster and its label."""
        cents = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in self.centroids])
        x = _features(df, features)
        dist = F.transform(cents, lambda c: rms_distance(x, c))
        with_d = df.withColumn("distances", dist)
        cluster = (F.array_position(F.col("distances"), F.array_min("distances")) - 1).cast("int")
        return (with_d.withColumn("cluster", cluster)
                .withColumn("new_centroid", F.concat(F.lit("centroid_"), F.col("cluster").cast("string"))))

    def fit(self, df: DataFrame, max_iter: int = 100, features: str = "coords",
            id_col: str = "point_id") -> "KMeansResult":
        spark = df.sparkSession
        pts = df.select(F.col(id_col).cast("bigint").alias("point_id"),
                        F.lit(_ONE).cast("bigint").alias("dataset_id"), _features(df, features).alias("coords"))
        starts = spark.createDataFrame(
            [(1, _ONE, i, [float(v) for v in c], int(max_iter)) for i, c in enumerate(self.centroids)],
            "start_id long, dataset_id long, cluster int, centroid array<double>, max_iter int")
        run = run_kmeans(spark, pts, starts, renumber=self.renumber)[0]
        if self.on_empty == "error" and any(0 in it.sizes for it in run.iterations):
            raise ValueError("a centroid attracted no points")
        return KMeansResult(self, run, pts)


@dataclass
class KMeansResult:
    """A finished k-means run: final centroids, iterations, convergence and assignments."""

    model: KMeans
    run: KMeansRun
    points: DataFrame

    @property
    def centroids(self) -> np.ndarray:
        return self.run.iterations[-1].new if self.run.iterations else self.run.start

    @property
    def iterations(self) -> int:
        return len(self.run.iterations)

    @property
    def converged(self) -> bool:
        return self.run.converged

    def final_model(self) -> KMeans:
        return KMeans(tuple(tuple(c) for c in self.centroids.tolist()), self.model.renumber, self.model.on_empty)

    def assignments(self) -> DataFrame:
        """Distances and clusters from the last iteration run (centroids before its update)."""
        if not self.run.iterations:
            return self.points
        used = self.run.iterations[-1].used.tolist()
        cents = self.points.sparkSession.createDataFrame([(_ONE, used)], "dataset_id long, cents array<array<double>>")
        return (assign(self.points, cents.withColumn("start_id", F.lit(1).cast("bigint")))
                .select("point_id", "coords", "distances", "cluster",
                        F.concat(F.lit("centroid_"), F.col("cluster").cast("string")).alias("new_centroid")))

"""Scoring, losses and gradients of linear and logistic models as column expressions.

Model parameters travel with each row: the (small, size-checked) table of
starts is broadcast and joined to the rows of its dataset, so scoring never
shuffles the rows, and a per-start aggregate is a partial aggregate on every
map task followed by a tiny final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.functions.columns import dot, log_loss, sigmoid
from tablefit.operators.cleaning import bounded_broadcast


def starts_of(model_starts: DataFrame, model: str) -> DataFrame:
    """Starts of one model kind ('simple', 'linear' or 'logistic')."""
    return model_starts.where(F.col("model") == model)


def with_starts(rows: DataFrame, starts: DataFrame, cols: list[str]) -> DataFrame:
    """Pair every row with each start of its dataset (starts broadcast after a size check)."""
    return rows.join(bounded_broadcast(starts.select("dataset_id", *cols)), "dataset_id")


def linear_score(x: Column, w: Column, b: Column) -> Column:
    """x·w + b for an array of features and an array of weights."""
    return dot(x, w) + b


def simple_score(x: Column, w: Column, b: Column) -> Column:
    """x*w[0] + b for a scalar feature."""
    return x * F.element_at(w, 1) + b


def per_start(rows_with_starts: DataFrame, aggs: list[Column], starts: DataFrame,
              keep_empty: bool = True) -> DataFrame:
    """Aggregate per start; starts without rows get n_rows 0 and null aggregates.

    The aggregate runs on the row side; only its one-row-per-start result is
    joined back to the starts, so the large side is never the preserved side
    of an outer join.
    """
    agg = rows_with_starts.groupBy("start_id").agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    if not keep_empty:
        return agg
    ids = starts.select("start_id")
    out = ids.join(agg, "start_id", "left")
    return out.withColumn("n_rows", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint"))


def logistic_terms(x: Column, y: Column, w: Column, b: Column) -> dict[str, Column]:
    """Score, probability and the per-row terms of both gradient forms."""
    z = x * w + b
    p = sigmoid(z)
    se = (p - y) * p * (F.lit(1.0) - p)
    return {"z": z, "p": p, "se": se, "ll": p - y, "loss": log_loss(z, y)}

"""Current versions, validation and quarantine of observation rows.

Observation tables are append-only feeds: an id may be delivered again as an
exact copy, redelivered later, or corrected later with a new ``loaded_at``.
The current version of an id is its row with the greatest ``loaded_at``; rows
equal in (id, loaded_at) are copies, so that row is unique in content.

Finding it is one aggregation keyed by the id: ``max_by`` keeps a partial
aggregate per map task, and ids are high-cardinality, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.functions.columns import all_finite, is_finite
from tablefit.sources.tables import ID_COLUMN, KIND_OF_TABLE

#: Upper bound on catalogue rows that may be broadcast to every task.
CATALOGUE_BROADCAST_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, limit: int = CATALOGUE_BROADCAST_LIMIT,
                      rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``limit`` rows.

    ``rows`` is the row count when the caller already knows it (a frame built
    from a list it holds); otherwise the frame is counted.  Above the bound the
    frame is returned as it is and the planner joins it by shuffling (adaptive
    execution can still pick a broadcast at run time).
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= limit else df


def current_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Keep the current version of every id: its row with the greatest loaded_at."""
    others = [c for c in df.columns if c != id_col]
    # Rows equal in id and loaded_at are copies, so each column can be taken by itself.  Columns of
    # fixed size then fit a hash aggregate, which needs no sort on either side of the shuffle.
    latest = df.groupBy(id_col).agg(*[F.max_by(c, "loaded_at").alias(c) for c in others])
    return latest.select(id_col, *others)


def _catalogue(datasets: DataFrame) -> DataFrame:
    return bounded_broadcast(
        datasets.select("dataset_id", F.col("kind").alias("_kind"), F.col("n_features").alias("_width")))


def with_dataset(df: DataFrame, datasets: DataFrame) -> DataFrame:
    """Attach the dataset's kind and declared width (null when the dataset is missing)."""
    return df.join(_catalogue(datasets), "dataset_id", "left")


def _checks(table: str) -> dict[str, Column]:
    """Per-row checks of one observation table, on rows carrying _kind and _width."""
    kind_ok = F.coalesce(F.col("_kind") == F.lit(KIND_OF_TABLE[table]), F.lit(False))
    if table == "regression_rows":
        feat = is_finite(F.col("x"))
        target = is_finite(F.col("y"))
        return {"kind": kind_ok, "width": F.lit(True), "feature": feat, "target": target,
                "label": F.lit(True)}
    if table == "labelled_points":
        return {"kind": kind_ok, "width": F.lit(True), "feature": is_finite(F.col("x")),
                "target": F.lit(True),
                "label": F.coalesce(F.col("label").isin(0, 1), F.lit(False))}
    arr = F.col("features" if table == "feature_rows" else "coords")
    width = F.coalesce(arr.isNotNull() & (F.size(arr) == F.col("_width")), F.lit(False))
    target = is_finite(F.col("y")) if table == "feature_rows" else F.lit(True)
    return {"kind": kind_ok, "width": width, "feature": all_finite(arr), "target": target,
            "label": F.lit(True)}


def valid_expr(table: str) -> Column:
    """True for a row that a fit may use."""
    c = _checks(table)
    return c["kind"] & c["width"] & c["feature"] & c["target"] & c["label"]


#: Why a row may not be used, in the order in which the checks are made.
REASONS = ("unknown_dataset", "bad_width", "bad_feature", "bad_target", "bad_label")


def reason_expr(table: str) -> Column:
    """The first reason a row may not be used, or null for a valid row."""
    c = _checks(table)
    return F.coalesce(*[F.when(~c[check], reason) for check, reason in
                        zip(("kind", "width", "feature", "target", "label"), REASONS)])


def load_status_expr(table: str) -> Column:
    """Status a loader reports for a current row."""
    c = _checks(table)
    valid = valid_expr(table)
    if table == "regression_rows":
        return F.when(valid, "ok").otherwise("invalid")
    if table == "labelled_points":
        return F.when(~c["label"], "bad_label").when(valid, "ok").otherwise("invalid")
    arr = F.col("features" if table == "feature_rows" else "coords")
    bad_width = arr.isNull() | F.coalesce(F.size(arr) != F.col("_width"), F.lit(False))
    return F.when(valid, "ok").when(bad_width, "bad_width").otherwise("invalid")


def current_annotated(raw: DataFrame, datasets: DataFrame, table: str) -> DataFrame:
    """Current version of every id with ``valid``, ``reason`` and loader ``status``."""
    cur = with_dataset(current_rows(raw, ID_COLUMN[table]), datasets)
    return (cur.withColumn("valid", valid_expr(table))
               .withColumn("reason", reason_expr(table))
               .withColumn("status", load_status_expr(table)))


def current_checks(raw: DataFrame, datasets: DataFrame, table: str) -> DataFrame:
    """Per id of the current version: dataset_id, ``valid`` and ``reason``, and nothing else.

    A row's checks depend only on its own values and the catalogue, so every
    stored row is checked on the map side (the catalogue is broadcast) and the
    shuffle keyed by id carries a few scalars instead of whole rows and their
    arrays.  Rows tied on (id, loaded_at) are copies, so the pick is the same
    row the full-row version keeps.
    """
    id_col = ID_COLUMN[table]
    names = F.array(*[F.lit(r) for r in REASONS])
    checked = (with_dataset(raw, datasets)
               .select(id_col, "loaded_at", "dataset_id", valid_expr(table).alias("valid"),
                       F.array_position(names, reason_expr(table)).alias("reason")))
    latest = current_rows(checked, id_col)
    return latest.select(id_col, "dataset_id", "valid", F.get(names, F.col("reason") - 1).alias("reason"))


def clean_rows(raw: DataFrame, datasets: DataFrame, table: str) -> DataFrame:
    """Current rows that a fit may use, with the dataset's declared width as ``n_features``."""
    cur = with_dataset(current_rows(raw, ID_COLUMN[table]), datasets)
    return (cur.where(valid_expr(table))
               .withColumnRenamed("_width", "n_features")
               .drop("_kind"))


def clean_regression(raw: DataFrame, datasets: DataFrame) -> DataFrame:
    return clean_rows(raw.select("row_id", "dataset_id", "x", "y", "loaded_at"), datasets,
                      "regression_rows")


def clean_features(raw: DataFrame, datasets: DataFrame) -> DataFrame:
    return clean_rows(raw.select("row_id", "dataset_id", "features", "y", "loaded_at"), datasets,
                      "feature_rows")


def clean_labelled(raw: DataFrame, datasets: DataFrame) -> DataFrame:
    return clean_rows(raw.select("row_id", "dataset_id", "x", "label", "loaded_at"), datasets,
                      "labelled_points")


def clean_points(raw: DataFrame, datasets: DataFrame) -> DataFrame:
    return clean_rows(raw.select("point_id", "dataset_id", "coords", "loaded_at"), datasets,
                      "cluster_points")

"""Declared schemas and readers for the raw training tables.

Raw Parquet is always read with its declared schema, never inferred, so a
file with a drifted column type fails loudly at the scan instead of silently
changing arithmetic downstream.  Only the columns a query selects are read:
Catalyst prunes the rest at the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Stored timestamps are UTC wall-clock values without a zone (TIMESTAMP_NTZ).
_TS = T.TimestampNTZType()
_ARR = T.ArrayType(T.DoubleType(), True)

SCHEMAS: dict[str, T.StructType] = {
    "datasets": T.StructType([
        T.StructField("dataset_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("n_features", T.IntegerType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("owner", T.StringType()),
        T.StructField("created_at", _TS),
        T.StructField("description", T.StringType()),
    ]),
    "model_starts": T.StructType([
        T.StructField("start_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("w", _ARR),
        T.StructField("b", T.DoubleType()),
        T.StructField("lr", T.DoubleType()),
        T.StructField("steps", T.IntegerType()),
        T.StructField("log_every", T.IntegerType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("gradient", T.StringType()),
        T.StructField("seed", T.LongType()),
    ]),
    "centroid_starts": T.StructType([
        T.StructField("start_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("centroid", _ARR),
        T.StructField("max_iter", T.IntegerType()),
    ]),
    "regression_rows": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("observed_at", _TS),
        T.StructField("loaded_at", _TS),
    ]),
    "feature_rows": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("features", _ARR),
        T.StructField("y", T.DoubleType()),
        T.StructField("observed_at", _TS),
        T.StructField("loaded_at", _TS),
    ]),
    "labelled_points": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("observed_at", _TS),
        T.StructField("loaded_at", _TS),
    ]),
    "cluster_points": T.StructType([
        T.StructField("point_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("coords", _ARR),
        T.StructField("device", T.StringType()),
        T.StructField("observed_at", _TS),
        T.StructField("loaded_at", _TS),
    ]),
}

#: Id column of each observation table.
ID_COLUMN = {
    "regression_rows": "row_id",
    "feature_rows": "row_id",
    "labelled_points": "row_id",
    "cluster_points": "point_id",
}

#: Observation table that holds the rows of each dataset kind.
TABLE_OF_KIND = {
    "simple": "regression_rows",
    "vector": "feature_rows",
    "two_class": "labelled_points",
    "blobs": "cluster_points",
}
KIND_OF_TABLE = {t: k for k, t in TABLE_OF_KIND.items()}

OBSERVATION_TABLES = ("regression_rows", "feature_rows", "labelled_points", "cluster_points")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the raw tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a file stream with its declared schema.

        Every file named ``<name>*.parquet`` in the folder is an arrival: the
        table itself and any slice added later.  A micro-batch takes all that has
        arrived since the last one, however many part files it was written in, or
        ``max_files_per_trigger`` files at a time in arrival (modification) order.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(os.path.join(self.base_dir, f"{name}*.parquet"))

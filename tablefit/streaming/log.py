"""Exactly-once streaming sinks built from plain Parquet folders.

A micro-batch writes its rows into its own ``_epoch=<n>`` partition.  When a
stopped query restarts, Spark replays the last uncommitted epoch from the
checkpoint, and the replay overwrites that same partition, so rows are
neither lost nor repeated.  Readers merge the log by taking the latest
version of every key (greatest ``loaded_at``): an upsert, merged on read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.operators.cleaning import current_rows
from tablefit.sinks.store import TableStore


class EpochLog:
    """An append-only table of rows partitioned by micro-batch epoch."""

    def __init__(self, store: TableStore, name: str):
        self.store = store
        self.name = name
        self.root = store.path(name)

    def write(self, df: DataFrame, epoch: int) -> None:
        """Write (or, on replay, rewrite) the rows of one epoch."""
        df.write.mode("overwrite").parquet(os.path.join(self.root, f"_epoch={int(epoch)}"))

    def exists(self) -> bool:
        return bool(self.epochs())

    def epochs(self) -> list[int]:
        """Epochs that were written to their end."""
        jvm = self.store.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "_epoch=*", "_SUCCESS"))
        fs = pattern.getFileSystem(self.store.spark.sparkContext._jsc.hadoopConfiguration())
        return [int(f.getPath().getParent().getName().split("=")[1]) for f in fs.globStatus(pattern) or []]

    def read_epoch(self, epoch: int) -> DataFrame:
        return self.store.spark.read.parquet(os.path.join(self.root, f"_epoch={int(epoch)}"))

    def read(self) -> DataFrame:
        return self.store.spark.read.parquet(self.root)

    def latest(self, keys: list[str]) -> DataFrame:
        """Latest version per key over every epoch (greatest loaded_at)."""
        rows = self.read().drop("_epoch")
        if len(keys) == 1:
            return current_rows(rows, keys[0])
        others = [c for c in rows.columns if c not in keys]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("loaded_at")).alias("_cur"))
        return latest.select(*keys, *[F.col("_cur." + c).alias(c) for c in others])


def run_available(spark: SparkSession, source: DataFrame, handle, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    Progress is kept in ``checkpoint``; running again with the same folder
    resumes after the last committed micro-batch.
    """
    query = (source.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()

"""Tables that hold the latest version of every id and are brought up to date in place.

Rows lie in buckets by a hash of their id.  An upsert adds a run of rows, under ``_version=<n>``, to every
bucket that its rows fall in, and takes up the bucket's earlier runs as long as they are not larger than
what it writes.  So a bucket has few runs, and however many upserts bring a table's rows, each row is
rewritten about as often as the table doubles.  A small index written last says which runs count, so
readers and restarted jobs see either all of an upsert or nothing of it.  Older runs stay in the table's
folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.operators.cleaning import current_rows
from tablefit.sinks.store import TableStore


class KeyedTable:
    """The current rows of a feed, by ``id_col`` and greatest ``loaded_at``.

    A new table has ``buckets`` buckets, by default as many as the session has shuffle partitions.
    Rows of a bucket with different values of ``split_by`` lie in separate folders.
    """

    def __init__(self, store: TableStore, name: str, id_col: str, split_by: str | None = None, buckets: int | None = None):
        self.store, self.name, self.id_col, self.split_by = store, name, id_col, split_by
        self.buckets = buckets or int(store.spark.conf.get("spark.sql.shuffle.partitions"))

    def _path(self, *parts: str) -> str:
        return os.path.join(self.store.path(self.name), *parts)

    def _index(self) -> tuple[int, dict[int, list[tuple[int, int]]]]:
        """Number of the last finished upsert, and every bucket's runs: their versions and rows, oldest first."""
        spark = self.store.spark
        pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path("index", "*", "_SUCCESS"))
        fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        done = [int(f.getPath().getParent().getName()) for f in fs.globStatus(pattern) or []]
        if not done:
            return 0, {}
        index = spark.read.parquet(self._path("index", str(max(done)))).collect()
        self.buckets = index[0]["buckets"]
        runs: dict[int, list[tuple[int, int]]] = {}
        for r in sorted(index, key=lambda r: r["version"]):
            runs.setdefault(r["bucket"], []).append((r["version"], r["n_rows"]))
        return max(done), runs

    def _rows(self, runs: dict[int, list[tuple[int, int]]]) -> DataFrame | None:
        paths = [self._path("rows", f"_version={v}", f"_bucket={b}") for b in sorted(runs) for v, _ in runs[b]]
        if not paths:
            return None
        rows = self.store.spark.read.option("basePath", self._path("rows")).parquet(*paths)
        return rows.drop("_version", "_bucket")

    def upsert(self, batch: DataFrame) -> None:
        """Bring in ``batch``; of several versions of an id, the table keeps the one loaded last."""
        last, runs = self._index()
        bucket = F.pmod(F.xxhash64(self.id_col), F.lit(self.buckets)).cast("int")
        sizes = {r["b"]: r["count"] for r in batch.groupBy(bucket.alias("b")).count().collect()}
        if not sizes:
            return
        taken: dict[int, list[tuple[int, int]]] = {}
        for b, n in sizes.items():
            kept = runs.setdefault(b, [])
            while kept and kept[-1][1] <= n:
                taken.setdefault(b, []).append(kept.pop())
                n += taken[b][-1][1]
            kept.append((last + 1, n))
        old = self._rows(taken)
        if old is not None:
            batch = old.select(*[F.col(f.name).cast(f.dataType) for f in batch.schema]).unionByName(batch)
        merged = current_rows(batch, self.id_col)
        parts = ["_bucket"] + ([self.split_by] if self.split_by else [])
        (merged.withColumn("_bucket", bucket).repartition("_bucket").write.mode("overwrite").partitionBy(*parts)
         .parquet(self._path("rows", f"_version={last + 1}")))
        (self.store.spark.createDataFrame([(b, v, n, self.buckets) for b, own in runs.items() for v, n in own],
                                          "bucket int, version int, n_rows long, buckets int").coalesce(1)
         .write.mode("overwrite").parquet(self._path("index", str(last + 1))))

    def read(self) -> DataFrame:
        """The table as of the last finished upsert."""
        _, runs = self._index()
        if not runs:
            raise FileNotFoundError(f"table {self.name} has no rows yet")
        whole = self._rows({b: own for b, own in runs.items() if len(own) == 1})
        split = self._rows({b: own for b, own in runs.items() if len(own) > 1})
        if split is None:
            return whole
        latest = current_rows(split, self.id_col)
        return latest if whole is None else whole.unionByName(latest)

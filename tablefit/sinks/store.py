"""Where jobs write their tables.

Tables go under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session), in a fresh sub-folder per run, so a job never touches
files it did not create in the same run.  A rerun of a job within one run
overwrites its own earlier output instead of appending to it.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must be set to a shared folder.  Only
    in local mode, where it is commonly unset, does the library set its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")) if "://" not in current else current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="tablefit-checkpoint-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


class TableStore:
    """A folder of Parquet tables written by one run of a job."""

    def __init__(self, spark: SparkSession, root: str | None = None, run: str | None = None):
        self.spark = spark
        base = root or os.path.join(checkpoint_root(spark), "tablefit")
        self.run = run or time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        self.dir = os.path.join(base, self.run)

    def path(self, name: str) -> str:
        return os.path.join(self.dir, name)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` (replacing this run's earlier copy) and read it back."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str, marker: str = "_SUCCESS") -> bool:
        """Whether table ``name`` was written to its end; a stopped write leaves no marker."""
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(os.path.join(self.path(name), marker))
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(jpath))

"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.sinks.store import TableStore


def connected_components(spark: SparkSession, edges: DataFrame, store: TableStore) -> DataFrame:
    """Smallest reachable id of every node that has an edge: columns ``node``, ``root``.

    ``edges`` has long columns ``a`` and ``b``.  Alternating large-star and small-star steps turn
    every component into a star around its smallest id, in a number of steps that grows with the
    logarithm of the component's size.  Each pass is written to the shared folder, so a lost
    executor costs a re-read and no pass repeats an earlier one.  Neighbours are never gathered:
    a node's minimum is an aggregate, joined back to its edges.
    """
    links = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct())
    links, state, step = store.write(links, "links-0"), None, 0
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.join(low, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                           F.struct(F.col("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a <> b").distinct())
        step += 1
        links = store.write(small, f"links-{step}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now

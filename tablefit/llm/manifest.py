"""Merkle manifests: one root digest for a dataset, and for every row a witness that it belongs to it.

Rows of a group are the leaves of a tree, in a fixed order; the roots of the groups are the leaves of
one more tree.  A parent is the digest of two consecutive nodes, and a last node without a partner is
digested alone.  A witness lists what stood left and right of a leaf's ancestors, so anyone with the
row, its witness and the root can check the row, in SQL too (``folded_root``).

Leaves are appended to an open tree one by one: each starts with an empty witness, and whenever a
subtree meets its completed sibling, the witnesses inside both are extended by the other's digest.
Trees of any size grow in aligned blocks, one block per record; the root of a finished block is
appended to the next tree up like any leaf, and its witness extends those of the block's leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefit.operators.cleaning import bounded_broadcast
from tablefit.sinks.store import TableStore

#: Levels that one record of packed nodes spans; it holds up to ``2 ** BLOCK_LEVELS`` nodes.
BLOCK_LEVELS = 10

WITNESS = "array<struct<left:string,right:string>>"


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a record in lowercase hexadecimal.

    A value is written as its length in UTF-8 bytes, a colon and its text, and null as ``-``, so
    different records never read the same.
    """
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[written(v) for v in values]), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf's digest and a witness lead to."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings_digest(witness: Column) -> Column:
    """Digest of all siblings in a witness, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.concat(s["left"], s["right"])), ""), 256)


class OpenTree:
    """A tree that leaves are appended to, with the witness of every leaf as far as it is known.

    ``open`` stacks the finished subtrees that still lack a sibling: height, first leaf, digest.
    A witness is a flat list of left and right siblings by turns, empty where there is none.
    """

    def __init__(self) -> None:
        self.open: list[tuple[int, int, str]] = []
        self.witnesses: list[list[str]] = []

    def append(self, digest: str) -> None:
        self.open.append((0, len(self.witnesses), digest))
        self.witnesses.append([])
        while len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
            self._join()

    def _join(self) -> None:
        height, middle, right = self.open.pop()
        _, first, left = self.open.pop()
        for witness in self.witnesses[first:middle]:
            witness += ("", right)
        for witness in self.witnesses[middle:]:
            witness += (left, "")
        self.open.append((height + 1, first, hashlib.sha256((left + right).encode()).hexdigest()))

    def close(self, least_height: int) -> str:
        """Digest subtrees without a sibling alone until one root of ``least_height`` or more is left."""
        while len(self.open) > 1 or self.open[0][0] < least_height:
            if len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
                self._join()
                continue
            height, first, digest = self.open.pop()
            for witness in self.witnesses[first:]:
                witness += ("", "")
            self.open.append((height + 1, first, hashlib.sha256(digest.encode()).hexdigest()))
        return self.open[0][2]


def _grown(digests: list[str], block: int) -> tuple[OpenTree, str]:
    """The tree of one block; blocks after the first one prove that the whole tree is higher."""
    tree = OpenTree()
    for digest in digests:
        tree.append(digest)
    return tree, tree.close(BLOCK_LEVELS if block else 0)


def _block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = batch.column("block")
        roots = [_grown(d, b)[1] for d, b in zip(batch.column("digests").to_pylist(), blocks.to_pylist())]
        yield pa.record_batch({"tree": batch.column("tree"), "block": blocks, "digest": pa.array(roots, pa.string())})


def _block_witnesses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node of a block; the block's own witness ends the witness of each."""
    for batch in batches:
        for row in range(batch.num_rows):
            own = batch.slice(row, 1)
            nodes = own.column("nodes").flatten()
            digests, items = (dict(zip([f.name for f in nodes.type], nodes.flatten()))[k] for k in ("digest", "item"))
            above = [d for step in own.column("witness")[0].as_py() for d in (step["left"], step["right"])]
            tree, _ = _grown(digests.to_pylist(), own.column("block")[0].as_py())
            flat, cuts = [], [0]
            for witness in tree.witnesses:
                flat += witness
                flat += above
                cuts.append(len(flat) // 2)
            steps = pa.StructArray.from_arrays([pa.array(flat[side::2], pa.string()) for side in (0, 1)],
                                               names=["left", "right"])
            same = {name: pa.repeat(own.column(name)[0], len(digests)) for name in ("subroot", "root")}
            yield pa.record_batch({"item": items, "digest": digests, **same,
                                   "witness": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), steps)})


def _placed(store: TableStore, nodes: DataFrame, name: str) -> DataFrame:
    """``nodes`` with their ``position`` in their tree by ``rank``, then digest; no task orders a whole tree.

    Rows are sorted into ranges and written with a running number; a range's rows of a tree then
    only need the number of the tree's rows in earlier ranges.
    """
    ranges = nodes.repartitionByRange("tree", "rank", "digest").sortWithinPartitions("tree", "rank", "digest")
    rows = store.write(ranges.withColumn("row", F.monotonically_increasing_id()), name)
    rows = rows.withColumn("part", F.shiftright("row", 33))
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = runs.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(bounded_broadcast(shifts), ["tree", "part"]).select(
        "tree", (F.col("row") + F.col("shift")).alias("position"), "digest", "item")


def _witnessed(store: TableStore, nodes: DataFrame, depth: int, last: bool) -> DataFrame:
    """``item``, ``digest``, ``subroot``, ``root`` and ``witness`` of every node of (tree, position, digest, item).

    ``last`` says that there is only one tree; otherwise the trees' roots form the last one.
    """
    packed = nodes.groupBy("tree", F.shiftright("position", BLOCK_LEVELS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("position", "digest", "item"))).alias("nodes"))
    blocks = store.write(packed, f"blocks-{depth}")
    roots = store.write(blocks.select("tree", "block", F.col("nodes.digest").alias("digests")).mapInArrow(
        _block_roots, "tree string, block long, digest string"), f"roots-{depth}")
    item = F.struct("tree", "block").alias("item")
    if not roots.where("block > 0").isEmpty():
        above = _witnessed(store, roots.select("tree", F.col("block").alias("position"), "digest", item), depth + 1, last)
    elif last:
        above = roots.select(item, F.lit("").alias("subroot"), F.col("digest").alias("root"),
                             F.array().cast(WITNESS).alias("witness"))
    else:
        tops = _placed(store, roots.select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "digest", item), "groups")
        above = _witnessed(store, tops, depth + 1, True).withColumn("subroot", F.col("digest"))
    known = above.select("item.tree", "item.block", "subroot", "root", "witness")
    fields = StructType([nodes.schema["item"], *StructType.fromDDL(
        f"digest string, subroot string, root string, witness {WITNESS}").fields])
    return blocks.join(known, ["tree", "block"]).mapInArrow(_block_witnesses, fields)


def dataset_manifest(spark: SparkSession, rows: DataFrame, columns: Sequence[str], id_col: str = "doc_id",
                     group: str = "lang", keep: Sequence[str] = ()) -> DataFrame:
    """``id_col``, ``keep``, ``leaf``, ``witness``, ``subroot`` and ``root`` of every row.

    A leaf is the digest of the row's ``columns``.  Leaves of a ``group`` are ordered by ``id_col``
    (null first), rows that share an id by their digest; groups are ordered by the bytes of their
    text, null first.  Equal rows are leaves of their own.  An empty table gives no rows.
    """
    store = TableStore(spark)
    kept = [F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)]
    leaves = store.write(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).alias("rank"), record_digest([F.col(f"`{c}`") for c in columns]).alias("digest"),
        F.struct(F.col(id_col).alias("id"), *kept).alias("item")), "leaves")
    proved = _witnessed(store, _placed(store, leaves, "ordered"), 0, False)
    return proved.select(F.col("item.id").alias(id_col), *[F.col(f"item.k{i}").alias(c) for i, c in enumerate(keep)],
                         F.col("digest").alias("leaf"), "witness", "subroot", "root")

"""Compress vectors to short codes: each part of a vector becomes the index of its nearest codebook entry.

Codebooks are refined by Lloyd's iterations on whole numbers, so results don't depend on how rows
are partitioned.  A part remembers its entry and the exact distance to it.  While that entry stays
fixed, no other fixed entry can come nearer, so the part is only compared with the entries that the
last refinement moved; all other parts are compared with the whole codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablefit.operators.cleaning import bounded_broadcast
from tablefit.sinks.store import TableStore

#: Scaled components beyond this are cut to it, so that sums of squares fit 64 bits.
LARGEST = 1 << 23

#: Distances that a task holds at once.
DISTANCES_AT_ONCE = 1 << 20


@dataclass
class Codes:
    """``rows``: id, kept columns, ``code`` (one byte per part) and ``error``; ``books``: part, entry, position."""

    rows: DataFrame
    books: np.ndarray


def _distances(values: np.ndarray, entries: np.ndarray) -> np.ndarray:
    out = np.zeros((len(values), len(entries)), np.int64)
    for j in range(values.shape[1]):
        gap = values[:, j, None] - entries[None, :, j]
        out += gap * gap
    return out


def _nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry per row; the lower index of equally near ones."""
    step = max(1, DISTANCES_AT_ONCE // max(1, len(entries)))
    index, least = np.zeros(len(values), np.int64), np.zeros(len(values), np.int64)
    for a in range(0, len(values), step):
        found = _distances(values[a:a + step], entries)
        index[a:a + step] = found.argmin(1)
        least[a:a + step] = found.min(1)
    return index, least


def reassign(values: np.ndarray, entry: np.ndarray, distance: np.ndarray, old: np.ndarray,
             new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entries of codebook ``new`` for rows whose nearest of ``old`` was ``entry`` at ``distance``."""
    moved = (old != new).any(1)
    entry, distance = entry.copy(), distance.copy()
    lost = moved[entry]
    entry[lost], distance[lost] = _nearest(values[lost], new)
    held = np.flatnonzero(~lost)
    if moved.any() and len(held):
        rival, least = _nearest(values[held], new[moved])
        rival = np.flatnonzero(moved)[rival]
        better = (least < distance[held]) | (least == distance[held]) & (rival < entry[held])
        entry[held[better]], distance[held[better]] = rival[better], least[better]
    return entry, distance


def _vectors(batch: pa.RecordBatch, books: np.ndarray) -> np.ndarray:
    """Scaled vectors of a batch as row, part, position."""
    flat = batch.column("scaled").flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(batch), len(books), -1).astype(np.int64)


def _assigned(old: np.ndarray | None, new: np.ndarray):
    """Sets ``code`` and ``distances`` of each row for codebooks ``new``, starting from those for ``old``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _vectors(batch, new)
            if old is None:
                found = [_nearest(vectors[:, p], new[p]) for p in range(len(new))]
            else:
                codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(batch), -1)
                before = batch.column("distances").flatten().to_numpy().reshape(len(batch), -1)
                found = [reassign(vectors[:, p], codes[:, p].astype(np.int64), before[:, p], old[p], new[p])
                         for p in range(len(new))]
            codes = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
            distances = np.column_stack([d for _, d in found])
            cuts = np.arange(0, distances.size + 1, len(new), dtype=np.int32)
            yield pa.record_batch({
                "item": batch.column("item"), "scaled": batch.column("scaled"),
                "code": pa.array([row.tobytes() for row in codes], pa.binary()),
                "distances": pa.ListArray.from_arrays(pa.array(cuts), pa.array(distances.ravel()))})
    return run


def _entry_sums(books: np.ndarray):
    """Adds up a task's parts per entry: one row per part and used entry."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(batch), -1)
            slots = (codes + np.arange(parts) * entries).ravel()
            np.add.at(count, slots, 1)
            np.add.at(total, slots, _vectors(batch, books).reshape(-1, width))
        used = np.flatnonzero(count)
        yield pa.record_batch({"slot": pa.array(used), "n": pa.array(count[used]),
                               "sums": pa.array(total[used].tolist(), pa.list_(pa.int64()))})
    return run


def _refined(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose used entries are the means, rounded down, of the parts assigned to them."""
    sums = rows.select("code", "scaled").mapInArrow(_entry_sums(books), "slot long, n long, sums array<long>")
    merged = sums.groupBy("slot").agg(F.sum("n").alias("n"), F.array(
        *[F.sum(F.get("sums", F.lit(j))) for j in range(books.shape[2])]).alias("sums"))
    new = books.reshape(-1, books.shape[2]).copy()
    for r in merged.collect():  # at most one row per part and entry
        new[r["slot"]] = np.array(r["sums"], np.int64) // r["n"]
    return new.reshape(books.shape)


def compress_vectors(spark: SparkSession, vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding",
                     keep: Sequence[str] = (), parts: int = 16, entries: int = 64, rounds: int = 2,
                     scale: int = 256) -> Codes:
    """Codes of all usable vectors, after ``rounds`` refinements of one codebook per part.

    Components are multiplied by ``scale`` and rounded down.  Vectors that are null or hold a null or
    a value that isn't finite are left out.  Codebooks start as the parts of the vectors with the
    smallest ids, so there are fewer entries if there are fewer vectors; entries that no part uses
    stay as they are.  The commonest width that ``parts`` divides is the width of the codebooks;
    vectors of other widths stay in the result with a null code and error.  Vectors that share an id
    are coded each.  Without usable vectors there are no codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte per part: entries must be 1 to 256")
    store = TableStore(spark)
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    items = F.struct(F.col(id_col).alias("id"), *[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)])
    rows = vectors.where(F.col(vector).isNotNull() & usable).select(items.alias("item"), whole.alias("scaled"))
    widths = rows.groupBy(F.size("scaled").alias("width")).count().where((F.col("width") > 0) & (F.col("width") % parts == 0))
    common = widths.orderBy(F.desc("count"), "width").first()
    width = common["width"] if common else 0
    fitting = rows.where(F.size("scaled") == width)
    first = fitting.select("item.id", "scaled").orderBy("id", "scaled").limit(entries if common else 0).collect()
    books = np.array([r["scaled"] for r in first], np.int64).reshape(len(first), parts, -1 if first else 0).swapaxes(0, 1)
    fields = StructType([*rows.schema.fields, *StructType.fromDDL("code binary, distances array<long>").fields])
    old, source = None, fitting
    for step in range(rounds + 1 if first else 0):
        source = store.write(source.mapInArrow(_assigned(old, books), fields), f"assigned-{step}")
        if step < rounds:
            old, books = books, _refined(source, books)
    if first:
        coded = source.select("item", "code", F.aggregate("distances", F.lit(0).cast("long"), lambda a, d: a + d).alias("error"))
    else:
        coded = fitting.limit(0).select("item", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error"))
    others = rows.where(F.size("scaled") != width).select("item", F.lit(None).cast("binary").alias("code"),
                                                          F.lit(None).cast("long").alias("error"))
    return Codes(coded.unionByName(others).select(
        F.col("item.id").alias(id_col), *[F.col(f"item.k{i}").alias(c) for i, c in enumerate(keep)], "code", "error"), books)


def vector_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its code, its error, the error of all vectors with its label, and a digest of the codebooks."""
    found = compress_vectors(spark, spark.read.parquet(f"{folder}/embeddings.parquet"), keep=["label"])
    books = hashlib.sha256(",".join(map(str, found.books.ravel().tolist())).encode()).hexdigest()
    totals = bounded_broadcast(found.rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return found.rows.join(totals, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books).alias("codebooks_sha256"))

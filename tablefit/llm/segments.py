"""Exchange of text segments between tasks, for operators that look for repeated substrings.

A segment is a stretch of text whose windows all share one minimiser, so equal windows of different
texts always meet in the same bucket.  Segments of one block and bucket travel as one compressed
record.  A minimiser in a passage that many texts share would fill its bucket with different
surroundings of that passage, so all segments are summed up first, and those of overfull buckets
travel as hashes of their single windows, spread over further buckets.  What a task finds out, for itself or for its bucket, are runs: half-open ranges of units
(words or bytes) of one text, packed as ``start << 32 | end``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.llm.textblocks import merge_runs, mix

#: Bytes of segments that a bucket should hold; a bucket is what a task has in memory at once.
BUCKET_BYTES = 4 << 20

#: Bytes of segments that a task gathers before it packs them.
SHIP_BYTES = 24 << 20

#: A bucket with more bytes of segments than this many times BUCKET_BYTES is spread by windows.
OVERFULL = 2

#: Windows of overfull buckets that a task gathers before it packs them.
SHIP_WINDOWS = 1 << 20

#: Rows between tasks: a packed record for a bucket, or a run already decided (payload null).
PACKED = "bucket int, id long, version int, run long, payload binary"
RUNS = "id long, version int, run long"


#: What is kept of each segment besides its bytes: the text's id and version, the unit where the
#: segment starts, its length in bytes and its minimiser.
FIELDS = {"ids": np.int64, "versions": np.int32, "starts": np.int32, "lengths": np.int32, "tags": np.uint32}

#: What is kept of each window of an overfull bucket: two hashes, and where it starts.
WINDOW_FIELDS = {"one": np.uint64, "two": np.uint64, "ids": np.int64, "versions": np.int32, "starts": np.int32}


@dataclass
class Search:
    """What an operator looks for; ``width`` is the length of its windows in units.

    ``parts`` turns a task's batches into segments and decided runs, block by block.  ``find`` gives
    the runs of a bucket's repeated windows.  ``windows`` gives, for bytes and offsets of segments,
    each window's segment, its first unit there and two hashes.  ``judge`` tells from hashes and ids
    which windows repeat, and which ones others still have to be compared with.
    """

    width: int
    parts: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]
    find: Callable[[Segments], tuple[np.ndarray, np.ndarray, np.ndarray]]
    windows: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    judge: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass
class Plan:
    """``buckets`` hold segments; the windows of ``overfull`` ones go to ``spread`` buckets after them."""

    buckets: int
    overfull: np.ndarray
    spread: int


class Segments:
    """Segments of one bucket whose minimiser occurs more than once there; no other can repeat."""

    def __init__(self, records: list[bytes]):
        fields, data = unpack(records, FIELDS)
        _, tag, counts = np.unique(fields["tags"], return_inverse=True, return_counts=True)
        shared = counts[tag] > 1
        self.data = data[np.repeat(shared, fields["lengths"])]
        self.ids, self.versions, self.starts, lengths, _ = (part[shared] for part in fields.values())
        self.offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def window_runs(ids: np.ndarray, versions: np.ndarray, starts: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, versions and runs of windows; neighbours that start one unit apart are joined."""
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (versions[1:] != versions[:-1]) | (starts[1:] != starts[:-1] + 1)
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(ids))[:len(head)] - 1
    return ids[head], versions[head], packed_runs(starts[head], starts[tail].astype(np.int64) + width)


def equal_windows(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal windows together, and where a new one begins in it."""
    order = np.argsort(one)
    if np.any((one[order][1:] == one[order][:-1]) & (two[order][1:] != two[order][:-1])):
        order = np.lexsort((two, one))
    new = np.ones(len(order), bool)
    new[1:] = (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])
    return order, new


def pack(columns: list[np.ndarray], kinds: dict[str, type], data: bytes = b"") -> bytes:
    """One compressed record of equally long columns and further bytes."""
    head = [column.astype(kind).tobytes() for column, kind in zip(columns, kinds.values())]
    return zstandard.compress(b"".join([np.int32(len(columns[0])).tobytes(), *head, data]), 4)


def unpack(records: list[bytes], kinds: dict[str, type]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Columns and further bytes of all records together."""
    parts: dict[str, list[np.ndarray]] = {name: [] for name in kinds}
    data = []
    for record in records:
        raw = zstandard.decompress(record)
        n, at = int.from_bytes(raw[:4], "little"), 4
        for name, kind in kinds.items():
            parts[name].append(np.frombuffer(raw, kind, n, at))
            at += n * np.dtype(kind).itemsize
        data.append(np.frombuffer(raw, np.uint8)[at:])
    return {name: np.concatenate(part) for name, part in parts.items()}, np.concatenate(data)


def _bucket_of(tags: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(tags.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _sizes(pieces: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, pieces), np.int64, len(pieces))


def bucket_plan(texts: DataFrame, search: Search, buckets: int) -> Plan:
    """Sum up what every bucket would hold, and size the buckets for the windows of overfull ones."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, windows = np.zeros(buckets), np.zeros(buckets)
        for fields, pieces, _ in search.parts(batches):
            to = _bucket_of(fields[3], buckets)
            size += np.bincount(to, _sizes(pieces), buckets)
            windows += np.bincount(to, fields[4], buckets)
        used = np.flatnonzero(size)
        yield pa.record_batch({"bucket": pa.array(used.astype(np.int32)), "size": pa.array(size[used].astype(np.int64)),
                               "windows": pa.array(windows[used].astype(np.int64))})

    rows = (texts.mapInArrow(sums, "bucket int, size long, windows long").groupBy("bucket")
            .agg(F.sum("size").alias("size"), F.sum("windows").alias("windows"))
            .where(F.col("size") > OVERFULL * BUCKET_BYTES).collect())
    row_bytes = sum(np.dtype(kind).itemsize for kind in WINDOW_FIELDS.values())
    return Plan(buckets, np.array([row.bucket for row in rows], np.int64),
                1 + sum(row.windows for row in rows) * row_bytes // BUCKET_BYTES)


def _decided(ids: np.ndarray, versions: np.ndarray, runs: np.ndarray) -> pa.RecordBatch:
    near = -1 - (np.asarray(ids, np.int64) & 0xFFFF)
    return pa.record_batch({
        "bucket": pa.array(near.astype(np.int32)), "id": pa.array(ids, pa.int64()),
        "version": pa.array(versions, pa.int32()), "run": pa.array(runs, pa.int64()),
        "payload": pa.nulls(len(runs), pa.binary())})


def shipped(batches: Iterator[pa.RecordBatch], search: Search, plan: Plan) -> Iterator[pa.RecordBatch]:
    """Rows for the segments, single windows and decided runs of a task's blocks.

    Segments are held back until SHIP_BYTES are together, so that records are large enough to
    compress well.
    """
    held, pieces, size, single, n_single = [], [], 0, [], 0
    for fields, own, done in search.parts(batches):
        if len(done[2]):
            yield _decided(*done)
        apart = np.isin(_bucket_of(fields[3], plan.buckets), plan.overfull)
        if apart.any():
            single.append(_single_windows([f[apart] for f in fields], [own[i] for i in np.flatnonzero(apart)], search))
            n_single += len(single[-1][0])
            fields, own = [f[~apart] for f in fields], [own[i] for i in np.flatnonzero(~apart)]
            if n_single >= SHIP_WINDOWS:
                yield from _packed_windows(single, search, plan)
                single, n_single = [], 0
        held.append(fields[:4])
        pieces += own
        size += sum(map(len, own))
        if size >= SHIP_BYTES:
            yield _packed(held, pieces, plan.buckets)
            held, pieces, size = [], [], 0
    if pieces:
        yield _packed(held, pieces, plan.buckets)
    if single:
        yield from _packed_windows(single, search, plan)


def _single_windows(fields: list[np.ndarray], pieces: list[bytes], search: Search) -> list[np.ndarray]:
    """Columns of WINDOW_FIELDS for all windows of some segments."""
    offsets = np.concatenate([[0], np.cumsum(_sizes(pieces))])
    of, first, one, two = search.windows(np.frombuffer(b"".join(pieces), np.uint8), offsets)
    return [one, two, fields[0][of], fields[1][of], fields[2][of] + first]


def _packed_windows(single: list[list[np.ndarray]], search: Search, plan: Plan) -> Iterator[pa.RecordBatch]:
    """Decide what the gathered windows tell by themselves; one of equal windows goes on for all."""
    columns = [np.concatenate(column) for column in zip(*single)]
    repeated, sent = search.judge(*columns[:3])
    if repeated.any():
        yield _decided(*window_runs(*(column[repeated] for column in columns[2:]), search.width))
    columns = [column[sent] for column in columns]
    yield _records(_bucket_of(columns[0], plan.spread), plan.buckets,
                   lambda rows: pack([column[rows] for column in columns], WINDOW_FIELDS))


def _packed(held: list[list[np.ndarray]], pieces: list[bytes], buckets: int) -> pa.RecordBatch:
    ids, versions, starts, tags = (np.concatenate(column) for column in zip(*held))
    columns = ids, versions, starts, _sizes(pieces), tags
    return _records(_bucket_of(tags, buckets), 0, lambda rows: pack(
        [column[rows] for column in columns], FIELDS, b"".join([pieces[i] for i in rows.tolist()])))


def _records(to: np.ndarray, first: int, packed: Callable[[np.ndarray], bytes]) -> pa.RecordBatch:
    """One row per bucket; ``to`` has each item's bucket, counted from ``first``."""
    order = np.argsort(to, kind="stable")
    cuts = np.append(np.flatnonzero(np.diff(to[order], prepend=-1)), len(order)).tolist()
    payload = [packed(order[a:b]) for a, b in zip(cuts, cuts[1:])]
    none = pa.nulls(len(payload), pa.int64())
    return pa.record_batch({"bucket": pa.array((first + to[order[cuts[:-1]]]).astype(np.int32)), "id": none,
                            "version": none.cast(pa.int32()), "run": none, "payload": pa.array(payload, pa.binary())})


def joined_runs(starts: np.ndarray, ends: np.ndarray, of: np.ndarray, base: np.ndarray, ids: np.ndarray,
                versions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join overlapping runs of a block's texts and number them within each text.

    ``of`` is the text of each run and ``base`` the first unit of every text.
    """
    spaced = base + np.arange(len(base))  # a free place between texts keeps their runs apart
    a, b = merge_runs(starts + of, ends + of)
    of = np.searchsorted(spaced, a, side="right") - 1
    return ids[of], versions[of], packed_runs(a - spaced[of], b - spaced[of])


def packed_runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return starts.astype(np.int64) << 32 | ends.astype(np.int64)


def unpacked_runs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return runs >> 32, runs & 0xFFFFFFFF


def bucket_runs(batches: Iterator[pa.RecordBatch], search: Search, buckets: int) -> Iterator[pa.RecordBatch]:
    """Runs of one bucket at a time of a partition sorted by bucket; decided runs are passed on."""
    def kept():
        for batch in batches:
            known = batch.filter(batch.column(4).is_null())
            if known.num_rows:
                yield known.select([1, 2, 3]), None
            for bucket, payload in zip(batch.column(0).to_pylist(), batch.column(4).to_pylist()):
                if payload is not None:
                    yield bucket, payload

    for key, group in groupby(kept(), key=lambda row: row[0] if row[1] is not None else None):
        if key is None:
            yield from (known for known, _ in group)
        else:
            records = [payload for _, payload in group]
            ids, versions, runs = search.find(Segments(records)) if key < buckets else _repeated_windows(records, search)
            if len(runs):
                yield pa.record_batch({"id": pa.array(ids, pa.int64()), "version": pa.array(versions, pa.int32()),
                                       "run": pa.array(runs, pa.int64())})


def _repeated_windows(records: list[bytes], search: Search) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    one, two, *places = unpack(records, WINDOW_FIELDS)[0].values()
    repeated, _ = search.judge(one, two, places[0])
    return window_runs(*(column[repeated] for column in places), search.width)


def packed_texts(texts: DataFrame, search: Search, plan: Plan) -> DataFrame:
    """Rows of PACKED for ``texts`` (``id``, ``version``, ``text``)."""
    return texts.mapInArrow(lambda batches: shipped(batches, search, plan), PACKED)


def repeated_runs(texts: DataFrame, search: Search, growth: float) -> DataFrame:
    """Runs of all repeated windows; segments take about ``growth`` times the bytes of the texts."""
    plan = bucket_plan(texts, search, bucket_count(texts, "text", growth))
    return (packed_texts(texts, search, plan).repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(lambda batches: bucket_runs(batches, search, plan.buckets), RUNS))


def text_version(text: Column) -> Column:
    """Tells apart different texts that share an id."""
    return F.hash(F.coalesce(text, F.lit("")))


def bucket_count(docs: DataFrame, text: str, growth: float) -> int:
    """Buckets of about BUCKET_BYTES for segments that take ``growth`` times the bytes of the texts."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, round(total * growth / BUCKET_BYTES))


def texts_with_runs(docs: DataFrame, runs: DataFrame, id_col: str, text: str) -> DataFrame:
    """Columns ``id``, ``text`` and ``runs`` (null if none) for every row of ``docs``."""
    found = runs.groupBy("id", "version").agg(F.collect_list("run").alias("runs"))
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"),
                      text_version(F.col(text)).alias("version"))
    return own.join(found, ["id", "version"], "left").select("id", "text", "runs")

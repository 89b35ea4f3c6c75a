"""Removal of byte strings that occur more than once, by bucket-pointer refinement.

Every string of ``length`` bytes has a minimiser: the smallest hash of its grams.  Consecutive
strings with one minimiser travel as one segment to its bucket, where all equal strings meet.
There the suffixes of the segments are sorted only as deep as needed: grams of ``length // 2``
bytes give the first buckets, and each refinement sorts the suffixes that still share a bucket by
the bucket they point to at a later offset.  New buckets serve as pointers of the next refinement,
so the depth doubles until it reaches ``length``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm import segments as seg
from tablefit.llm.textblocks import RunHasher, covered, merge_runs, mix, sliding_min, text_blocks

#: Segments that a task remembers in order not to send copies; forgetting only costs traffic.
REMEMBERED = 100_000


def _byte_segments(length: int, gram: int):
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        hasher, seen = RunHasher(1), {}
        for block in text_blocks(batches, block_bytes=1 << 20):
            data, base = block.data, block.offsets[:-1]
            n = len(data) - length + 1
            if n <= 0:
                continue
            # A gram's hash and place: the leftmost wins, so two equal strings never share a segment.
            grams = hasher.all_runs(hasher.prefix(data), gram) & np.uint64(0xFFFFFFFF << 32)
            grams |= np.arange(len(grams), dtype=np.uint64)
            low = sliding_min(grams, length - gram + 1)
            valid = covered(len(data), base, np.maximum(base, block.offsets[1:] - length + 1))[:n]
            new = valid.copy()
            new[1:] &= ~valid[:-1] | (low[1:] != low[:-1])
            new[base[base < n]] = valid[base[base < n]]
            last = valid.copy()
            last[:-1] &= ~valid[1:] | new[1:]
            first, stop = np.flatnonzero(new), np.flatnonzero(last) + length
            of = np.searchsorted(block.offsets, first, side="right") - 1
            flat = data.tobytes()
            pieces = [flat[a:b] for a, b in zip(first.tolist(), stop.tolist())]
            ids, versions = block.column("id"), block.column("version")
            own = ids[of], versions[of], first - base[of]
            # A repeated segment is known to repeat, and so is its first occurrence.
            again, earlier = np.zeros(len(first), bool), []
            for i, piece in enumerate(pieces):
                before = seen.get(piece)
                if before is None:
                    seen[piece] = [own[0][i], own[1][i], own[2][i]]
                else:
                    again[i] = True
                    if before:
                        earlier.append((*before, before[2] + len(piece)))
                        before.clear()
            if len(seen) > REMEMBERED:
                seen.clear()
            done = seg.joined_runs(first[again], stop[again], of[again], base, ids, versions)
            if earlier:
                back = np.array(earlier, np.int64).T
                done = [np.concatenate(x) for x in zip(done, (back[0], back[1], seg.packed_runs(back[2], back[3])))]
            go = np.flatnonzero(~again)
            yield ([*(x[go] for x in own), low[first[go]] >> np.uint64(32), (stop - first)[go] - length + 1],
                   [pieces[i] for i in go.tolist()], done)
    return parts


def _buckets(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket number of every key, in key order, and whether another key shares it."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    number, shared = np.empty(len(keys), np.int64), np.empty(len(keys), bool)
    number[order] = np.cumsum(new)
    shared[order] = ~(new & np.append(new[1:], True)[:len(new)])
    return number, shared


def repeated_starts(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Positions where a string of ``length`` bytes starts that also starts at another position.

    Strings do not cross ``offsets``.  ``bucket[p]`` numbers the suffix at p among all suffixes,
    compared by their first ``depth`` bytes; suffixes alone in their bucket are settled.
    """
    hasher, depth = RunHasher(2), min(gram, length)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    places = np.flatnonzero(np.arange(len(data)) + depth <= ends)
    bucket, open_ = np.zeros(len(data), np.int64), np.zeros(len(data), bool)
    prefix = hasher.prefix(data)
    bucket[places], open_[places] = _buckets(mix(hasher.runs(prefix, places, places + depth)))
    while depth < length:
        step = min(depth, length - depth)
        places = places[places + step + depth <= ends[places]]
        places = places[open_[places]]
        bucket_now, shared = _buckets(bucket[places] << 32 | bucket[places + step])
        # A settled suffix keeps a number of its own, above those of the refined buckets.
        bucket += len(data) + 1
        bucket[places] = bucket_now
        open_[:] = False
        open_[places] = shared
        depth += step
    return np.flatnonzero(open_)


def _windows(length: int):
    hashers = RunHasher(2), RunHasher(3)

    def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        places = np.flatnonzero(np.arange(len(data)) + length <= np.repeat(offsets[1:], np.diff(offsets)))
        of = np.searchsorted(offsets, places, side="right") - 1
        return of, places - offsets[of], *(h.all_runs(h.prefix(data), length)[places] for h in hashers)
    return windows


def _shared(one: np.ndarray, two: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings that occur more than once, and the first of each."""
    order, new = seg.equal_windows(one, two)
    repeated, first = np.empty(len(ids), bool), np.empty(len(ids), bool)
    repeated[order] = ~(new & np.append(new[1:], True)[:len(new)])
    first[order] = new
    return repeated, first


def byte_search(length: int, gram: int) -> seg.Search:
    def find(own: seg.Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hits = repeated_starts(own.data, own.offsets, length, -(-length // 2))
        of = np.searchsorted(own.offsets, hits, side="right") - 1
        return seg.window_runs(own.ids[of], own.versions[of], own.starts[of] + hits - own.offsets[of], length)
    return seg.Search(length, _byte_segments(length, gram), find, _windows(length), _shared)


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, sizes, removed, spans = [], [], [], []
        for text, runs in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2)):
            text, left, at, n = text or b"", [], 0, 0
            if runs.is_valid:
                starts, ends = merge_runs(*seg.unpacked_runs(runs.values.to_numpy()))
                n = len(starts)
                for a, b in zip(starts.tolist(), ends.tolist()):
                    left.append(text[at:a])
                    at = b
            texts.append(b"".join([*left, text[at:]]))
            sizes.append(len(text))
            removed.append(len(text) - len(texts[-1]))
            spans.append(n)
        yield pa.record_batch({"id": batch.column(0), "text": pa.array(texts, pa.binary()),
                               "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                               "n_spans": pa.array(spans, pa.int64())})


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                          length: int = 200, gram: int = 16) -> DataFrame:
    """Cut from every text the bytes inside a string of ``length`` bytes that also starts elsewhere.

    Elsewhere is any other place in any row, the same text included; overlapping occurrences count
    and all of them are cut.  Texts are UTF-8 bytes, strings do not cross texts, and repeats are
    judged on the input.  ``gram`` is the size of the minimisers' grams.  Returns ``id_col``, the
    remaining bytes as binary ``text``, ``n_bytes``, ``n_removed`` and ``n_spans`` (cut runs), one
    row per input row; other columns are not read.  A null text is empty.  A row without an id is
    neither compared nor cut.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    own = own.select("id", seg.text_version(F.col("text")).alias("version"), "text")
    runs = seg.repeated_runs(own, byte_search(length, min(gram, length)), 3.2)
    out = seg.texts_with_runs(docs, runs, id_col, text)
    return (out.mapInArrow(_without_runs, "id long, text binary, n_bytes long, n_removed long, n_spans long")
            .withColumnRenamed("id", id_col))


def repeated_bytes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many repeat elsewhere, in how many runs, and a digest of the rest."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))

"""Removal of word windows that an earlier document already has, by super-k-mer partitioning.

Every window of ``window`` words has a minimiser: its word that comes first in a fixed order
(longer words first, as they are rarer; a hash breaks ties).  Consecutive windows with the same
minimiser form a super-k-mer.  It travels as one packed string to the bucket of its minimiser,
where all windows with equal words meet.  Sorting them there gives each one's smallest document id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm import segments as seg
from tablefit.llm.textblocks import (WORD_BYTE, RunHasher, merge_runs, mix, sliding_min, text_blocks,
                                     word_spans)

#: Super-k-mers that a task remembers in order not to send copies; forgetting only costs traffic.
REMEMBERED = 200_000


def _word_hashes(hasher: RunHasher, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix(hasher.runs(hasher.prefix(data), starts, ends) + (ends - starts).astype(np.uint64))


def _super_kmers(window: int):
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        hasher, smallest = RunHasher(1), {}
        for block in text_blocks(batches):
            starts, ends, doc = word_spans(block.data, block.offsets)
            n = len(starts) - window + 1
            if n <= 0:
                continue
            words, sizes = _word_hashes(hasher, block.data, starts, ends), ends - starts
            long = np.minimum(sizes, 63).astype(np.uint64)
            low = sliding_min((np.uint64(63) - long) << np.uint64(58) | words >> np.uint64(6), window)
            valid = doc[:n] == doc[window - 1:]
            new = valid.copy()
            new[1:] &= ~valid[:-1] | (low[1:] != low[:-1])
            last = valid.copy()
            last[:-1] &= ~valid[1:] | new[1:]
            first, stop = np.flatnonzero(new), np.flatnonzero(last) + window
            # One space between words, so that equal words make equal strings.
            inside = WORD_BYTE[block.data]
            kept = inside.copy()
            kept[ends[ends < len(kept)]] = True
            place = np.cumsum(kept)[starts] - 1
            flat = np.where(inside, block.data, 32).astype(np.uint8)[kept].tobytes()
            pieces = [flat[a:b] for a, b in zip(place[first].tolist(), (place[stop - 1] + sizes[stop - 1]).tolist())]
            ids, versions = block.column("id"), block.column("version")
            owner, send = ids[doc[first]], np.ones(len(first), bool)
            for i, (piece, own) in enumerate(zip(pieces, owner.tolist())):
                if smallest.setdefault(piece, own) < own:
                    send[i] = False
                else:
                    smallest[piece] = own
            if len(smallest) > REMEMBERED:
                smallest.clear()
            base = np.searchsorted(doc, np.arange(len(ids)))  # first word of each text
            of, go = doc[first], np.flatnonzero(send)
            done = seg.joined_runs(first[~send], stop[~send], of[~send], base, ids, versions)
            yield ([owner[go], versions[of[go]], (first - base[of])[go], mix(low[first[go]]) >> np.uint64(32),
                    (stop - first)[go] - window + 1], [pieces[i] for i in go.tolist()], done)
    return parts


def _windows(window: int):
    hashers = RunHasher(1), RunHasher(2), RunHasher(3)

    def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        starts, ends, at = word_spans(data, offsets)
        words = _word_hashes(hashers[0], data, starts, ends)
        n = max(0, len(words) - window + 1)
        rows = np.flatnonzero(at[:n] == at[window - 1:])
        one, two = (h.all_runs(h.prefix(words), window)[rows] for h in hashers[1:])
        return at[rows], rows - np.searchsorted(at, np.arange(len(offsets) - 1))[at[rows]], one, two
    return windows


def _later(one: np.ndarray, two: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that a smaller id also has, and the others."""
    order, new = seg.equal_windows(one, two)
    least = np.minimum.reduceat(ids[order], np.flatnonzero(new)) if len(ids) else ids
    repeated = np.empty(len(order), bool)
    repeated[order] = ids[order] > least[np.cumsum(new) - 1]
    return repeated, ~repeated


def window_search(window: int) -> seg.Search:
    windows = _windows(window)

    def find(own: seg.Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        of, first, one, two = windows(own.data, own.offsets)
        repeated, _ = _later(one, two, own.ids[of])
        of = of[repeated]
        return seg.window_runs(own.ids[of], own.versions[of], own.starts[of] + first[repeated], window)
    return seg.Search(window, _super_kmers(window), find, windows, _later)


def _without_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, runs in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2)):
            words = (text or b"").split()
            counts.append(len(words))
            if runs.is_valid:
                left, at = [], 0
                starts, ends = merge_runs(*seg.unpacked_runs(runs.values.to_numpy()))
                for a, b in zip(starts.tolist(), ends.tolist()):
                    left += words[at:a]
                    at = b
                words = left + words[at:]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.record_batch({"id": batch.column(0), "text": pa.array(texts, pa.binary()).cast(pa.string()),
                               "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())})


def remove_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                            window: int = 13) -> DataFrame:
    """Cut from every text the words inside a window that a document with a smaller id also has.

    Words are runs without ASCII white space.  Returns ``id_col``, the remaining ``text`` (words
    joined by one space), ``n_words`` and ``n_removed``, one row per input row; other columns are
    not read.  A null text has no words.  A row without an id is neither compared nor cut, and
    rows that share an id never count as earlier than each other.  Windows are judged on the
    input, not on what is left of it.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    own = own.select("id", seg.text_version(F.col("text")).alias("version"), "text")
    runs = seg.repeated_runs(own, window_search(window), 2.7)
    out = seg.texts_with_runs(docs, runs, id_col, text)
    return (out.mapInArrow(_without_runs, "id long, text string, n_words long, n_removed long")
            .withColumnRenamed("id", id_col))


def repeated_window_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a digest of the rest."""
    kept = remove_repeated_windows(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))

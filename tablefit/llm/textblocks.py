"""Texts of an Arrow batch as flat byte arrays, with vectorised words, hashes and minima.

Spark hands a task its rows in Arrow batches.  ``text_blocks`` cuts each batch into blocks of a few
megabytes, so the arrays derived from a block stay small whatever the batch or partition holds; a
single longer text makes a block of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text that one block holds at most, unless a single text is longer.
BLOCK_BYTES = 1 << 20

#: ASCII white space: space and the codes 9 to 13.  Every other byte belongs to a word.
WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[32, 9, 10, 11, 12, 13]] = False


@dataclass
class TextBlock:
    """Rows ``[first, last)`` of a batch; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    batch: pa.RecordBatch
    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def column(self, name: str) -> np.ndarray:
        rows = self.batch.column(self.batch.schema.get_field_index(name)).slice(self.first, self.last - self.first)
        return rows.to_numpy(zero_copy_only=False)

    def texts(self) -> list[bytes]:
        raw = self.data.tobytes()
        cuts = self.offsets.tolist()
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]


def text_blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut batches into blocks; a null text counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        column = column.fill_null("" if pa.types.is_string(column.type) else b"").cast(pa.large_binary())
        _, cuts, raw = column.buffers()
        cuts = np.frombuffer(cuts, np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(column):
            last = int(np.searchsorted(cuts, cuts[first] + block_bytes, side="right")) - 1
            last = min(max(last, first + 1), len(column))
            yield TextBlock(batch, first, last, data[cuts[first]:cuts[last]], cuts[first:last + 1] - cuts[first])
            first = last


def word_spans(data: np.ndarray, offsets: np.ndarray,
               word_byte: np.ndarray = WORD_BYTE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every word; no word crosses two texts."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_byte[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    cut = offsets[offsets < len(data)]
    begins = inside & ~before
    begins[cut] = inside[cut]
    stops = before & ~inside
    stops[offsets] |= before[offsets]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class RunHasher:
    """64-bit hashes of any runs of a sequence, from one prefix sum over it.

    A run's hash is the sum of ``value[i] * base ** (i - start)`` modulo 2**64.  Two hashers with
    different seeds are independent.
    """

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.table = rng.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        self.base = int(rng.integers(1 << 40, 1 << 62)) * 8 + 5
        self.base &= (1 << 64) - 1
        self.powers = np.ones(1, np.uint64)
        self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            for name, base in (("powers", self.base), ("inverses", pow(self.base, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def prefix(self, values: np.ndarray) -> np.ndarray:
        """Prefix sums of bytes (through a random table) or of 64-bit values (as they are)."""
        self._grow(len(values) + 1)
        terms = self.table[values] if values.dtype == np.uint8 else values.copy()
        terms *= self.powers[:len(values)]
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms, out=out[1:])
        return out

    def runs(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (prefix[ends] - prefix[starts]) * self.inverses[starts]

    def all_runs(self, prefix: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the runs of ``length`` values that start at 0, 1, 2, ..."""
        n = max(0, len(prefix) - length)
        return (prefix[length:] - prefix[:n]) * self.inverses[:n]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    level, size = values, 1
    while size * 2 <= width:
        level = np.minimum(level[:-size], level[size:])
        size *= 2
    return np.minimum(level[:n], level[width - size:width - size + n])


def merge_runs(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join overlapping or touching half-open runs; returns them in order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > ends[:-1]
    first = np.flatnonzero(new)
    return starts[first], ends[np.append(first[1:], len(starts)) - 1]


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True at every position inside one of the half-open runs."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps)[:length] > 0


def map_texts(docs: DataFrame, compute: Callable[[TextBlock], dict[str, pa.Array]], schema: str,
              keep: Sequence[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of every row and what ``compute`` returns for its text.

    ``schema`` names and types the new columns; a kept column of the same name gives way to the new
    one.  Only the kept columns and the text are read.
    """
    new = StructType.fromDDL(schema)
    kept = [c for c in keep if c not in new.names]
    source = docs.select(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)], F.col(f"`{text}`").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "_text"):
            found = compute(block)
            rows = [block.batch.column(i).slice(block.first, block.last - block.first) for i in range(len(kept))]
            yield pa.record_batch(rows + [found[name] for name in new.names], names=[*kept, *new.names])

    return source.mapInArrow(run, StructType([docs.schema[c] for c in kept] + new.fields))

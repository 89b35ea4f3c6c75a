"""Finds passages of benchmark items in documents, by a prefix-filtered set join.

Every window of an item is a set of shingles.  A text can only contain the window if it has each of
its shingles, so looking up one is enough, and the rarest in the corpus gives fewest candidates.
Where it occurs, its place in the window fixes where the window would begin; the text must reach
far enough on both sides, and the words must then be equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.segments import packed_runs, unpacked_runs
from tablefit.llm.textblocks import RunHasher, TextBlock, map_texts, merge_runs, mix, text_blocks, word_spans

SHINGLE = 3
#: Bytes of item texts that tasks look up at once; more items are looked up in further blocks.
ITEM_BYTES = 8 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True


class Words:
    """Lower-cased words of a block with hashes of any run of them."""

    def __init__(self, block: TextBlock, hashers: tuple[RunHasher, RunHasher]):
        data = _LOWER[block.data]
        self.starts, self.ends, self.text = word_spans(block.data, block.offsets, _WORD)
        values = mix(hashers[0].runs(hashers[0].prefix(data), self.starts, self.ends))
        self.hasher, self.prefix, self.raw = hashers[1], hashers[1].prefix(values), data

    def shingles(self, size: int) -> np.ndarray:
        return self.hasher.all_runs(self.prefix, size)

    def string(self, first: int, last: int) -> bytes:
        return b" ".join(self.raw[a:b].tobytes() for a, b in zip(self.starts[first:last], self.ends[first:last]))


class Lookup:
    """Sorted keys behind a bitmap that turns most other values away."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.map = keys, np.zeros(1 << 20, bool)
        self.map[keys >> np.uint64(44)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of values that are keys, and where their key begins."""
        at = np.flatnonzero(self.map[values >> np.uint64(44)])
        key = np.searchsorted(self.keys, values[at])
        same = self.keys[np.minimum(key, len(self.keys) - 1)] == values[at] if len(self.keys) else np.zeros(len(at), bool)
        return at[same], key[same]


class ItemWindows:
    """All windows of some items: ``size`` consecutive words, or the whole of a shorter item."""

    def __init__(self, rows: list[tuple[str | None, str | None]], size: int):
        self.hashers = RunHasher(11), RunHasher(12)
        self.names = [name for name, _ in rows]
        item, length, keys, strings, shingles = [], [], [], [], []
        batch = pa.record_batch({"text": pa.array([t for _, t in rows], pa.string())})
        done = 0
        for block in text_blocks(iter([batch])):
            words = Words(block, self.hashers)
            of_size = {k: words.shingles(k) for k in range(1, SHINGLE + 1)}
            cuts = np.searchsorted(words.text, np.arange(len(block.offsets)))
            for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
                n = min(size, b - a)
                for k in range(a, b - n + 1) if n else ():
                    item.append(done + i)
                    length.append(n)
                    strings.append(words.string(k, k + n))
                    keys.append(words.hasher.runs(words.prefix, np.array([k]), np.array([k + n]))[0])
                    part = min(SHINGLE, n)
                    shingles.append((part, of_size[part][k:k + n - part + 1]))
            done += len(block.offsets) - 1
        self.item, self.length, self.strings = np.array(item, int), np.array(length, int), strings
        self.keys, self.shingles = np.array(keys, np.uint64), shingles
        self.parts = sorted({part for part, _ in shingles})
        self.known = {p: np.unique(np.concatenate([s for part, s in shingles if part == p])) for p in self.parts}

    def count(self, docs: DataFrame, text: str) -> dict[int, np.ndarray]:
        """How often each shingle occurs in the texts."""
        lookups, hashers, parts = {p: Lookup(k) for p, k in self.known.items()}, self.hashers, self.parts

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = {p: np.zeros(len(lookups[p].keys), np.int64) for p in parts}
            for block in text_blocks(batches, "text"):
                words = Words(block, hashers)
                for p in parts:
                    at, key = lookups[p].find(words.shingles(p))
                    key = key[words.text[at] == words.text[at + p - 1]]
                    total[p] += np.bincount(key, minlength=len(total[p]))
            for p in parts:
                seen = np.flatnonzero(total[p])
                yield pa.record_batch({"part": pa.array(np.full(len(seen), p)), "key": pa.array(seen),
                                       "n": pa.array(total[p][seen])})
        out = {p: np.zeros(len(k), np.int64) for p, k in self.known.items()}
        counts = docs.select(F.col(text).alias("text")).mapInArrow(run, "part long, key long, n long")
        for part, key, n in counts.groupBy("part", "key").agg(F.sum("n")).collect():
            out[part][key] = n
        return out

    def choose(self, counts: dict[int, np.ndarray]) -> None:
        """Keep each window's rarest shingle; a window with a shingle that never occurs is left out."""
        rows = []
        for i, (part, own) in enumerate(self.shingles):
            seen = counts[part][np.searchsorted(self.known[part], own)]
            if seen.min():
                rows.append((part, own[seen.argmin()], int(seen.argmin()), i))
        self.prefixes = {}
        for p in self.parts:
            mine = sorted((key, place, i) for part, key, place, i in rows if part == p)
            if mine:
                keys = np.array([key for key, _, _ in mine], np.uint64)
                self.prefixes[p] = Lookup(keys), np.searchsorted(keys, keys, "right"), *np.array([r[1:] for r in mine]).T
        del self.shingles, self.known

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and window of every occurrence in a block."""
        found = [(np.zeros(0, int), np.zeros(0, int))]
        for p, (lookup, after, places, windows) in self.prefixes.items():
            at, key = lookup.find(words.shingles(p))
            many = after[key] - key
            entry = np.repeat(key, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            at, window = np.repeat(at, many), windows[entry]
            first, text = at - places[entry], words.text[at]
            last = first + self.length[window]
            fits = (first >= 0) & (last <= len(words.text))
            first, last, window, text = first[fits], last[fits], window[fits], text[fits]
            fits = (words.text[first] == text) & (words.text[last - 1] == text)
            fits &= words.hasher.runs(words.prefix, first, last) == self.keys[window]
            found.append((first[fits], window[fits]))
        first, window = (np.concatenate(x) for x in zip(*found))
        same = [words.string(a, a + self.length[w]) == self.strings[w] for a, w in zip(first.tolist(), window.tolist())]
        return first[same], window[same]


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    rows, size = [], 0
    for name, text in items.toLocalIterator():
        if text:
            rows.append((name, text))
            size += len(text)
        if size > ITEM_BYTES:
            yield rows
            rows, size = [], 0
    yield rows


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                       item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """Columns ``keep``, ``n_words``, ``runs`` and ``items`` of every row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowered.  ``runs`` are the
    stretches of words inside any occurrence of an item's window (``start << 32 | end``), ``items``
    the sorted ids, as strings, of the items found.  Null texts have no words; windows of an item without an id
    count, but it is not listed.  Items are looked up in blocks of bounded size, so any number works.
    """
    blocks, before = list(_item_blocks(items.select(F.col(item_id).cast("string"), F.col(item_text)))), ()
    for k, rows in enumerate(blocks):
        own = ItemWindows(rows, window)
        own.choose(own.count(docs, text))
        more = (text,) if k + 1 < len(blocks) and text not in keep else ()
        docs = _looked_up(docs, own, text, (*keep, *more), before)
        before = ("runs", "items")
    return docs


def _looked_up(docs: DataFrame, own: ItemWindows, text: str, keep: tuple[str, ...], before: tuple[str, ...]) -> DataFrame:
    earlier = "_earlier"
    if before:
        docs = docs.withColumn(earlier, F.struct(*before))
        keep = (*keep, earlier)

    def compute(block: TextBlock) -> dict[str, pa.Array]:
        words, n = Words(block, own.hashers), len(block.offsets) - 1
        first, hit = own.occurrences(words)
        base, of = np.searchsorted(words.text, np.arange(n + 1)), words.text[first]
        known = block.column(f"_{keep.index(earlier)}") if before else [None] * n
        order = np.argsort(of, kind="stable")
        cuts = np.searchsorted(of[order], np.arange(n + 1))
        runs, names = [], []
        for i, old in enumerate(known):
            rows = order[cuts[i]:cuts[i + 1]]
            starts, ends = first[rows] - base[i], first[rows] + own.length[hit[rows]] - base[i]
            listed = {own.names[k] for k in own.item[hit[rows]].tolist()} - {None}
            if old is not None:
                a, b = unpacked_runs(np.array(old["runs"], np.int64))
                starts, ends, listed = np.append(starts, a), np.append(ends, b), listed | set(old["items"])
            runs.append(packed_runs(*merge_runs(starts, ends)))
            names.append(sorted(listed))
        return {"n_words": pa.array(np.diff(base), pa.int64()), "runs": pa.array(runs, pa.list_(pa.int64())),
                "items": pa.array(names, pa.list_(pa.string()))}
    return map_texts(docs, compute, "n_words long, runs array<long>, items array<string>", keep, text).drop(earlier)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside a benchmark passage, and the items they come from."""
    found = find_contamination(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r.bitwiseAND(0xFFFFFFFF) - F.shiftright(r, 32))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("runs") > 0).alias("contaminated"))

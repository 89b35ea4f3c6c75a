"""Near-duplicate documents by SimHash, searched with the generalised pigeonhole principle.

Two fingerprints that differ in at most ``distance`` bits must agree closely on some part of the
bits: if part i may differ in t_i bits and the sum of (t_i + 1) is distance + 1, then at least one
part keeps within its own threshold.  Bits that tend to agree are grouped into one part, so the
other parts stay selective, and dynamic programming gives each part the threshold that costs
fewest candidates.  A part with threshold t is probed by its bits with every choice of t of them
masked; fingerprints that share a key are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.components import connected_components
from tablefit.llm.textblocks import text_blocks
from tablefit.sinks.store import TableStore

BITS = 64
#: Fingerprints of one key that are compared in one task; larger groups are dealt out in pairs of blocks.
GROUP_ROWS = 4096
#: What one probe (a shuffled row) costs, in comparisons of two fingerprints.
PROBE_COST = 50


def _fingerprint(words: list[bytes], size: int, seed: int) -> int:
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    k = max(0, len(words) - size)
    digest = xxhash.xxh64_intdigest
    hashes = [digest(text[a:b], seed) for a, b in zip(starts[:k + 1].tolist(), ends[len(words) - 1 - k:].tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int.from_bytes(np.packbits(bits.sum(0, dtype=np.int64) * 2 > len(hashes), bitorder="little"), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3,
                 seed: int = 42) -> DataFrame:
    """``id_col``, ``fingerprint`` (long): bit i is set if most shingle hashes have it set, and ``text_hash``.

    A-Z are lowered, words are runs without ASCII white space, shingles count as often as they
    occur, and a text with fewer words is one shingle.  No words (or null): zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            values = [_fingerprint(t.lower().split(), shingle, seed) for t in block.texts()]
            yield pa.record_batch({"id": block.batch.column(0).slice(block.first, block.last - block.first),
                                   "fingerprint": pa.array(np.array(values, np.uint64).view(np.int64)),
                                   "text_hash": block.batch.column(2).slice(block.first, block.last - block.first)})
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
            .mapInArrow(run, "id long, fingerprint long, text_hash long").withColumnRenamed("id", id_col))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for every two bits how many have both set (a 64 x 64 table)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        yield pa.record_batch({"cell": pa.array(np.arange(BITS * BITS + 1)),
                               "n": pa.array(np.append(total.ravel(), n).astype(np.int64))})
    rows = prints.select("fingerprint").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    table = np.zeros(BITS * BITS + 1)
    for cell, n in rows:
        table[cell] = n
    return int(table[-1]), table[:-1].reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of about equal width, each gathering the bits most correlated with it."""
    mean = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(mean, mean)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for k in range(parts):
        width = BITS // parts + (k < BITS % parts)
        group = [max(free, key=lambda b: related[b][free].sum())]
        free.remove(group[0])
        while len(group) < width:
            group.append(max(free, key=lambda b: related[b][group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def expected_cost(n: int, both: np.ndarray, group: list[int], threshold: int) -> float:
    """Estimated comparisons and probes of one part: all pairs within the threshold on its bits.

    Each bit's chance to differ comes from its frequency in all fingerprints; the number of
    differing bits of a pair is summed bit by bit.
    """
    if threshold < 0:
        return 0.0
    n = max(n, 1)
    chance = np.zeros(threshold + 2)
    chance[0] = 1
    for p in (np.diag(both)[group] / n).tolist():
        differ = 2 * p * (1 - p)
        chance[1:] = chance[1:] * (1 - differ) + chance[:-1] * differ
        chance[0] *= 1 - differ
    return n * n / 2 * chance[:threshold + 1].sum() + PROBE_COST * n * comb(len(group), threshold)


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Cheapest thresholds whose (t + 1) sum to distance + 1; ``costs[i][t + 1]`` is part i's cost at t."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for extra in range(distance + 2 - used):
                new = cost + part[extra]
                if used + extra not in step or new < step[used + extra][0]:
                    step[used + extra] = new, [*chosen, extra - 1]
        best = step
    return best[distance + 1]


def plan_probes(n: int, both: np.ndarray, distance: int) -> list[int]:
    """Masks to probe with; any two fingerprints within ``distance`` agree under at least one."""
    options = []
    for parts in range(1, min(distance + 1, BITS) + 1):
        groups = group_bits(n, both, parts)
        costs = [[expected_cost(n, both, g, t) for t in range(-1, distance + 1)] for g in groups]
        options.append((*allocate(costs, distance), groups))
    _, thresholds, groups = min(options, key=lambda option: option[0])
    masks = []
    for group, t in zip(groups, thresholds):
        if t >= 0:
            masks += [sum(1 << b for b in group if b not in off) for off in combinations(group, t)]
    return masks


def _links(distance: int):
    """Spanning links of the rows that share a key, in partitions sorted by key."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([left, table]) if left is not None else table
            keys = np.column_stack([table.column(k).to_numpy() for k in ("mask", "key", "deal")])
            last = int(np.flatnonzero((keys != keys[-1]).any(1))[-1]) + 1 if (keys != keys[-1]).any() else 0
            left = table.slice(last)
            if last:
                yield link(keys[:last], table.slice(0, last))
        if left is not None:
            yield link(np.column_stack([left.column(k).to_numpy() for k in ("mask", "key", "deal")]), left)

    def link(keys: np.ndarray, table: pa.Table) -> pa.RecordBatch:
        prints, ids = table.column("fingerprint").to_numpy().view(np.uint64), table.column("id").to_numpy()
        group = np.cumsum(np.append(True, (keys[1:] != keys[:-1]).any(1)))
        root, out = np.arange(len(ids)), []
        rows = np.arange(len(ids))  # rows that have a row of their group ``step`` places on
        for step in range(1, len(ids)):
            rows = rows[rows + step < len(ids)]
            rows = rows[group[rows] == group[rows + step]]
            if not len(rows):
                break
            near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= distance]
            near = near[root[near] != root[near + step]]
            for row in near.tolist():
                a, b = row, row + step
                while root[a] != a:
                    a = int(root[a])
                while root[b] != b:
                    b = int(root[b])
                if a != b:
                    root[max(a, b)] = min(a, b)
                    out.append((row, row + step))
            if len(near):
                while (root[root] != root).any():
                    root = root[root]
        pairs = np.array(out, np.int64).reshape(-1, 2)
        return pa.record_batch({"a": pa.array(ids[pairs[:, 0]]), "b": pa.array(ids[pairs[:, 1]])})
    return find


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits, directly or by others.

    ``prints`` has distinct ``fingerprint`` values with one ``id`` each.  A key shared by many
    fingerprints is dealt out: its rows get block numbers, and every pair of blocks is a group of
    its own, so no task compares more than two blocks and no pair is left out.
    """
    masks = plan_probes(*bit_statistics(prints), distance)
    probes = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(
        F.lit(m - (1 << BITS) if m >> (BITS - 1) else m)).alias("key")) for i, m in enumerate(masks)])
    keyed = prints.select("id", "fingerprint", F.explode(probes).alias("p")).select("id", "fingerprint", "p.*")
    sizes = keyed.groupBy("mask", "key").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = (keyed.join(sizes, ["mask", "key"])
             .withColumn("deal", F.explode(F.transform(others, lambda o: (
                 F.least(own, o) * F.col("blocks") + F.greatest(own, o)).cast("long"))))
             .select("mask", "key", "deal", "fingerprint", "id"))
    order = ["mask", "key", "deal"]
    return dealt.repartition(*order).sortWithinPartitions(*order).mapInArrow(_links(distance), "a long, b long")


def _classes(spark: SparkSession, prints: DataFrame, id_col: str, distance: int, store: TableStore) -> DataFrame:
    """For every ``fingerprint``: the smallest one reachable by links (``root``) and the smallest id of its component."""
    distinct = store.write(prints.where(F.col(id_col).isNotNull()).groupBy("fingerprint").agg(F.min(id_col).alias("least")),
                           "distinct")
    links = near_links(distinct.select(F.col("fingerprint").alias("id"), "fingerprint"), distance)
    roots = connected_components(spark, links, store).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    return rooted.drop("least").join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                          shingle: int = 3, distance: int = 3, seed: int = 42) -> DataFrame:
    """``id_col``, ``fingerprint`` (long) and ``component_id`` of every row.

    Documents are linked if their fingerprints differ in at most ``distance`` bits; a component's id
    is the smallest document id in it.  Texts with equal fingerprints are searched once.  Rows that
    share an id but not a text are documents of their own.  A row without an id has no component
    (null), and joins no others.
    """
    store = TableStore(spark)
    prints = store.write(fingerprints(docs, id_col, text, shingle, seed), "fingerprints")
    return (prints.join(_classes(spark, prints, id_col, distance, store), "fingerprint", "left")
            .select(id_col, "fingerprint", F.when(F.col(id_col).isNotNull(), F.col("component_id")).alias("component_id")))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest id among its near duplicates."""
    found = near_duplicate_groups(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                           shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of ``docs`` for every near-duplicate group: that with the smallest id.

    Rows are told apart by id and text, so another text under the id of a duplicate stays, and of
    rows that repeat both, one stays.  Rows without an id all stay.
    """
    store = TableStore(spark)
    prints = store.write(fingerprints(docs, id_col, text, shingle), "fingerprints")
    first = (prints.join(_classes(spark, prints, id_col, distance, store), "fingerprint").where(F.col(id_col) == F.col("component_id"))
             .groupBy("root", F.col(id_col).alias("id"), "text_hash").agg(F.count("*").alias("copies"))
             .groupBy("root").agg(F.min(F.struct("id", "text_hash", "copies")).alias("kept")).select("kept.*"))
    first = store.write(first, "kept")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"))
    single = rows.join(first, ["id", "text_hash"], "left").where("id is null or copies = 1")
    repeated = rows.join(first.where("copies > 1"), ["id", "text_hash"]).dropDuplicates(["id", "text_hash"])
    return single.select("row.*").unionByName(repeated.select("row.*"))

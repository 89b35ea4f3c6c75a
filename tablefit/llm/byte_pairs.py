"""Byte-level BPE: texts to token ids and back.

A text is first split into pieces: contractions, and runs of letters, digits, other characters or
white space, each with the space before it.  The splitter is an automaton over character classes.
Each character stands for a transition function; composing functions is associative, so prefixes of
the composition are scanned in blocks with array operations instead of character by character.
Pieces are then merged by rank, and the results are cached, since most pieces recur.
"""

from __future__ import annotations

import base64
import os
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.textblocks import TextBlock, map_texts

LETTER, DIGIT, OTHER, SHORT, LONG, SPACE, WHITE, INNER, END = range(9)
"""Classes: letter, digit, other; apostrophe before a contraction of one or two letters; space and
other white space before visible text; white space before more of it or the end; end of a text."""

CLOSED, LETTERS, DIGITS, OTHERS, SPACED, BLANKS, ONE_LEFT, TWO_LEFT = range(8)
"""States: nothing open; a run of letters, digits or others; a space that joins what follows; white
space; letters that a contraction still takes."""

#: Pieces a Python worker keeps merged, across its tasks; forgetting only costs time.
CACHED_PIECES = 250_000


def _step(state: int, kind: int) -> tuple[int, bool]:
    """Next state, and whether a piece starts at this character."""
    if kind == END:
        return CLOSED, True
    if kind == SPACE:
        return SPACED, True
    if kind == WHITE:
        return CLOSED, True
    if kind == INNER:
        return BLANKS, state != BLANKS
    if kind == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (CLOSED if state == ONE_LEFT else ONE_LEFT), False
    if kind in (SHORT, LONG) and state not in (OTHERS, SPACED):
        return (ONE_LEFT if kind == SHORT else TWO_LEFT), True
    run = {LETTER: LETTERS, DIGIT: DIGITS}.get(kind, OTHERS)
    return run, state not in (run, SPACED)


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of transition functions, their table of products, and piece starts.

    Functions 0 to 8 are those of the classes, function 9 changes nothing.
    """
    functions = [tuple(_step(s, k)[0] for s in range(8)) for k in range(9)] + [tuple(range(8))]
    unique, products, done = functions, {}, 0
    while done < len(unique):
        done = len(unique)
        for i, f in enumerate(list(unique)):
            for j, g in enumerate(list(unique)):
                if (i, j) not in products:
                    both = tuple(g[s] for s in f)
                    if both not in unique:
                        unique.append(both)
                    products[i, j] = unique.index(both)
    table = np.zeros((len(unique), len(unique)), np.uint16)
    for (i, j), k in products.items():
        table[i, j] = k
    starts = np.array([[_step(s, k)[1] for k in range(9)] for s in range(8)])
    return np.array(unique, np.uint8), table, starts


@cache
def _classes() -> np.ndarray:
    """Class of every code point, white space as WHITE."""
    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    every, out = points.astype("<u4").tobytes().decode("utf-32-le"), np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\p{White_Space}+", WHITE)):
        for run in regex.finditer(pattern, every):
            out[points[run.start():run.end()]] = kind
    return out


def _scan(functions: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Composition of all functions up to each place, in blocks that advance side by side."""
    n = len(functions)
    width = 128 if n > 4096 else max(n, 1)
    rows = -(-n // width)
    grid = np.full(rows * width, 9, np.uint16)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    for i in range(1, width):
        grid[i] = table[grid[i - 1], grid[i]]
    if rows > 1:
        before = np.append(np.uint16(9), _scan(grid[-1], table)[:-1])
        grid = table[before[None, :], grid]
    return grid.T.ravel()[:n]


def piece_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places where pieces start in texts given as code points; each text ends with a filler at ``ends``."""
    transitions, table, starts = _automaton()
    kinds = _classes()[points]
    white = kinds == WHITE
    white[ends] = True
    follows = np.append(white[1:], True)
    kinds[white & follows] = INNER
    kinds[white & ~follows & (points == 32)] = SPACE
    kinds[ends] = END
    marks = np.flatnonzero(points == 39)
    ahead = np.concatenate([points, [0, 0]])
    one, two = ahead[marks + 1], ahead[marks + 2]
    kinds[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    kinds[marks[np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs])]] = LONG
    states = transitions[_scan(kinds.astype(np.uint16), table), CLOSED]
    return np.flatnonzero(starts[np.append(np.uint8(CLOSED), states[:-1])[:len(kinds)], kinds])


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join the neighbouring parts of lowest rank, leftmost first, until none has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    parts: list[bytes | None] = [piece[i:i + 1] for i in range(len(piece))]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap = [(ranks[a + b], i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
    heapify(heap)
    while heap:
        _, i, joined = heappop(heap)
        j = after[i]
        if parts[i] is None or j == len(parts) or len(parts[i]) + len(parts[j]) != len(joined) or parts[i] + parts[j] != joined:
            continue
        parts[i], parts[j], after[i] = joined, None, after[j]
        if after[i] < len(parts):
            before[after[i]] = i
            pair = joined + parts[after[i]]
            if pair in ranks:
                heappush(heap, (ranks[pair], i, pair))
        if before[i] >= 0:
            pair = parts[before[i]] + joined
            if pair in ranks:
                heappush(heap, (ranks[pair], before[i], pair))
    return [ranks[p] for p in parts if p is not None]


class PairTable:
    """Merges many short pieces side by side: each step joins one pair of neighbours in every piece."""

    #: Bytes of the longest piece merged this way; longer ones go through ``merge_piece``.
    WIDTH = 16
    NONE = np.int64(1 << 40)

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        joined = {ranks[t[:i]] << 32 | ranks[t[i:]]: rank for t, rank in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.keys = np.array(sorted(joined), np.int64)
        self.joined = np.array([joined[k] for k in self.keys.tolist()], np.int64)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair forms; NONE where it forms none or a part is missing (-1)."""
        keys = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.joined[at], self.NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of every piece."""
        out: list[bytes] = [b""] * len(pieces)
        short = []
        for i, piece in enumerate(pieces):
            if piece in self.ranks or len(piece) > self.WIDTH:
                out[i] = np.array(merge_piece(piece, self.ranks), "<u4").tobytes()
            else:
                short.append(i)
        if not short:
            return out
        flat = np.frombuffer(b"".join([pieces[i].ljust(self.WIDTH, b"\0") for i in short]), np.uint8)
        sizes = np.array([len(pieces[i]) for i in short])
        # One column per piece, so that every operation runs along the pieces.
        parts = self.bytes[flat.reshape(-1, self.WIDTH).T]
        parts[np.arange(self.WIDTH)[:, None] >= sizes] = -1
        ranks = self._rank(parts[:-1], parts[1:])
        rows = np.array(short)
        while len(rows):
            # The lowest rank, and the leftmost place that has it.
            best = (ranks * self.WIDTH + np.arange(len(ranks))[:, None]).min(axis=0, initial=self.NONE * self.WIDTH)
            rank, place = np.divmod(best, self.WIDTH)
            done = rank == self.NONE
            if done.any():
                ids = np.ascontiguousarray(parts[:, done].T)
                packed, width = ids.astype("<u4").tobytes(), 4 * len(parts)
                for k, (row, n) in enumerate(zip(rows[done].tolist(), (ids >= 0).sum(axis=1).tolist())):
                    out[row] = packed[k * width:k * width + 4 * n]
                going = ~done
                rows, parts, ranks, rank, place = rows[going], parts[:, going], ranks[:, going], rank[going], place[going]
                if not len(rows):
                    break
            column, level = np.arange(len(rows)), np.arange(len(parts) - 1)[:, None]
            parts = np.where(level <= place, parts[:-1], parts[1:])
            parts[place, column] = rank
            ranks = np.where(level[:-1] < place, ranks[:-1], ranks[1:])
            after = np.flatnonzero(place < len(ranks))
            ranks[place[after], after] = self._rank(rank[after], parts[place[after] + 1, after])
            before = np.flatnonzero(place > 0)
            ranks[place[before] - 1, before] = self._rank(parts[place[before] - 1, before], rank[before])
        return out


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _shared_ranks(name: str) -> dict[bytes, int]:
    return read_ranks(SparkFiles.get(name))


@cache
def _shared_sizes(name: str) -> np.ndarray:
    """Bytes of every token, by rank."""
    ranks = _shared_ranks(name)
    sizes = np.zeros(max(ranks.values()) + 1, np.uint32)
    sizes[list(ranks.values())] = [len(t) for t in ranks]
    return sizes


@cache
def _shared_pairs(name: str) -> PairTable:
    return PairTable(_shared_ranks(name))


@cache
def _shared_merged(name: str) -> dict[str, bytes]:
    """Pieces seen so far and their packed token ids."""
    return {}


@cache
def _shared_tokens(name: str) -> dict[int, bytes]:
    return {rank: token for token, rank in _shared_ranks(name).items()}


def encode_texts(docs: DataFrame, ranks_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, ``n_tokens``, ``ids`` and ``offsets`` of every row.

    ``ids`` holds the token ids and ``offsets`` the byte of the text where each token starts, both
    as little-endian unsigned 32-bit integers.  A null or empty text has no tokens.  Strings of
    special tokens are ordinary text.  The rank file is sent to every executor.
    """
    docs.sparkSession.sparkContext.addFile(ranks_file)
    name = os.path.basename(ranks_file)

    def compute(block: TextBlock) -> dict[str, pa.Array]:
        sizes, merged = _shared_sizes(name), _shared_merged(name)
        if len(merged) > CACHED_PIECES:
            merged.clear()
        texts = [t.decode() for t in block.texts()]
        joined = "\0".join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = piece_starts(points, ends)
        cuts, counts, ids, offsets = starts.tolist(), [], [], []
        pieces = list(map(joined.__getitem__, map(slice, cuts, cuts[1:])))
        new = list(set(pieces).difference(merged))
        merged.update(zip(new, _shared_pairs(name).merge([piece.encode() for piece in new])))
        for a, b in zip(np.searchsorted(starts, np.append(0, ends[:-1] + 1)).tolist(), np.searchsorted(starts, ends).tolist()):
            ids.append(b"".join(map(merged.__getitem__, pieces[a:b])))
            packed = np.frombuffer(ids[-1], "<u4")
            counts.append(len(packed))
            offsets.append((np.cumsum(sizes[packed], dtype="<u4") - sizes[packed]).astype("<u4").tobytes())
        return {"n_tokens": pa.array(counts, pa.int64()), "ids": pa.array(ids, pa.binary()),
                "offsets": pa.array(offsets, pa.binary())}
    return map_texts(docs, compute, "n_tokens long, ids binary, offsets binary", keep, text)


def decode_ids(tokens: DataFrame, ranks_file: str, ids: str = "ids",
               keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and ``decoded``, the bytes of every row's packed token ids (null: empty)."""
    tokens.sparkSession.sparkContext.addFile(ranks_file)
    name = os.path.basename(ranks_file)

    def compute(block: TextBlock) -> dict[str, pa.Array]:
        token = _shared_tokens(name).__getitem__
        return {"decoded": pa.array([b"".join(map(token, np.frombuffer(t, "<u4").tolist())) for t in block.texts()],
                                    pa.binary())}
    return map_texts(tokens, compute, "decoded binary", keep, ids)


def token_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Per document: number of tokens, digest of its ids, and digest of the bytes they decode to."""
    encoded = encode_texts(docs, ranks_file).withColumn("ids_sha256", F.sha2("ids", 256))
    decoded = decode_ids(encoded, ranks_file, keep=("doc_id", "n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the ranks in TOKENIZER_DIR."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), ranks_file)

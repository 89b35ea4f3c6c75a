"""Text quality: random-indexing word vectors, pooled per document, and a two-layer network.

Random indexing gives every hashed token a sparse random index vector; a token's word vector is its
own index vector plus those of its neighbours in the training texts.  A document is the mean of its
word vectors with a few properties of that mean.  The network's outputs are divided by a
temperature fitted on rows it did not train on, so they can be read as probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.textblocks import RunHasher, TextBlock, map_texts, mix, text_blocks

WORDS, SHAPES, WIDTH = 1 << 14, 256, 32

#: Kind of each byte: white space 0, digit 1, symbol 2, capital 3, any other letter 4.
_KIND = np.full(256, 4, np.uint8)
_KIND[:128] = 2
_KIND[[32, 9, 10, 11, 12, 13]] = 0
_KIND[48:58], _KIND[65:91], _KIND[97:123] = 1, 3, 4


def _tokens(block: TextBlock, hasher: RunHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed word, shape and text of every token: a run of letters, digits or symbols."""
    kind = _KIND[block.data]
    group = np.minimum(kind, 3)
    new = np.ones(len(kind), bool)
    new[1:] = group[1:] != group[:-1]
    new[block.offsets[block.offsets < len(kind)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(kind))
    seen = group[starts] > 0
    starts, ends = starts[seen], ends[seen]
    word = mix(hasher.runs(hasher.prefix(block.data), starts, ends)) % np.uint64(WORDS)
    capitals = np.append(0, np.cumsum(kind == 3))
    loud = (capitals[ends] - capitals[starts]) * 2 > ends - starts
    shape = group[starts].astype(int) * 64 + loud * 32 + np.minimum(ends - starts, 31)
    return word.astype(np.int64), shape, np.searchsorted(block.offsets, starts, side="right") - 1


class QualityModel:
    """``vectors`` of words, ``shapes`` of token shapes, and the layers of the network."""

    def __init__(self, blocks: list[TextBlock], labels: np.ndarray, seed: int = 7, hidden: int = 32,
                 steps: int = 600):
        rng = np.random.default_rng(seed)
        self.hasher = RunHasher(seed)
        index = rng.choice([-1.0, 0.0, 1.0], (WORDS, WIDTH), p=[0.15, 0.7, 0.15]).astype(np.float32)
        self.shapes = rng.choice([-1.0, 0.0, 1.0], (SHAPES, WIDTH), p=[0.15, 0.7, 0.15]).astype(np.float32)
        context = np.zeros((WORDS, WIDTH))
        for block in blocks:
            word, _, text = _tokens(block, self.hasher)
            near = text[1:] == text[:-1]
            left, right = word[:-1][near], word[1:][near]
            for d in range(WIDTH):
                context[:, d] += np.bincount(left, index[right, d], WORDS) + np.bincount(right, index[left, d], WORDS)
        self.vectors = index + (context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1)).astype(np.float32)
        x = np.vstack([self.pooled(block) for block in blocks])
        self.mean, self.spread = x.mean(0), x.std(0) + 1e-6
        x, y = (x - self.mean) / self.spread, labels.astype(float)
        check = rng.random(len(x)) < 0.2
        self.layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
                       rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        self.temperature = 1.0
        self._train(x[~check], y[~check], steps)
        if check.any():
            raw = self._raw(x[check])
            options = np.geomspace(0.5, 8, 40)
            loss = [np.mean(np.logaddexp(0, raw / t) - y[check] * raw / t) for t in options]
            self.temperature = float(options[int(np.argmin(loss))])

    def _train(self, x: np.ndarray, y: np.ndarray, steps: int) -> None:
        """Adam on the whole sample, with a small penalty on large weights."""
        first, second = [np.zeros_like(p) for p in self.layers], [np.zeros_like(p) for p in self.layers]
        for k in range(1, steps + 1):
            inner = np.tanh(x @ self.layers[0] + self.layers[1])
            miss = (1 / (1 + np.exp(-np.clip(inner @ self.layers[2] + self.layers[3], -30, 30))) - y) / max(len(x), 1)
            back = np.outer(miss, self.layers[2]) * (1 - inner ** 2)
            for i, slope in enumerate((x.T @ back, back.sum(0), inner.T @ miss, miss.sum(keepdims=True))):
                slope = slope + 1e-4 * self.layers[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                self.layers[i] = self.layers[i] - 0.01 * (first[i] / (1 - 0.9 ** k)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** k)) + 1e-8)

    def _raw(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.layers[0] + self.layers[1]) @ self.layers[2] + self.layers[3]

    def pooled(self, block: TextBlock) -> np.ndarray:
        """Per text: mean word vector, mean shape vector, their sizes, likeness of neighbours, length."""
        word, shape, text = _tokens(block, self.hasher)
        n = len(block.offsets) - 1
        count = np.bincount(text, minlength=n)
        total, alike = np.zeros((n, WIDTH), np.float32), np.zeros(n)
        if len(word):
            of_word = self.vectors[word]
            full = np.flatnonzero(count)
            total[full] = np.add.reduceat(of_word, np.searchsorted(text, full))
            near = np.einsum("ij,ij->i", of_word[1:], of_word[:-1]) * (text[1:] == text[:-1])
            alike = np.bincount(text[1:], near, n)
        each = np.maximum(count, 1)[:, None]
        mean = total / each
        shapes = np.bincount(text * SHAPES + shape, minlength=n * SHAPES).reshape(n, SHAPES) @ self.shapes / each
        size = np.log1p(np.linalg.norm(mean, axis=1) * np.sqrt(each[:, 0]))
        return np.column_stack([mean, shapes, size, np.linalg.norm(mean, axis=1), alike / each[:, 0], np.log1p(count)])

    def score(self, block: TextBlock) -> np.ndarray:
        raw = self._raw((self.pooled(block) - self.mean) / self.spread) / self.temperature
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text: str = "text",
                label: str = "quality", sample: int = 4000) -> QualityModel | None:
    """Train on at most ``sample`` labelled rows among the ``usable`` ones, those with the smallest hashed ids.

    With no usable row there is no model.
    """
    chosen = (labels.where(usable & F.col(label).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).distinct()
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "id").select("text", "label").toArrow())
    blocks = list(text_blocks(iter(rows.combine_chunks().to_batches())))
    return QualityModel(blocks, np.concatenate([b.column("label") for b in blocks])) if blocks else None


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text", threshold: float = 0.3,
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every row.

    The score uses the whole text and nothing else; null counts as empty, and empty texts are
    scored too.  Without a model every score is 0.5.
    """
    def compute(block: TextBlock) -> dict[str, pa.Array]:
        score = model.score(block) if model else np.full(len(block.offsets) - 1, 0.5)
        return {"score": pa.array(score, pa.float64()), "predicted": pa.array((score >= threshold).astype(np.int32))}
    return map_texts(docs, compute, "score double, predicted int", keep, text)


def held_out_for_quality(id_col: str = "doc_id") -> Column:
    """A fixed fifth of the ids, never trained on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a model that a fixed fifth of the ids never trains."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    found = score_quality(docs, fit_quality(docs, labels, ~held_out_for_quality()))
    return found.select("doc_id", F.coalesce(held_out_for_quality(), F.lit(False)).alias("held_out"), "score", "predicted")

"""Language identification in two steps: the language's family, then the language within it.

Texts are bags of hashed letter trigrams.  Every decision between two families, or between two
languages of one family, is a linear support vector machine of its own (one-versus-one), so
closely related languages are told apart by what separates just them.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.llm.textblocks import TextBlock, map_texts, text_blocks

#: Families of some written languages; any other language is a family of its own.
FAMILIES = {"de": "germanic", "en": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic",
            "es": "romance", "fr": "romance", "it": "romance", "pt": "romance", "ro": "romance"}
BINS = 4096
LETTER = regex.compile(r"\p{L}")

#: Bytes as trigrams see them: small letters, multi-byte characters, and space for all else.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


def trigram_bags(block: TextBlock) -> np.ndarray:
    """One row of unit length per text: square roots of its hashed trigram counts."""
    data, n = _FOLD[block.data], len(block.offsets) - 1
    latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)) + 1
    data[latin] += 32
    text = np.repeat(np.arange(n, dtype=np.int32), np.diff(block.offsets))
    use = np.flatnonzero((data[1:-1] != 32) & (text[2:] == text[:-2])) if len(data) > 2 else np.zeros(0, int)
    code = (data[use].astype(np.uint32) * 65599 + data[use + 1]) * np.uint32(65599) + data[use + 2]
    cell = (code * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64) + text[use].astype(np.int64) * BINS
    bags = np.sqrt(np.bincount(cell, minlength=n * BINS).reshape(n, BINS)).astype(np.float32)
    return bags / np.maximum(np.linalg.norm(bags, axis=1, keepdims=True), 1e-9)


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights and offset of a linear support vector machine (squared hinge loss, both classes equal)."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    w, ahead = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for k in range(steps):
        gap = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.2 * (penalty * ahead - 2 * (share * gap * y) @ x)
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


class Choice:
    """One-versus-one vote between classes."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.names = sorted(set(labels.tolist()))
        self.pairs = [(i, j) for i, j in combinations(range(len(self.names)), 2)]
        self.weights = np.array([fit_svm(x[(use := np.isin(labels, [self.names[i], self.names[j]]))],
                                         labels[use] == self.names[i]) for i, j in self.pairs], np.float32)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Winning class of every row, and the mean certainty of its duels (0 to 1)."""
        won = np.zeros((len(x), len(self.names)))
        for (i, j), w in zip(self.pairs, self.weights):
            sure = 1 / (1 + np.exp(-4 * np.clip(x @ w[:-1] + w[-1], -20, 20)))
            won[:, i] += sure
            won[:, j] += 1 - sure
        best = won.argmax(1)
        return np.array(self.names, object)[best], won.max(1) / max(len(self.names) - 1, 1) if self.pairs else np.ones(len(x))


class LanguageModel:
    def __init__(self, x: np.ndarray, languages: np.ndarray, families: Mapping[str, str]):
        family = np.array([families.get(name, name) for name in languages], object)
        self.family = Choice(x, family)
        self.within = {f: Choice(x[family == f], languages[family == f]) for f in self.family.names}

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.family.predict(x)
        language = np.full(len(x), "und", object)
        for name, choice in self.within.items():
            rows = family == name
            if rows.any():
                language[rows], sure = choice.predict(x[rows])
                score[rows] *= sure
        return language, score


def fit_languages(docs: DataFrame, usable: Column, id_col: str = "doc_id", text: str = "text", lang: str = "lang",
                  per_language: int = 500, families: Mapping[str, str] = FAMILIES) -> LanguageModel | None:
    """Train on at most ``per_language`` rows of each language among the ``usable`` ones.

    The rows with the smallest hashed ids are taken, so the sample is bounded and repeatable.  With no usable
    row there is no model.
    """
    known = docs.where(usable & F.col(lang).isNotNull() & F.col(id_col).isNotNull())
    order = Window.partitionBy("lang").orderBy("h", "id")
    chosen = (known.select(F.col(lang).alias("lang"), F.xxhash64(id_col).alias("h"), F.col(id_col).alias("id"))
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).select("id").distinct())
    sample = (known.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
              .join(F.broadcast(chosen), "id").select("text", "lang").toArrow())
    found = [(trigram_bags(b), b.column("lang")) for b in text_blocks(iter(sample.combine_chunks().to_batches()))]
    if not found:
        return None
    return LanguageModel(np.vstack([x for x, _ in found]), np.concatenate([y for _, y in found]), families)


def predict_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text",
                      keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, ``lang_pred`` and ``score`` (0 to 1) of every row.

    The prediction uses the whole text and nothing else.  ``und`` with score 0 stands for a null
    text, one without letters, or a model that has learned no language.
    """
    def compute(block: TextBlock) -> dict[str, pa.Array]:
        n = len(block.offsets) - 1
        language, score = model.predict(trigram_bags(block)) if model else (np.full(n, "und", object), np.zeros(n))
        blank = [not LETTER.search(t.decode()) for t in block.texts()]
        language[blank], score[blank] = "und", 0.0
        return {"lang_pred": pa.array(language, pa.string()), "score": pa.array(score, pa.float64())}
    return map_texts(docs, compute, "lang_pred string, score double", keep, text)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document by a model that a fixed quarter of the ids never trains."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = predict_languages(docs, fit_languages(docs, ~held_out))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")

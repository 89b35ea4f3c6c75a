"""Winnowed fingerprints of texts: a small share of their word runs, chosen alike wherever they stand.

A window rolls over the hashes of all runs of ``gram`` words; of every ``window`` consecutive hashes
the smallest is marked, the last one of equals.  Any passage of ``gram + window - 1`` words that two
texts share therefore leaves the same mark in both, and the marks' positions tell where it stands.
All expressions are built-in functions, and their cost grows in proportion to the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.llm.expressions import let, words

GRAM = 5
WINDOW = 8
#: Letters of scripts that put no spaces between words; each is a word of its own.
UNSPACED = r"\u0E00-\u0EFF\u2E80-\u9FFF"
#: Low bits of a hash that give way to its place, so that one comparison finds the last least hash.
PLACE = (1 << 30) - 1


def _window_minima(values: Column, window: int) -> Column:
    """Minimum of every ``window`` consecutive elements, by doubling; of all elements if there are fewer."""
    def widen(minima: Column, size: int) -> Column:
        if size == window:
            return F.slice(minima, F.lit(1), F.greatest(F.size(values) - window + 1, F.lit(1)))
        step = min(size, window - size)
        wider = F.zip_with(minima, F.slice(minima, F.lit(step + 1), F.size(minima)), lambda a, b: F.least(a, b))
        return let(wider, lambda m: widen(m, size + step))
    return widen(values, 1)


def winnowed(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Marks of a text, in order: ``position`` (words before it) and ``hash`` of ``gram`` words.

    A text of fewer words has one mark, the hash of all of them; null and blank texts have none.
    """
    def marks(hashes: Column) -> Column:
        keyed = F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~PLACE)).bitwiseOR(PLACE - i))
        minima = let(keyed, lambda k: _window_minima(k, window))
        places = F.transform(F.array_distinct(minima), lambda m: (PLACE - m.bitwiseAND(F.lit(PLACE))).cast("int"))
        return F.transform(places, lambda p: F.struct(p.alias("position"), F.get(hashes, p).alias("hash")))

    def grams(own: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(own) - gram, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(own, i + j) for j in range(gram)]))
    none = F.array().cast("array<struct<position:int,hash:bigint>>")
    mixed = F.regexp_extract_all(text, F.lit(rf"[{UNSPACED}]|[^\x20\x09-\x0D{UNSPACED}]+"), F.lit(0))
    own = F.when(text.rlike(f"[{UNSPACED}]"), mixed).otherwise(words(text))
    return let(own, lambda w: F.when(F.size(w) > 0, let(grams(w), marks)).otherwise(none))


def likeness(one: Column, other: Column) -> Column:
    """Share of two fingerprints' different hashes that both have, 0 to 1; two empty ones are alike."""
    def share(a: Column, b: Column) -> Column:
        total = F.size(a) + F.size(b)
        return F.when(total > 0, 2.0 * F.size(F.array_intersect(a, b)) / total).otherwise(1.0)
    return let(F.array_distinct(one["hash"]), lambda a: let(F.array_distinct(other["hash"]), lambda b: share(a, b)))


def written(marks: Column) -> Column:
    """A fingerprint as text: hexadecimal ``position:hash`` of every mark, joined by spaces."""
    return F.array_join(F.transform(marks, lambda m: F.lower(F.concat(F.hex(m["position"]), F.lit(":"), F.hex(m["hash"])))), " ")


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text", gram: int = GRAM,
                          window: int = WINDOW) -> DataFrame:
    """``id_col`` and ``fingerprint`` (marks as of ``winnowed``) of every row; repeated rows stay."""
    return docs.select(id_col, winnowed(F.col(text), gram, window).alias("fingerprint"))

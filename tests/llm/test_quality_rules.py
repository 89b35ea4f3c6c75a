"""Counts of texts against plain Python, and the verdict on planted outliers.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tablefit.llm.quality_rules import judge_quality, text_counts


def counts(text):
    text = text or ""
    own = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(own[i:i + 8]) for i in range(len(own) - 7))
    inside = {i + k for i in range(len(own) - 7) if windows[tuple(own[i:i + 8])] > 1 for k in range(8)}
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_counts_match_plain_python(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\n ", "a", "x " * 8, "x " * 9, "é😀 b\x85c\xa0d", "\n\na\n\na\n"]
    for _ in range(300):
        own = [rng.choice(["a", "b", "c*", "|", "é"]) for _ in range(rng.randrange(60))]
        texts.append("".join(w + rng.choice([" ", "\n", "\t ", "\x0b"]) for w in own + own[:rng.randrange(20)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for row in docs.select("id", text_counts(F.col("text")).alias("n")).select("id", "n.*").collect():
        assert tuple(row)[1:] == counts(texts[row.id]), texts[row.id]


def test_outliers_and_odd_rows(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    rows = [(i, " ".join(word() for _ in range(rng.randrange(25, 300))), "en", f"s{i % 3}" if i % 7 else None)
            for i in range(400)]
    rows += [(1000 + i, " ".join(word() + "***$$" for _ in range(80)), "en", f"s{i % 3}") for i in range(30)]
    rows += [(2000, None, None, None), (2001, "few words", "en", "s1"), (2002, "same " * 50, "en", "s1"), (None, "a b", "en", "s1")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, source string, distance int")
    got = {r.doc_id: r for r in judge_quality(spark, docs).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept for i in range(400))
    assert not any(got[i].kept for i in range(1000, 1030)) and not any(got[1000 + i].base_failed for i in range(30))
    assert all(got[i].base_failed and not got[i].kept for i in (2000, 2001, 2002, None))
    assert judge_quality(spark, docs.limit(0)).count() == 0


def test_each_statistic_alone_makes_an_outlier(spark):
    rng = random.Random(5)
    word = lambda low=2, high=9: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(low, high)))
    own = lambda n, *size: [word(*size) for _ in range(n)]
    phrase = own(10)
    odd = {"short words": own(80, 1, 2), "long words": own(80, 10, 16), "symbols": [*own(80), *["*#"] * 10],
           "repeats": own(30) + phrase + own(30) + phrase}
    rows = [(f"plain {i}", own(rng.randrange(60, 200))) for i in range(300)]
    rows += [*odd.items(), ("one phrase twice", own(50) + phrase[:8] + own(34) + phrase[:8])]
    docs = spark.createDataFrame([(i, " ".join(t), "en", "s") for i, t in rows], "doc_id string, text string, lang string, source string")
    got = {r.doc_id: r for r in judge_quality(spark, docs).collect()}
    assert not any(r.base_failed for r in got.values())
    assert {i for i, r in got.items() if not r.kept} == set(odd)

"""Language and quality models on held-out rows of the test tables, and on odd rows made up here."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tablefit.llm.language import fit_languages, language_report, predict_languages
from tablefit.llm.quality import fit_quality, quality_report, score_quality


def test_languages_on_held_out_rows(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    rows = language_report(spark, mid_dir).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 100 and all(0 <= r.score <= 1 for r in rows)
    right = np.mean([r.lang_pred == r.lang for r in rows])
    assert right > 0.97, right


def test_quality_on_held_out_rows(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rows = quality_report(spark, mid_dir).join(labels, "doc_id").where("held_out and quality is not null").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    above = np.mean([a > b for a in good for b in bad])
    assert above > 0.95, above


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, "en", 1.0), (2, "", None, 2.0), (3, "12 34 !", "en", None),
                                  (3, "12 34 !", "en", None), (4, "the words of a text", "en", 0.0)],
                                 "doc_id long, text string, lang string, score double")
    model = fit_languages(docs, F.lit(True))
    found = predict_languages(docs, model, keep=("doc_id", "lang", "score")).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "und", "en"]
    assert {r.lang_pred for r in predict_languages(docs, fit_languages(docs.limit(0), F.lit(True))).collect()} == {"und"}
    labels = spark.createDataFrame([(4, 1), (3, 0), (5, None), (None, 1)], "doc_id long, quality int")
    for model in (fit_quality(docs, labels, F.lit(True)), fit_quality(docs, labels.limit(0), F.lit(True))):
        assert all(0 <= r.score <= 1 for r in score_quality(docs, model).collect())
    assert score_quality(docs.limit(0), None).count() == 0

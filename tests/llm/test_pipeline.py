"""The corpus pipeline on the test tables, stage by stage."""

from __future__ import annotations

import corpus_pipeline as pipeline


def test_stages_keep_clean_documents_and_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{odd_dir}/labels.parquet").collect()}
    before = docs.count()
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes, name
        kept = kept.persist()
        n = kept.count()
        assert before * 0.5 < n <= before, (name, n, before)
        if name == "quality":
            good = [labels[r.doc_id] for r in kept.collect() if labels.get(r.doc_id) is not None]
            assert sum(good) > 0.97 * len(good)
        docs, before = kept, n
    last = pipeline.STAGES[-1][1](spark, docs, odd_dir)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert all(r.text == texts[r.doc_id] for r in last.collect())


def test_stages_drop_copies_and_passages_and_redact(spark, tmp_path):
    # Made-up texts and a made-up address.
    story = lambda name, n=80: " ".join(f"{name}{i}" for i in range(n))
    item = story("question", 14)
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = {1: story("a"), 2: story("a"), 3: f"{story('b')} {item} {story('c')}", 4: f"{story('d')} me@host.example {story('e')}", 5: None}
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in texts.items()], "doc_id long, text string, n_chars long")
    for stage in (pipeline.keep_one_near_duplicate, pipeline.drop_contaminated, pipeline.redact_personal_data):
        docs = stage(spark, docs, str(tmp_path))
    got = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
    clean = texts[4].replace("me@host.example", "<email>")
    assert got == {1: (texts[1], len(texts[1])), 4: (clean, len(clean)), 5: (None, None)}

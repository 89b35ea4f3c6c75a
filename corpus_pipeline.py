"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode a corpus.

Each stage takes all rows the stage before it kept and returns them without those it rejects, so
stages can be run, inspected and repeated one at a time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm import byte_pairs, contamination, near_duplicates, personal_data, quality
from tablefit.sinks.store import TableStore


def _rows_and_text(docs: DataFrame) -> DataFrame:
    """Each row as one value beside its text, so that columns of any name pass through an operator."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the labelled ones does not reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.fit_quality(docs, labels, ~quality.held_out_for_quality())
    return quality.score_quality(_rows_and_text(docs), model, keep=("row",)).where("predicted = 1").select("row.*")


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest id."""
    return near_duplicates.keep_one_of_each_group(spark, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = contamination.find_contamination(_rows_and_text(docs), items, keep=("row",))
    return found.where(F.size("runs") == 0).select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind, and lengths brought up to date."""
    return personal_data.redact(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode_and_decode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    about = ("doc_id", "lang", "source", "n_tokens", "ids")
    encoded = byte_pairs.encode_texts(docs, ranks, keep=about[:3])
    return byte_pairs.decode_ids(encoded, ranks, keep=about).select(*about, F.col("decoded").cast("string").alias("text"))


STAGES = [("quality", keep_good_quality), ("near_duplicates", keep_one_near_duplicate),
          ("decontamination", drop_contaminated), ("personal_data", redact_personal_data), ("tokens", encode_and_decode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written and read again."""
    store, docs = TableStore(spark), spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = store.write(stage(spark, docs, folder), name)
    return docs

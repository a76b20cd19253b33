"""Prepare a document table for language-model training, stage by stage.

    python corpus_pipeline.py hdfs:///data/corpus hdfs:///data/tokens

Each stage takes the documents that the one before it kept and returns documents with
the same columns; the last one returns token ids.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.llm import bpe, decontaminate, neardup, pii, toxicity
from platelens.session import materialize, new_run_dir


def _apart(docs: DataFrame) -> DataFrame:
    """The documents under other column names, so that no column clashes with a stage's own."""
    return docs.toDF(*[f"doc_{c}" for c in docs.columns])


def _named(docs: DataFrame, like: DataFrame) -> DataFrame:
    return docs.select([F.col(f"doc_{c}").alias(c) for c in like.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the labelled examples show to be toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").withColumnRenamed("doc_id", "doc_doc_id")
    scored = toxicity.score_toxicity(_apart(docs), labels, "doc_doc_id", "doc_text")
    return _named(scored.where("predicted = 0"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group of near duplicates; entirely equal rows count as one."""
    chosen = neardup.near_duplicates(_apart(docs), "doc_doc_id", "doc_text").where("kept") \
        .select(F.xxhash64("doc_doc_id", "text_hash").alias("row"))
    hashed = _apart(docs).withColumn("text_hash", F.xxhash64(F.coalesce("doc_text", F.lit("")))) \
        .withColumn("row", F.xxhash64("doc_doc_id", "text_hash"))
    return _named(hashed.join(chosen, "row", "left_semi").dropDuplicates(["row"]), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontaminate.find_passages(_apart(docs), benchmark, "doc_text")
    return _named(found.where("not contaminated"), docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets; ``n_chars`` follows the new text."""
    found = pii.find_personal_data(_apart(docs), "doc_doc_id", "doc_text")
    masked = _named(pii.mask_spans(found, "doc_text"), docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to the same text."""
    digest = lambda text: F.sha2(F.coalesce(text, F.lit("")), 256)  # goes along in place of the text
    texts = docs.select("doc_id", "text", digest("text").alias("digest"))
    return bpe.round_trip(texts, bpe.read_tokenizer(), keep=["doc_id", "digest"]).select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"), (F.col("digest") == digest("decoded")).alias("intact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), new_run_dir(spark, name.replace(" ", "_")))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])

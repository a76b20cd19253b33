"""The corpus jobs over a folder of tables, one row per document each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelens.llm import (alignment, bpe, decontaminate, licenses, neardup, pii, quality, sharding, substring, token_files,
                           toxicity, whitening)
from platelens.session import materialize, new_run_dir


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the words of 20-word windows that stand earlier, as counts and a digest of the rest."""
    return substring.remove_repeats(_table(spark, tables, "documents")) \
        .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document: counts by pattern and the spans found."""
    found = pii.find_personal_data(_table(spark, tables, "documents"), keep=["doc_id"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each document holds a passage of the benchmark, with the best item and its place."""
    return decontaminate.find_passages(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"),
                                       keep=["doc_id"])


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's token ids and the text decoded from them, as digests."""
    decoded = bpe.round_trip(_table(spark, tables, "documents"), bpe.read_tokenizer(), keep=["doc_id"])
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, and list from them each document's place and checksum."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, tables, "documents"), path, bpe.read_tokenizer(), end_id=2)
    return token_files.read_token_files(spark, path, as_bytes=True) \
        .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    found = licenses.scan_licenses(_table(spark, tables, "documents"), keep=["doc_id"])
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of each document; a quarter of the labels, by a checksum of the id, is held out for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = toxicity.score_toxicity(_table(spark, tables, "documents"), _table(spark, tables, "labels"),
                                     usable=~held_out, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted",
                         F.array_join(F.col("evidence").cast("array<string>"), ",").alias("evidence"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates of each document, named by its smallest id."""
    return neardup.near_duplicates(_table(spark, tables, "documents")).drop("text_hash")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of each document and whether the learned quality rules keep it."""
    return quality.filter_by_rules(_table(spark, tables, "documents"), _table(spark, tables, "labels"),
                                   new_run_dir(spark, "text_statistics"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row each.

    Entries are first rounded down to multiples of 1/64 and counted as whole numbers, so that
    ``deviation``, the squared distance from the mean times the squared number of vectors, is exact.
    It is null where it exceeds 64 bits.
    """
    entry = lambda c: F.when(F.abs(c.cast("double")) < float("inf"), F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = _table(spark, tables, "embeddings").select("vec_id", F.transform("embedding", entry).alias("x"))
    model = whitening.fit_whitening(vectors, "x", components=32)
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    sums = F.array(*[F.lit(int(s)) for s in model.total])
    apart = F.zip_with("x", sums, lambda x, s: F.lit(model.n) * x - s)
    squares = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    white = whitening.whiten(vectors.withColumn("deviation", squares), model, "x")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, model.explained.tolist())), "at").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))


def tokenizer_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer group in each document."""
    aligned = alignment.align_tokens(_table(spark, tables, "documents"), bpe.read_tokenizer(), alignment.read_piece_model(),
                                     keep=["doc_id"])
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    written = materialize(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), new_run_dir(spark, "alignment"))
    return alignment.score_links(written)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Documents in 16 shards of nearly equal size in bytes; equal texts share a shard."""
    sharded = sharding.shard_documents(_table(spark, tables, "documents"), shards=16)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))

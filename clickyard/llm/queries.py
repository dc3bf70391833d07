"""The text operators applied to the corpus tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.llm import (bpe, chat, decontamination, language, lines, neighbours, passages, runs, sharding, simhash,
                           subword_lm, toxicity, whitening)

TOKENIZER = "byte_bpe_50k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_json(spark: SparkSession) -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return bpe.read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def fold(doc_id: str) -> Column:
    """One of five parts of the documents, by the checksum of their id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from each participant's point of view, with the characters to learn from."""
    return chat.perspectives(read(spark, folder, "conversations"))


def decontaminate(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in each document and how many of its words they cover."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.benchmark_hits(docs, read(spark, folder, "benchmark"))
    ids = F.col("hits.item_ids")
    return found.select("doc_id", F.col("hits.n_words").cast("long").alias("n_words"),
                        decontamination.hit_words(F.col("hits.spans")).alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort(ids)), 256).alias("items_sha256")).withColumn(
                            "contaminated", F.col("n_hit") > 0)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    return encoded(read(spark, folder, "documents").select("doc_id", "text"))


def encoded(docs: DataFrame, *more: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them, then the columns named in ``more``."""
    tokenizer = tokenizer_json(docs.sparkSession)
    ids = bpe.encode(docs, tokenizer)
    return (ids.withColumn("decoded", bpe.decode(F.col("ids"), tokenizer, docs.sparkSession))
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), *more))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, tokens and rows."""
    placed = sharding.balanced_shards(read(spark, folder, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold passages of 50 words or more that occur more than once."""
    return passages.repeated_passages(read(spark, folder, "documents"))


def site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text lines of every page without its site's boilerplate."""
    pages = read(spark, folder, "pages").select(
        "page_id", F.expr("try_parse_url(url, 'HOST')").alias("host"), lines.html_lines(F.col("html")).alias("lines"))
    kept = lines.drop_boilerplate(pages.withColumn("n_lines", F.size("lines")), "host", "lines")
    return kept.select("page_id", "host", "n_lines", (F.col("n_lines") - F.size("lines")).alias("n_dropped"),
                       F.array_join("lines", "\n").alias("text"))


def toxicity_classifier(spark: SparkSession, folder: str) -> toxicity.Classifier:
    """Learned from the labelled documents outside the held-out fifth."""
    labels = read(spark, folder, "labels").select("doc_id", "toxic").where(fold("doc_id") != 0)
    return toxicity.fit(read(spark, folder, "documents"), labels)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    score = toxicity.toxicity(docs, toxicity_classifier(spark, folder))
    return docs.select("doc_id", (fold("doc_id") == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a model of the other folds' words and subwords."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = subword_lm.log_likelihood(docs, fold("doc_id") != 1, tokenizer_json(spark))
    return scored.select("doc_id", (fold("doc_id") == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles learned outside the held-out fifth."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = language.learn_profiles(docs.where(fold("doc_id") != 0))
    found = docs.select("doc_id", language.language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", (fold("doc_id") == 0).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def grid_vector(embedding: Column) -> Column:
    """A vector's entries as whole 64ths above -1,000,000; null if one is missing, not finite or beyond 2^52."""
    steps = F.transform(embedding, lambda c: F.lit(64.0) * c.cast("double"))
    usable = F.forall(steps, lambda c: F.coalesce(F.abs(c) < F.lit(2.0 ** 52), F.lit(False)))
    return F.when(usable, F.transform(steps, lambda c: F.floor(c) + F.lit(1_000_000)))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to sixteen whitened components of every embedding, one row for each."""
    vectors = read(spark, folder, "embeddings").select("vec_id", grid_vector(F.col("embedding")).alias("grid")).where("grid IS NOT NULL")
    rows, learned = whitening.whiten(vectors, "vec_id", "grid")
    n, explained, error, deviation = ((learned.rows, learned.explained.tolist(), learned.identity_error, learned.deviation(F.col("vector")))
                                      if learned else (0, [], 0.0, F.lit(None).cast("long")))
    return (rows.select(F.col("id").alias("vec_id"), deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(F.lit(explained).cast("array<double>"), F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))


def report_runs(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs: their number, the most repetitive one, and digests of all and of the collapsed text."""
    found = docs.select("doc_id", runs.collapse_runs(F.col("text")).alias("found")).select("doc_id", "found.runs", "found.text")
    # Lengths over periods are compared as whole numbers; runs come by start, then period, so the first of equals wins.
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(F.lit(1000) * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))

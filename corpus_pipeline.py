"""Prepare a corpus for training: from raw documents to token ids, in five stages.

Each stage takes the documents that its predecessor kept, stored as Parquet.
All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.llm import decontamination, lines, queries, simhash, toxicity
from clickyard.session import run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic."""
    score = toxicity.toxicity(docs, queries.toxicity_classifier(spark, folder))
    return docs.where(score < 0.5)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that a large share of their source's different documents hold.

    Copies stay whole, so that the next stage can keep one of them.
    """
    split = docs.withColumn("text", F.split("text", "\n"))
    kept = (lines.drop_boilerplate(split, "source", "text", keep_texts=True)
            .withColumn("text", F.array_join("text", "\n")))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontamination.benchmark_hits(docs, queries.read(spark, folder, "benchmark"))
    return found.where(F.size("hits.spans") == 0).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, as little-endian 32-bit integers, with digests of them and of the text decoded from them."""
    return queries.encoded(docs, "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("SimHash near-dedup", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("BPE encoding and decoding", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is written to the shared work folder and read again."""
    docs, out = queries.read(spark, folder, "documents"), run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{out}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

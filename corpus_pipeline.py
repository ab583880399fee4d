"""A cleaning and packing pipeline for a text corpus, from documents to training sequences.

Each stage takes what the one before kept, written as Parquet and read again, so
a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.llm import decontaminate, languages, line_dedup, packing, simhash
from aerocase.operators.joins import sized_broadcast
from aerocase.session import work_location


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in some language; those without a letter go."""
    model = languages.fit(docs, "text", "lang", F.xxhash64("doc_id"))
    found = languages.identify(docs, "text", model, docs.columns)
    return found.where(F.col("language") != languages.UNKNOWN).select(docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those of which nothing is left go."""
    cut = line_dedup.remove_repeated_lines(docs, "doc_id", "text")
    left = cut.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Different texts of one id are different documents; a row given again stays once.
    """
    rows = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("content")))
    groups = simhash.near_duplicates(rows, "_row", "text", shingle=3, radius=3)
    copies = groups.groupBy("key").agg(F.min("component").alias("component"), F.count("*").alias("n"))
    first = F.col("key") == F.col("component")
    copies = copies.where(~first | (F.col("n") > 1)).select(F.col("key").alias("_row"), first.alias("_first"))
    marked = rows.join(sized_broadcast(copies), "_row", "left")
    repeated = marked.where("_first").dropDuplicates(["_row"])
    return marked.where(F.col("_first").isNull()).unionByName(repeated).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten successive words with a benchmark item."""
    found = decontaminate.find_leaks(docs.withColumn("_text", F.col("text")), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), text="_text", keep=docs.columns)
    return found.where(F.size("hits") == 0).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 2048 tokens."""
    pieces, _ = packing.pack(docs, "doc_id", "text", os.environ["TOKENIZER_DIR"])
    return pieces.drop("row").withColumnRenamed("key", "doc_id")


STAGES = [
    ("language ID", known_language),
    ("line dedup", unrepeated_lines),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = work_location(spark, name.replace(" ", "-").lower())
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs

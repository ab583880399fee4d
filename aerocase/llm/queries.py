"""The operators applied to the tables of a folder, each with its production parameters.

Every function takes (spark, folder), reads ``<folder>/<table>.parquet`` and
returns the full result over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.llm import decontaminate, languages, likelihood, line_dedup, packing, passages, phrases, quality, repeats, secret_ledger, simhash
from aerocase.session import work_location


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def secrets_in_documents(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in each document: all spans as kind:start:end, with counts and a digest of the three base kinds.

    ``ledger`` names a lasting folder; texts that an earlier run scanned aren't scanned
    again. Without it everything is scanned.
    """
    documents = _table(spark, folder, "documents")
    found = secret_ledger.scan_versions(documents, "doc_id", "text", ledger or work_location(spark, "secret-ledger"))
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])))
    base = F.filter("spans", lambda s: s["rule"].isin([r.name for r in secret_ledger.BASE_RULES]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["rule"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("path").alias("doc_id"), count("assign"), count("access"), count("hex"), _sha256(joined(base)).alias("base_sha256"), joined("spans").alias("spans")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat ten successive words of a benchmark item, and the items concerned."""
    found = decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), _sha256(F.concat_ws(",", "items")).alias("items_sha256"), (n_hit > 0).alias("contaminated")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of at most 2048 tokens."""
    pieces, _ = packing.pack(_table(spark, folder, "documents"), "doc_id", "text", os.environ["TOKENIZER_DIR"])
    return pieces.drop("row").withColumnRenamed("key", "doc_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of each document over three-word shingles, and its group linked by at most three differing bits."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), "doc_id", "text", shingle=3, radius=3)
    return groups.select(F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of each document, by a model that never saw a quarter of them."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.fit(documents.where(~held_out), "text", "lang", F.xxhash64("doc_id"))
    found = languages.identify(documents, "text", model, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_share").alias("score"), "languages")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and tokenizer statistics of each document, and whether it is kept."""
    return quality.judge(_table(spark, folder, "documents"), "text", os.environ["TOKENIZER_DIR"], keep=["doc_id"])


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of each document under a word baseline and a Pitman-Yor model that never saw a tenth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    documents = _table(spark, folder, "documents")
    scored = likelihood.score_texts(documents, "doc_id", "text", ~held_out).withColumnRenamed("key", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without lines that repeat an earlier one up to two edits, with the number removed."""
    kept = line_dedup.remove_repeated_lines(_table(spark, folder, "documents"), "doc_id", "text")
    return kept.select("doc_id", "n_lines", "n_removed", "text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages of 200 bytes that also start elsewhere."""
    cut = repeats.cut_repeats(_table(spark, folder, "documents"), "doc_id", "text", length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(F.col("key").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def known_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages of 13 words that an earlier document holds too."""
    cut = passages.remove_known_passages(_table(spark, folder, "documents"), "doc_id", "text", length=13)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(F.col("key").alias("doc_id"), "n_words", removed.alias("n_removed"), _sha256(F.col("kept")).alias("kept_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 closest phrases of two to four words in each language's documents."""
    return phrases.find_phrases(_table(spark, folder, "documents"), "text", "lang")

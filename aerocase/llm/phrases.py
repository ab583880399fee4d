"""Collocations: phrases whose words stand together far more often than apart.

Texts are first rewritten as numbers: a task gives the words of some texts of one
language numbers of its own, and Spark counts the words and hands common numbers
back to those frequent enough for a phrase. Sequences of such words are then
counted in quotient filters, which Spark deals out by quotient and merges. Only
sequences found often enough leave the filters, and ordinary joins score them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerocase.llm.arrays import LOWER, offsets_and_bytes, slices
from aerocase.llm.quotient import FIELDS, MOST, Layout, counted, filters, merged
from aerocase.llm.shards import deal, joined, low_bytes, shard_bits, shard_by_shard
from aerocase.llm.words import find_words, word_hashes
from aerocase.operators.joins import sized_broadcast
from aerocase.operators.keys import number_rows
from aerocase.session import work_location

BLANKS = b" \t"
BREAKS = b".,;:!?\n\v\f\r"
SHELF_BYTES = 8 << 20
# Rows of one language that are ranked together at first.
SPREAD = 64

_LOWER = np.frombuffer(LOWER, np.uint8)
_SHELF = "lang string, words array<string>, counts array<bigint>, codes_low binary, codes_high binary"


def _shelf(raw: np.ndarray, bounds: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words of texts laid end to end, their counts, and each word's code.

    A code is twice the word's number, the most frequent first, and one more if no
    phrase leads from the word before to this one.
    """
    raw = _LOWER[raw]
    starts, ends = find_words(raw, bounds, BLANKS + BREAKS)
    breaks = np.zeros(len(raw) + 1, np.int32)
    np.cumsum(np.isin(raw, np.frombuffer(BREAKS, np.uint8)), out=breaks[1:])
    text = np.searchsorted(bounds, starts, "right")
    apart = np.concatenate([[True], (breaks[starts[1:]] != breaks[ends[:-1]]) | (text[1:] != text[:-1])])[: len(starts)]
    _, first, number, counts = np.unique(word_hashes(raw, starts, ends), return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    first = first[order]
    body = raw.tobytes()
    words = [body[a:b].decode("utf-8", "replace") for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
    return words, counts[order], 2 * rank[number] + apart


def _shelve(batches) -> Iterator[pa.RecordBatch]:
    """Shelves from (lang, text): the texts of one language among a few thousand, as codes."""
    for batch in batches:
        for part in slices(batch, 1, SHELF_BYTES):
            langs = part.column(0).dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                mine = np.flatnonzero(langs.indices.to_numpy() == number)
                bounds, raw = offsets_and_bytes(part.column(1).take(pa.array(mine)))
                words, counts, codes = _shelf(raw, bounds)
                columns = [pa.array([x]) for x in (low_bytes(codes, 0, 2).tobytes(), low_bytes(codes, 2, 4).tobytes())]
                columns = [pa.array([lang]), pa.array([words], pa.list_(pa.string())), pa.array([counts.tolist()], pa.list_(pa.int64())), *columns]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "words", "counts", "codes_low", "codes_high"])


def _sequences(layout: Layout, longest: int):
    """Quotient filters of the word sequences of each shelf, from (codes_low, codes_high, places, ids)."""

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                codes = joined(row.columns[:2], [2, 2], np.int64)
                number = np.zeros(max(int(codes.max(initial=0)) // 2 + 1, 1), np.int64)
                number[row.column(2).flatten().to_numpy()] = row.column(3).flatten().to_numpy()
                ids, apart = number[codes >> 1], codes & 1 > 0
                found, at = [], np.flatnonzero(ids)
                for length in range(2, longest + 1):  # of the sequences so far, those that go on
                    at = at[at + length - 1 < len(ids)]
                    at = at[(ids[at + length - 1] > 0) & ~apart[at + length - 1]]
                    rows = np.zeros((len(at), MOST), np.int64)
                    for k in range(length):
                        rows[:, k] = ids[at + k]
                    found.append(rows)
                left, right = layout.permuted(np.concatenate(found))
                yield filters(layout, *counted(left, right, np.ones(len(left), np.int64)))

    return run


def _frequent(layout: Layout, least: int):
    """(ids, f) of sequences found ``least`` times or more, from filters sorted by shard."""

    def run(batches):
        for rows in shard_by_shard(batches):
            left, right, counts = merged(layout, rows)
            often = counts >= least
            ids = layout.restored(left[often], right[often])
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum((ids > 0).sum(1))).astype(np.int32), pa.array(ids[ids > 0]))
            yield pa.RecordBatch.from_arrays([lists, pa.array(counts[often])], names=["ids", "f"])

    return run


def _highest(rows: DataFrame, by: str, order: list, most: int) -> DataFrame:
    """The first ``most`` rows of each group, with their rank. No task sorts more than a part of a group, then what is left of the parts."""
    part = F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))
    for group in ([by, "part"], [by]):
        ranked = rows.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
        rows = ranked.where(F.col("rank") <= most).drop("part")
    return rows


def find_phrases(documents: DataFrame, text: str, lang: str, least: int = 30, longest: int = MOST, swallowed: int = 80, most: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``most`` closest phrases of each language.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line breaks; words are
    what blanks and tabs leave. A phrase has two to ``longest`` (at most four)
    words and occurs ``a`` times, ``least`` or more. Its score is 2,000,000 a / (l + r),
    rounded down, where l and r count its two parts at the cut that scores lowest.
    Phrases that mostly, to ``swallowed`` percent, occur within one longer phrase
    go. ``n`` counts the language's words. Null languages are ``und``, null texts empty.
    """
    if not 2 <= longest <= MOST:
        raise ValueError(f"phrases have two to {MOST} words")
    spark = documents.sparkSession
    folder = work_location(spark, "phrases")
    source = documents.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text}`").cast("string").alias("text"))
    source.mapInArrow(_shelve, _SHELF).withColumn("shelf", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/shelves")
    shelves = spark.read.parquet(f"{folder}/shelves")

    each = shelves.select("shelf", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w")).select("shelf", "lang", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("f"))
    known = each.groupBy("lang", "word").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    number_rows(known, ["lang", "word"], "id").write.parquet(f"{folder}/words")
    known = spark.read.parquet(f"{folder}/words")
    layout = Layout.of(known.agg(F.max("id")).first()[0] or 0, shard_bits(spark))

    ids = each.join(sized_broadcast(known.select("lang", "word", "id")), ["lang", "word"]).groupBy("shelf").agg(F.collect_list(F.struct("place", "id")).alias("known"))
    coded = shelves.select("shelf", "codes_low", "codes_high").join(ids, "shelf").select("codes_low", "codes_high", F.col("known.place").alias("place"), F.col("known.id").alias("id"))
    deal(coded.mapInArrow(_sequences(layout, longest), FIELDS)).mapInArrow(_frequent(layout, least), "ids array<bigint>, f bigint").write.parquet(f"{folder}/sequences")
    sequences = spark.read.parquet(f"{folder}/sequences")

    # A part of a frequent phrase is at least as frequent, so all parts are known.
    parts = sized_broadcast(sequences.unionByName(known.select(F.array(F.col("id").cast("long")).alias("ids"), "f")))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    inner = sequences.where(F.size("ids") > 2).select("f", F.explode(F.expr("flatten(transform(sequence(2, size(ids) - 1), k -> transform(sequence(1, size(ids) - k + 1), i -> slice(ids, i, k))))")).alias("ids"))
    around = inner.groupBy("ids").agg(F.max("f").alias("longer"))
    kept = sequences.join(around, "ids", "left").where(F.col("longer").isNull() | (100 * exact("longer") < swallowed * exact("f"))).select("ids", F.col("f").alias("a"))
    cuts = kept.select("ids", "a", F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("k"))
    cuts = cuts.withColumn("first", F.expr("slice(ids, 1, k)")).withColumn("rest", F.expr("slice(ids, k + 1, size(ids) - k)"))
    cuts = cuts.join(parts.select(F.col("ids").alias("first"), F.col("f").alias("l")), "first").join(parts.select(F.col("ids").alias("rest"), F.col("f").alias("r")), "rest")
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)")
    scored = cuts.withColumn("score", score).groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spelled = scored.select("ids", "a", "cut", F.posexplode("ids").alias("at", "id")).join(sized_broadcast(known.select("id", "lang", "word")), "id")
    spelled = spelled.groupBy("ids", "a", "cut", "lang").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    best = _highest(spelled.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), "lang", [F.desc("score"), F.desc("a"), "phrase"], most)
    sizes = shelves.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, c: s + c)).alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

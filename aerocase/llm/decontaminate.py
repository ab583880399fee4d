"""Benchmark decontamination with one Aho-Corasick automaton.

Test questions and answers are normalised to lower-case words, and each run of
``window`` words becomes a pattern of one automaton. A document is scanned once,
in the same normal form; hits are mapped back to offsets in its original text.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocase.llm.arrays import LOWER, append_columns

# Words in the original text, where letters have either case.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Letters in lower case, digits and bytes beyond ASCII stay; the rest separates words.
NORMAL = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER)

# An automaton needs about a hundred times the bytes of its texts; benchmarks
# above this many bytes are scanned in several blocks, one after another.
BLOCK_BYTES = 2 << 20

FOUND = "n_words bigint, hits array<struct<word:int,start:int,end:int>>, items array<string>"


def normal_words(text: str) -> str:
    """Lower-case words, each with a space on both sides; UTF-8 bytes are held as characters 0 to 255."""
    words = text.encode("utf-8", "replace").translate(NORMAL).split()
    return f" {b' '.join(words).decode('latin-1')} " if words else ""


def _patterns(items: list[tuple[str, str]], window: int) -> dict[str, tuple[int, list[str]]]:
    """Pattern -> (its number of words, ids of the items that hold it)."""
    found: dict[str, tuple[int, list[str]]] = {}
    for item, text in items:
        words = normal_words(text).split(" ")[1:-1]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i : i + window]
            found.setdefault(f" {' '.join(part)} ", (len(part), []))[1].append(item)
    return found


def _scanner(patterns):
    def worker():
        machine = ahocorasick.Automaton()
        for k, v in patterns.value.items():
            machine.add_word(k, v)
        if patterns.value:
            machine.make_automaton()

        def one(text: str | None) -> tuple[int, list[dict], list[str]]:
            scanned = normal_words(text or "")
            hits = list(machine.iter(scanned)) if scanned and patterns.value else []
            if not hits:
                return max(0, scanned.count(" ") - 1), [], []
            blanks = np.flatnonzero(np.frombuffer(scanned.encode("latin-1"), np.uint8) == 32)
            change = np.zeros(len(blanks), np.int64)
            ends = np.searchsorted(blanks, [e for e, _ in hits])
            np.add.at(change, ends - [n for _, (n, _) in hits], 1)
            np.add.at(change, ends, -1)
            hit = np.flatnonzero(np.cumsum(change)[:-1] > 0).tolist()
            at = [m.span() for m in WORD.finditer(text)]
            words = [{"word": i, "start": at[i][0], "end": at[i][1]} for i in hit]
            return len(at), words, sorted({i for _, (_, ids) in hits for i in ids})

        def work(texts: pa.Array) -> list[pa.Array]:
            rows = [one(t) for t in texts.to_pylist()]
            word = pa.struct([("word", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
            types = (pa.int64(), pa.list_(word), pa.list_(pa.string()))
            return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)]

        return work

    return worker


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = 10, keep: list[str] | None = None
) -> DataFrame:
    """Columns ``keep`` (all if None) of ``documents`` with n_words, hits and items, which replace columns of these names.

    A word is hit if it lies in an occurrence of any run of ``window``
    successive words of an item, or of the whole of a shorter item. ``hits``
    lists the hit words with their code points in the original text, ``items``
    the ids, as text, of the items found. Null texts have no words; items
    without words or id match nothing. Each row is judged alone, so repeated
    rows get equal results.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(f"`{item}`").cast("string").alias("item"), F.col(f"`{item_text}`").alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    names = [c for c in (documents.columns if keep is None else keep) if c not in ("n_words", "hits", "items")]
    found = documents.select(*[F.col(f"`{c}`") for c in names], F.col(f"`{text}`").alias("_scanned"))
    for block in range(blocks):  # one, unless the benchmark is beyond the bound
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        patterns = spark.sparkContext.broadcast(_patterns([tuple(r) for r in rows], window))
        carried = names + ["_scanned"] * (block < blocks - 1) + ["_hits", "_items"] * (block > 0)
        found = append_columns(found, "_scanned", FOUND, _scanner(patterns), carried)
        if block:
            found = found.withColumn("hits", F.array_sort(F.array_union("_hits", "hits"))).withColumn("items", F.array_sort(F.array_union("_items", "items")))
        if block < blocks - 1:
            found = found.drop("_hits", "_items", "n_words").withColumnsRenamed({"hits": "_hits", "items": "_items"})
    return found.select(*[f"`{c}`" for c in names], "n_words", "hits", "items")

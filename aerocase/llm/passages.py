"""Removal of word passages that an earlier document holds too.

Every window of so many successive words gets a Rabin-Karp hash, and Spark
counts the hashes over the whole corpus: for each it finds the smallest document
that holds the window. A window is repeated in all others, and repeated windows
that touch or overlap merge into maximal intervals of words.

A task first settles what its own documents decide. Of a window that many of them
hold, it sends on only the smallest one's, so a passage that a third of a corpus
shares sends no more from a task than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocase.llm.arrays import offsets_and_bytes, slices
from aerocase.llm.shards import by_shard, deal, joined, low_bytes, shard_bits, shard_by_shard
from aerocase.llm.words import find_words, mixed, rolling, word_hashes
from aerocase.operators.joins import sized_broadcast
from aerocase.session import work_location

SPACES = b" \t\n\v\f\r"
# Windows that a task settles among themselves before it sends the rest.
GROUP_WINDOWS = 1 << 20

_BASE = 0xD1342543DE82EF95
# Records as packed bytes: hash, document, copy and place, low and high bytes apart.
_FIELDS = "shard int, hash binary, doc_low binary, doc_high binary, copy binary, place_low binary, place_high binary"
_NAMES = [f.split()[0] for f in _FIELDS.split(", ")]


def find_windows(raw: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text, place) of each window of ``length`` words of texts laid end to end; places count words."""
    starts, ends = find_words(raw, bounds, SPACES)
    first = np.searchsorted(starts, bounds)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    hashes = rolling(word_hashes(raw, starts, ends), length, _BASE)
    whole = np.flatnonzero(text[: len(hashes)] == text[length - 1 :])
    return hashes[whole], text[whole], whole - first[text[whole]]


def in_later_documents(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """True for windows whose hash a smaller document has too."""
    if not len(hashes):
        return np.zeros(0, bool)
    order = np.argsort(hashes)
    ranked = hashes[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    least = np.minimum.reduceat(docs[order], np.flatnonzero(new))
    later = np.empty(len(hashes), bool)
    later[order] = docs[order] > least[np.cumsum(new) - 1]
    return later


def _packed(shard: np.ndarray, hashes: np.ndarray | None, docs: np.ndarray, copies: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """Records dealt to shards; without hashes they are windows known to be repeated."""
    places = places.astype(np.int64)
    columns = [low_bytes(docs, 0, 2), low_bytes(docs, 2, 8), low_bytes(copies, 0, 8), low_bytes(places, 0, 2), low_bytes(places, 2, 8)]
    # The shard holds the hash's highest bits, eight at least.
    shards, packed = by_shard(shard, columns if hashes is None else [low_bytes(hashes, 0, 7), *columns])
    if hashes is None:
        packed.insert(0, pa.nulls(len(shards), pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array(shards.astype(np.int32)), *packed], names=_NAMES)


def _unpacked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, copies and places of packed records."""
    doc_low, doc_high, copy, place_low, place_high = (rows.column(i) for i in range(2, 7))
    return joined([doc_low, doc_high], [2, 6], np.int64), joined([copy], [8], np.int64), joined([place_low, place_high], [2, 6], np.int64)


def _shard_of(docs: np.ndarray, bits: int) -> np.ndarray:
    return (mixed(docs.view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)


def _send(length: int, bits: int):
    """From (doc, copy, text): windows that may be repeated go to their hash's shard, those that are to their document's."""

    def settled(groups: list[tuple]):
        hashes, docs, copies, places = (np.concatenate(c) for c in zip(*groups, strict=True))
        later = in_later_documents(hashes, docs)
        yield _packed((hashes[~later] >> np.uint64(64 - bits)).astype(np.int64), hashes[~later], docs[~later], copies[~later], places[~later])
        yield _packed(_shard_of(docs[later], bits), None, docs[later], copies[later], places[later])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for part in slices(batch, 2):
                bounds, raw = offsets_and_bytes(part.column(2))
                hashes, of, places = find_windows(raw, bounds, length)
                held.append((hashes, part.column(0).to_numpy()[of], part.column(1).to_numpy()[of], places))
                size += len(hashes)
                if size >= GROUP_WINDOWS:
                    yield from settled(held)
                    held, size = [], 0
        if held:
            yield from settled(held)

    return run


def _count(bits: int):
    """Repeated windows, dealt to their document's shard, from windows sorted by the shard of their hash."""

    def run(batches):
        held, size = [], 0
        for rows in shard_by_shard(batches):
            known = rows.filter(rows.column("hash").is_null())
            rows = rows.filter(rows.column("hash").is_valid())
            found = _unpacked(rows)
            later = in_later_documents(joined([rows.column("hash")], [7], np.uint64), found[0])
            held += [_unpacked(known), tuple(c[later] for c in found)]
            size += len(held[-1][0]) + len(held[-2][0])
            if size >= GROUP_WINDOWS:
                docs, copies, places = (np.concatenate(c) for c in zip(*held, strict=True))
                yield _packed(_shard_of(docs, bits), None, docs, copies, places)
                held, size = [], 0
        if held:
            docs, copies, places = (np.concatenate(c) for c in zip(*held, strict=True))
            yield _packed(_shard_of(docs, bits), None, docs, copies, places)

    return run


def _merge(length: int):
    """(doc, copy, spans): each document's repeated windows merged into maximal intervals of words."""

    def run(batches):
        for rows in shard_by_shard(batches):
            docs, copies, places = _unpacked(rows)
            order = np.lexsort((places, copies, docs))
            docs, copies, places = docs[order], copies[order], places[order]
            other = np.concatenate([[True], (docs[1:] != docs[:-1]) | (copies[1:] != copies[:-1])])
            new = other | np.concatenate([[True], places[1:] > places[:-1] + length])
            starts = np.flatnonzero(new)
            spans = pa.StructArray.from_arrays([pa.array(places[starts]), pa.array(places[np.append(starts[1:], len(places)) - 1] + length)], ["start", "end"])
            firsts = np.flatnonzero(other)
            bounds = np.append(np.searchsorted(starts, firsts), len(starts)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(docs[firsts]), pa.array(copies[firsts]), pa.ListArray.from_arrays(bounds, spans)], names=["doc", "copy", "spans"])

    return run


def _cut(batches):
    """(key, n_words, spans, kept) from (key, text, spans)."""
    for batch in batches:
        for part in slices(batch, 1):
            sizes, kept = [], []
            for text, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                words = text.encode("utf-8", "replace").split()
                edges = [0, *(x for s in spans or () for x in (s["start"], s["end"])), len(words)]
                sizes.append(len(words))
                kept.append(b" ".join(w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in words[a:b]).decode() if spans else b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), part.column(2), pa.array(kept, pa.string())], names=["key", "n_words", "spans", "kept"])


def remove_known_passages(documents: DataFrame, key: str, text: str, length: int = 13) -> DataFrame:
    """(key, n_words, spans, kept) for each row of ``documents``.

    Words are runs of characters other than ASCII white space. ``spans`` are the
    maximal intervals of words (from, to before) covered by windows of ``length``
    words that a document with a smaller key holds too; ``kept`` joins the other
    words by single blanks. All windows are judged on the whole texts. Keys are
    integers; a null one comes before all others, a null text has no words, and
    rows of equal keys never count as each other's earlier document.

    Windows are compared by 64-bit hashes.
    """
    bits = shard_bits(documents.sparkSession)
    doc = F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(-(1 << 63)))
    texts = documents.select(F.col(f"`{key}`").alias("key"), doc.alias("doc"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    # Different texts of one key are told apart by their content.
    shared = texts.groupBy("doc").count().where("count > 1").select("doc", F.lit(True).alias("shared"))
    texts = texts.join(sized_broadcast(shared), "doc", "left").withColumn("copy", F.when(F.col("shared"), F.xxhash64("text")).otherwise(F.lit(0).cast("long")))

    windows = texts.select("doc", "copy", "text").mapInArrow(_send(length, bits), _FIELDS)
    repeated = deal(windows).mapInArrow(_count(bits), _FIELDS)
    folder = work_location(documents.sparkSession, "known-passages")
    deal(repeated).mapInArrow(_merge(length), "doc bigint, copy bigint, spans array<struct<start:bigint,end:bigint>>").write.parquet(folder)
    spans = sized_broadcast(documents.sparkSession.read.parquet(folder))
    schema = f"key {dict(texts.dtypes)['key']}, n_words bigint, spans array<struct<start:bigint,end:bigint>>, kept string"
    return texts.join(spans, ["doc", "copy"], "left").select("key", "text", F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans")).mapInArrow(_cut, schema)

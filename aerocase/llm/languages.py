"""Language identification by mixtures of languages.

Each language is a distribution over hashed character n-grams of words. A
document's words are taken as drawn from several languages, whose proportions
expectation-maximisation estimates. Larger language sets must earn their place:
the set with the best likelihood after a penalty for each further language wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocase.llm.arrays import append_columns, offsets_and_bytes, slices

GRAM = 4
BUCKETS = 1 << 17
UNKNOWN = "und"
# Labelled documents of each language that a model is fitted on, at most.
SAMPLE = 4000
ITERATIONS = 12
# Digits, punctuation and control characters separate words; bytes beyond ASCII belong to them.
LETTERS = np.array([c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256)], np.uint8)
MIX = np.uint64(0x9E3779B97F4A7C15)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """n-gram buckets, where each word starts in them, and each word's document.

    An n-gram is a byte of a word with the three bytes before it; blanks before
    each text keep those of its neighbour out.
    """
    lower = pa.array([" " * (GRAM - 1) + t.lower() if t else "" for t in texts.to_pylist()], pa.string())
    bounds, raw = offsets_and_bytes(lower)
    raw = LETTERS[raw]
    code = np.zeros(len(raw), np.uint64)
    for back in range(GRAM - 1, -1, -1):
        code = code * np.uint64(256) + np.concatenate([np.full(back, 32, np.uint8), raw])[: len(raw)]
    inside = np.flatnonzero(raw != 32)
    grams = ((code[inside] * MIX) >> np.uint64(64 - 17)).astype(np.int64)
    starts = np.flatnonzero(raw[inside - 1] == 32)  # every text starts with blanks
    document = np.searchsorted(bounds, inside[starts], "right") - 1
    return grams, starts, document


def _count(languages: list[str]):
    def run(batches):
        index = {name: i for i, name in enumerate(languages)}
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for part in slices(batch, 1):
                grams, starts, document = _words(part.column(1))
                language = np.array([index[x] for x in part.column(0).to_pylist()], np.int64)
                each = np.repeat(language[document], np.diff(np.append(starts, len(grams))))
                counts += np.bincount(each * BUCKETS + grams, minlength=counts.size).reshape(counts.shape)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.ravel()[at])], names=["cell", "n"])

    return run


class LanguageModel:
    """Log-probabilities of n-gram buckets for each language."""

    def __init__(self, languages: list[str], counts: np.ndarray, smoothing: float = 0.1):
        self.languages = languages
        smooth = counts + smoothing
        self.logs = np.log(smooth / smooth.sum(1, keepdims=True)).astype(np.float32).T.copy()

    def mixtures(self, texts: pa.Array) -> np.ndarray:
        """Proportions (documents x languages); rows of zeros for texts without words."""
        shares = np.zeros((len(texts), len(self.languages)))
        grams, starts, document = _words(texts)
        if not len(starts) or not self.languages:
            return shares
        logs = np.add.reduceat(self.logs[grams], starts, axis=0)
        logs -= logs.max(1, keepdims=True)
        known, first = np.unique(document, return_index=True)
        shares[known] = choose_languages(logs.astype(np.float64), first)
        return shares


def _estimate(likely: np.ndarray, first: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mixture proportions by expectation-maximisation, and the log-likelihood under them."""
    sizes = np.diff(np.append(first, len(likely)))
    for _ in range(ITERATIONS):
        weight = likely * np.repeat(share, sizes, axis=0)
        weight /= np.maximum(weight.sum(1, keepdims=True), 1e-300)
        share = np.add.reduceat(weight, first, axis=0) / sizes[:, None]
    mixed = np.einsum("ij,ij->i", likely, np.repeat(share, sizes, axis=0))
    return share, np.add.reduceat(np.log(np.maximum(mixed, 1e-300)), first)


def choose_languages(logs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Proportions of the language set with the best penalised likelihood, for each document.

    ``logs`` holds each word's log-likelihoods, ``first`` each document's first
    word. Sets grow by the next largest proportion; a further language costs half
    the logarithm of the number of words.
    """
    many = logs.shape[1]
    sizes = np.diff(np.append(first, len(logs)))
    likely = np.exp(logs)
    share, best = _estimate(likely, first, np.full((len(first), many), 1 / many))
    alone = np.add.reduceat(logs, first, axis=0)
    top = alone.argmax(1)
    chosen = np.eye(many)[top]
    reached, penalty = alone.max(1), np.log(np.maximum(sizes, 2)) / 2
    # No set is likelier than all languages together, so most documents are settled here.
    for k in range(2, many + 1):
        open_ = np.flatnonzero(best - (k - 1) * penalty > reached)
        if not len(open_):
            break
        rows = np.repeat(np.isin(np.arange(len(first)), open_), sizes)
        starts = np.concatenate([[0], np.cumsum(sizes[open_])[:-1]])
        allowed = np.argsort(np.argsort(-share[open_], axis=1), axis=1) < k
        part, value = _estimate(likely[rows], starts, allowed / k)
        better = value - (k - 1) * penalty[open_] > reached[open_]
        chosen[open_[better]], reached[open_[better]] = part[better], (value - (k - 1) * penalty[open_])[better]
    return chosen


def _hash_below(share: float) -> int:
    """The value that so large a share of 64-bit hashes does not exceed."""
    return min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63))


def fit(labelled: DataFrame, text: str, language: str, order: Column, sample: int = SAMPLE) -> LanguageModel:
    """A model from at most ``sample`` rows of each language, the first by ``order``; rows without a language or text are left out.

    ``order`` is a hash, spread evenly over 64-bit integers, so that a language's
    number of rows tells below which value its first ones lie and only those are
    ranked. Fewer rows than ``sample`` are all taken, whatever their order.
    The n-gram counts that reach the driver have a fixed size for each language.
    """
    rows = labelled.select(F.col(f"`{language}`").alias("language"), F.col(f"`{text}`").alias("text"), order.alias("order")).dropna(subset=["language", "text"])
    many = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if not many:
        return LanguageModel([], np.zeros((0, BUCKETS)))
    languages = sorted(many)
    below = F.create_map(*[x for k, n in many.items() for x in (F.lit(k), F.lit(_hash_below(1.25 * sample / n)).cast("long"))])
    first = F.row_number().over(Window.partitionBy("language").orderBy("order"))
    ranked = rows.select("language", "order").where(F.col("order") <= below[F.col("language")]).withColumn("n", first)
    last = ranked.where(F.col("n") <= sample).groupBy("language").agg(F.max("order").alias("last")).collect()
    limit = F.create_map(*[F.lit(x) for r in last for x in (r["language"], r["last"])])
    chosen = rows.where(F.col("order") <= limit[F.col("language")]).select("language", "text")
    cells = chosen.mapInArrow(_count(languages), "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(languages) * BUCKETS)
    counts[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    return LanguageModel(languages, counts.reshape(len(languages), BUCKETS))


def identify(documents: DataFrame, text: str, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with language, language_share (0 to 1) and languages, the shares of the whole set.

    Columns of these names are replaced. A null text, or one without a letter,
    is ``und`` with share 0; so is every text under a model without languages.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def worker():
        names = shared.value.languages

        def work(texts: pa.Array) -> list[pa.Array]:
            shares = shared.value.mixtures(texts)
            found = [any(map(str.isalpha, t or "")) and bool(names) for t in texts.to_pylist()]
            top = shares.argmax(1) if names else []
            mix = [{n: float(s) for n, s in zip(names, row, strict=True) if s > 0} for row in shares] if names else [{}] * len(texts)
            return [
                pa.array([names[top[i]] if ok else UNKNOWN for i, ok in enumerate(found)], pa.string()),
                pa.array([min(1.0, float(shares[i, top[i]])) if ok else 0.0 for i, ok in enumerate(found)], pa.float64()),
                pa.array([list(m.items()) for m in mix], pa.map_(pa.string(), pa.float64())),
            ]

        return work

    return append_columns(documents, text, "language string, language_share double, languages map<string,double>", worker, keep)

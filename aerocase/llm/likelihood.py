"""Text likelihood under a hierarchical Pitman-Yor model, beside a smoothed word count baseline.

Symbols are the bytes of a text in lower case with single blanks. A context of
the last ``ORDER`` bytes is a restaurant of a Chinese-restaurant process whose
base distribution is the restaurant of the context without its oldest byte, so
contexts share parents. Gibbs sweeps sample how many tables each symbol has in
each restaurant, and predictive probabilities are averaged over the samples.

Contexts that end in the same two bytes form a subtree that no other touches.
Spark deals out the subtrees and each task seats its own; only the restaurants of
one byte and none, at most 65,536 counts, are seated on the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.llm.arrays import LOWER, append_columns, slices
from aerocase.session import work_location

ORDER = 5
DISCOUNT, STRENGTH = 0.7, 1.0
BURN_IN, SAMPLES = 4, 6
EXACT = 48  # customers of a symbol up to which the number of tables is drawn exactly
WORD, GRAM = 0, 1
END = 1  # the key of the token that closes each text
# Words held by every task; counts of rarer ones are joined.
FREQUENT_WORDS = 400_000
# Probabilities of one scoring pass; a larger model is applied in several.
MODEL_ROWS = 6_000_000

_TABLE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xD6E8FEB86659FD93)


class Symbols:
    """The texts of a slice as one run of bytes, each after ``ORDER`` line ends and closed by one."""

    def __init__(self, texts: pa.Array):
        normal = [(t or "").encode("utf-8", "replace").translate(LOWER).split() for t in texts.to_pylist()]
        gap = b"\n" * ORDER
        raw = [gap + b" ".join(words) + b"\n" for words in normal]
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        starts = np.cumsum([0, *map(len, raw)])[:-1]
        self.n_words = np.array([len(words) for words in normal], np.int64)
        counted = np.ones(len(self.raw), bool)
        counted[(starts[:, None] + np.arange(ORDER)).ravel()] = False
        self.at = np.flatnonzero(counted)
        self.first = np.searchsorted(self.at, starts)  # of each text's symbols; none is without

    def grams(self) -> np.ndarray:
        """Each symbol with the bytes before it, the symbol in the lowest byte."""
        code = np.zeros(len(self.raw), np.uint64)
        for back in range(ORDER, -1, -1):
            code <<= np.uint64(8)
            code[back:] |= self.raw[: len(self.raw) - back]
        return code[self.at]

    def words(self) -> np.ndarray:
        """A 64-bit key of each word, in order of the texts."""
        blank = (self.raw == 32) | (self.raw == 10)
        starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
        if not len(starts):
            return np.zeros(0, np.uint64)
        inside = np.flatnonzero(~blank)
        first = np.searchsorted(inside, starts)
        place = np.arange(len(inside)) - np.repeat(first, np.diff(np.append(first, len(inside))))
        powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _BASE))
        key = np.add.reduceat(_TABLE[self.raw[inside]] * powers[place], first)
        key ^= key >> np.uint64(32)
        key *= _FINISH
        return key ^ (key >> np.uint64(29))


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    key, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return key, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)


def _count(batches):
    """(kind, key, n) of words and of symbols with their contexts, summed over the task."""
    held = {WORD: [], GRAM: []}

    def flush(least: int):
        for kind, parts in held.items():
            if sum(len(k) for k, _ in parts) > least:
                key, n = _summed(parts)
                held[kind] = [(key, n)]
                if len(key) > least // 2 or not least:
                    held[kind] = []
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), kind, np.int32)), pa.array(key.view(np.int64)), pa.array(n)], names=["kind", "key", "n"])

    for batch in batches:
        for part in slices(batch, 0):
            symbols = Symbols(part.column(0))
            held[WORD] += [np.unique(symbols.words(), return_counts=True), (np.array([END], np.uint64), np.array([part.num_rows]))]
            held[GRAM].append(np.unique(symbols.grams(), return_counts=True))
            yield from flush(1_500_000)
    yield from flush(0)


def _stirling() -> np.ndarray:
    """Logarithms of generalised Stirling numbers: ways to seat c customers at t tables, weighted."""
    table = np.zeros((EXACT + 1, EXACT + 1))
    table[1, 1] = 1
    for c in range(1, EXACT):
        t = np.arange(1, c + 2)
        table[c + 1, t] = table[c, t - 1] + np.maximum(c - t * DISCOUNT, 0) * table[c, t]
    with np.errstate(divide="ignore"):
        return np.log(table)


def sample_tables(customers: np.ndarray, others: np.ndarray, base: np.ndarray, draw: np.random.Generator, stirling: np.ndarray) -> np.ndarray:
    """Tables of each symbol given its customers, the restaurant's other tables and the parent's probability.

    Exact up to ``EXACT`` customers. Beyond, the later ones are seated in blocks
    that double, each at the rate of new tables at its start.
    """
    tables = np.ones(len(customers), np.int64)
    few = np.minimum(customers, EXACT)
    order = np.argsort(few, kind="stable")
    edges = np.searchsorted(few[order], np.arange(2, EXACT + 2))
    for c, (a, b) in enumerate(zip(edges, edges[1:], strict=False), 2):
        for part in np.split(order[a:b], range(50_000, b - a, 50_000)) if b > a else []:
            opened = np.log(STRENGTH + DISCOUNT * (others[part, None] + np.arange(c))) + np.log(base[part, None])
            weight = np.cumsum(opened, axis=1) + stirling[c, 1 : c + 1]
            total = np.cumsum(np.exp(weight - weight.max(1, keepdims=True)), axis=1)
            tables[part] = 1 + (total < draw.random(len(part))[:, None] * total[:, -1:]).sum(1)
    seated = few.copy()
    while len(more := np.flatnonzero(seated < customers)):
        block = np.minimum(seated[more], customers[more] - seated[more])
        new = (STRENGTH + DISCOUNT * (others[more] + tables[more])) * base[more]
        tables[more] += draw.binomial(block, new / (new + seated[more] - DISCOUNT * tables[more]))
        seated[more] += block
    return tables


class Restaurants:
    """All restaurants of one context length: rows are (context, symbol) keys."""

    def __init__(self, key: np.ndarray):
        self.key = key
        self.context, self.of = np.unique(key >> np.uint64(8), return_inverse=True)
        self.tables = np.ones(len(key), np.int64)
        self.own, self.back = np.zeros(len(key)), np.zeros(len(self.context))

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Probability from a row's own tables, and each restaurant's weight of its parent."""
        total = STRENGTH + np.bincount(self.of, self.customers, len(self.context))
        back = (STRENGTH + DISCOUNT * np.bincount(self.of, self.tables, len(self.context))) / total
        return (self.customers - DISCOUNT * self.tables) / total[self.of], back


def seat(levels: list[Restaurants], up: list[np.ndarray], root: np.ndarray, seed: int) -> list[np.ndarray]:
    """Predictive probability of every row of every level, averaged over Gibbs samples.

    ``levels`` go from the shortest context to the longest, whose customers are
    the counts; ``up`` gives the parent row of each row of the next level, and
    ``root`` the base probability of each row of the first level.
    """
    draw, stirling = np.random.default_rng(seed), _stirling()

    def pass_up():
        for k in range(len(levels) - 1, 0, -1):
            levels[k - 1].customers = np.bincount(up[k - 1], levels[k].tables, len(levels[k - 1].key)).astype(np.int64)

    def predict(shares):
        found = []
        for k, (own, back) in enumerate(shares):
            found.append(own + back[levels[k].of] * (found[-1][up[k - 1]] if k else root))
        return found

    pass_up()
    for sweep in range(BURN_IN + SAMPLES):
        chance = predict([x.shares() for x in levels])
        for k in range(len(levels) - 1, -1, -1):
            x, base = levels[k], chance[k - 1][up[k - 1]] if k else root
            x.tables = np.minimum(x.tables, x.customers)
            for half in (0, 1):  # symbols of one half are seated given the tables of the other
                rows = np.flatnonzero((x.key & np.uint64(1)) == half)
                others = np.bincount(x.of, x.tables, len(x.context))[x.of[rows]] - x.tables[rows]
                x.tables[rows] = sample_tables(x.customers[rows], others, base[rows], draw, stirling)
            if k:
                levels[k - 1].customers = np.bincount(up[k - 1], x.tables, len(levels[k - 1].key)).astype(np.int64)
        if sweep >= BURN_IN:
            for x in levels:
                own, back = x.shares()
                x.own += own / SAMPLES
                x.back += back / SAMPLES
    return predict([(x.own, x.back) for x in levels])


def _root(pairs: list) -> np.ndarray:
    """Probabilities of a byte after a byte, from the number of longer contexts each pair occurs in."""
    if not pairs:
        return np.full((256, 256), 1 / 256)
    pairs = sorted((r["pair"], r["n"]) for r in pairs)
    one = Restaurants(np.array([p for p, _ in pairs], np.uint64))
    one.customers = np.array([n for _, n in pairs], np.int64)
    zero_key, up = np.unique(one.key & np.uint64(255), return_inverse=True)
    zero = Restaurants(zero_key)
    chance = seat([zero, one], [up], np.full(len(zero_key), 1 / 256), 0)
    alone = np.full(256, zero.back[0] / 256)
    alone[zero_key.astype(int)] = chance[0]
    back = np.ones(256)
    back[one.context.astype(int)] = one.back
    found = back[:, None] * alone
    found[(one.key >> np.uint64(8)).astype(int), (one.key & np.uint64(255)).astype(int)] = chance[1]
    return found


def _tag(key: np.ndarray, kind: int) -> np.ndarray:
    """Keys of contexts of different lengths, and of probabilities and parents' weights, told apart."""
    return key | np.uint64(kind << 56)


def _seat_subtrees(root):
    def run(batches):
        rows = [(b.column(0).to_numpy().view(np.uint64), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if not rows:
            return
        key, counts = _summed(rows)
        levels, up = [Restaurants(key)], []
        levels[0].customers = counts
        for k in range(ORDER - 1, 1, -1):
            key, at = np.unique(levels[0].key & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
            levels, up = [Restaurants(key), *levels], [at, *up]
        first = levels[0].key
        chance = seat(levels, up, root.value[(first >> np.uint64(8) & np.uint64(255)).astype(int), (first & np.uint64(255)).astype(int)], int(counts.sum() % (1 << 31)))
        for k, (x, p) in enumerate(zip(levels, chance, strict=True), 2):
            for keys, context, values in ((_tag(x.key, k), x.key >> np.uint64(8), p), (_tag(x.context, 8 + k), x.context, x.back)):
                pair = context & np.uint64(0xFFFF)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(values.astype(np.float32)), pa.array(pair.astype(np.int32))], names=["key", "value", "pair"])

    return run


class Lookup:
    """A hash table of 64-bit keys in arrays, asked for many keys at once; a missing key gives ``missing``."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: float):
        self.bits = max(4, int(len(keys) * 2).bit_length())
        self.keys, self.values = np.zeros(1 << self.bits, np.uint64), np.full(1 << self.bits, missing, values.dtype)
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[left[free]]
            stays = self.keys[slot] == keys[left]
            self.values[slot[stays]] = values[left[stays]]
            left, slot = left[~stays], slot[~stays] + 1 & len(self.keys) - 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _BASE) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slot(keys)
        found = self.keys[slot]
        left = np.flatnonzero((found != keys) & (found != 0))
        while len(left):
            slot[left] = slot[left] + 1 & len(self.keys) - 1
            found = self.keys[slot[left]]
            left = left[(found != keys[left]) & (found != 0)]
        return self.values[slot]


def _log_probability(symbols: Symbols, model: Lookup, root: np.ndarray, blocks: int, block: int) -> np.ndarray:
    """log10 probability of each text, as far as its contexts are in the block."""
    gram = symbols.grams()
    total = np.zeros(len(gram))
    at = np.arange(len(gram)) if blocks == 1 else np.flatnonzero((gram >> np.uint64(8) & np.uint64(0xFFFF)) % np.uint64(blocks) == block)
    weight = np.ones(len(at))
    for k in range(ORDER, 1, -1):
        mask = np.uint64((1 << 8 * (k + 1)) - 1)
        chance = model.get(_tag(gram[at] & mask, k))
        seen = chance > 0
        total[at[seen]] = np.log10(weight[seen] * chance[seen])
        at, weight = at[~seen], weight[~seen]
        back = model.get(_tag((gram[at] & mask) >> np.uint64(8), 8 + k))
        weight *= np.where(back > 0, back, 1)
    last = root[(gram[at] >> np.uint64(8) & np.uint64(255)).astype(int), (gram[at] & np.uint64(255)).astype(int)]
    total[at] = np.log10(weight * last)
    return np.add.reduceat(total, symbols.first)


def _scorer(spark: SparkSession, root, model: DataFrame, blocks: int, block: int, words, base: tuple[int, int]):
    part = model.where(F.col("pair") % blocks == block).select("key", "value").toArrow()
    entries = spark.sparkContext.broadcast((part.column(0).to_numpy().view(np.uint64), part.column(1).to_numpy()))
    rest = base[0] + 0.1 * (base[1] + 1)

    def worker():
        lookup = Lookup(*entries.value, 0)
        known = Lookup(*words.value, 0)

        def work(texts: pa.Array) -> list[pa.Array]:
            symbols = Symbols(texts)
            score = pa.array(_log_probability(symbols, lookup, root.value, blocks, block))
            key = symbols.words()
            ends = np.cumsum(symbols.n_words)
            count = known.get(key)
            logs = np.concatenate([[0], np.cumsum(np.where(count > 0, np.log10((count + 0.1) / rest), 0))])
            seen = np.concatenate([[0], np.cumsum(count > 0)])
            rare = np.flatnonzero(count == 0)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.searchsorted(rare, ends)]).astype(np.int32)), pa.array(key[rare].view(np.int64)))
            return [score, pa.array(symbols.n_words + 1), pa.array(logs[ends] - logs[ends - symbols.n_words]), pa.array(seen[ends] - seen[ends - symbols.n_words]), lists]

        return work

    return worker


def score_texts(documents: DataFrame, key: str, text: str, training: Column) -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) for each row of ``documents``.

    Learns from the rows where ``training`` holds. Scores are log10
    probabilities: ``base_score`` of the words and an end under smoothed counts,
    ``score`` of the text under the Pitman-Yor model. A null text is an empty
    one, which is an end alone. Without training rows all symbols are alike.
    """
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = work_location(spark, "text-counts")
    learned = documents.where(training).select(F.col(f"`{text}`").cast("string").alias("text"))
    learned.mapInArrow(_count, "kind int, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n")).write.parquet(folder)
    counts = spark.read.parquet(folder)

    size = F.floor(F.log2("n")).cast("int")
    by_size = counts.where(F.col("kind") == WORD).groupBy(size.alias("size")).agg(F.count("*").alias("words"), F.sum("n").alias("tokens")).orderBy(F.desc("size")).collect()
    tokens, distinct = sum(r["tokens"] for r in by_size), sum(r["words"] for r in by_size)
    least, held = 1 << 62, 0
    for r in by_size:
        held += r["words"]
        if held > FREQUENT_WORDS:
            break
        least = 1 << r["size"]
    words = counts.where((F.col("kind") == WORD) & (F.col("key") != END)).select("key", "n")
    frequent = words.where(F.col("n") >= least).toArrow()
    frequent = spark.sparkContext.broadcast((frequent.column(0).to_numpy().view(np.uint64), frequent.column(1).to_numpy().astype(np.float64)))
    ends = counts.where((F.col("kind") == WORD) & (F.col("key") == END)).agg(F.sum("n")).first()[0] or 0

    grams = counts.where(F.col("kind") == GRAM).select("key", "n")
    triples = grams.select(F.col("key").bitwiseAND(0xFFFFFF).alias("triple")).distinct()
    root = spark.sparkContext.broadcast(_root(triples.groupBy(F.col("triple").bitwiseAND(0xFFFF).alias("pair")).agg(F.count("*").alias("n")).collect()))
    model_folder = work_location(spark, "pitman-yor")
    subtree = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    grams.repartition(partitions, subtree).mapInArrow(_seat_subtrees(root), "key bigint, value float, pair int").write.parquet(model_folder)
    model = spark.read.parquet(model_folder)
    blocks = max(1, -(-model.count() // MODEL_ROWS))

    added = "score double, n_tokens bigint, base double, known bigint, rare array<bigint>"
    scored = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    for block in range(blocks):
        carried = ["key"] + ["text"] * (block < blocks - 1) + ["sofar"] * (block > 0)
        scored = append_columns(scored.withColumn("_scored", F.col("text")), "_scored", added, _scorer(spark, root, model, blocks, block, frequent, (tokens, distinct)), carried)
        if block:
            scored = scored.withColumn("score", F.col("score") + F.col("sofar")).drop("sofar")
        if block < blocks - 1:
            scored = scored.select("key", "text", F.col("score").alias("sofar"))
    scored_folder = work_location(spark, "text-scores")
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(scored_folder)
    scored = spark.read.parquet(scored_folder)

    smooth = lambda n: F.log10((n + F.lit(0.1)) / F.lit(tokens + 0.1 * (distinct + 1)))
    rare = scored.select("row", F.explode("rare").alias("word")).join(words.where(F.col("n") < least).withColumnRenamed("key", "word"), "word", "left")
    rare = rare.groupBy("row").agg(F.sum(smooth(F.coalesce("n", F.lit(0)))).alias("rare_base"), F.count("n").alias("rare_known"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return scored.join(rare, "row", "left").select(
        "key",
        "n_tokens",
        (F.col("known") + zero("rare_known") + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + zero("rare_base") + smooth(F.lit(ends))).alias("base_score"),
        "score",
    )

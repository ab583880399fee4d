"""Corpus operators against brute-force versions, on small rows that hold odd cases.

All texts, credentials and pages are made up for these tests.
"""

import base64
import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from aerocase.llm import archives, decontaminate, languages, likelihood, line_dedup, packing, quality, repeats, secret_ledger, simhash

WORDS = "the of and river stone under window green seven market long road quiet paper morning".split()
SCHEMA = "doc_id long, text string, lang string, items string, key string, n_words string"


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randint(0, 40)) * (pick.random() < 0.5) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    found = {
        1: base,
        2: base,
        3: base.replace("river", "River", 1) + "\nan ending of its own",
        4: None,
        5: "",
        6: " \n\t ",
        7: "é ß 漢字 😀 " + prose(2, 90) + "\x1c\x85 <|endoftext|>",
        8: prose(3, 6000),
        9: "a" * 3000,
        10: 'password = "Abc123xyz" token:ab, secret=  tok.en/12 AKIA' + "Q7" * 9 + " " + "0af9" * 8,
        11: "one common line of words here\n" + prose(4, 40),
        12: "one common line of word here\none common line of words here\n" + prose(5, 40),
        13: "!!! 12 ...",
    }
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    """With columns whose names clash with those that operators add."""
    return spark.createDataFrame([(k, v, "aa" if k % 2 else None, "x", "y", "z") for k, v in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_secrets_and_ledger(spark, documents, texts, tmp_path):
    ledger = str(tmp_path / "ledger")
    found = {r["path"]: [(s["rule"], s["start"], s["end"]) for s in r["spans"]] for r in secret_ledger.scan_versions(documents, "doc_id", "text", ledger).collect()}
    assert [r for r, _, _ in found.pop(10)] == ["assign", "assign", "access", "hex"]
    assert found.pop(9) == [("hex", 0, 3000)] and not any(found.values())
    scanned = spark.read.parquet(f"{ledger}/findings").count()
    contents = len({v or "" for v in texts.values()})
    assert scanned == len(secret_ledger.RULES) * contents
    secret_ledger.scan_versions(documents, "doc_id", "text", ledger).collect()
    assert spark.read.parquet(f"{ledger}/findings").count() == scanned  # nothing is scanned twice
    newer = (secret_ledger.Rule("hex", 2, "[0-9a-f]{24,}", 0, 24), *secret_ledger.BASE_RULES[:2])
    secret_ledger.scan_versions(documents, "doc_id", "text", ledger, newer).collect()
    assert spark.read.parquet(f"{ledger}/findings").count() == scanned + contents


def test_leaks_match_windows(spark, documents, texts, monkeypatch):
    items = [("a", " ".join(texts[1].split()[5:30])), ("b", "Ending, of ITS own"), ("c", None), (None, "the"), ("d", "..."), ("b", texts[8][:200])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for item, text in items:
        w = word.findall(lowered(text or ""))
        for i in range(max(1, len(w) - 9) if w and item else 0):
            windows[tuple(w[i : i + 10])].add(item)
    for block in (decontaminate.BLOCK_BYTES, 150):  # one automaton, and several in turn
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        rows = {r["doc_id"]: r for r in decontaminate.find_leaks(documents, benchmark).collect()}
        for key, text in texts.items():
            w, hit, found = word.findall(lowered(text or "")), set(), set()
            for n in {len(k) for k in windows}:
                for i in range(len(w) - n + 1):
                    if ids := windows.get(tuple(w[i : i + n])):
                        hit |= set(range(i, i + n))
                        found |= ids
            row = rows[key]
            assert (row["n_words"], [h["word"] for h in row["hits"]], row["items"]) == (len(w), sorted(hit), sorted(found))
            assert all(lowered(text[h["start"] : h["end"]]) == w[h["word"]] for h in row["hits"])


def test_packing_covers_all_tokens(spark, documents, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces, _ = packing.pack(documents, "doc_id", "text", folder)
    rows = sorted(pieces.collect(), key=lambda r: (r["key"], r["start"]))
    at = dict.fromkeys(texts, 0)
    for r in rows:
        ids = np.array(exact.encode(texts[r["key"]] or "", add_special_tokens=False).ids + [1], "<u4")
        assert r["start"] == at[r["key"]] and r["doc_tokens"] == len(ids)
        assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
        at[r["key"]] += r["length"]
    assert sum(at.values()) == sum(len(exact.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts.values())
    fill = collections.Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == fill[r["sequence_id"]]
        fill[r["sequence_id"]] += r["length"]
    assert max(fill.values()) <= 2048


def test_cutting_stock_keeps_to_demand():
    pick = random.Random(3)
    demand = collections.Counter(pick.randint(1, 99) for _ in range(5000))
    plan = packing.cutting_stock(dict(demand), 100)
    used = collections.Counter()
    for pattern, times in plan:
        assert sum(s * c for s, c in pattern.items()) <= 100
        used.update({s: c * times for s, c in pattern.items()})
    assert all(used[s] <= n for s, n in demand.items())
    assert sum(t for _, t in plan) * 100 <= 1.01 * sum(s * c for s, c in used.items())
    assert packing.cutting_stock({}, 100) == []


def test_simhash_groups(documents, texts):
    def fingerprint(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(text or ""))
        h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)) if h else 0

    want = {k: fingerprint(t) for k, t in texts.items()}
    rows = {r["key"]: r for r in simhash.near_duplicates(documents, "doc_id", "text").collect()}
    assert {k: r["fingerprint"] % (1 << 64) for k, r in rows.items()} == want
    assert rows[2]["component"] == 1 and rows[6]["component"] == rows[5]["component"] == rows[4]["component"] == 4


def test_bk_trees_find_all_pairs():
    draw = np.random.default_rng(5)
    prints = np.unique(np.concatenate([draw.integers(0, 1 << 12, 300), draw.integers(0, 1 << 62, 300)]).astype(np.uint64))
    shard = np.sort(draw.integers(0, 3, len(prints)))
    found = {(int(a), int(b)) for x, y in simhash.Forest(shard, prints).search(3) for a, b in zip(x, y, strict=True)}
    n = range(len(prints))
    assert found == {(a, b) for a in n for b in n if a != b and shard[a] == shard[b] and int(prints[a] ^ prints[b]).bit_count() <= 3}


@pytest.mark.parametrize("group_rows", [repeats.GROUP_ROWS, 1])
def test_repeats_match_brute_force(documents, texts, monkeypatch, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    raw = {k: (t or "").encode() for k, t in texts.items()}
    count = collections.Counter(b[i : i + 200] for b in raw.values() for i in range(len(b) - 199))
    rows = {r["key"]: r for r in repeats.cut_repeats(documents, "doc_id", "text").collect()}
    for key, b in raw.items():
        covered = bytearray(len(b))
        for i in range(len(b) - 199):
            if count[b[i : i + 200]] > 1:
                covered[i : i + 200] = b"\1" * 200
        assert rows[key]["kept"] == bytes(x for x, c in zip(b, covered, strict=True) if not c)
        assert sum(s["end"] - s["start"] for s in rows[key]["spans"]) == sum(covered)


@pytest.mark.parametrize("group_rows", [repeats.GROUP_ROWS, 1])
def test_a_document_given_again_repeats_nothing(spark, monkeypatch, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    pick = random.Random(6)
    letters = lambda n: "".join(pick.choices("abcdefghij ", k=n))
    shared = [letters(150) for _ in range(20)]  # too short for a repeat, long enough for equal anchors
    rows = [(k, "".join(x + letters(300) for x in shared)) for k in (1, 2)]
    found = repeats.cut_repeats(spark.createDataFrame([*rows, rows[0]], "doc_id long, text string"), "doc_id", "text").collect()
    assert sorted((r["key"], bytes(r["kept"]).decode()) for r in found) == sorted([*rows, rows[0]])


def test_edit_distance_and_signatures():
    pick = random.Random(2)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    for _ in range(3000):
        a, b = (bytes(pick.choices(b"ab", k=pick.randint(0, 9))) for _ in range(2))
        near = distance(a, b) <= 2
        assert line_dedup.within_edits(a, b) == near
        if near and min(len(a), len(b)) >= 3:
            assert {k for k, _, _ in line_dedup.signatures(a)} & {k for k, _, _ in line_dedup.signatures(b)}


@pytest.mark.parametrize("meeting_rows", [line_dedup.MEETING_ROWS, 1])
def test_repeated_lines_go_once(documents, texts, monkeypatch, meeting_rows):
    monkeypatch.setattr(line_dedup, "MEETING_ROWS", meeting_rows)  # 1: crowded segments are filed again
    rows = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(documents, "doc_id", "text").collect()}
    assert rows[1]["text"] == texts[1] and rows[2]["text"] == "" and rows[3]["text"] == "an ending of its own"
    assert rows[4]["text"] is None and rows[6]["text"] == texts[6]
    assert rows[11]["text"] == texts[11] and rows[12]["n_removed"] == 2


def test_texts_that_share_a_key_lose_their_own_lines_only(spark):
    common = "one common line of words here"
    rows = [(1, common), (2, f"{common}\nthe second text, first line"), (2, f"some other text under this key\n{common}"), (None, f"{common}\nno key")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame([*rows, rows[2]], "doc_id long, text string"), "doc_id", "text")
    left = sorted((r["doc_id"] or 0, r["text"]) for r in found.collect())
    other = (2, "some other text under this key")
    assert left == [(0, f"{common}\nno key"), (1, ""), other, other, (2, "the second text, first line")]


def test_short_lines_go_if_equal(spark):
    rows = [(1, "Read more\n\nfirst\n \u3000\n"), (2, "Read more\n\nRead mores\n \u3000\nRead more\n")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in found.collect()} == {1: (rows[0][1], 0), 2: ("\nRead mores\n \u3000\n", 2)}


def test_languages_are_fitted_on_a_bounded_sample(spark):
    rows = spark.range(3000).select(F.lit("one").alias("lang"), F.concat(F.lit("word"), F.when(F.col("id") < 2900, "a").otherwise("b")).alias("text"), "id")
    order = F.xxhash64("id")
    model = languages.fit(rows, "text", "lang", order, sample=200)
    first = rows.orderBy(order).limit(200).select("text")
    same = languages.fit(first.withColumn("lang", F.lit("one")), "text", "lang", F.lit(0).cast("long"))
    assert (model.logs == same.logs).all()


def test_word_statistics(documents, texts):
    rows = {r["doc_id"]: r for r in quality.judge(documents, "text", os.environ["TOKENIZER_DIR"]).collect()}
    for key, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.defaultdict(list)
        for i in range(len(w) - 4):
            windows[tuple(w[i : i + 5])].append(i)
        again = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
        assert (rows[key]["n_words"], rows[key]["word_chars"], rows[key]["n_repeat_words"]) == (len(w), sum(map(len, w)), len(again))
    assert rows[1]["kept"] and not rows[9]["kept"] and not rows[4]["kept"]


def test_tokens_tell_prose_from_random_characters(spark):
    pick = random.Random(4)
    span = lambda a, b, n: "".join(chr(pick.randint(a, b)) for _ in range(n))
    # Made up for the test: none of these is real data.
    junk = [
        lambda: base64.b64encode(pick.randbytes(57)).decode(),
        lambda: pick.randbytes(32).hex(),
        lambda: span(33, 126, 40),
        lambda: span(97, 122, 12),
        lambda: span(0x430, 0x44F, 9),
        lambda: span(0x4E00, 0x9FA5, 9),
        lambda: span(0xE000, 0xF8FF, 12),
        lambda: span(0x20000, 0x2A6DF, 12),
    ]
    clean = [
        "All human beings are born free and equal in dignity and rights. They are endowed with reason and conscience.",
        "Visi cilvēki piedzimst brīvi un vienlīdzīgi savā pašcieņā un tiesībās. Viņi ir apveltīti ar saprātu un sirdsapziņu.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
        "Барлык кешеләр дә азат һәм үз абруйлары һәм хокуклары ягыннан тиң булып туалар.",
        "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα.",
        "모든 인간은 태어날 때부터 자유로우며 그 존엄과 권리에 있어 동등하다. 인간은 천부적으로 이성과 양심을 부여받았으며",
        "ყველა ადამიანი იბადება თავისუფალი და თანასწორი თავისი ღირსებითა და უფლებებით. მათ მინიჭებული აქვთ გონება და სინდისი",
    ]
    rows = [(i, " ".join(f() for _ in range(60))) for i, f in enumerate(junk)] + [(100 + i, t) for i, t in enumerate(clean)]
    found = quality.judge(spark.createDataFrame(rows, "doc_id long, text string"), "text", os.environ["TOKENIZER_DIR"]).collect()
    assert not any(r["base_failed"] for r in found)
    assert {r["doc_id"] for r in found if r["kept"]} == {100 + i for i in range(len(clean))}


def test_language_mixtures(spark, empty):
    one, two = "abra cadabra banana mazda plaza".split(), "wolkig himmel zimmer und schnee".split()
    pick = random.Random(9)
    make = lambda words, n: " ".join(pick.choice(words) for _ in range(n))
    labelled = spark.createDataFrame([(i, make(one if i % 2 else two, 40), "one" if i % 2 else "two") for i in range(40)], "id long, text string, lang string")
    model = languages.fit(labelled, "text", "lang", F.col("id"))
    odd = spark.createDataFrame([(1, make(one, 30)), (2, make(two, 30).upper()), (3, make(one, 60) + " " + make(two, 30)), (4, None), (5, "12 !")], "id long, text string")
    rows = {r["id"]: r for r in languages.identify(odd, "text", model).collect()}
    assert [rows[i]["language"] for i in range(1, 6)] == ["one", "two", "one", "und", "und"]
    assert rows[1]["language_share"] == 1 and abs(rows[3]["languages"]["two"] - 1 / 3) < 0.02
    nothing = languages.fit(empty, "text", "lang", F.col("doc_id"))
    assert {r["language"] for r in languages.identify(odd, "text", nothing).collect()} == {"und"}


def test_likelihood(documents, texts):
    rows = likelihood.score_texts(documents, "doc_id", "text", F.col("doc_id") != 3).collect()
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", lowered(t or "")), "\n"] for k, t in texts.items()}
    count = collections.Counter(w for k, ws in tokens.items() if k != 3 for w in ws)
    total = sum(count.values())
    for r in rows:
        ws = tokens[r["key"]]
        base = sum(np.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in ws)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(count[w] > 0 for w in ws), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    held_out = next(r for r in rows if r["key"] == 3)
    assert held_out["score"] > held_out["base_score"]


def test_predictions_sum_to_one():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 24, 500).astype(np.uint64) & np.uint64(0x030307))
    long = likelihood.Restaurants(keys)
    long.customers = np.arange(1, len(keys) + 1)
    short_keys, up = np.unique(keys & np.uint64(0xFFFF), return_inverse=True)
    short = likelihood.Restaurants(short_keys)
    chance = likelihood.seat([short, long], [up], np.full(len(short_keys), 1 / 8), 1)
    for level, p in zip((short, long), chance, strict=True):
        unseen = np.ones(len(level.context)) * level.back  # what seen symbols leave to the parent, or add up to less than one
        assert (np.bincount(level.of, level.own) + unseen == pytest.approx(1)) and (p > 0).all()


def test_arc_conversion_round_trip(spark, tmp_path):
    pages = [(b"HTTP/1.1 200 OK\r\nA: 1\r\n\r\n", b"<p>same</p>"), (b"HTTP/1.1 200 OK\r\n\r\n", b"<p>same</p>"), (b"", b"\r\n\r\nWARC/1.1\r\nplain"), (b"HTTP/1.0 404 No\r\n\r\n", b"")]
    block = b"2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
    arc = b"filedesc://a.arc 192.0.2.1 2001 text/plain %d\n%s\n" % (len(block), block)
    for i, (head, body) in enumerate(pages):
        arc += b"http://example.com/a b%d 192.0.2.1 2001020304050%d text/html 200 - - 0 a.arc %d\n%s\n" % (i, i, len(head + body), head + body)
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "part-0").write_bytes(arc)
    archives.convert_arcs(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    rows = {r["uri"][-1]: r for r in archives.read_warcs(spark, str(tmp_path / "warc")).collect()}
    assert [rows[k]["type"] for k in "0123"] == ["response", "revisit", "resource", "response"]
    assert rows["1"]["refers_to"] == rows["0"]["record_id"] and rows["0"]["captured"] == "2001-02-03T04:05:00Z"
    for i, (_, body) in enumerate(pages):
        assert rows[str(i)]["stated_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()


def test_empty_tables(spark, empty, tmp_path):
    benchmark = spark.createDataFrame([], "item_id string, text string")
    tokenizers = os.environ["TOKENIZER_DIR"]
    results = [
        secret_ledger.scan_versions(empty, "doc_id", "text", str(tmp_path)),
        decontaminate.find_leaks(empty, benchmark),
        packing.pack(empty, "doc_id", "text", tokenizers)[0],
        simhash.near_duplicates(empty, "doc_id", "text"),
        repeats.cut_repeats(empty, "doc_id", "text"),
        line_dedup.remove_repeated_lines(empty, "doc_id", "text"),
        quality.judge(empty, "text", tokenizers),
        likelihood.score_texts(empty, "doc_id", "text", F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)

"""Token ids of texts with very long runs of white space, against the vocabulary's own tokenizer. All texts are made up."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerocase.llm import packing, quality
from aerocase.llm.vocabulary import encoder, load_ranks

FOLDER = os.environ["TOKENIZER_DIR"]
# As long as the tokenizer itself can take them.
RUNS = [" " * 40_001, "\n" * 40_001, "\t \r\n" * 6_000, "\xa0" * 12_000, "　\n" * 6_000]


@pytest.mark.parametrize("run", RUNS)
def test_long_runs_keep_their_ids(run):
    exact = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encode = encoder(load_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken")))
    for text in (run, "one " + run, run + "two", "one" + run + "'s" + run + " 3!" + run, run + "\x1cx", run[:9_999] + "x"):
        ids = exact.encode(text, add_special_tokens=False).ids
        assert encode(text) == ids
        assert encode(text, lambda piece: exact.encode(piece, add_special_tokens=False).ids) == ids


def test_runs_beyond_the_tokenizer_are_packed_and_judged(spark):
    """Two million blanks make one token each between the words, two million line breaks half as many."""
    texts = {1: "stone" + " " * 2_000_000 + "river", 2: "stone" + "\n" * 2_000_000 + "river", 3: "stone ☃" + " " * 2_000_000, 4: "plain"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    pieces, _ = packing.pack(rows, "doc_id", "text", FOLDER)
    got = {r["key"]: (r["total"], r["whole"]) for r in pieces.groupBy("key").agg(F.first("doc_tokens").alias("whole"), F.sum("length").alias("total")).collect()}
    assert all(a == b for a, b in got.values())
    short = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    ends = {k: len(short.encode(t.replace(" " * 2_000_000, " ").replace("\n" * 2_000_000, "\n"), add_special_tokens=False).ids) for k, t in texts.items()}
    assert got[1][0] == ends[1] + 2_000_000 and got[3][0] == ends[3] + 2_000_000
    assert got[2][0] == ends[2] + 1_000_001
    judged = {r["doc_id"]: r for r in quality.judge(rows, "text", FOLDER).collect()}
    assert [judged[k]["n_words"] for k in sorted(texts)] == [2, 2, 2, 1]

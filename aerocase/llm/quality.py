"""Quality rules from word statistics and tokenizer fertility.

A public vocabulary spells ordinary prose with few tokens. Text that needs many
tokens for its characters, falls back to single bytes, or uses few different
tokens is seldom prose. What is usual differs between scripts, and within one for
languages with many letters of their own, so each has its own band.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerocase.llm.arrays import append_columns
from aerocase.llm.vocabulary import encoder, load_ranks

SYMBOLS = b"#*$%&|<>"
WINDOW = 5

ADDED = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, "
    "script string, chars_per_token double, byte_share double, token_entropy double"
)


@dataclass(frozen=True)
class Band:
    """What a script's texts keep to: characters per token, share of byte tokens, entropy against the most possible."""

    least_chars: float
    most_chars: float
    most_bytes: float
    least_entropy: float


# Just outside what clean text in the languages of each script measures.
BANDS = {
    "latin": Band(1.69, 8.0, 0.20, 0.35),
    "latin_extended": Band(1.10, 8.0, 0.20, 0.35),
    "greek": Band(1.30, 6.0, 0.20, 0.35),
    "cyrillic": Band(1.35, 8.0, 0.10, 0.35),
    "cyrillic_extended": Band(0.90, 8.0, 0.50, 0.35),
    "armenian": Band(0.65, 6.0, 0.65, 0.35),
    "semitic": Band(0.90, 6.0, 0.30, 0.35),
    "south_asian": Band(0.30, 6.0, 0.93, 0.25),  # with Georgian and Ethiopic, which the vocabulary spells in bytes
    "east_asian": Band(0.60, 6.0, 0.40, 0.25),
    "other": Band(0.40, 6.0, 0.50, 0.25),
}
# First bytes of the UTF-8 sequences of each script's letters.
LEADS = {
    "latin": [*range(65, 91), *range(97, 123), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": [0xD0, 0xD1, 0xD2, 0xD3],
    "armenian": [0xD4, 0xD5, 0xD6],
    "semitic": [*range(0xD7, 0xDC)],
    "south_asian": [0xE0, 0xE1],
    "east_asian": [*range(0xE3, 0xEE)],
    "other": [*range(0xDC, 0xE0), 0xE2, *range(0xEE, 0xF5)],
}
# Those of letters, and of marks, that only some languages of a script have.
EXTENDED = {"latin": [*range(0xC3, 0xCE), 0xE1], "cyrillic": [0xD2, 0xD3]}
EXTENDED_SHARE = 0.05


def _repeated(words: list[bytes]) -> int:
    """Words that lie in a window of five found twice or more."""
    if len(words) <= WINDOW:
        return 0
    ids: dict[bytes, int] = {}
    row = np.array([ids.setdefault(w, len(ids)) for w in words], np.int64)
    if len(ids) == len(words):
        return 0
    window = row[: len(row) - WINDOW + 1]
    for i in range(1, WINDOW):  # windows get dense numbers, word by word, so equal numbers are equal words
        _, window = np.unique(window * len(ids) + row[i : len(row) - WINDOW + 1 + i], return_inverse=True)
    again = np.bincount(window)[window] > 1
    covered = np.zeros(len(row), bool)
    for i in range(WINDOW):
        covered[i : i + len(again)] |= again
    return int(covered.sum())


def _script(raw: bytes) -> str:
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    script = max(LEADS, key=lambda k: counts[LEADS[k]].sum())
    extended = sum(counts[b] for b in EXTENDED.get(script, ())) > EXTENDED_SHARE * counts[LEADS[script]].sum()
    return f"{script}_extended" if extended else script


def _judge(path: str, bands: dict[str, Band]):
    def worker():
        vocabulary = load_ranks(path)
        # Tokens for bytes that are only a part of a character.
        in_parts = np.zeros(vocabulary.n_vocab, bool)
        in_parts[[vocabulary.encode_single_token(bytes([b])) for b in range(128, 256)]] = True
        encode = encoder(vocabulary)

        def one(text: str | None) -> tuple:
            raw = (text or "").encode("utf-8", "replace")
            words = raw.split()
            joined = b"".join(words)
            chars = len(joined.decode())
            lines = [x for x in raw.split(b"\n") if x.strip()]
            repeated = _repeated(words)
            failed = len(words) < 10 or 100 * repeated > 20 * len(words)
            tokens = np.array(encode(text or ""), np.int64)
            script, n = _script(joined), max(1, len(tokens))
            share = np.unique(tokens, return_counts=True)[1] / n
            entropy = float(-(share * np.log2(share)).sum() / np.log2(n)) if n > 1 else 0.0
            per_token, in_bytes = chars / n, float(in_parts[tokens].sum() / n)
            band = bands[script]
            usual = band.least_chars <= per_token <= band.most_chars and in_bytes <= band.most_bytes and entropy >= band.least_entropy
            symbols = len(raw) - len(raw.translate(None, SYMBOLS))
            return len(words), chars, symbols, len(lines) - len(set(lines)), repeated, failed, not failed and usual, script, per_token, in_bytes, entropy

        def work(texts: pa.Array) -> list[pa.Array]:
            kinds = [*[pa.int64()] * 5, pa.bool_(), pa.bool_(), pa.string(), *[pa.float64()] * 3]
            return [pa.array(c, k) for c, k in zip(zip(*map(one, texts.to_pylist()), strict=True), kinds, strict=True)]

        return work

    return worker


def judge(documents: DataFrame, text: str, tokenizers: str, bands: dict[str, Band] = BANDS, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with the columns of ``ADDED``, which replace columns of these names.

    A text fails if it has under ten words, or a fifth of its words lie in
    repeated five-word windows; it is kept if it passes and its tokens are within
    its script's band. A null text has no words. Each row is judged alone.
    """
    return append_columns(documents, text, ADDED, _judge(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"), bands), keep)

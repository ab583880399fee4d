"""Public byte-level BPE vocabularies from their rank files."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import tiktoken

# Unicode's white space, as the split patterns of the vocabularies take it.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The patterns look back from the end of each run of white space, which exhausts their stack on very long ones.
LONG_RUN = re.compile(f"[{WHITE}]{{10000,}}")

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_ranks(path: str) -> tiktoken.Encoding:
    """The vocabulary of a file with one base64 token and its rank on each line; it has no special tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def long_runs_apart(text: str) -> Iterator[tuple[str, bool]]:
    """The text in pieces that give its tokens one after the other; True marks a long run of white space.

    The split patterns leave a run's last character to the word that follows it.
    """
    at = 0
    for run in LONG_RUN.finditer(text):
        end = run.end() - (run.end() < len(text))
        yield text[at : run.start()], False
        yield text[run.start() : end], True
        at = end
    yield text[at:], False


def encoder(vocabulary: tiktoken.Encoding) -> Callable[[str], list[int]]:
    """Token ids of any text, however long its runs of white space."""
    unsplit = None

    def encode(text: str, words: Callable[[str], list[int]] = vocabulary.encode_ordinary) -> list[int]:
        nonlocal unsplit
        if len(text) < 10000 or not LONG_RUN.search(text):
            return words(text)
        if unsplit is None:
            ranks = {vocabulary.decode_single_token_bytes(i): i for i in range(vocabulary.n_vocab)}
            unsplit = tiktoken.Encoding(vocabulary.name, pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        return [i for piece, run in long_runs_apart(text) for i in (unsplit.encode_ordinary(piece) if run else words(piece))]

    return encode

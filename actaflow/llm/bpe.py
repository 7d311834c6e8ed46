"""Exact byte-pair encoding by dynamic programming over prefixes.

For every prefix of a word, its encoding ends in one certain token.  That
token is the only one that (1) is a suffix of the prefix, and (2) may follow
the last token of the prefix before it.  An automaton over the vocabulary
finds all tokens that end at a position, and a pair test decides (2).
Following the stored tokens back from the end of the word gives its ids, in
time linear in its length, without repeated merging.
"""

from __future__ import annotations

import json
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from actaflow.llm.wordcache import WordCache

NEVER = float("inf")
#: Stands for the end-of-word suffix; byte-level vocabularies have no blank.
END = " "
#: Pair tests that a Python worker remembers.
PAIRS = 500_000


class PrefixBpe:
    """Encoder and decoder for a tokenizers BPE file with an end-of-word suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        self.strings = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        marked = {t.removesuffix(suffix) + END * t.endswith(suffix): i for t, i in model["vocab"].items()}
        mark = lambda t: marked[t.removesuffix(suffix) + END * t.endswith(suffix)]
        self.rank, self.parts = {}, {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = mark(left), mark(right)
            self.rank[pair] = rank
            self.parts[mark(left + right)] = pair
        self.automaton = ahocorasick.Automaton()
        for string, i in marked.items():
            if i not in self.parts or self.follows(*self.parts[i], below=self.rank[self.parts[i]]):
                self.automaton.add_word(string, (i, len(string)))
        self.automaton.make_automaton()
        self.may_follow: dict[tuple[int, int], bool] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at an edge of ``token`` while it is merged,
        first to last, each with the rank of the merge that ends it."""
        out = [(token, NEVER)]
        while (pair := self.parts.get(out[-1][0])) is not None:
            out.append((pair[side], self.rank[pair]))
        return out[::-1]

    def follows(self, left: int, right: int, below: float = NEVER) -> bool:
        """Whether merging leaves the border between two tokens alone, as far
        as merges of a rank under ``below`` go."""
        ends, starts = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            across = self.rank.get((a, b), NEVER)
            # Of equal merges, the leftmost goes first.
            if across < below and across < a_until and across <= b_until:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def encode(self, piece: str) -> list[int]:
        """Ids of one pre-token."""
        text, known, done = piece + END, self.may_follow, -1
        last, start = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        for end, (token, size) in self.automaton.iter(text):
            if end == done:
                continue
            if at := end + 1 - size:
                if (before := last[at]) < 0:
                    continue
                if (fits := known.get((before, token))) is None:
                    if len(known) > PAIRS:
                        known.clear()
                    fits = known[before, token] = self.follows(before, token)
                if not fits:
                    continue
            last[end + 1], start[end + 1], done = token, at, end
        ids, end = [], len(text)
        while end:
            ids.append(last[end])
            end = start[end]
        return ids[::-1]

    def decode(self, ids: bytes) -> str:
        """Tokens of the ids joined by blanks, which is what a tokenizer file
        without a decoder gives."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(path: str) -> tuple[PrefixBpe, WordCache]:
    bpe = PrefixBpe(path)
    return bpe, WordCache(path, bpe.encode)


def encode(text: Column, path: str) -> Column:
    """Ids of each whole text as little-endian unsigned 32-bit integers.
    Null counts as empty and gives no ids."""
    return F.pandas_udf(lambda texts: pd.Series([_codec(path)[1].ids(t) for t in texts], dtype=object), "binary")(text)


def decode(ids: Column, path: str) -> Column:
    """Text of each run of ids; null gives null."""
    return F.pandas_udf(lambda rows: pd.Series([None if r is None else _codec(path)[0].decode(r) for r in rows], dtype=object), "string")(ids)

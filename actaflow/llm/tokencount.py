"""Token counts by a two-tier lookup of pre-token lengths.

A byte-level tokenizer encodes each pre-token by itself, so a text has as many
tokens as its pre-tokens have together.  The pre-tokens of all texts are
counted first, and the lengths of the most frequent ones are broadcast as a
small hash table.  The rest are encoded where they occur and remembered by the
Python worker.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache, partial
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actaflow.llm.wordcache import load_tokenizer

#: The split pattern of byte-level tokenizers.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Signs outside the blocks where every Unicode version agrees on letters and
#: numbers; texts with them are split by the tokenizer itself.
UNSURE = regex.compile("[^\\x00-\u0557\u1e00-\u1fff\u2000-\u206f\u20a0-\u20bf\u3000-\u312f\u4e00-\u9fa5\uac00-\ud7a3]")
#: Pre-tokens in the broadcast table; the number only changes the speed.
FREQUENT = 30_000
#: Pre-tokens that a Python worker remembers, or counts before it hands the counts on.
REMEMBERED = 500_000


class Lengths:
    """Token counts of pre-tokens, remembered up to a bound."""

    def __init__(self, path: str):
        self.tokenizer, self.known = load_tokenizer(path), {}
        special = sorted(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def split(self, text: str) -> list[str]:
        if text.isascii() or not UNSURE.search(text):
            return PRE_TOKEN.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def pre_tokens(self, text: str) -> tuple[list[str], int]:
        """All pre-tokens, and the number of special tokens."""
        if self.special and (parts := self.special.split(text))[1:]:
            return list(chain.from_iterable(map(self.split, parts))), len(parts) - 1
        return self.split(text), 0

    def of(self, pieces: list[str]) -> dict[str, int]:
        """The length of each piece."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        self.known.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return {p: self.known[p] for p in pieces}

    def count(self, text: str | None, frequent: dict[str, int]) -> int:
        """Tokens of the whole text; null counts as empty."""
        pieces, total = self.pre_tokens(text or "")
        counts, rare = Counter(pieces), []
        for piece, n in counts.items():
            if (size := frequent.get(piece)) is None:
                rare.append(piece)
            else:
                total += n * size
        if rare:
            total += sum(counts[p] * size for p, size in self.of(rare).items())
        return total


@lru_cache(maxsize=4)
def _lengths(path: str) -> Lengths:
    return Lengths(path)


def _occurrences(batches, path: str):
    """How often each pre-token occurs, in parts that fit into memory."""
    counts, found = Counter(), lambda: pd.DataFrame({"piece": list(counts), "n": list(counts.values())})
    for text in chain.from_iterable(batch["text"].dropna() for batch in batches):
        counts.update(_lengths(path).pre_tokens(text)[0])
        if len(counts) > REMEMBERED:
            yield found()
            counts.clear()
    if counts:
        yield found()


def frequent_lengths(texts: DataFrame, path: str, limit: int = FREQUENT) -> dict[str, int]:
    """Token counts of the pre-tokens that occur most often in the column
    ``text`` of all rows."""
    counts = texts.mapInPandas(partial(_occurrences, path=path), "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return _lengths(path).of([r.piece for r in counts.orderBy(F.desc("n"), "piece").limit(limit).collect()])


def token_counts(docs: DataFrame, path: str, text_col: str = "text") -> Column:
    """Column with the number of tokens of each text of ``docs``, as the
    tokenizers library gives it without added special tokens.  Special strings
    inside a text count as one token each; a null or empty text has none."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs.select(F.col(text_col).alias("text")), path))
    return F.pandas_udf(lambda texts: pd.Series([_lengths(path).count(t, frequent.value) for t in texts], dtype="int64"),
                        "long")(F.col(text_col))

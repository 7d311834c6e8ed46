"""Token ids of texts, looked up piece by piece in a bounded cache.

For tokenizers that drop white space, the ids of a text are those of its words
one after another, and of their pre-tokens.  Most have been seen before, so an
encoder mostly joins ready byte strings.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Words, and pre-tokens, that a Python worker remembers; about 150 MB.
REMEMBERED = 400_000
#: Control signs that str.split takes for white space and tokenizers don't.
_CONTROL = re.compile("[\x1c-\x1f]")
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default $TOKENIZER_DIR.
    Every machine of the cluster must have it there."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a tokenizers file, loaded once a worker, without
    truncation, padding or threads beside Spark's own tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
#: A word of Latin letters, then marks; most words are of this kind.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
#: How byte-level vocabularies write each byte: visible signs as themselves,
#: the others as letters from U+0100 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = sorted(set(range(256)) - set(_VISIBLE))
_LETTERS = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}


#: Signs outside Latin-1 and common dashes and quotes.  Normal forms leave texts
#: without them as they are, and lower case is what Python gives.
_UNUSUAL = re.compile("[^\x00-\xff\u2010-\u2027]")
#: The letters, numbers and white space among the other signs, in lower case.
_KINDS = {r"\p{L}": "a-zªµºß-öø-ÿ", r"\p{N}": "0-9²³¹¼½¾", r"\s": "\t-\r \x85\xa0"}


class Recent(dict):
    """Results of ``make`` for the keys looked up lately: at least the last
    ``size`` different ones, at most twice as many."""

    def __init__(self, make: Callable[[str], bytes], size: int):
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.size:
            self.older = self.copy()
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value


class WordCache:
    """Encodes texts for a tokenizers file that drops white space.

    Usual texts are split into pre-tokens by the file's own pattern.  Others
    go word by word: a word is split into pre-tokens as the file says, for plain words by a
    shorter way to the same end; ``encode_piece`` gives the ids of a pre-token.
    """

    def __init__(self, path: str, encode_piece: Callable[[str], list[int]]):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        tokenizer = load_tokenizer(path)
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        # For ASCII words, lower case and the split pattern are all that matters.
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.ascii_pieces = regex.compile(pattern).findall
        for kind, signs in _KINDS.items():
            pattern = pattern.replace(kind, signs)
        self.usual_pieces = re.compile(pattern).findall
        self.special = {t["content"]: _bytes([t["id"]]) for t in spec["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.encode_piece = encode_piece
        # Plain dicts of strings and bytes cost the garbage collector no time.
        self.pieces: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.recent = Recent(self.usual, REMEMBERED)
        #: The different words of the last batch and their ids.
        self.last = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        # One class of signs is quicker to search for than special tokens.
        self.maybe_unusual = re.compile(f"{_UNUSUAL.pattern}|[{re.escape(''.join(t[0] for t in self.special))}]")

    def piece(self, piece: str) -> bytes:
        """Ids of a pre-token."""
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) >= REMEMBERED:
                self.pieces.clear()
            ids = self.pieces[piece] = _bytes(self.encode_piece(piece))
        return ids

    def word(self, word: str) -> bytes:
        """Ids of a run of text without white space."""
        if plain := _PLAIN.fullmatch(word):
            letters, marks = plain.groups()
            piece = letters.lower()
            ids = self.piece(piece if piece.isascii() else piece.encode().decode("latin-1").translate(_LETTERS))
            return ids + self.piece(marks) if marks else ids
        if word.isascii() and not self.at_special.search(word) and word.isprintable():
            return b"".join(map(self.piece, self.ascii_pieces(word.lower())))
        return b"".join(self.special[part] if part in self.special else
                        b"".join(self.piece(piece) for piece, _ in self.split(self.normalize(part)))
                        for part in self.at_special.split(word) if part)

    def usual(self, piece: str) -> bytes:
        """Ids of a pre-token of a usual text."""
        plain = piece.isascii() and piece.isprintable()
        return _bytes(self.encode_piece(piece if plain else piece.encode().decode("latin-1").translate(_LETTERS)))

    def ids(self, text: str | None) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers;
        null counts as empty."""
        if not text:
            return b""
        if not _UNUSUAL.search(text) and not any(special in text for special in self.special):
            words, encode = self.usual_pieces(text.lower()), self.usual
        else:
            words, encode = [w for w in _SPACE.split(text) if w] if _CONTROL.search(text) else text.split(), self.word
        found = list(map(self.known.get, words))
        if None in found:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = self.known[words[i]] = self.known.get(words[i]) or encode(words[i])
        return b"".join(found)

    def many(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has.

        No pre-token or special token holds ASCII white space, so texts are cut
        there, and each different word is encoded once, or not at all if the last
        batch had it.
        """
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_string())
        seen = pc.index_in(distinct, self.last[0])
        unusual, pieces, known = self.maybe_unusual.search, self.usual_pieces, self.recent.__getitem__
        new = [self.ids(word) if unusual(word) else b"".join(map(known, pieces(word.lower())))
               for word in distinct.filter(seen.is_null()).to_numpy(zero_copy_only=False)]
        found = pc.replace_with_mask(self.last[1].take(seen), seen.is_null(), pa.array(new, pa.large_binary()))
        self.last = distinct, found
        # Taking a binary array's values puts their bytes side by side.
        _, offsets, data = found.take(coded.indices).buffers()
        ends = np.frombuffer(offsets, np.int64, len(coded) + 1) // 4
        last = np.cumsum(pc.list_value_length(words).fill_null(0).to_numpy(zero_copy_only=False))
        ids = np.frombuffer(data, "<u4", ends[-1]) if ends[-1] else np.empty(0, "<u4")
        return ids, np.diff(ends[last], prepend=0)


def _bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=4)
def library_encoder(path: str) -> WordCache:
    """Encoder that gives new pre-tokens to the tokenizers library."""
    tokenize = load_tokenizer(path).model.tokenize
    return WordCache(path, lambda piece: [t.id for t in tokenize(piece)])

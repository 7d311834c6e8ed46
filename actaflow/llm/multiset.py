"""Fingerprints of texts as multisets of paragraphs.

Every paragraph is hashed to a wide vector of bits, and a text's fingerprint
is the sum of its paragraphs' vectors, each lane modulo 2^30.  The order of
paragraphs does not matter, and a paragraph can be added to or taken from a
fingerprint without the text.  Read as sums of +1 and -1, two fingerprints
also tell how many paragraphs their texts share.

Two lanes of 30 bits lie in each long, with a spare bit above each lane for
carries, so adding longs adds both lanes at once and never overflows.  No text
that fits in a row has so many paragraphs that a lane starts again at zero.  All
of it is plain SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bits of a lane with its spare bit; as many longs hold the lanes of a hash.
WIDTH = 31
ONES = 1 << WIDTH | 1
SPARE = (1 << WIDTH - 1) * ONES
SUMS = SPARE - ONES
#: 64-bit hashes of a paragraph; each gives 62 lanes.
HASHES = 2
#: A new line ends a paragraph.  Long ones are also cut after each sentence,
#: so that an edit changes only a small part of the sum.
BORDER = r"\n|(?<=[.!?])\s"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time for each row,
    however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, border: str = BORDER) -> Column:
    """Array of longs: the lanes' sums, then the number of paragraphs.

    Blank paragraphs do not count.  Null and empty texts give zeros.
    """
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), border), lambda x: F.trim(x) != "")

    def sums(hashes: Column) -> Column:
        return F.array(*[F.aggregate(hashes, F.lit(0).cast("long"), lambda total, x: (
            total + F.shiftrightunsigned(x, i).bitwiseAND(F.lit(ONES))).bitwiseAND(F.lit(SUMS))) for i in range(WIDTH)])

    # The seed comes first, so that each hash reads the paragraph anew.
    def lanes(found: Column) -> Column:
        return F.concat(*[once(F.transform(found, lambda x: F.xxhash64(F.lit(seed), x)), sums) for seed in range(HASHES)],
                        F.array(F.size(found).cast("long")))

    return once(parts, lanes)


def _each(fp: Column, other: Column, lanes: Callable[[Column, Column], Column], count: Callable[[Column, Column], Column]) -> Column:
    """``lanes`` of every two longs with sums, ``count`` of the two numbers of paragraphs."""
    placed = F.transform(fp, lambda x, i: F.struct(x.alias("x"), i.alias("i")))
    return F.zip_with(placed, other, lambda a, b: F.when(a["i"] < WIDTH * HASHES, lanes(a["x"], b)).otherwise(count(a["x"], b)))


def insert(fp: Column, other: Column) -> Column:
    """Fingerprint of two texts' paragraphs together."""
    return _each(fp, other, lambda a, b: (a + b).bitwiseAND(F.lit(SUMS)), lambda a, b: a + b)


def delete(fp: Column, part: Column) -> Column:
    """Fingerprint after the paragraphs of ``part`` are taken out of ``fp``."""
    return _each(fp, part, lambda a, b: (a.bitwiseOR(F.lit(SPARE)) - b).bitwiseAND(F.lit(SUMS)), lambda a, b: a - b)


def as_text(fp: Column) -> Column:
    """Fingerprint as hexadecimal digits, 16 for each long."""
    return F.array_join(F.transform(fp, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def _squares(lanes: Column, count: Column) -> Column:
    """Sum of the squares of the lanes read as sums of +1 and -1.

    A lane is known modulo 2^30, so such a sum is known modulo 2^31.  It is the
    value nearest zero, as no text has 2^30 paragraphs.
    """
    half, whole = 1 << WIDTH - 1, (1 << WIDTH) - 1

    def square(x: Column, i: int) -> Column:
        lane = F.shiftrightunsigned(x, WIDTH * i).bitwiseAND(F.lit(half - 1))
        return F.pow((2 * lane - count + half).bitwiseAND(F.lit(whole)) - half, F.lit(2))

    return F.aggregate(lanes, F.lit(0.0), lambda total, x: total + square(x, 0) + square(x, 1))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of paragraphs in common, from 0 to 1; equal
    fingerprints give exactly 1.

    The squared distance of two such sums grows with the number of paragraphs
    that only one text has.  124 lanes estimate it to about an eighth.
    """
    lanes = WIDTH * HASHES
    count = lambda fp: fp[lanes]
    apart = _squares(F.slice(delete(a, b), 1, lanes), count(a) - count(b))
    size = _squares(F.slice(a, 1, lanes), count(a)) + _squares(F.slice(b, 1, lanes), count(b))
    return F.when(size == 0, 1.0).otherwise(F.greatest(F.lit(0.0), 1 - apart / size))

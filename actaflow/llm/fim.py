"""Fill-in-the-middle form of training texts.

Two random places cut a text into prefix, middle and suffix, which are put in
another order behind marker words, so that a model learns to write the middle
from what stands on both sides.  Cuts fall between words, never inside one.

Words are found eight bytes at a time: the UTF-8 bytes are read as 64-bit
numbers, arithmetic marks the last byte of every word in all eight at once, and
counting marks leads to the number, and in it to the byte, where a cut falls.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _each(byte: int) -> np.uint64:
    """A number with ``byte`` in all eight places."""
    return np.uint64(int.from_bytes(bytes([byte]) * 8, "little"))


HIGH, LOW, SPACES = _each(0x80), _each(0x7F), _each(0x20)
ONE, BYTE, SEVEN_BYTES = np.uint64(1), np.uint64(8), np.uint64(56)


def word_ends(text: bytes) -> np.ndarray:
    """64-bit numbers whose high bits mark the last byte of every unit.

    A unit is a word with the ASCII white space before it; white space that
    ends the text is one as well.
    """
    size = len(text)
    if not size:
        return np.zeros(0, np.uint64)
    # Blanks fill the last number up, so that the last word ends before them.
    words = np.frombuffer(text + b" " * (-size % 8), "<u8")
    low = words & LOW
    # Adding moves the high bit of each byte: set from 9 on, and from 14 on.
    control = (low + _each(0x80 - 9)) & ~(low + _each(0x80 - 14))
    space = (control | ~((low ^ SPACES) + LOW)) & ~words & HIGH
    after = np.append(space[1:], HIGH) << SEVEN_BYTES
    ends = ~space & (space >> BYTE | after) & HIGH
    ends[-1] |= np.uint64(0x80) << np.uint64((size - 1) % 8 * 8)
    return ends


def cut_bytes(text: bytes, *draws: int) -> tuple[int, ...]:
    """The number of units in ``text``; then for each of ``draws``, from small
    to large, the bytes up to the end of as many units as its remainder by that
    number plus one."""
    ends = word_ends(text)
    upto = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
    n = int(upto[-1]) if len(upto) else 0
    cuts = []
    for units in sorted(draw % (n + 1) for draw in draws):
        if not units:
            cuts.append(0)
            continue
        at = int(np.searchsorted(upto, units))
        marks = int(ends[at])
        for _ in range(units - (int(upto[at - 1]) if at else 0) - 1):
            marks &= marks - 1  # take the lowest mark away
        cuts.append(at * 8 + (marks & -marks).bit_length() // 8)
    return n, *cuts


def _cuts(text: str, one: str, two: str) -> Column:
    """Column ``(n, first, second)`` of ``cut_bytes`` with two draws."""
    @F.pandas_udf("n long, first long, second long")
    def cuts(texts: pd.Series, ones: pd.Series, twos: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_bytes(*row) for row in zip(texts, ones, twos)], columns=["n", "first", "second"])

    return cuts(F.col(text).cast("binary"), one, two)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, rate: int = 50,
                   suffix_first: int = 80) -> DataFrame:
    """``(id, n, form, prefix, middle, suffix, output)`` for each row of ``docs``.

    ``n`` counts units (see :func:`word_ends`).  ``rate`` per cent of the texts
    are cut; of these, ``suffix_first`` per cent have the form ``spm``, with the
    suffix before the prefix, and the others ``psm``.  The rest are ``plain``,
    with null parts, as are empty texts and those that hold a marker.  All
    choices follow from ``seed`` and the id, so a row gives the same on every
    run; rows without an id share one choice.  Null texts count as empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), *[draw(i).alias(f"h{i}") for i in range(4)])
    rows = rows.withColumn("cut", _cuts("text", "h0", "h1"))
    text = F.col("text")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (F.col("h2") % 100 >= rate), "plain")
            .when(F.col("h3") % 100 < suffix_first, "spm").otherwise("psm"))

    def part(start: Column, end: Column) -> Column:
        piece = F.substring(text.cast("binary"), (start + 1).cast("int"), (end - start).cast("int")).cast("string")
        return F.when(F.col("form") != "plain", piece)

    first, second = F.col("cut.first"), F.col("cut.second")
    rows = rows.withColumn("form", form)
    parts = rows.select("id", "cut.n", "form", "text", part(F.lit(0), first).alias("prefix"), part(first, second).alias("middle"),
                        part(second, F.octet_length("text")).alias("suffix"))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
              .otherwise(F.concat(F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle")))
    return parts.select(F.col("id").alias(id_col), "n", "form", "prefix", "middle", "suffix", output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    part = F.split(output, "<[PSM]>")
    return (F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2]))
            .otherwise(F.concat(part[2], part[3], part[1])))

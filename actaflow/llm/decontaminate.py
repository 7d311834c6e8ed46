"""Search of texts for passages of benchmark items.

A window as long as an item slides over each text.  Windows and items get
SimHash fingerprints of their word shingles.  A fingerprint is cut into eight
blocks; two of them at most 23 bits apart have a block that differs in two bits
at most.  Looking up every block of a window among the items' blocks and their
neighbours by one and two bits therefore finds every item within 23 bits.  The
exact similarity of the shingles, each weighted by how often it occurs, decides.

Only windows that share enough shingles with the items of their size can be
similar enough, and only these get a fingerprint.  All of it is plain DataFrame
operations.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actaflow.llm.multiset import once
from actaflow.sources.tables import materialize

BLOCKS, BITS, FLIPPED = 8, 8, 2
#: Largest distance that the blocks find for certain.  Windows at similarity 0.8
#: differ in about 10 bits, and hardly ever in more than 20.
RADIUS = (FLIPPED + 1) * BLOCKS - 1
#: Shingles of the items, and hashes of texts that share one, that may be
#: broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def shingles(text: Column, words: int) -> Column:
    """Hashes of every ``words`` words in a row; words are runs of letters and
    digits, in lower case.  A text with fewer words has none."""
    def rolled(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - words),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(words)]))

    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return once(F.transform(found, lambda w: F.xxhash64(w)),
                lambda hashes: F.when(F.size(hashes) >= words, rolled(hashes)).otherwise(F.array().cast("array<bigint>")))


def simhash(hashes: Column) -> Column:
    """64-bit fingerprint: a bit is 1 if it is in over half of the hashes.

    Several bits are counted at a time, in lanes of one long.  Four lanes of 16
    bits hold the counts of up to 65,535 hashes, and two lanes those of more.
    """
    zero = F.lit(0).cast("long")

    def counted(lanes: int) -> Column:
        width = 64 // lanes
        ones = sum(1 << width * lane for lane in range(lanes))

        def bits(i: Column) -> Column:
            total = F.aggregate(hashes, zero, lambda total, h: total + F.call_function("shiftrightunsigned", h, i).bitwiseAND(F.lit(ones)))
            most = lambda total, lane: F.shiftrightunsigned(total, width * lane).bitwiseAND(F.lit((1 << width) - 1)) * 2 > F.size(hashes)
            return once(total, lambda total: F.call_function("shiftleft", sum(
                (F.when(most(total, lane), F.lit(1 << width * lane).cast("long")).otherwise(zero) for lane in range(lanes)), zero), i))

        return F.aggregate(F.sequence(F.lit(0), F.lit(width - 1)), zero, lambda out, i: out.bitwiseOR(bits(i)))

    return F.when(F.size(hashes) < 1 << 16, counted(4)).otherwise(counted(2))


def _blocks(fp: Column) -> Column:
    return F.array(*[F.shiftrightunsigned(fp, BITS * i).bitwiseAND(F.lit((1 << BITS) - 1)) for i in range(BLOCKS)])


def numbered(hashes: Column) -> Column:
    """Hashes that differ for the first, second and later copies of an entry, so
    that the intersection of two such sets counts copies as often as both have
    them.  For arrays with at least one entry."""
    def number(ordered: Column) -> Column:
        first = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda i: (i == 0) | (F.get(ordered, i) != F.get(ordered, i - 1)))
        copies = once(first, lambda first: F.flatten(F.transform(first, lambda at, i: F.sequence(
            F.lit(0), F.coalesce(F.get(first, i + 1), F.size(ordered)) - at - 1))))
        return F.zip_with(ordered, copies, lambda h, n: F.xxhash64(h, n))

    return once(F.sort_array(hashes), number)


def leaks(docs: DataFrame, items: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id",
          item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(id, item, similarity, start)``: the best window of each text for each
    benchmark item that it holds; ``start`` is the window's first word.

    The similarity is that of the two multisets of shingles: the sum of the
    smaller counts over the sum of the larger ones.  A text shorter than an
    item is one window.  Items with fewer than ``words`` words are too short to
    tell a copy from chance and match nothing.  Null texts count as empty.
    Rows that share an id are searched one by one and reported together.
    """
    # Items may share an id, so each gets a number.
    bench = materialize(items.select(F.col(item_col).alias("item"), shingles(F.col(text_col), words).alias("shingles"))
                        .where(F.size("shingles") > 0)
                        .select(F.monotonically_increasing_id().alias("number"), "item", F.size("shingles").alias("size"),
                                F.array_distinct("shingles").alias("distinct"), numbered(F.col("shingles")).alias("wanted"),
                                simhash(F.col("shingles")).alias("item_fp")), "benchmark")
    known = bench.select("size", F.explode("distinct").alias("shingle")).distinct()
    flips = [0, *(sum(1 << b for b in some) for n in range(1, FLIPPED + 1) for some in combinations(range(BITS), n))]
    keys = (bench.select("number", "size", "item_fp", F.posexplode(_blocks(F.col("item_fp"))).alias("block", "bits"))
            .select("number", "size", "item_fp", "block", F.explode(F.transform(F.lit(flips).cast("array<long>"), lambda x: x.bitwiseXOR(F.col("bits")))).alias("bits")))
    if known.count() <= BROADCAST_ROWS and bench.count() * BLOCKS * len(flips) <= BROADCAST_ROWS:
        keys, known, bench = F.broadcast(keys), F.broadcast(known), F.broadcast(bench)

    def least_shared(length: Column) -> Column:
        """Shingles that a window of ``length`` must share with an item; the
        small number keeps rounding from asking for one too many."""
        return F.greatest(F.lit(1), F.ceil((F.col("size") + length) * (similarity / (1 + similarity)) - 1e-6).cast("int"))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    row = F.xxhash64("id", "text").alias("row")
    # The outer form of explode, because Spark would guard the plain one with a
    # filter that computes the array a second time.
    hits = (texts.select(row, shingles(F.col("text"), words).alias("shingles"))
            .select("row", F.size("shingles").alias("length"), F.posexplode_outer("shingles").alias("at", "shingle"))
            .join(known, "shingle"))
    # Every start of a window that holds enough of the places in ``at``: from
    # each place on, as many as needed must end inside the window.
    width = F.least("size", "length")

    def around(i: Column) -> Column:
        low = F.greatest(F.lit(0), F.get("at", i + F.col("needed") - 1) - width + 1)
        high = F.least(F.col("length") - width, F.get("at", i))
        return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))

    starts = (hits.groupBy("row", "size", "length").agg(F.sort_array(F.collect_set("at")).alias("at"))
              .withColumn("needed", least_shared(width)).where(F.size("at") >= F.col("needed"))
              .select("row", "size", F.array_distinct(F.flatten(F.transform(
                  F.sequence(F.lit(0), F.size("at") - F.col("needed")), around))).alias("starts")))
    starts = materialize(starts.where(F.size("starts") > 0), "benchmark-hits")

    # Texts without such a window are left out before the join shuffles them.
    found, rows = texts.select("id", "text", row), starts.select("row").distinct()
    if rows.count() <= BROADCAST_ROWS:
        found = found.join(F.broadcast(rows), "row", "left_semi")
    windows = (found.join(starts, "row")
               .select("id", "size", "starts", shingles(F.col("text"), words).alias("shingles"))
               .select("id", "size", F.explode_outer(F.transform("starts", lambda s: F.struct(
                   s.alias("start"), F.slice("shingles", s + 1, F.col("size")).alias("shingles")))).alias("window"))
               .select("id", "size", "window.start", "window.shingles", simhash(F.col("window.shingles")).alias("fp")))
    # Fingerprints may meet in several blocks; the first one counts.
    apart = F.col("fp").bitwiseXOR(F.col("item_fp"))
    first = F.array_position(F.transform(_blocks(apart), lambda x: F.bit_count(x) <= FLIPPED), True) - 1
    near = (windows.select("*", F.posexplode(_blocks(F.col("fp"))).alias("block", "bits")).join(keys, ["size", "block", "bits"])
            .where((F.bit_count(apart) <= RADIUS) & (first == F.col("block"))).join(bench.select("number", "item", "wanted"), "number"))
    shared = F.size(F.array_intersect(numbered(F.col("shingles")), "wanted"))
    scored = (near.select("id", "item", "start", "size", F.size("shingles").alias("own"), shared.alias("shared"))
              .select("id", "item", "start", (F.col("shared") / (F.col("size") + F.col("own") - F.col("shared"))).alias("similarity")))
    return (scored.where(F.col("similarity") >= similarity).groupBy("id", "item")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.similarity", (-F.col("best.back")).alias("start")))

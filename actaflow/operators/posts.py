"""From bulletin text to short posts.

A bulletin (digest) is plain text: a title paragraph, ``*heading*`` blocks
whose paragraphs are headlines (icon, act, link), a footer and often a last
line of spare icons.  Bulletins of section 1 are written by hand from a
skeleton, so the posts are derived from the text itself rather than from
structured items.  Two generators (topics, then headlines) and a window per
digest do the work; every digest is handled inside one task and no step
gathers more than one digest's posts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actaflow.functions import rules as R
from actaflow.functions.text import py_strip, weighted_length

PARAGRAPH = "\n\n"


def lf_body(col: Column) -> Column:
    """CRLF line breaks read as LF."""
    return F.replace(col, F.lit("\r\n"), F.lit("\n"))


def strip_trailer(col: Column) -> Column:
    """Drop the last paragraph when it is a single line (spare icons); one
    final newline after it is kept."""
    return F.regexp_replace(col, "(?d)\n\n.*?$", "")


def title_of(col: Column) -> Column:
    """First paragraph, stripped."""
    return py_strip(F.get(F.split(col, PARAGRAPH, -1), 0))


def title_tag(title: Column, tags=R.TITLE_TAGS) -> Column:
    """Tag of the first known title phrase found (case-sensitive), else null."""
    expr = None
    for phrase, tag in tags:
        cond = F.instr(title, phrase) > 0
        expr = F.when(cond, F.lit(tag)) if expr is None else expr.when(cond, F.lit(tag))
    return expr


def extra_tag(title: Column, marker: str = R.EXTRA_MARKER, tag: str = R.EXTRA_TAG) -> Column:
    return F.when(F.instr(title, marker) > 0, F.lit(tag)).otherwise(F.lit(""))


def tag_titles(digests: DataFrame, body: str = "body") -> DataFrame:
    """Title, title tag, extra-edition tag and an error for unknown titles."""
    t = title_of(F.col(body))
    tag = title_tag(t)
    return digests.select("digest_id", t.alias("title"), tag.alias("title_tag"), extra_tag(t).alias("extra_tag"),
                          F.when(tag.isNull(), F.lit("unknown title")).alias("error"))


def after_title(col: Column) -> Column:
    """Everything after the first paragraph break ('' when there is none)."""
    pos = F.instr(col, PARAGRAPH)
    return F.when(pos > 0, col.substr(pos + F.lit(2), F.lit(2147483647))).otherwise(F.lit(""))


def split_topics(digests: DataFrame, text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per heading block: the text after the title split at every
    newline followed by '*' (the pair removed); topic_pos from 0."""
    topics = F.split(after_title(F.col(text)), r"\n\*", -1)
    return digests.select("digest_id", *keep, F.posexplode(topics).alias("topic_pos", "topic")).withColumn(
        "topic_pos", F.col("topic_pos").cast("int"))


def split_headlines(topics: DataFrame, marker: str = R.FOOTER_MARKER, keep: Sequence[str] = ()) -> DataFrame:
    """Heading and one row per headline of each topic.

    Paragraph 0, once stripped, is a heading when its first '*' after the
    first character is its last character; otherwise every paragraph is a
    headline.  A last headline holding the footer marker is dropped.
    """
    pieces = F.split(F.col("topic"), PARAGRAPH, -1)
    p0 = py_strip(F.get(pieces, 0))
    # Position of the first '*' from index 1 (0-based, -1 when absent) against
    # the index of the last character (-1 for an empty paragraph).
    is_heading = (F.locate("*", p0, 2) - 1) == (F.length(p0) - 1)
    n = F.size(pieces)
    heading = F.when(is_heading, F.get(pieces, 0))
    lines = F.when(is_heading, F.slice(pieces, 2, F.greatest(n - 1, F.lit(0)))).otherwise(pieces)
    staged = topics.select("digest_id", "topic_pos", *keep, heading.alias("heading"), lines.alias("_h"))
    last = F.element_at(F.col("_h"), -1)
    m = F.size("_h")
    kept = F.when((m > 0) & (F.instr(last, marker) > 0), F.slice("_h", 1, F.greatest(m - 1, F.lit(0)))).otherwise(
        F.col("_h"))
    return staged.select("digest_id", "topic_pos", *keep, "heading",
                         F.posexplode(kept).alias("headline_pos", "headline")).withColumn(
        "headline_pos", F.col("headline_pos").cast("int"))


def topic_hashtag(heading: Column) -> Column:
    """'#' + heading without '*' and '.', with spaces as underscores."""
    return F.concat(F.lit("#"), F.replace(F.regexp_replace(heading, r"[*.]", ""), F.lit(" "), F.lit("_")))


def compose_post(topic_tag: Column, title_tag_col: Column, extra: Column, day: Column | None, headline: Column) -> Column:
    """Tags separated by two spaces, a newline, the headline; stripped.  Without
    a ``day`` there is no date tag."""
    extra_part = F.when(extra != "", F.concat(F.lit("  "), extra)).otherwise(F.lit(""))
    date_tag = F.lit("") if day is None else F.date_format(day, "'#'yyyy-MM-dd")
    raw = F.concat(topic_tag, F.lit("  "), title_tag_col, extra_part, F.lit("  "), date_tag, F.lit("\n"), headline)
    return py_strip(raw)


def headlines_of(digests: DataFrame, body: Column | None = None, marker: str = R.FOOTER_MARKER) -> DataFrame:
    """Headlines of every digest with its tags: digest_id, pub_date, secao,
    title_tag, extra_tag, topic_pos, headline_pos, heading, headline."""
    body = lf_body(F.col("body")) if body is None else body
    t = title_of(body)
    base = digests.select("digest_id", "pub_date", "secao", strip_trailer(body).alias("text"),
                          title_tag(t).alias("title_tag"), extra_tag(t).alias("extra_tag"))
    keep = ["pub_date", "secao", "title_tag", "extra_tag"]
    return split_headlines(split_topics(base, keep=keep), marker, keep=keep)


def compose_posts(headlines: DataFrame, dated: bool = True) -> DataFrame:
    """One post per headline, with a date tag if ``dated``; null text when the
    digest's title is unknown."""
    tag = F.coalesce(topic_hashtag(F.col("heading")), F.lit(""))
    text = F.when(F.col("title_tag").isNotNull(),
                  compose_post(tag, F.col("title_tag"), F.col("extra_tag"), F.col("pub_date") if dated else None, F.col("headline")))
    return headlines.withColumn("text", text)


def check_post_length(text: Column, max_chars: int = R.MAX_POST_CHARS, link_weight: int = R.LINK_WEIGHT,
                      emoji_weight: int = R.EMOJI_WEIGHT) -> tuple[Column, Column]:
    """(weighted_len, fits) of a post text."""
    wl = weighted_length(text, link_weight, emoji_weight)
    return wl, wl <= max_chars


def infer_post_section(text: Column) -> tuple[Column, Column]:
    """(secao, extra) inferred from a post's tags."""
    secao = (F.when((F.instr(text, "#Ato_Normativo") > 0) | (F.instr(text, "#Ato_Presidencial") > 0), F.lit(1))
             .when(F.instr(text, "#Cargo_Alto") > 0, F.lit(2)))
    return secao.cast("int"), F.instr(text, R.EXTRA_TAG) > 0


def sequence_posts(posts: DataFrame) -> DataFrame:
    """seq from 1 per digest: last heading's last headline first."""
    w = Window.partitionBy("digest_id").orderBy(F.col("topic_pos").desc(), F.col("headline_pos").desc())
    return posts.withColumn("seq", F.row_number().over(w).cast("int"))


def thread_header(day: Column, secao: Column, extra: Column) -> Column:
    """Header post: date, extra marker, section and its description."""
    extra_part = F.when(extra == R.EXTRA_TAG, F.lit("- EXTRA ")).otherwise(F.lit(""))
    desc = F.when(secao == 1, F.lit(R.SECTION_1_DESCRIPTION)).otherwise(F.lit(R.OTHER_SECTION_DESCRIPTION))
    return F.concat(F.lit("DOU "), F.date_format(day, "dd/MM/yyyy"), F.lit(" "), extra_part, F.lit("- SEÇÃO "),
                    secao.cast("string"), F.lit(" "), desc, F.lit(R.THREAD_TAIL))


def thread_headers(digests: DataFrame) -> DataFrame:
    t = title_of(F.col("body"))
    return digests.select("digest_id", thread_header(F.col("pub_date"), F.col("secao"), extra_tag(t)).alias("header"))


def thread_posts(posts: DataFrame, headers: DataFrame, parent: int | None = None) -> DataFrame:
    """Chain a digest's sequenced posts into a reply thread.

    ``posts`` holds digest_id, seq, text; ``headers`` digest_id, header.
    Without a parent, a digest with two or more posts gets its header at
    seq 0; with a parent, no header is added and seq 1 replies to it.
    """
    if parent is None:
        sized = posts.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("digest_id")))
        heads = (sized.where((F.col("seq") == 1) & (F.col("_n") >= 2)).select("digest_id")
                 .join(headers, "digest_id").select("digest_id", F.lit(0).alias("seq"),
                                                     F.col("header").alias("text")))
        rows = posts.select("digest_id", "seq", "text").unionByName(heads)
        first_reply = F.lit(None).cast("int")
    else:
        rows = posts.select("digest_id", "seq", "text")
        first_reply = F.lit(parent).cast("int")
    w = Window.partitionBy("digest_id").orderBy("seq")
    prev = F.lag("seq").over(w)
    return rows.select("digest_id", F.col("seq").cast("int"),
                       F.coalesce(prev, first_reply).cast("int").alias("reply_to_seq"), "text")


def assign_link(key: Column, pool: Sequence[str] = tuple(R.LINK_POOL)) -> Column:
    """A link from ``pool`` chosen by a hash of ``key``: the same on every
    run and under task retries, about uniform over the pool."""
    arr = F.array(*[F.lit(x) for x in pool])
    idx = F.pmod(F.xxhash64(key), F.lit(len(pool)))
    return F.get(arr, idx.cast("int"))


def fill_template(day: Column, link: Column, template: str = R.SECTION_1_TEMPLATE) -> Column:
    """The section-1 skeleton with its ``{dm}`` (dd/MM) and ``{link}`` slots
    filled."""
    out = F.lit(template)
    out = F.replace(out, F.lit("{dm}"), F.date_format(day, "dd/MM"))
    return F.replace(out, F.lit("{link}"), link)

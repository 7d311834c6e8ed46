"""Post jobs: every bulletin split into tagged, length-checked short posts in
send order, and the outbox that delivers them day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actaflow.operators import posts as P
from actaflow.sources.dayfolders import replace_days
from actaflow.sources.tables import materialize, output_dir, read_table, write_tasks

POST_COLUMNS = ["digest_id", "pub_date", "secao", "seq", "reply_to_seq", "text", "weighted_len", "fits", "error"]


def digests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "digests")


def strip_trailer(spark: SparkSession, root: str) -> DataFrame:
    return digests(spark, root).select("digest_id", P.strip_trailer(F.col("body")).alias("text"))


def tag_titles(spark: SparkSession, root: str) -> DataFrame:
    return P.tag_titles(digests(spark, root))


def split_topics(spark: SparkSession, root: str) -> DataFrame:
    d = digests(spark, root).select("digest_id", P.strip_trailer(F.col("body")).alias("text"))
    return P.split_topics(d)


def split_headlines(spark: SparkSession, root: str) -> DataFrame:
    return P.split_headlines(split_topics(spark, root)).select(
        "digest_id", "topic_pos", "headline_pos", "heading", "headline")


def topic_hashtags(spark: SparkSession, root: str) -> DataFrame:
    heads = split_headlines(spark, root).where(F.col("heading").isNotNull())
    return heads.select("digest_id", "topic_pos", P.topic_hashtag(F.col("heading")).alias("tag")).distinct()


def posts_of(spark: SparkSession, root: str) -> DataFrame:
    """Composed posts of digests with a known title, from the text as written."""
    d = digests(spark, root)
    return P.compose_posts(P.headlines_of(d, F.col("body"))).where(F.col("title_tag").isNotNull())


def compose_posts(spark: SparkSession, root: str) -> DataFrame:
    return posts_of(spark, root).select("digest_id", "topic_pos", "headline_pos", "text")


def check_post_length(spark: SparkSession, root: str) -> DataFrame:
    p = posts_of(spark, root)
    wl, fits = P.check_post_length(F.col("text"))
    return p.select("digest_id", "topic_pos", "headline_pos", wl.alias("weighted_len"), fits.alias("fits"))


def infer_post_section(spark: SparkSession, root: str) -> DataFrame:
    p = posts_of(spark, root)
    secao, extra = P.infer_post_section(F.col("text"))
    return p.select("digest_id", "topic_pos", "headline_pos", secao.alias("secao"), extra.alias("extra"))


def thread_headers(spark: SparkSession, root: str) -> DataFrame:
    return P.thread_headers(digests(spark, root))


def sequence_posts(spark: SparkSession, root: str) -> DataFrame:
    return P.sequence_posts(posts_of(spark, root)).select("digest_id", "topic_pos", "headline_pos", "seq")


def thread_posts(spark: SparkSession, root: str, parent: int | None = None) -> DataFrame:
    seqd = P.sequence_posts(posts_of(spark, root))
    return P.thread_posts(seqd, P.thread_headers(digests(spark, root)), parent)


def assign_link(spark: SparkSession, root: str) -> DataFrame:
    return digests(spark, root).select("digest_id", P.assign_link(F.col("digest_id")).alias("link"))


def fill_template(spark: SparkSession, root: str) -> DataFrame:
    """One section-1 skeleton per day found in the digests, with the day
    and a link chosen stably for that day."""
    days = digests(spark, root).select("pub_date").distinct()
    link = P.assign_link(F.col("pub_date"))
    return days.select("pub_date", F.lit(1).alias("secao"), link.alias("link"),
                       P.fill_template(F.col("pub_date"), link).alias("body"))


def digest_to_posts(spark: SparkSession, root: str, dated: bool = True) -> DataFrame:
    """Every digest (CRLF read as LF) as tagged posts in send order."""
    d = digests(spark, root)
    posts = P.compose_posts(P.headlines_of(d), dated)
    wl, fits = P.check_post_length(F.col("text"))
    seqd = P.sequence_posts(posts)
    error = F.when(F.col("title_tag").isNull(), F.lit("unknown title")).when(~fits, F.lit("too long"))
    return seqd.select("digest_id", "pub_date", "secao", "seq",
                       F.when(F.col("seq") > 1, F.col("seq") - 1).cast("int").alias("reply_to_seq"),
                       "text", wl.alias("weighted_len"), fits.alias("fits"), error.alias("error"))


def undated_posts(spark: SparkSession, root: str) -> DataFrame:
    """The posts of every digest without a date tag, to send on another day
    than that of publication."""
    return digest_to_posts(spark, root, dated=False)


def outbox_rows(posts: DataFrame) -> DataFrame:
    """Sendable posts numbered per day: section 2 first, then digest, then seq."""
    ok = posts.where(F.col("error").isNull())
    w = Window.partitionBy("pub_date").orderBy(F.col("secao").desc(), F.col("digest_id").asc(), F.col("seq").asc())
    return ok.select("pub_date", F.row_number().over(w).cast("int").alias("send_order"),
                     "digest_id", "secao", "seq", "text")


def write_outbox(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each day's posts in send order to an outbox partitioned by
    pub_date and return the rebuilt days as read back.

    Every day that has a digest is rebuilt, and other days are left alone.  A
    day whose posts have all gone gets an empty file in place of its old ones.
    """
    out = out or output_dir(spark, "outbox", root)
    rows = materialize(outbox_rows(digest_to_posts(spark, root)), "outbox")
    written = replace_days(rows.repartition(write_tasks(spark), "pub_date"), out, "parquet",
                           digests(spark, root).select("pub_date").distinct())
    if not written:
        return rows
    return spark.read.schema(rows.schema).option("basePath", out).parquet(*written).select(*rows.columns)


# --- reference SQL (DuckDB over the tables as views) -------------------------

THREAD_HEADERS_SQL = """
SELECT digest_id,
       'DOU ' || strftime(pub_date, '%d/%m/%Y') || ' '
       || CASE WHEN contains(split_part(body, chr(10) || chr(10), 1), 'Extra') THEN '- EXTRA ' ELSE '' END
       || '- SEÇÃO ' || secao::VARCHAR || ' '
       || CASE WHEN secao = 1 THEN '(atos normativos)' ELSE '(alterações de pessoal)' END
       || chr(10) || '👇 (segue o fio)' AS header
FROM digests
"""

FOOTER_LINKS_SQL = "SELECT digest_id, 'http://example.org/entrar' AS link FROM digests"

"""The personnel bulletin: digest items, heading statistics and ranks, and
the rendered bulletin of every publication day.

Items are produced per article with narrow projections (no shuffle beyond
picking each article's latest capture); heading statistics aggregate
map-side by ``(pub_date, section)``; ranks are windows partitioned by day.
The rule table (tens of rows) is read once and folded into
expressions, so no join against it is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actaflow.functions import text as T
from actaflow.operators import acts as A
from actaflow.operators import corrections
from actaflow.operators import digest as D
from actaflow.operators.articles import current_articles, relevant
from actaflow.operators.classify import first_match_label, weight_of
from actaflow.plans.articles import articles, rules_list
from actaflow.sources.tables import materialize, output_dir
from actaflow.sources.textfiles import write_texts


def digest_items(spark: SparkSession, root: str) -> DataFrame:
    items = D.digest_items(articles(spark, root), rules_list(spark, root))
    return items.select(*D.ITEM_COLUMNS)


def union_items(spark: SparkSession, root: str) -> DataFrame:
    """Act items and no-act items in one table, told apart by ``kind``."""
    return digest_items(spark, root)


def reclassify(spark: SparkSession, root: str) -> DataFrame:
    items = D.digest_items(articles(spark, root), rules_list(spark, root))
    return items.where(F.col("kind") == "act").select("article_id", "act_pos", "label", "section")


def attach_parent(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned acts of the current captures with their article's label, url
    and the act's score.  Texts without an act verb are left out before the
    captures are compared, as they give no rows."""
    rules = rules_list(spark, root)
    cur = current_articles(articles(spark, root), ["pub_date", "orgao", "fulltext", "url"], T.has_act(F.col("fulltext")))
    cur = cur.withColumn("label", first_match_label(F.col("orgao"), rules))
    cleaned = A.clean_acts(cur.select("article_id", "pub_date", "label", "url", "fulltext"))
    return cleaned.select("article_id", "act_pos", "pub_date", "text", "label", "url",
                          T.score_importance(F.col("text")).alias("importance"))


def section_items(spark: SparkSession, root: str, secao: int = 2):
    """Items of ``secao`` with a heading, materialised once, and the rule
    list.  Statistics, ranks and rendering all read the written items."""
    rules = rules_list(spark, root)
    items = D.digest_items(articles(spark, root), rules, secao=secao, labelled_only=True)
    items = items.select(*D.ITEM_COLUMNS)
    return materialize(items, "digest_items"), rules


def section_stats(spark: SparkSession, root: str) -> DataFrame:
    items, _ = section_items(spark, root)
    return D.section_stats(items)


def join_section_weight(spark: SparkSession, root: str) -> DataFrame:
    items, rules = section_items(spark, root)
    return D.join_section_weight(D.section_stats(items), rules).select(
        "pub_date", "section", "max_importance", "sum_importance", "weight")


def rank_sections(spark: SparkSession, root: str) -> DataFrame:
    items, rules = section_items(spark, root)
    ranked = D.rank_sections(D.join_section_weight(D.section_stats(items), rules))
    return ranked.select("pub_date", "section", "section_rank")


def rank_items(spark: SparkSession, root: str) -> DataFrame:
    items, _ = section_items(spark, root)
    return D.rank_items(items).select("pub_date", "section", "article_id", "act_pos", "item_rank")


def render_digest(spark: SparkSession, root: str) -> DataFrame:
    items, rules = section_items(spark, root)
    blocks = D.rank_sections(D.heading_blocks(items, rules))
    return blocks.select("pub_date", "section", "section_rank", "block")


def build_digests(spark: SparkSession, root: str) -> DataFrame:
    """Bulletin bodies per day, not yet written: pub_date, secao, body."""
    items, rules = section_items(spark, root)
    return D.render_digests(D.heading_blocks(items, rules))


def daily_digest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build every day's bulletin, write one text file per section and day
    under ``out`` (replacing only the days rebuilt) and return the bodies
    written.  A day of the archive that has no items any more loses its file.

    The bodies are materialised once and both the text files and the result
    come from that copy, so the bulletins are built once, the files hold
    exactly the returned rows, and the output tree, which grows by a folder
    per day, is never listed back.
    """
    out = out or output_dir(spark, "daily_digest", root)
    bodies = materialize(build_digests(spark, root), "daily_digest")
    write_texts(bodies, out, articles(spark, root).select(F.lit(2).alias("secao"), "pub_date"))
    return bodies.select("pub_date", "secao", "body")


def digest_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Changes to each day's bulletin after its publication day."""
    return corrections.digest_corrections(articles(spark, root), rules_list(spark, root))


def count_routes(spark: SparkSession, root: str) -> DataFrame:
    """Relevant current articles per day and section, with and without acts."""
    cur = current_articles(articles(spark, root), ["pub_date", "relevancia", "secao", "fulltext"],
                           relevant() & F.col("fulltext").isNotNull())
    has = T.has_act(F.col("fulltext"))
    agg = cur.groupBy("pub_date", "secao").agg(F.count(F.lit(1)).alias("n_articles"),
                                               F.count_if(has).cast("long").alias("n_act"))
    return agg.withColumn("n_other", F.col("n_articles") - F.col("n_act"))


def senior_changes_by_agency(spark: SparkSession, root: str) -> DataFrame:
    """Per day, agencies ranked by the seniority of their personnel acts."""
    rules = rules_list(spark, root)
    cur = current_articles(articles(spark, root), ["pub_date", "relevancia", "secao", "orgao", "fulltext"],
                           relevant() & (F.col("secao") == 2))
    labelled = cur.withColumn("section", first_match_label(F.col("orgao"), rules)).where(
        F.col("section").isNotNull())
    kept = A.split_acts(labelled.select("article_id", "pub_date", "section", "fulltext"), keep_low_rank=False)
    scored = kept.select("pub_date", "section",
                         T.score_importance(T.standardize_ranks(F.col("text"))).alias("importance"))
    stats = scored.groupBy("pub_date", "section").agg(
        F.max("importance").cast("int").alias("max_importance"),
        F.sum("importance").cast("long").alias("sum_importance"))
    ranked = D.rank_sections(stats.withColumn("weight", weight_of(F.col("section"), rules)))
    return ranked.select("pub_date", "section", "max_importance", "sum_importance", "section_rank")


def personnel_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Appointments and dismissals per month and heading, and how many of them
    concern senior posts.  Agencies that no rule labels count as 'Outros'."""
    cur = current_articles(articles(spark, root), ["pub_date", "secao", "orgao", "fulltext"],
                           (F.col("secao") == 2) & F.col("fulltext").isNotNull())
    label = F.coalesce(first_match_label(F.col("orgao"), rules_list(spark, root)), F.lit("Outros"))
    acts = A.split_acts(cur.select("article_id", F.trunc("pub_date", "month").alias("month"), label.alias("section"), "fulltext"))
    kinds = acts.select("month", "section", F.col("text").rlike("(?i)^(nomear|designar)").alias("appointed"),
                        (T.score_importance(T.standardize_ranks(F.col("text"))) > 0).alias("senior"))
    appointed, senior = F.col("appointed"), F.col("senior")
    return kinds.groupBy("month", "section").agg(
        F.count_if(appointed).alias("n_appointed"), F.count_if(~appointed).alias("n_dismissed"),
        F.count_if(appointed & senior).alias("senior_appointed"), F.count_if(~appointed & senior).alias("senior_dismissed"))


def unlabelled_agencies(spark: SparkSession, root: str) -> DataFrame:
    """Agency names no rule matches, with how many current articles carry
    each.  Names are counted first, so the rules run once per distinct name."""
    cur = current_articles(articles(spark, root), ["orgao"], F.col("orgao").isNotNull())
    counts = cur.groupBy("orgao").agg(F.count(F.lit(1)).alias("n_articles"))
    label = first_match_label(F.col("orgao"), rules_list(spark, root))
    return counts.where(label.isNull()).select("orgao", "n_articles")


# --- reference SQL (DuckDB over the tables as views) -------------------------

ROUTE_COUNTS_SQL = """
WITH cur AS (
  SELECT * FROM articles
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY captured_at DESC) = 1)
SELECT pub_date, secao, count(*)::BIGINT AS n_articles,
       count(*) FILTER (WHERE has_act)::BIGINT AS n_act, count(*) FILTER (WHERE NOT has_act)::BIGINT AS n_other
FROM (
  SELECT pub_date, secao,
         regexp_matches(regexp_replace(fulltext, '(?i)(nomear|designar|exonerar|dispensar)(am|á|ão|em)', chr(1), 'g'),
                        '(?i)(nomear|designar|exonerar|dispensar)') AS has_act
  FROM cur WHERE relevancia >= 3 AND fulltext IS NOT NULL)
GROUP BY pub_date, secao
"""

UNLABELLED_AGENCIES_SQL = """
WITH cur AS (
  SELECT * FROM articles
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY captured_at DESC) = 1)
SELECT orgao, count(*)::BIGINT AS n_articles
FROM cur
WHERE orgao IS NOT NULL AND NOT EXISTS (SELECT 1 FROM label_rules r WHERE regexp_matches(cur.orgao, r.regex))
GROUP BY orgao
"""

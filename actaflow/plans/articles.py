"""Jobs over the article archive: selections and the text operators applied
to every capture.

Captures are deduplicated first (exact repeated rows once, keyed by
``(article_id, captured_at)``); that shuffle also spreads the texts over the
cluster, so the regex work after it runs on all cores even when the input
arrives in a few large files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actaflow.functions import text as T
from actaflow.operators import acts as A
from actaflow.operators import articles as AR
from actaflow.operators.classify import classify_first_match as classify_df
from actaflow.operators.classify import collect_rules, derive_rules as derive_rules_df
from actaflow.operators.dates import date_labels, previous_day
from actaflow.operators.dates import publication_day as pub_day
from actaflow.operators.relevance import expected_rank
from actaflow.sources.rules import load_rules
from actaflow.sources.tables import read_table

KEY = ["article_id", "captured_at"]


def articles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "articles")


def rules_list(spark: SparkSession, root: str):
    return collect_rules(load_rules(read_table(spark, root, "label_rules")))


def texts(spark: SparkSession, root: str, drop_null: bool = True) -> DataFrame:
    """Distinct captures with their full text (null texts dropped)."""
    df = AR.distinct_captures(articles(spark, root), ["fulltext"])
    return df.where(F.col("fulltext").isNotNull()) if drop_null else df


def _rewrite(spark: SparkSession, root: str, fn: Callable[[Column], Column], drop_null: bool = True) -> DataFrame:
    return texts(spark, root, drop_null).select(*KEY, fn(F.col("fulltext")).alias("text"))


def acts(spark: SparkSession, root: str) -> DataFrame:
    """Acts of every distinct capture: article_id, captured_at, text, act_pos."""
    return A.split_acts(texts(spark, root).select(*KEY, "fulltext"))


# --- selections ----------------------------------------------------------------

def select_relevant(spark: SparkSession, root: str) -> DataFrame:
    return AR.select_relevant(articles(spark, root))


def select_history(spark: SparkSession, root: str) -> DataFrame:
    return AR.select_history(articles(spark, root))


def select_day(spark: SparkSession, root: str, first: str = "2021-03-04", last: str | None = None) -> DataFrame:
    return AR.select_day(articles(spark, root), first, last)


def phrase_search(spark: SparkSession, root: str) -> DataFrame:
    return AR.phrase_search(articles(spark, root))


def shuffle_history(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return AR.shuffle_history(articles(spark, root), seed)


# --- routing, splitting, filtering -------------------------------------------

def route_articles(spark: SparkSession, root: str) -> DataFrame:
    return A.route_articles(texts(spark, root)).select(*KEY, "has_act")


def split_acts(spark: SparkSession, root: str) -> DataFrame:
    return acts(spark, root)


def trim_act_tail(spark: SparkSession, root: str) -> DataFrame:
    return _rewrite(spark, root, T.trim_act_tail)


def drop_low_rank(spark: SparkSession, root: str) -> DataFrame:
    """Acts of every distinct capture without those holding only low ranks."""
    return A.split_acts(texts(spark, root).select(*KEY, "fulltext"), keep_low_rank=False)


def simplify_by_act_type(spark: SparkSession, root: str) -> DataFrame:
    """Acts with their verbs conjugated and their phrases shortened.  The
    verbs have a projection of their own, so that they are conjugated once
    however often the next step reads the text."""
    a = acts(spark, root).withColumn("text", T.conjugate_verbs(F.col("text")))
    return a.select(*KEY, T.simplify_by_act_type(F.col("text")).alias("text"), "act_pos")


def clean_acts(spark: SparkSession, root: str) -> DataFrame:
    return A.clean_acts(texts(spark, root).select(*KEY, "fulltext")).select(*KEY, "text", "act_pos")


def clean_other(spark: SparkSession, root: str) -> DataFrame:
    return _rewrite(spark, root, A.clean_other_text)


# --- labelling ---------------------------------------------------------------------

def classify_first_match(spark: SparkSession, root: str) -> DataFrame:
    caps = AR.distinct_captures(articles(spark, root), ["orgao"])
    return classify_df(caps, rules_list(spark, root)).select(*KEY, "orgao", "label", "importance")


def derive_rules(spark: SparkSession, root: str) -> DataFrame:
    return derive_rules_df(load_rules(read_table(spark, root, "label_rules")))


def load_rule_table(spark: SparkSession, root: str) -> DataFrame:
    return load_rules(read_table(spark, root, "label_rules"))


# --- text rewrites ---------------------------------------------------------------

def remove_pattern(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    if pattern is None:
        return _rewrite(spark, root, T.remove_pattern)
    return _rewrite(spark, root, lambda c: T.remove_pattern(c, pattern))


def redact_staff_id(spark: SparkSession, root: str) -> DataFrame:
    return _rewrite(spark, root, T.redact_staff_id)


def redact_tax_id(spark: SparkSession, root: str) -> DataFrame:
    return _rewrite(spark, root, T.redact_tax_id)


def redact_post_number(spark: SparkSession, root: str) -> DataFrame:
    return _rewrite(spark, root, T.redact_post_number)


def redact_case_number(spark: SparkSession, root: str) -> DataFrame:
    return _rewrite(spark, root, T.redact_case_number)


def conjugate_verbs(spark: SparkSession, root: str) -> DataFrame:
    return _rewrite(spark, root, T.conjugate_verbs)


def standardize_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct capture; a null text stays null."""
    return _rewrite(spark, root, T.standardize_ranks, drop_null=False)


def strip_appointment_phrase(spark: SparkSession, root: str) -> DataFrame:
    return _rewrite(spark, root, T.strip_appointment_phrase)


def shorten_dismissal_phrase(spark: SparkSession, root: str) -> DataFrame:
    return _rewrite(spark, root, T.shorten_dismissal_phrase)


def abbreviate_agencies(spark: SparkSession, root: str) -> DataFrame:
    return _rewrite(spark, root, T.abbreviate_agencies)


def remove_effective_dates(spark: SparkSession, root: str) -> DataFrame:
    return _rewrite(spark, root, T.remove_effective_dates)


def remove_preamble(spark: SparkSession, root: str) -> DataFrame:
    return _rewrite(spark, root, T.remove_preamble)


def truncate_text(spark: SparkSession, root: str, n: int = 400) -> DataFrame:
    t = texts(spark, root)
    return t.select(*KEY, T.truncate_text(F.col("fulltext"), n).alias("text"),
                    F.length("fulltext").cast("int").alias("n_chars"))


def score_importance(spark: SparkSession, root: str) -> DataFrame:
    t = texts(spark, root)
    return t.select(*KEY, F.col("fulltext").alias("text"), T.score_importance(F.col("fulltext")).alias("importance"))


def assign_icon(spark: SparkSession, root: str) -> DataFrame:
    t = texts(spark, root)
    return t.select(*KEY, F.col("fulltext").alias("text"), T.assign_icon(F.col("fulltext")).alias("icon"))


# --- dates -----------------------------------------------------------------------

def publication_day(spark: SparkSession, root: str) -> DataFrame:
    caps = AR.distinct_captures(articles(spark, root), [])
    day = pub_day(F.col("captured_at"))
    return caps.select(*KEY, day.alias("day"), previous_day(day).alias("prev_day"))


def format_dates(spark: SparkSession, root: str) -> DataFrame:
    days = articles(spark, root).select("pub_date").distinct()
    return days.select("pub_date", *date_labels(F.col("pub_date")))


def predict_relevance(spark: SparkSession, root: str) -> DataFrame:
    """Current articles of sections 1 and 2 in the order in which editors
    should read each day's: by the rank that people would likely give."""
    columns = ["pub_date", "secao", "relevancia", "orgao", "identifica", "fulltext"]
    current = AR.current_articles(articles(spark, root), columns, F.col("secao").isin(1, 2))
    judged = expected_rank(current, F.concat_ws(" ", "orgao", "identifica", "fulltext"))
    day = Window.partitionBy("pub_date", "secao").orderBy(F.desc("predicted"), "article_id")
    return judged.select("article_id", "pub_date", "secao", "relevancia", "predicted", F.row_number().over(day).alias("day_rank"))


# --- reference SQL (DuckDB over the tables as views) -------------------------

RELEVANT_ARTICLES_SQL = """
SELECT DISTINCT article_id, captured_at, relevancia, secao, pub_date, orgao, fulltext, url
FROM articles WHERE relevancia >= 3
"""

HISTORY_ARTICLES_SQL = """
SELECT DISTINCT article_id, captured_at, relevancia, data_pub, orgao, fulltext
FROM articles
WHERE relevancia >= 3 AND secao = 2
  AND regexp_full_match(data_pub, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(data_pub, '%Y-%m-%d')::DATE > DATE '2021-01-01'
"""

DAY_ARTICLES_SQL = """
SELECT DISTINCT article_id, captured_at, pub_date, secao, orgao
FROM articles WHERE pub_date BETWEEN DATE '2021-03-04' AND DATE '2021-03-04'
"""

VETO_ARTICLES_SQL = """
SELECT DISTINCT article_id, captured_at, pub_date, orgao
FROM articles
WHERE secao = 1 AND contains(orgao, 'Presidência da República') AND contains(lower(fulltext), 'decidi vetar')
"""

# An act verb not followed by a conjugation suffix.  The engine has no
# lookahead, so verb+suffix pairs are masked first (with a character that
# cannot join two pieces into a new verb) and plain verbs searched after.
ROUTED_ARTICLES_SQL = """
SELECT DISTINCT article_id, captured_at,
       regexp_matches(regexp_replace(fulltext, '(?i)(nomear|designar|exonerar|dispensar)(am|á|ão|em)', chr(1), 'g'),
                      '(?i)(nomear|designar|exonerar|dispensar)') AS has_act
FROM articles WHERE fulltext IS NOT NULL
"""

TRUNCATED_TEXT_SQL = """
SELECT DISTINCT article_id, captured_at,
       CASE WHEN length(fulltext) > 400 THEN substr(fulltext, 1, 400) || '...' ELSE fulltext END AS text,
       length(fulltext)::INTEGER AS n_chars
FROM articles WHERE fulltext IS NOT NULL
"""

IMPORTANCE_SCORE_SQL = """
SELECT DISTINCT article_id, captured_at, fulltext AS text,
       (CASE WHEN contains(fulltext, '(DAS 6)') THEN 6 WHEN contains(fulltext, '(DAS 5)') THEN 5
             WHEN contains(fulltext, '(DAS 4)') THEN 4 WHEN contains(fulltext, '(FCPE 6)') THEN 6
             WHEN contains(fulltext, '(FCPE 5)') THEN 5 WHEN contains(fulltext, '(FCPE 4)') THEN 4
             WHEN contains(fulltext, '(CGE I)') THEN 5 WHEN contains(fulltext, '(CGE II)') THEN 4 ELSE 0 END)::INTEGER
         AS importance
FROM articles WHERE fulltext IS NOT NULL
"""

FIRST_MATCH_LABEL_SQL = """
WITH a AS (SELECT DISTINCT article_id, captured_at, orgao FROM articles)
SELECT a.article_id, a.captured_at, a.orgao,
       arg_min(r.label, r.priority) AS label, arg_min(r.importance, r.priority)::INTEGER AS importance
FROM a LEFT JOIN label_rules r ON regexp_matches(a.orgao, r.regex)
GROUP BY a.article_id, a.captured_at, a.orgao
"""

MINISTER_RULES_SQL = """
SELECT priority, replace(regex, 'Ministério', 'Ministr[ao] de Estado') AS regex, label, importance
FROM label_rules WHERE contains(regex, 'Ministério')
"""

RULE_TABLE_SQL = "SELECT priority, regex, label, importance FROM label_rules"

CAPTURE_DAYS_SQL = """
SELECT DISTINCT article_id, captured_at,
       CAST(captured_at - INTERVAL 3 HOUR AS DATE) AS day,
       CAST(captured_at - INTERVAL 3 HOUR AS DATE) - 1 AS prev_day
FROM articles
"""

DATE_LABELS_SQL = """
SELECT DISTINCT pub_date, strftime(pub_date, '%Y-%m-%d') AS iso, strftime(pub_date, '%d-%m-%Y') AS dmy,
       strftime(pub_date, '%d/%m') AS dm, strftime(pub_date, '%d/%m/%Y') AS dmy_slash
FROM articles
"""

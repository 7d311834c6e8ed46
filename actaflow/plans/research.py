"""Jobs that answer questions about the whole archive: which acts cite which,
who held which post, and which articles match a phrase best."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actaflow.operators import acts as A
from actaflow.operators import citations, search, tenures
from actaflow.operators.articles import current_articles
from actaflow.plans.articles import articles

PHRASES = ("decidi vetar", "grupo de trabalho", "polícia rodoviária federal")


def cited_acts(spark: SparkSession, root: str) -> DataFrame:
    """The acts that each current article cites, linked to their articles."""
    return citations.cited_acts(articles(spark, root))


def search_articles(spark: SparkSession, root: str, phrases: Sequence[str] = PHRASES, top: int = 10) -> DataFrame:
    """The current articles that match each phrase best."""
    return search.search_articles(articles(spark, root), phrases, top)


def personnel_moves(spark: SparkSession, root: str) -> DataFrame:
    """Persons and posts of all acts in current articles of section 2."""
    current = current_articles(articles(spark, root), ["pub_date", "fulltext"], (F.col("secao") == 2) & F.col("fulltext").isNotNull())
    return tenures.personnel_moves(A.split_acts(current.select("article_id", "pub_date", "fulltext")))


def post_tenures(spark: SparkSession, root: str) -> DataFrame:
    """Who was appointed to which post, since when and until when."""
    return tenures.post_tenures(personnel_moves(spark, root))


# --- reference SQL (DuckDB over the tables as views) -------------------------

CITED_ACTS_SQL = r"""
WITH cur AS (
  SELECT article_id, identifica, fulltext FROM articles
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY captured_at DESC) = 1),
pattern AS (
  SELECT replace('\p{L}+ nº [0-9.]+, de [0-9]{1,2}º? de (?:janeiro|fevereiro|março|abril|maio|junho|julho|agosto|setembro|outubro|novembro|dezembro) de [0-9]{4}',
                 ' ', '[\s\x0b\x1c-\x1f\x85\p{Z}]+') AS title),
found AS (
  SELECT article_id, own, unnest(regexp_extract_all(text, '(?i)' || title)) AS raw
  FROM (SELECT article_id, true AS own, identifica AS text FROM cur UNION ALL SELECT article_id, false, fulltext FROM cur), pattern),
named AS (
  SELECT DISTINCT article_id, own, replace(regexp_replace(lower(raw), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g'), '.', '') AS title FROM found),
holders AS (SELECT title, count(*) AS n_found, min(article_id) AS holder FROM named WHERE own GROUP BY title)
SELECT c.article_id, c.title, coalesce(h.n_found, 0)::BIGINT AS n_found, CASE WHEN h.n_found = 1 THEN h.holder END AS cited_article_id
FROM named c LEFT JOIN holders h USING (title)
WHERE NOT c.own AND NOT EXISTS (SELECT 1 FROM named o WHERE o.own AND o.article_id = c.article_id AND o.title = c.title)
"""

BEST_MATCHES_SQL = r"""
WITH cur AS (
  SELECT article_id, fulltext FROM articles
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY captured_at DESC) = 1),
texts AS (
  SELECT article_id, list_transform(regexp_extract_all(fulltext, '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words
  FROM cur WHERE fulltext IS NOT NULL),
size AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM texts),
phrases AS (SELECT unnest(['decidi vetar', 'grupo de trabalho', 'polícia rodoviária federal']) AS phrase),
terms AS (SELECT DISTINCT phrase, unnest(string_split(phrase, ' ')) AS word FROM phrases),
hits AS (
  SELECT article_id, len(words) AS len, word, count(*) AS tf
  FROM (SELECT article_id, words, unnest(words) AS word FROM texts) SEMI JOIN terms USING (word)
  GROUP BY ALL),
held AS (SELECT word, count(*) AS df FROM hits GROUP BY word),
scored AS (
  SELECT phrase, article_id, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * len / mean)), 6) AS score
  FROM terms JOIN hits USING (word) JOIN held USING (word), size
  GROUP BY phrase, article_id)
SELECT phrase, (row_number() OVER (PARTITION BY phrase ORDER BY score DESC, article_id))::INTEGER AS rank, article_id, score
FROM scored
QUALIFY rank <= 10
"""

"""Archive jobs: validated scans, keyed upserts, CSV exchange, snapshots,
text files and the streaming variants of the capture counts and digest
items.  Output folders live under the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actaflow.operators import articles as AR
from actaflow.operators.dates import day_from_text
from actaflow.plans.articles import articles, rules_list
from actaflow.sources import csvio
from actaflow.sources.rules import load_rules as load_rules_df
from actaflow.sources.snapshot import snapshot_or_load as snapshot_df
from actaflow.sources.tables import fresh_dir, materialize, output_dir, read_table, schema_of, table_path
from actaflow.sources.textfiles import read_texts, write_digests as write_digests_df
from actaflow.streaming import jobs
from actaflow.streaming.overdue import read_alerts
from actaflow.streaming.upsert import merge_latest, read_merged

ARTICLE_COLUMNS = ["article_id", "captured_at", "pub_date", "relevancia", "identifica", "secao", "edicao",
                   "data_pub", "orgao", "ementa", "resumo", "fulltext", "assina", "cargo", "url"]


def load_rules(spark: SparkSession, root: str) -> DataFrame:
    return load_rules_df(read_table(spark, root, "label_rules"))


def text_date(col) -> "F.Column":
    """A text date read as yyyy-MM-dd or else dd/MM/yyyy; anything else null."""
    return F.coalesce(day_from_text(col), day_from_text(col, "dd/MM/yyyy"))


def validate_articles(df: DataFrame) -> DataFrame:
    """Distinct rows plus the parsed text date and a validity flag."""
    used = ["article_id", "captured_at", "pub_date", "relevancia", "secao", "data_pub", "orgao", "fulltext", "url"]
    day = text_date(F.col("data_pub"))
    valid = day.isNotNull() & (day == F.col("pub_date")) & F.col("fulltext").isNotNull()
    return df.select(*used).distinct().select(
        *used, day.alias("data_pub_date"), F.coalesce(valid, F.lit(False)).alias("valid"))


def scan_articles(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Read the article files with their declared schema, drop exact repeats,
    parse the text date and flag invalid rows; invalid rows are also written
    to ``quarantine``.  The checked rows are materialised once so the
    quarantine write and the result share one scan."""
    quarantine = quarantine or output_dir(spark, "articles_quarantine", root)
    checked = materialize(validate_articles(articles(spark, root)), "scan_articles")
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(quarantine)
    return checked


def upsert_articles(spark: SparkSession, root: str, target: str | None = None, batches: int = 1) -> DataFrame:
    """Merge the archive into a table keyed by article_id (latest capture
    wins), in ``batches`` slices by publication day, and return the table.
    Reruns over the same target change nothing."""
    target = target or output_dir(spark, "articles_current", root)
    src = articles(spark, root).select(*ARTICLE_COLUMNS)
    if batches <= 1:
        merge_latest(src, target)
    else:
        slot = F.pmod(F.dayofyear("pub_date"), F.lit(batches))
        for i in range(batches):
            merge_latest(src.where(slot == i), target)
    return read_merged(spark, target, schema_of("articles")).select(*ARTICLE_COLUMNS)


def csv_roundtrip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    cols = ["article_id", "captured_at", "orgao", "fulltext", "data_pub", "url"]
    df = articles(spark, root).select(*cols).dropDuplicates()
    return csvio.csv_roundtrip(df, path or fresh_dir(spark, "csv_roundtrip"))


def snapshot_or_load(spark: SparkSession, root: str, name: str = "relevant_articles",
                     force: bool = False) -> DataFrame:
    """select_relevant, reused from the snapshot ``name`` when saved."""
    path = output_dir(spark, "snapshots/" + name, root)
    return snapshot_df(spark, path, lambda: AR.select_relevant(articles(spark, root)), force)


def write_digests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one text file for each section and day, and return what these
    files hold."""
    out = out or output_dir(spark, "digest_files", root)
    return read_texts(spark, *write_digests_df(read_table(spark, root, "digests"), out))


def read_digests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Files written by write_digests, read back from their locations."""
    out = out or output_dir(spark, "digest_files", root)
    write_digests_df(read_table(spark, root, "digests"), out)
    return read_texts(spark, out)


def stream_capture_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the capture-count stream over the log until caught up and return
    the counts."""
    base = out or fresh_dir(spark, "stream_capture_counts")
    q = jobs.capture_counts_query(spark, table_path(root, "capture_log"), base + "/counts", base + "/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(base + "/counts").select("source", "pub_date", "total")


def stream_digest_items(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the digest-item stream over the articles until caught up and
    return the items."""
    base = out or fresh_dir(spark, "stream_digest_items")
    q = jobs.digest_items_query(spark, table_path(root, "articles"), rules_list(spark, root),
                                base + "/current", base + "/items", base + "/checkpoint")
    q.awaitTermination()
    return jobs.read_items(spark, base + "/items", base + "/current")


def overdue_captures(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the stream of overdue captures over listings and log until caught up
    and return the alerts in force."""
    base = out or fresh_dir(spark, "overdue_captures")
    q = jobs.overdue_query(spark, table_path(root, "listing_pages"), table_path(root, "capture_log"), base + "/alerts", base + "/checkpoint")
    q.awaitTermination()
    return read_alerts(spark, base + "/alerts")


# --- reference SQL (DuckDB over the tables as views) -------------------------

VALIDATED_ARTICLES_SQL = """
WITH d AS (
  SELECT DISTINCT article_id, captured_at, pub_date, relevancia, secao, data_pub, orgao, fulltext, url,
         coalesce(CASE WHEN regexp_full_match(data_pub, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN try_strptime(data_pub, '%Y-%m-%d') END,
                  CASE WHEN regexp_full_match(data_pub, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                       THEN try_strptime(data_pub, '%d/%m/%Y') END)::DATE AS data_pub_date
  FROM articles)
SELECT *, coalesce(data_pub_date IS NOT NULL AND data_pub_date = pub_date AND fulltext IS NOT NULL, false) AS valid
FROM d
"""

LOADED_RULES_SQL = "SELECT priority, regex, label, importance FROM label_rules"

ROUNDTRIP_ARTICLES_SQL = "SELECT DISTINCT article_id, captured_at, orgao, fulltext, data_pub, url FROM articles"

CURRENT_ARTICLES_SQL = """
SELECT DISTINCT article_id, captured_at, pub_date, relevancia, identifica, secao, edicao, data_pub, orgao, ementa,
       resumo, fulltext, assina, cargo, url
FROM articles
QUALIFY captured_at = max(captured_at) OVER (PARTITION BY article_id)
"""

CAPTURE_STREAM_COUNTS_SQL = """
SELECT source, pub_date, count(DISTINCT item_id)::BIGINT AS total
FROM capture_log WHERE pub_date IS NOT NULL GROUP BY source, pub_date
"""

# Listed links, and when each was captured, against the latest time of both tables.
OVERDUE_CAPTURES_SQL = """
WITH pages AS (
  SELECT pub_date, fetched_at, regexp_extract(html, '(?s)<[^>]*\\sid="params"[^>]*>(.*?)</script>', 1) AS j FROM listing_pages),
entries AS (
  SELECT pub_date, fetched_at, unnest(json_extract(j, '$.jsonArray[*]')) AS entry
  FROM pages WHERE j <> '' AND json_valid(j) AND json_type(j, '$.jsonArray') = 'ARRAY'),
listed AS (
  SELECT json_extract_string(entry, '$.url') AS url, min(pub_date) AS pub_date, min(fetched_at) AS listed_at
  FROM entries GROUP BY 1 HAVING url IS NOT NULL),
captured AS (SELECT url, min(captured_at) AS captured_at FROM capture_log WHERE source = 'capture' GROUP BY url),
clock AS (SELECT greatest((SELECT max(fetched_at) FROM listing_pages), (SELECT max(captured_at) FROM capture_log)) AS now)
SELECT url, pub_date, listed_at, captured_at
FROM listed LEFT JOIN captured USING (url), clock
WHERE listed_at + INTERVAL 24 HOUR < now AND (captured_at IS NULL OR captured_at > listed_at + INTERVAL 24 HOUR)
"""

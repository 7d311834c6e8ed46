"""Capture-funnel jobs: counts per day and bucket at each stage of the
ingestion chain, from the listing pages through the logs and object stores
to the warehouse.

Each source is scanned once into a small per-day summary that is written
to the shared folder; its stage rows, its days and, for the listing pages,
the failed days all come from that copy.  A source that cannot be read is
reported as failed while the other stages still report.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actaflow.operators import baseline
from actaflow.operators import funnel as FN
from actaflow.sources.capture_log import scan_capture_log as scan_log
from actaflow.sources.listing import extract_listing as extract_df
from actaflow.sources.listing import failed_pages, parse_pages
from actaflow.sources.objects import list_files as list_files_df
from actaflow.sources.tables import materialize, output_dir, read_table

log = logging.getLogger(__name__)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def count_editions(spark: SparkSession, root: str) -> DataFrame:
    return FN.count_editions(_t(spark, root, "edition_rows"))


def weekly_editions(spark: SparkSession, root: str) -> DataFrame:
    """Rows per day, section and edition type in the daily and the weekly
    warehouse table, side by side."""
    key = ["pub_date", "secao", "tipo_edicao"]
    daily = _t(spark, root, "edition_rows").select(*key, F.lit(False).alias("weekly"))
    weekly = _t(spark, root, "weekly_rows").select(*key, F.lit(True).alias("weekly"))
    return daily.unionByName(weekly).groupBy(*key).agg(
        F.count_if(~F.col("weekly")).alias("n_daily"), F.count_if("weekly").alias("n_weekly"))


def unusual_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a section has far more or fewer articles than usual.  This
    shows losses that all stages share."""
    return baseline.unusual_days(_t(spark, root, "edition_rows"))


def lost_articles(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Articles that the site lists and a later stage lacks, with a flag for
    each stage that has them.  Pages that do not parse are written to
    ``report``, as their articles can't be judged."""
    listed = extract_listing(spark, root, report or output_dir(spark, "lost_articles_failed", root))
    listed = listed.where("url is not null").groupBy("url").agg(F.min("pub_date").alias("pub_date"))
    name = F.substring_index("url", "/", -1)
    log = _t(spark, root, "capture_log").groupBy("url").agg(*[
        F.bool_or(F.col("source") == s).alias("in_" + s) for s in ("chatbot", "capture")])
    files = _t(spark, root, "object_keys").groupBy(F.substring_index("path", "/", -1).alias("file")).agg(*[
        F.bool_or(F.col("store") == s).alias("in_" + s) for s in ("s3", "gcs")])
    rows = _t(spark, root, "edition_rows").select(F.col("row_id").cast("string").alias("id"), F.lit(True).alias("in_warehouse")).distinct()
    found = (listed.select("url", "pub_date", name.alias("id"), F.concat(name, F.lit(".json")).alias("file"))
             .join(log, "url", "left").join(files, "file", "left").join(rows, "id", "left"))
    flags = ["in_chatbot", "in_capture", "in_s3", "in_gcs", "in_warehouse"]
    flagged = found.select("url", "pub_date", *[F.coalesce(f, F.lit(False)).alias(f) for f in flags])
    return flagged.where("not (" + " and ".join(flags) + ")")


def pivot_buckets(spark: SparkSession, root: str) -> DataFrame:
    return FN.pivot_buckets(_t(spark, root, "edition_rows"))


def sort_editions(spark: SparkSession, root: str) -> DataFrame:
    return FN.sort_editions(FN.count_editions(_t(spark, root, "edition_rows")))


def extract_listing(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Listed entries of every parsable page.  Pages that do not parse are
    written with their page_id to ``report`` (by default a folder under the
    shared output) for follow-up."""
    pages = materialize(parse_pages(_t(spark, root, "listing_pages")), "parsed-pages")
    report = report or output_dir(spark, "extract_listing_failed", root)
    failed_pages(pages).write.mode("overwrite").parquet(report)
    return extract_df(pages)


def count_listing(spark: SparkSession, root: str) -> DataFrame:
    return FN.count_listing(_t(spark, root, "listing_pages"))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    return list_files_df(_t(spark, root, "object_keys"))


def count_files(spark: SparkSession, root: str) -> DataFrame:
    return FN.count_files(_t(spark, root, "object_keys"))


def count_log(spark: SparkSession, root: str) -> DataFrame:
    return FN.count_log(_t(spark, root, "capture_log"))


def scan_capture_log(spark: SparkSession, root: str) -> DataFrame:
    return scan_log(_t(spark, root, "capture_log"))


def total_excluding(spark: SparkSession, root: str) -> DataFrame:
    wh = FN.pivot_buckets(_t(spark, root, "edition_rows")).withColumn("stage", F.lit("warehouse"))
    logs = FN.count_log(_t(spark, root, "capture_log")).where(F.col("pub_date").isNotNull())
    logs = logs.withColumnRenamed("source", "stage")
    both = wh.select("stage", "pub_date", "n_3", "total").unionByName(logs.select("stage", "pub_date", "n_3", "total"))
    return FN.total_excluding(both).select("stage", "pub_date", "total", "total_ex3")


def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"pages": _t(spark, root, "listing_pages"), "log": _t(spark, root, "capture_log"),
            "keys": _t(spark, root, "object_keys"), "rows": _t(spark, root, "edition_rows")}


def union_stages(spark: SparkSession, root: str) -> DataFrame:
    return FN.union_stages(FN.stage_counts(**_sources(spark, root)))


def failed_stage_rows(spark: SparkSession, root: str) -> DataFrame:
    return FN.failed_stage_rows(_t(spark, root, "listing_pages"))


def stage_grid(spark: SparkSession, root: str) -> DataFrame:
    src = _sources(spark, root)
    return FN.stage_grid(FN.source_days(**src), FN.stage_counts(**src))


def flag_counts(spark: SparkSession, root: str) -> DataFrame:
    return FN.flag_counts(stage_grid(spark, root))


SOURCE_TABLES = {"pages": "listing_pages", "log": "capture_log", "keys": "object_keys", "rows": "edition_rows"}
SOURCE_STAGES = {"pages": [1], "log": [2, 3], "keys": [4, 5], "rows": [6]}


def capture_funnel(spark: SparkSession, root: str, tables: dict[str, str] | None = None) -> DataFrame:
    """The six-stage funnel for every day found in any source.

    ``tables`` maps a source ('pages', 'log', 'keys', 'rows') to the table
    name to read; a source missing from it is not read, and its stages
    show as unavailable.  Each source is read and aggregated inside its own
    guard and written out, so a read error (a missing or corrupt file)
    marks only that source's stages as failed.
    """
    tables = SOURCE_TABLES if tables is None else tables
    stages: dict[int, DataFrame] = {}
    failed: dict[int, str] = {}
    day_parts: list[DataFrame] = []
    failed_days = None
    for src, name in tables.items():
        try:
            # One scan and one small per-day aggregate per source, written
            # out so that a failure surfaces here, inside this source's guard.
            summary = materialize(FN.summarize(src, _t(spark, root, name)), "funnel_" + src)
        except Exception as exc:  # a stage that cannot be read must not stop the others
            log.warning("funnel source %s could not be read: %s", name, exc)
            for o in SOURCE_STAGES[src]:
                failed[o] = FN.FAILED_PREFIX.format(stage=dict(FN.STAGES)[o]) + type(exc).__name__
            continue
        stages.update(FN.stages_of(src, summary))
        day_parts.append(FN.days_of(summary))
        if src == "pages":
            failed_days = FN.listing_failures(summary)
    if not day_parts:
        raise ValueError("no funnel source could be read")
    days = day_parts[0]
    for d in day_parts[1:]:
        days = days.unionByName(d)
    grid = FN.stage_grid(days.distinct(), stages, failed)
    if failed_days is not None:
        grid = FN.mark_failed_days(grid, failed_days)
    return grid.select(*FN.FUNNEL_COLUMNS)


def stage_losses(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the articles listed on the site that each later stage lacks."""
    return FN.stage_losses(capture_funnel(spark, root))


# --- reference SQL (DuckDB over the tables as views) -------------------------

EDITION_COUNTS_SQL = """
SELECT pub_date, secao, tipo_edicao, count(*)::BIGINT AS n FROM edition_rows GROUP BY pub_date, secao, tipo_edicao
"""

WEEKLY_EDITION_COUNTS_SQL = """
SELECT pub_date, secao, tipo_edicao, count(*) FILTER (WHERE NOT weekly)::BIGINT AS n_daily,
       count(*) FILTER (WHERE weekly)::BIGINT AS n_weekly
FROM (SELECT pub_date, secao, tipo_edicao, false AS weekly FROM edition_rows
      UNION ALL SELECT pub_date, secao, tipo_edicao, true FROM weekly_rows)
GROUP BY pub_date, secao, tipo_edicao
"""

UNUSUAL_DAYS_SQL = """
WITH rows AS (SELECT DISTINCT row_id, pub_date, secao FROM edition_rows),
days AS (SELECT unnest(generate_series(min(pub_date), max(pub_date), INTERVAL 1 DAY))::DATE AS pub_date FROM rows),
counts AS (
  SELECT d.pub_date, s.secao, count(r.row_id) AS n
  FROM days d CROSS JOIN (SELECT DISTINCT secao FROM rows) s LEFT JOIN rows r ON r.pub_date = d.pub_date AND r.secao = s.secao
  GROUP BY ALL),
past AS (
  SELECT c.pub_date, c.secao, c.n, b.n AS old, median(b.n) OVER (PARTITION BY c.pub_date, c.secao) AS usual
  FROM counts c LEFT JOIN counts b ON b.secao = c.secao AND (c.pub_date - b.pub_date) IN (7, 14, 21, 28, 35, 42, 49, 56))
SELECT pub_date, secao, n, CASE WHEN count(old) = 8 THEN min(usual) END AS usual,
       CASE WHEN count(old) = 8 THEN median(abs(old - usual)) END AS spread,
       CASE WHEN count(old) = 8 THEN abs(n - min(usual)) > 5 * greatest(median(abs(old - usual)), 1) END AS unusual
FROM past GROUP BY pub_date, secao, n
"""

SORTED_EDITION_COUNTS_SQL = """
SELECT pub_date, secao, tipo_edicao, count(*)::BIGINT AS n,
       (row_number() OVER (PARTITION BY pub_date ORDER BY tipo_edicao DESC, secao))::INTEGER AS sort_pos
FROM edition_rows GROUP BY pub_date, secao, tipo_edicao
"""

WAREHOUSE_BUCKETS_SQL = """
SELECT pub_date,
       count(*) FILTER (WHERE tipo_edicao = 'Ordinária' AND secao = 1)::BIGINT AS n_1,
       count(*) FILTER (WHERE tipo_edicao = 'Ordinária' AND secao = 2)::BIGINT AS n_2,
       count(*) FILTER (WHERE tipo_edicao = 'Ordinária' AND secao = 3)::BIGINT AS n_3,
       count(*) FILTER (WHERE tipo_edicao = 'Extra')::BIGINT AS n_extra,
       count(*) FILTER (WHERE tipo_edicao = 'Ordinária' AND secao IN (1, 2, 3) OR tipo_edicao = 'Extra')::BIGINT
         AS total
FROM edition_rows GROUP BY pub_date
"""

LOG_COUNTS_SQL = """
SELECT source, pub_date, NULL::BIGINT AS n_1, NULL::BIGINT AS n_2, NULL::BIGINT AS n_3, NULL::BIGINT AS n_extra,
       count(DISTINCT item_id)::BIGINT AS total
FROM capture_log GROUP BY source, pub_date
"""

STORE_COUNTS_SQL = """
WITH o AS (SELECT DISTINCT store, path FROM object_keys),
p AS (
  SELECT store,
         try_strptime(nullif(regexp_extract(path, '(^|/)part_data_pub=([^/]*)', 2), ''), '%Y-%m-%d')::DATE AS pub_date,
         CASE WHEN contains(path, 'part_secao=') THEN regexp_extract(path, '(^|/)part_secao=([^/]*)(/|$)', 2) END AS b
  FROM o)
SELECT store, pub_date,
       count(*) FILTER (WHERE b = '1')::BIGINT AS n_1, count(*) FILTER (WHERE b = '2')::BIGINT AS n_2,
       count(*) FILTER (WHERE b = '3')::BIGINT AS n_3, count(*) FILTER (WHERE b = 'e')::BIGINT AS n_extra,
       count(*) FILTER (WHERE b IN ('1', '2', '3', 'e'))::BIGINT AS total
FROM p GROUP BY store, pub_date
"""

LISTED_KEYS_SQL = """
SELECT DISTINCT store, path FROM object_keys
WHERE starts_with(path, 'raw/gazette/by-day/part_data_pub=2021-03-04/')
"""

CAPTURE_ITEMS_SQL = """
SELECT DISTINCT item_id, source, url, pub_date, captured_at,
       CASE WHEN json_valid(payload) AND json_type(payload, '$.secao') IN ('BIGINT', 'UBIGINT')
            THEN json_extract(payload, '$.secao')::INTEGER END AS secao
FROM capture_log
"""

TOTALS_WITHOUT_SECTION_3_SQL = """
SELECT 'warehouse' AS stage, pub_date,
       count(*) FILTER (WHERE tipo_edicao = 'Ordinária' AND secao IN (1, 2, 3) OR tipo_edicao = 'Extra')::BIGINT
         AS total,
       count(*) FILTER (WHERE tipo_edicao = 'Ordinária' AND secao IN (1, 2) OR tipo_edicao = 'Extra')::BIGINT
         AS total_ex3
FROM edition_rows GROUP BY pub_date
UNION ALL
SELECT source AS stage, pub_date, count(DISTINCT item_id)::BIGINT, count(DISTINCT item_id)::BIGINT
FROM capture_log WHERE pub_date IS NOT NULL GROUP BY source, pub_date
"""

# Listing JSON: the element opened with id="params" up to the next closing
# script tag, parsable when it is an object whose jsonArray is a list.
LISTED_COUNTS_SQL = """
WITH p AS (
  SELECT pub_date, bucket,
         regexp_extract(html, '(?s)<[^>]*\\sid="params"[^>]*>(.*?)</script>', 1) AS j
  FROM listing_pages),
q AS (
  SELECT pub_date, bucket,
         CASE WHEN j <> '' AND json_valid(j) AND json_type(j, '$.jsonArray') = 'ARRAY'
              THEN json_array_length(j, '$.jsonArray') END AS n
  FROM p)
SELECT pub_date,
       CASE WHEN bool_and(n IS NOT NULL) THEN coalesce(sum(n) FILTER (WHERE bucket = '1'), 0) END::BIGINT AS n_1,
       CASE WHEN bool_and(n IS NOT NULL) THEN coalesce(sum(n) FILTER (WHERE bucket = '2'), 0) END::BIGINT AS n_2,
       CASE WHEN bool_and(n IS NOT NULL) THEN coalesce(sum(n) FILTER (WHERE bucket = '3'), 0) END::BIGINT AS n_3,
       CASE WHEN bool_and(n IS NOT NULL) THEN coalesce(sum(n) FILTER (WHERE bucket = 'e'), 0) END::BIGINT AS n_extra,
       CASE WHEN bool_and(n IS NOT NULL)
            THEN coalesce(sum(n) FILTER (WHERE bucket IN ('1', '2', '3', 'e')), 0) END::BIGINT AS total,
       CASE WHEN bool_and(n IS NOT NULL) THEN 'ok' ELSE 'failed' END AS status
FROM q GROUP BY pub_date
"""

# The funnel's stage rows: one CTE per stage source, stacked in stage order.
# Site rows keep count_listing's status; their error is filled in only by
# the full funnel.
FUNNEL_STAGES_CTE = """
WITH site_pages AS (
  SELECT pub_date, bucket, page_id,
         regexp_extract(html, '(?s)<[^>]*\\sid="params"[^>]*>(.*?)</script>', 1) AS j
  FROM listing_pages),
site_n AS (
  SELECT pub_date, bucket, page_id,
         CASE WHEN j <> '' AND json_valid(j) AND json_type(j, '$.jsonArray') = 'ARRAY'
              THEN json_array_length(j, '$.jsonArray') END AS n
  FROM site_pages),
site AS (
  SELECT pub_date, 1 AS stage_ord, 'site' AS stage,
         CASE WHEN bool_and(n IS NOT NULL) THEN coalesce(sum(n) FILTER (WHERE bucket = '1'), 0) END AS n_1,
         CASE WHEN bool_and(n IS NOT NULL) THEN coalesce(sum(n) FILTER (WHERE bucket = '2'), 0) END AS n_2,
         CASE WHEN bool_and(n IS NOT NULL) THEN coalesce(sum(n) FILTER (WHERE bucket = '3'), 0) END AS n_3,
         CASE WHEN bool_and(n IS NOT NULL) THEN coalesce(sum(n) FILTER (WHERE bucket = 'e'), 0) END AS n_extra,
         CASE WHEN bool_and(n IS NOT NULL)
              THEN coalesce(sum(n) FILTER (WHERE bucket IN ('1', '2', '3', 'e')), 0) END AS total,
         CASE WHEN bool_and(n IS NOT NULL) THEN 'ok' ELSE 'failed' END AS status,
         CASE WHEN NOT bool_and(n IS NOT NULL)
              THEN printf('Failed site capture: %d listing page(s) without parsable params JSON, first page_id %d',
                          count(*) FILTER (WHERE n IS NULL), min(page_id) FILTER (WHERE n IS NULL)) END AS failure
  FROM site_n GROUP BY pub_date),
items AS (SELECT DISTINCT item_id, source, pub_date FROM capture_log WHERE pub_date IS NOT NULL),
logs AS (
  SELECT pub_date, CASE source WHEN 'chatbot' THEN 2 ELSE 3 END AS stage_ord, source AS stage,
         NULL AS n_1, NULL AS n_2, NULL AS n_3, NULL AS n_extra, count(*) AS total, 'ok' AS status,
         NULL AS failure
  FROM items WHERE source IN ('chatbot', 'capture') GROUP BY pub_date, source),
objs AS (SELECT DISTINCT store, path FROM object_keys),
obj_days AS (
  SELECT store,
         try_strptime(nullif(regexp_extract(path, '(^|/)part_data_pub=([^/]*)', 2), ''), '%Y-%m-%d')::DATE AS pub_date,
         CASE WHEN contains(path, 'part_secao=') THEN regexp_extract(path, '(^|/)part_secao=([^/]*)(/|$)', 2) END AS b
  FROM objs),
stores AS (
  SELECT pub_date, CASE store WHEN 's3' THEN 4 ELSE 5 END AS stage_ord, 'store_' || store AS stage,
         count(*) FILTER (WHERE b = '1') AS n_1, count(*) FILTER (WHERE b = '2') AS n_2,
         count(*) FILTER (WHERE b = '3') AS n_3, count(*) FILTER (WHERE b = 'e') AS n_extra,
         count(*) FILTER (WHERE b IN ('1', '2', '3', 'e')) AS total, 'ok' AS status, NULL AS failure
  FROM obj_days WHERE store IN ('s3', 'gcs') AND pub_date IS NOT NULL GROUP BY pub_date, store),
warehouse AS (
  SELECT pub_date, 6 AS stage_ord, 'warehouse' AS stage,
         count(*) FILTER (WHERE tipo_edicao = 'Ordinária' AND secao = 1) AS n_1,
         count(*) FILTER (WHERE tipo_edicao = 'Ordinária' AND secao = 2) AS n_2,
         count(*) FILTER (WHERE tipo_edicao = 'Ordinária' AND secao = 3) AS n_3,
         count(*) FILTER (WHERE tipo_edicao = 'Extra') AS n_extra,
         count(*) FILTER (WHERE tipo_edicao = 'Ordinária' AND secao IN (1, 2, 3) OR tipo_edicao = 'Extra') AS total,
         'ok' AS status, NULL AS failure
  FROM edition_rows GROUP BY pub_date),
stage_rows AS (
  SELECT * FROM site UNION ALL SELECT * FROM logs UNION ALL SELECT * FROM stores UNION ALL SELECT * FROM warehouse),
days AS (
  SELECT pub_date FROM listing_pages UNION SELECT pub_date FROM capture_log WHERE pub_date IS NOT NULL
  UNION SELECT pub_date FROM obj_days WHERE pub_date IS NOT NULL UNION SELECT pub_date FROM edition_rows),
stage_names AS (
  SELECT * FROM (VALUES (1, 'site'), (2, 'chatbot'), (3, 'capture'), (4, 'store_s3'), (5, 'store_gcs'),
                        (6, 'warehouse')) t(stage_ord, stage)),
grid AS (
  SELECT d.pub_date, s.stage_ord, s.stage, r.stage_ord IS NOT NULL AS found, s.stage_ord IN (2, 3) AS is_log,
         r.n_1, r.n_2, r.n_3, r.n_extra, r.total, r.status, r.failure
  FROM days d CROSS JOIN stage_names s
  LEFT JOIN stage_rows r ON r.pub_date = d.pub_date AND r.stage_ord = s.stage_ord),
filled AS (
  SELECT pub_date, stage_ord::INTEGER AS stage_ord, stage,
         (CASE WHEN found THEN n_1 WHEN is_log THEN NULL ELSE 0 END)::BIGINT AS n_1,
         (CASE WHEN found THEN n_2 WHEN is_log THEN NULL ELSE 0 END)::BIGINT AS n_2,
         (CASE WHEN found THEN n_3 WHEN is_log THEN NULL ELSE 0 END)::BIGINT AS n_3,
         (CASE WHEN found THEN n_extra WHEN is_log THEN NULL ELSE 0 END)::BIGINT AS n_extra,
         (CASE WHEN found THEN total ELSE 0 END)::BIGINT AS total,
         (CASE WHEN found THEN total ELSE 0 END - coalesce(CASE WHEN found THEN n_3 END, 0))::BIGINT AS total_ex3,
         coalesce(status, 'ok') AS status, failure
  FROM grid)
"""

# Stage rows as each stage reports them, without the grid of missing days.
FUNNEL_STAGE_ROWS_SQL = FUNNEL_STAGES_CTE + """
SELECT pub_date, stage_ord::INTEGER AS stage_ord, stage, n_1::BIGINT AS n_1, n_2::BIGINT AS n_2,
       n_3::BIGINT AS n_3, n_extra::BIGINT AS n_extra, total::BIGINT AS total,
       (total - coalesce(n_3, 0))::BIGINT AS total_ex3, status, NULL::VARCHAR AS error
FROM stage_rows
"""

# Every day with its six stages; a stage without rows that day counts 0.
FUNNEL_GRID_SQL = FUNNEL_STAGES_CTE + """
SELECT pub_date, stage_ord, stage, n_1, n_2, n_3, n_extra, total, total_ex3, status, NULL::VARCHAR AS error
FROM filled
"""

# The full funnel: the grid, with failed site days carrying null counts and
# the error text.
CAPTURE_FUNNEL_SQL = FUNNEL_STAGES_CTE + """
SELECT pub_date, stage_ord, stage,
       CASE WHEN failure IS NULL THEN n_1 END AS n_1, CASE WHEN failure IS NULL THEN n_2 END AS n_2,
       CASE WHEN failure IS NULL THEN n_3 END AS n_3, CASE WHEN failure IS NULL THEN n_extra END AS n_extra,
       CASE WHEN failure IS NULL THEN total END AS total, CASE WHEN failure IS NULL THEN total_ex3 END AS total_ex3,
       CASE WHEN failure IS NULL THEN status ELSE 'failed' END AS status, failure AS error
FROM filled
"""

# A failed site row for each day whose listing has an unparsable page.
FAILED_SITE_ROWS_SQL = FUNNEL_STAGES_CTE + """
SELECT pub_date, 1 AS stage_ord, 'site' AS stage, NULL::BIGINT AS n_1, NULL::BIGINT AS n_2, NULL::BIGINT AS n_3,
       NULL::BIGINT AS n_extra, NULL::BIGINT AS total, NULL::BIGINT AS total_ex3, 'failed' AS status,
       failure AS error
FROM site WHERE failure IS NOT NULL
"""

# Display flags of the grid rows.
FUNNEL_FLAGS_SQL = FUNNEL_STAGES_CTE + """
SELECT pub_date, stage_ord, CASE WHEN total IS NULL THEN 'unavailable' ELSE 'ok' END AS status,
       coalesce(n_1::VARCHAR, '-') AS shown_1, coalesce(n_2::VARCHAR, '-') AS shown_2,
       coalesce(n_3::VARCHAR, '-') AS shown_3, coalesce(n_extra::VARCHAR, '-') AS shown_extra,
       coalesce(total::VARCHAR, '-') AS shown_total
FROM filled
"""

# Articles listed on the site that each later stage lacks, per day.
STAGE_LOSSES_SQL = "WITH funnel AS (" + CAPTURE_FUNNEL_SQL + """),
site AS (SELECT pub_date, total AS site_total, total_ex3 AS site_total_ex3
         FROM funnel WHERE stage_ord = 1 AND status = 'ok')
SELECT f.pub_date, f.stage_ord, f.stage, s.site_total,
       CASE WHEN f.status = 'ok' THEN f.total END AS total,
       CASE WHEN f.status = 'ok' THEN s.site_total - f.total END::BIGINT AS missing,
       CASE WHEN f.status = 'ok' THEN s.site_total_ex3 - f.total_ex3 END::BIGINT AS missing_ex3
FROM funnel f LEFT JOIN site s USING (pub_date)
WHERE f.stage_ord > 1
"""

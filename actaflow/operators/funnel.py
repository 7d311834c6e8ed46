"""The capture funnel: article counts per day and gazette bucket at each
stage of the ingestion chain, so that losses between stages show up.

Stages, in order: the publisher's listing pages (site), the chat-bot and
capture logs, the two object stores and the warehouse.  Each stage is one
grouped aggregate keyed by day, which Spark computes as a partial aggregate
per task and a final one after the shuffle, so a day holding a large share
of the rows costs no more than any other.  Buckets are '1', '2', '3' (the
ordinary sections) and 'e' (extra editions).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actaflow.sources.listing import parse_pages
from actaflow.sources.objects import path_bucket, path_day

STAGES = [(1, "site"), (2, "chatbot"), (3, "capture"), (4, "store_s3"), (5, "store_gcs"), (6, "warehouse")]
LOG_STAGES = {2: "chatbot", 3: "capture"}
STORE_STAGES = {4: "s3", 5: "gcs"}
BUCKETS = [("n_1", "1"), ("n_2", "2"), ("n_3", "3"), ("n_extra", "e")]
COUNT_COLUMNS = ["n_1", "n_2", "n_3", "n_extra", "total", "total_ex3"]
FUNNEL_COLUMNS = ["pub_date", "stage_ord", "stage", *COUNT_COLUMNS, "status", "error"]
FAILED_PREFIX = "Failed {stage} capture: "


def _bucket_sum(bucket: Column, value: Column, name: str, code: str) -> Column:
    return F.coalesce(F.sum(F.when(bucket == code, value)), F.lit(0)).cast("long").alias(name)


def _total(cols=("n_1", "n_2", "n_3", "n_extra")) -> Column:
    return reduce(lambda a, b: a + b, [F.col(c) for c in cols])


def total_ex3(total: Column, n_3: Column) -> Column:
    """Total without section 3; the plain total when section 3 is unknown.
    Extra editions of section 3 stay in (they sit in the extra bucket)."""
    return (total - F.coalesce(n_3, F.lit(0))).cast("long")


# --- warehouse ---------------------------------------------------------------

def count_editions(rows: DataFrame) -> DataFrame:
    """Rows per (pub_date, secao, tipo_edicao); repeated rows all count."""
    return rows.groupBy("pub_date", "secao", "tipo_edicao").agg(F.count(F.lit(1)).alias("n"))


def sort_editions(counts: DataFrame) -> DataFrame:
    """Number each day's edition counts by edition type descending, then section."""
    w = Window.partitionBy("pub_date").orderBy(F.col("tipo_edicao").desc(), F.col("secao").asc())
    return counts.withColumn("sort_pos", F.row_number().over(w).cast("int"))


def pivot_buckets(rows: DataFrame, ordinary: str = "Ordinária", extra: str = "Extra") -> DataFrame:
    """Warehouse rows per day into the four buckets: ordinary editions by
    section, extra editions of any section together; other edition types
    count nowhere."""
    kind = F.when(F.col("tipo_edicao") == ordinary, F.col("secao").cast("string")).when(
        F.col("tipo_edicao") == extra, F.lit("e"))
    one = F.lit(1)
    agg = rows.groupBy("pub_date").agg(*[_bucket_sum(kind, one, n, c) for n, c in BUCKETS])
    return agg.withColumn("total", _total().cast("long"))


# --- site ----------------------------------------------------------------------

def listing_summary(pages: DataFrame) -> DataFrame:
    """Per day: listed entries per bucket, the number of pages without
    parsable params JSON and the first such page.  The page markup is
    parsed once for both the counts and the failure report."""
    parsed = parse_pages(pages).select("pub_date", "page_id", "bucket", F.size("entries").alias("n"),
                                       F.col("entries").isNull().alias("bad"))
    return parsed.groupBy("pub_date").agg(
        *[_bucket_sum(F.col("bucket"), F.col("n"), n, c) for n, c in BUCKETS],
        F.count_if(F.col("bad")).alias("n_bad"),
        F.min(F.when(F.col("bad"), F.col("page_id"))).alias("first_bad"))


def listing_counts(summary: DataFrame) -> DataFrame:
    """Site counts from :func:`listing_summary`: a day with any unparsable
    page gets null counts and status 'failed'."""
    ok = F.col("n_bad") == 0
    return summary.select("pub_date", *[F.when(ok, F.col(n)).alias(n) for n, _ in BUCKETS],
                          F.when(ok, _total()).cast("long").alias("total"),
                          F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("status"))


def listing_failures(summary: DataFrame) -> DataFrame:
    """Days of :func:`listing_summary` with an unparsable page, with an
    error text naming how many pages failed and the first of them."""
    msg = F.format_string(FAILED_PREFIX.format(stage="site")
                          + "%d listing page(s) without parsable params JSON, first page_id %d",
                          F.col("n_bad"), F.col("first_bad"))
    return summary.where(F.col("n_bad") > 0).select("pub_date", msg.alias("error"))


def count_listing(pages: DataFrame) -> DataFrame:
    """Listed entries per day and bucket.  A day with any unparsable page
    gets null counts and status 'failed'."""
    return listing_counts(listing_summary(pages))


def failed_listing_days(pages: DataFrame) -> DataFrame:
    """Days having a page without parsable params JSON, with an error text."""
    return listing_failures(listing_summary(pages))


def failed_stage_rows(pages: DataFrame) -> DataFrame:
    """A failed site row for each day whose listing could not be read."""
    return _with_stage(failed_listing_days(pages), 1).select(
        "pub_date", "stage_ord", "stage", *[F.lit(None).cast("long").alias(c) for c in COUNT_COLUMNS],
        F.lit("failed").alias("status"), "error")


# --- logs and stores ---------------------------------------------------------

def count_log(log: DataFrame) -> DataFrame:
    """Distinct items per (source, pub_date); a null day forms its own group.
    The log carries no section, so bucket counts are null."""
    items = log.select("item_id", "source", "pub_date").dropDuplicates(["item_id"])
    agg = items.groupBy("source", "pub_date").agg(F.count(F.lit(1)).alias("total"))
    return agg.select("source", "pub_date", *[F.lit(None).cast("long").alias(n) for n, _ in BUCKETS],
                      "total")


def count_files(keys: DataFrame) -> DataFrame:
    """Objects per (store, day) and bucket; copies of a key are one object.
    Every object counts, markers and empty files included; a bucket such as
    '1e' counts nowhere."""
    objs = keys.select("store", "path").dropDuplicates()
    parsed = objs.select("store", path_day(F.col("path")).alias("pub_date"), path_bucket(F.col("path")).alias("b"))
    agg = parsed.groupBy("store", "pub_date").agg(*[_bucket_sum(F.col("b"), F.lit(1), n, c) for n, c in BUCKETS])
    return agg.withColumn("total", _total().cast("long"))


def total_excluding(counts: DataFrame) -> DataFrame:
    """Add total_ex3 to a table of bucket counts."""
    return counts.withColumn("total_ex3", total_ex3(F.col("total"), F.col("n_3")))


# --- assembling the funnel ---------------------------------------------------

def _with_stage(df: DataFrame, stage_ord: int) -> DataFrame:
    name = dict(STAGES)[stage_ord]
    return df.withColumn("stage_ord", F.lit(stage_ord)).withColumn("stage", F.lit(name))


def _stage_rows(df: DataFrame, stage_ord: int) -> DataFrame:
    out = total_excluding(_with_stage(df, stage_ord))
    if "status" not in out.columns:
        out = out.withColumn("status", F.lit("ok"))
    return out.withColumn("error", F.lit(None).cast("string")).select(
        "pub_date", F.col("stage_ord").cast("int"), "stage",
        *[F.col(c).cast("long") for c in COUNT_COLUMNS], "status", "error")


SUMMARIES = {"pages": listing_summary, "log": count_log, "keys": count_files, "rows": pivot_buckets}


def summarize(source: str, df: DataFrame) -> DataFrame:
    """The one per-day aggregate of a source ('pages', 'log', 'keys' or
    'rows') from which its stage rows and its days are both taken."""
    return SUMMARIES[source](df)


def stages_of(source: str, summary: DataFrame) -> dict[int, DataFrame]:
    """Funnel rows of the stages fed by ``source``, from its summary."""
    if source == "pages":
        return {1: _stage_rows(listing_counts(summary), 1)}
    if source == "log":
        logs = summary.where(F.col("pub_date").isNotNull())
        return {o: _stage_rows(logs.where(F.col("source") == src).drop("source"), o)
                for o, src in LOG_STAGES.items()}
    if source == "keys":
        return {o: _stage_rows(summary.where(F.col("store") == store).drop("store"), o)
                for o, store in STORE_STAGES.items()}
    return {6: _stage_rows(summary, 6)}


def days_of(summary: DataFrame) -> DataFrame:
    """Publication days a source summary covers (every row of the source
    lands in one of its groups, so these are the source's days)."""
    return summary.select("pub_date").where(F.col("pub_date").isNotNull())


def stage_counts(pages: DataFrame | None = None, log: DataFrame | None = None,
                 keys: DataFrame | None = None, rows: DataFrame | None = None) -> dict[int, DataFrame]:
    """Per-stage funnel rows for the sources supplied, keyed by stage_ord."""
    out: dict[int, DataFrame] = {}
    for source, df in (("pages", pages), ("log", log), ("keys", keys), ("rows", rows)):
        if df is not None:
            out.update(stages_of(source, summarize(source, df)))
    return out


def union_stages(stages: dict[int, DataFrame]) -> DataFrame:
    """Stack per-stage rows in stage order under one schema."""
    return reduce(lambda a, b: a.unionByName(b), [stages[o] for o in sorted(stages)])


def source_days(pages: DataFrame | None = None, log: DataFrame | None = None,
                keys: DataFrame | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Every publication day present in any supplied source."""
    parts = []
    if pages is not None:
        parts.append(pages.select("pub_date"))
    if log is not None:
        parts.append(log.select("pub_date"))
    if keys is not None:
        parts.append(keys.select(path_day(F.col("path")).alias("pub_date")))
    if rows is not None:
        parts.append(rows.select("pub_date"))
    return reduce(lambda a, b: a.unionByName(b), parts).where(F.col("pub_date").isNotNull()).distinct()


def stage_grid(days: DataFrame, stages: dict[int, DataFrame],
               failed: dict[int, str] | None = None) -> DataFrame:
    """Every day with all six stages.

    A stage row that exists is kept.  A stage that was read but has no rows
    that day counts 0 (log stages: null buckets, total 0).  A stage in
    ``failed`` (its source could not be read) is 'failed' with the message;
    a stage neither supplied nor failed is 'unavailable' with null counts.
    The six stage rows per day come from a generator over a literal array,
    not a join, so the grid is built where the days are.
    """
    failed = failed or {}
    stage_arr = F.array(*[F.struct(F.lit(o).alias("stage_ord"), F.lit(n).alias("stage")) for o, n in STAGES])
    grid = days.select("pub_date", F.inline(stage_arr))
    present = union_stages(stages).drop("stage") if stages else None
    if present is not None:
        grid = grid.join(present, ["pub_date", "stage_ord"], "left")
        found = F.col("status").isNotNull()
    else:
        for c in COUNT_COLUMNS:
            grid = grid.withColumn(c, F.lit(None).cast("long"))
        grid = grid.withColumn("status", F.lit(None).cast("string")).withColumn("error", F.lit(None).cast("string"))
        found = F.lit(False)
    read = F.col("stage_ord").isin(*stages.keys()) if stages else F.lit(False)
    is_log = F.col("stage_ord").isin(*LOG_STAGES.keys())
    fail_msg = F.lit(None).cast("string")
    for o, msg in failed.items():
        fail_msg = F.when(F.col("stage_ord") == o, F.lit(msg)).otherwise(fail_msg)
    out = []
    for c in COUNT_COLUMNS:
        zero = F.lit(0).cast("long")
        if c.startswith("n_"):
            zero = F.when(is_log, F.lit(None).cast("long")).otherwise(zero)
        out.append(F.when(found, F.col(c)).when(read, zero).cast("long").alias(c))
    status = (F.when(found, F.col("status")).when(read, F.lit("ok"))
              .when(fail_msg.isNotNull(), F.lit("failed")).otherwise(F.lit("unavailable")))
    error = F.when(found, F.col("error")).otherwise(fail_msg)
    return grid.select("pub_date", F.col("stage_ord").cast("int"), "stage", *out,
                       status.alias("status"), error.alias("error"))


def mark_failed_days(grid: DataFrame, failed_days: DataFrame, stage_ord: int = 1) -> DataFrame:
    """Put the error text of ``failed_days`` (pub_date, error) on that
    stage's rows, which become 'failed' with null counts."""
    fd = failed_days.select("pub_date", F.lit(stage_ord).alias("stage_ord"), F.col("error").alias("_err"))
    j = grid.join(fd, ["pub_date", "stage_ord"], "left")
    bad = F.col("_err").isNotNull()
    return j.select("pub_date", "stage_ord", "stage",
                    *[F.when(bad, F.lit(None).cast("long")).otherwise(F.col(c)).alias(c) for c in COUNT_COLUMNS],
                    F.when(bad, F.lit("failed")).otherwise(F.col("status")).alias("status"),
                    F.coalesce(F.col("_err"), F.col("error")).alias("error"))


def flag_counts(funnel: DataFrame) -> DataFrame:
    """Data-quality status per row and a display text per count ('-' for
    null)."""
    status = (F.when(F.col("error").isNotNull(), F.lit("failed"))
              .when(F.col("total").isNull(), F.lit("unavailable")).otherwise(F.lit("ok")))
    shown = [F.coalesce(F.col(c).cast("string"), F.lit("-")).alias("shown_" + s)
             for c, s in [("n_1", "1"), ("n_2", "2"), ("n_3", "3"), ("n_extra", "extra"), ("total", "total")]]
    return funnel.select("pub_date", "stage_ord", status.alias("status"), *shown)


def stage_losses(funnel: DataFrame) -> DataFrame:
    """Per day and stage after the site: how many of the articles the site
    lists the stage lacks (negative when it holds more), overall and without
    section 3.

    The site is the publisher's own list, so it is the yardstick for every
    later stage.  A loss is null when the site or the stage did not report
    a count that day ('failed' or 'unavailable').  The site counts reach the
    other stages of their day through a window partitioned by day (six rows
    each), so no join is needed.
    """
    day = Window.partitionBy("pub_date")
    site_ok = (F.col("stage_ord") == 1) & (F.col("status") == "ok")
    site_total = F.max(F.when(site_ok, F.col("total"))).over(day)
    site_ex3 = F.max(F.when(site_ok, F.col("total_ex3"))).over(day)
    ok = F.col("status") == "ok"
    with_site = funnel.select("pub_date", "stage_ord", "stage", "total", "total_ex3", "status",
                              site_total.alias("site_total"), site_ex3.alias("site_total_ex3"))
    return with_site.where(F.col("stage_ord") > 1).select(
        "pub_date", "stage_ord", "stage", "site_total", F.when(ok, F.col("total")).alias("total"),
        F.when(ok, F.col("site_total") - F.col("total")).cast("long").alias("missing"),
        F.when(ok, F.col("site_total_ex3") - F.col("total_ex3")).cast("long").alias("missing_ex3"))

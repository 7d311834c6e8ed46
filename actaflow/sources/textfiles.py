"""One text file per gazette section and day.

Digest bodies are written with ``partitionBy('secao', 'pub_date')`` so each
(section, day) gets its own folder, and with dynamic partition overwrite so
a rerun replaces only the days it rebuilds.  Files are read back whole
(``wholetext``), never split into lines; section and day come from the
file's location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actaflow.sources.dayfolders import replace_days
from actaflow.sources.tables import materialize, write_tasks

LOCATION_PATTERN = r"/secao=([^/]+)/pub_date=([^/]+)/[^/]*$"


def latest_per_day(digests: DataFrame) -> DataFrame:
    """Per (secao, pub_date) the digest with the greatest written_at, then
    digest_id.  ``max_by`` aggregates map-side before the shuffle."""
    best = F.max_by(F.struct("body", "digest_id"), F.struct("written_at", "digest_id"))
    return digests.groupBy("secao", "pub_date").agg(best.alias("b")).select(
        "secao", "pub_date", F.col("b.body").alias("body"))


def write_texts(df: DataFrame, path: str, days: DataFrame) -> list[str]:
    """Write ``body`` of rows unique in (secao, pub_date) as one file each, and
    return their folders.  Of ``days`` (secao, pub_date), those without a row
    lose their old file.

    Rows are clustered by their folder first, so each (secao, pub_date) is
    written by exactly one task and ends up as exactly one file; the task
    count is explicit so that the files are spread over all cores.
    """
    rows = df.select("body", "secao", "pub_date").repartition(write_tasks(df.sparkSession), "secao", "pub_date")
    return replace_days(rows, path, "text", days.select("secao", "pub_date").distinct())


def read_texts(spark: SparkSession, *paths: str) -> DataFrame:
    """One row per file under ``paths``: secao and pub_date from its folder,
    body its whole content without one final newline."""
    if not paths:
        return spark.createDataFrame([], "secao INT, pub_date DATE, body STRING")
    # text() sets its own wholetext option, so it is passed there.
    raw = spark.read.option("recursiveFileLookup", True).text(list(paths), wholetext=True)
    loc = F.col("_metadata.file_path")
    return raw.select(
        F.regexp_extract(loc, LOCATION_PATTERN, 1).cast("int").alias("secao"),
        F.to_date(F.regexp_extract(loc, LOCATION_PATTERN, 2)).alias("pub_date"),
        F.regexp_replace(F.col("value"), r"\n\z", "").alias("body"))


def write_digests(digests: DataFrame, path: str) -> list[str]:
    """Write the latest digest of each (secao, pub_date), and return the folders
    written."""
    chosen = materialize(latest_per_day(digests), "latest-digests")
    return write_texts(chosen, path, chosen)

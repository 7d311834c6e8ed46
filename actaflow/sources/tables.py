"""Declared schemas of the input tables and where jobs keep their output.

Tables are read with an explicit schema, so a file written with a drifted
schema fails loudly instead of silently changing a column type, and the
Parquet reader can prune columns and push filters down from the start.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "articles": (
        "article_id BIGINT, pub_date DATE, captured_at TIMESTAMP, relevancia INT, identifica STRING, "
        "secao INT, edicao STRING, data_pub STRING, orgao STRING, ementa STRING, resumo STRING, "
        "fulltext STRING, assina STRING, cargo STRING, url STRING"),
    "label_rules": "priority INT, regex STRING, label STRING, importance INT",
    "edition_rows": "row_id BIGINT, pub_date DATE, data_pub STRING, secao INT, tipo_edicao STRING, article_id BIGINT",
    "weekly_rows": "row_id BIGINT, pub_date DATE, data_pub STRING, secao INT, tipo_edicao STRING, article_id BIGINT",
    "listing_pages": "page_id BIGINT, pub_date DATE, bucket STRING, page_no INT, fetched_at TIMESTAMP, html STRING",
    "capture_log": "item_id STRING, source STRING, url STRING, pub_date DATE, captured_at TIMESTAMP, payload STRING",
    "object_keys": "path STRING, store STRING, size_bytes BIGINT, modified_at TIMESTAMP",
    "digests": "digest_id BIGINT, pub_date DATE, secao INT, body STRING, written_at TIMESTAMP",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output.

    It is the folder named by ``spark.checkpoint.dir`` (or the one given to
    ``setCheckpointDir``).  Only a local-mode session without either gets a
    private folder on its own machine; on a cluster a machine-local folder
    would be invisible to the other executors, so a missing setting fails.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(base)
        return base.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-application folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    base = tempfile.mkdtemp(prefix="actaflow-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def output_dir(spark: SparkSession, job: str, root: str) -> str:
    """A stable output folder for ``job`` run over the tables in ``root``:
    reruns over the same input land in the same place and replace what they
    rebuild."""
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/actaflow-out/{job}/{key}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused output folder for one run of ``job``."""
    return f"{shared_dir(spark)}/actaflow-run/{job}/{uuid.uuid4().hex}"


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file-name filter) for a streaming file source.  A stream
    watches a folder; when ``path`` names a single file, its folder is
    watched with a filter on that file name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return str(hpath.getParent().toString()), hpath.getName()
    return path, None


def write_tasks(spark: SparkSession) -> int:
    """Task count for a write partitioned by a column (one folder per day or
    bucket): the session's shuffle partition count, given explicitly.

    Without an explicit count, adaptive execution merges a small input (a
    few thousand bulletin bodies) into a single task, which then creates
    every file of every folder alone; with it, the files are written by all
    cores while each folder still receives one file.
    """
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh folder of the shared
    directory and read it back.

    This cuts the lineage (a lost executor rereads the files instead of
    recomputing the plan), lets several consumers share one computation,
    and ends a whole-stage-codegen region, so long regex chains are not
    fused with the aggregates or windows that consume them.  Unlike
    ``checkpoint()``, the plan runs once, not once to count and again to
    save.  The copy is deleted when the application ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, job)
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)

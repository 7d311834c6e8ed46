"""Saved query results that are reused instead of recomputed.

A snapshot is a Parquet folder; it counts as present only once its write
job has committed (the ``_SUCCESS`` marker exists), so a run that died half
way is recomputed rather than reused.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def snapshot_or_load(spark: SparkSession, path: str, compute: Callable[[], DataFrame],
                     force: bool = False) -> DataFrame:
    """The snapshot at ``path`` when present and not ``force``; otherwise
    ``compute()`` written to ``path`` (replacing an old snapshot) and read
    back, so later steps reuse the saved files rather than the lineage."""
    if not force and path_exists(spark, path + "/_SUCCESS"):
        return spark.read.parquet(path)
    compute().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

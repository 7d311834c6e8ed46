"""Writing binary files from Spark tasks to any file system Spark can reach.

Spark's text writer puts the bytes of each row, then a separator, into the
task's file, and commits the files as for any table.  Every row here ends in a
zero byte; it is cut off and comes back as the separator, so the files hold
the rows' bytes and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_binary(rows: DataFrame, path: str, rows_per_file: int = 0) -> None:
    """Write the binary column ``data`` of ``rows``, in order, one file a
    task, or more if a file would hold over ``rows_per_file`` rows.  Each value
    must end in a zero byte."""
    body = F.col("data").substr(F.lit(1), F.length("data") - 1)
    rows.select(body.cast("string").alias("value")).write.options(lineSep="\0", maxRecordsPerFile=rows_per_file).text(path)


def read_binary(spark, path: str) -> DataFrame:
    """``(path, content)`` of each file in the folder ``path``."""
    return spark.read.format("binaryFile").load(path).select("path", "content")

"""Output trees with one folder for each day, of which a run touches only those
that it rebuilds.

The folders are those of Spark's ``partitionBy``.  Their names follow from the
days, so the tree, which grows by a folder a day, is never listed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row

from actaflow.sources.snapshot import path_exists


def folders(path: str, days: Iterable[Row]) -> list[str]:
    """The folder under ``path`` of each row of partition values."""
    name = lambda value: "__HIVE_DEFAULT_PARTITION__" if value is None else value
    return sorted("/".join([path, *(f"{key}={name(value)}" for key, value in day.asDict().items())]) for day in days)


def replace_days(rows: DataFrame, path: str, file_format: str, days: DataFrame) -> list[str]:
    """Write ``rows``, already dealt to tasks, to the folders of their ``days``
    (the partition columns, one row a day), and return these folders.

    A day of ``days`` without rows loses those that an earlier run wrote.  Folders
    of other days are left alone.
    """
    keys = days.columns
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).format(file_format).save(path)
    written = folders(path, rows.select(*keys).distinct().collect())
    nothing = rows.sparkSession.createDataFrame([], rows.drop(*keys).schema)
    for folder in sorted(set(folders(path, days.collect())) - set(written)):
        if path_exists(rows.sparkSession, folder):
            nothing.write.mode("overwrite").format(file_format).save(folder)
    return written

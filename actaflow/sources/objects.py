"""Object-store key inventories.

The capture chain stores each article as an object under
``.../part_data_pub=YYYY-MM-DD/part_secao=S/<id>.json``.  An inventory table
of keys (one row per store and path) stands in for listing the stores,
which at archive scale is itself a distributed job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actaflow.operators.dates import day_from_text

DEFAULT_PREFIXES = ("raw/gazette/by-day/part_data_pub=2021-03-04/",)


def list_files(keys: DataFrame, prefixes: Sequence[str] = DEFAULT_PREFIXES,
               shallow: bool = False) -> DataFrame:
    """Distinct (store, path) whose path starts with any prefix, compared as
    plain text; with ``shallow`` only keys with no further '/' after the
    prefix."""
    conds = []
    for p in prefixes:
        cond = F.startswith(F.col("path"), F.lit(p))
        if shallow:
            cond = cond & (F.locate("/", F.col("path"), len(p) + 1) == 0)
        conds.append(cond)
    if not conds:
        return keys.select("store", "path").limit(0)
    return keys.where(reduce(lambda a, b: a | b, conds)).select("store", "path").dropDuplicates()


def path_day(path: Column) -> Column:
    """Day from the ``part_data_pub=`` segment, null when absent or malformed."""
    raw = F.regexp_extract(path, r"(?:^|/)part_data_pub=([^/]*)", 1)
    return day_from_text(raw)


def path_bucket(path: Column) -> Column:
    """Gazette bucket from the ``part_secao=`` segment, exactly as written."""
    raw = F.regexp_extract(path, r"(?:^|/)part_secao=([^/]*)(?:/|$)", 1)
    return F.when(F.instr(path, "part_secao=") > 0, raw)

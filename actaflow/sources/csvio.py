"""CSV export and re-import of article tables that keeps every value.

Fields are always quoted.  A null is written as the marker ``\\N`` (the
usual Hive and PostgreSQL convention) and an empty string as ``""``, so the
two stay apart on the way back.  A text that starts with a backslash gets
another one, which is taken off on reading.  CSV readers drop NUL characters,
so a text with some starts with the mark ``\\0`` and writes them as ``%00``, and
``%`` as ``%25``.  Leading and trailing white space
is kept, quotes are doubled, and line breaks
inside a field (CR and LF) survive because the reader parses multi-line
records.  Timestamps are written with microseconds and their
offset, so that repeated clock hours stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOCAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TIMESTAMP_FORMAT = LOCAL_FORMAT + "XXX"
DATE_FORMAT = "yyyy-MM-dd"
NULL_MARKER = "\\N"
NUL_MARKER = "\\0"


def _options() -> dict[str, str]:
    return {
        "header": "true",
        "escape": '"',
        "nullValue": NULL_MARKER,
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
        "timestampNTZFormat": LOCAL_FORMAT,
        "dateFormat": DATE_FORMAT,
        "encoding": "UTF-8",
    }


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[change(df[c]).alias(c) if kind == "string" else df[c] for c, kind in df.dtypes])


def _escaped(c: Column) -> Column:
    nul = F.replace(F.replace(c, F.lit("%"), F.lit("%25")), F.lit("\0"), F.lit("%00"))
    return (F.when(c.contains("\0"), F.concat(F.lit(NUL_MARKER), nul))
            .when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))


def _unescaped(c: Column) -> Column:
    rest = lambda n: c.substr(F.lit(n + 1), F.length(c))
    nul = F.replace(F.replace(rest(2), F.lit("%00"), F.lit("\0")), F.lit("%25"), F.lit("%"))
    return F.when(c.startswith(NUL_MARKER), nul).when(c.startswith("\\"), rest(1)).otherwise(c)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as quoted CSV files with a header under ``path``."""
    _texts(df, _escaped).write.mode("overwrite").options(**_options()).option("quoteAll", "true").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv` back with ``schema``."""
    opts = _options()
    opts["emptyValue"] = ""
    rows = (spark.read.schema(schema).options(**opts).option("multiLine", "true")
            .option("mode", "FAILFAST").csv(path))
    return _texts(rows, _unescaped)


def csv_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return what reads back."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)

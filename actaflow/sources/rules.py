"""Loading the ordered agency-label rule table.

Rule order is semantic (the first matching rule wins), and Spark rows have
no order, so every rule carries an explicit ``priority``.  A CSV without
that column is numbered by its position in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RULE_COLUMNS = ["priority", "regex", "label", "importance"]


def load_rules(rules: DataFrame) -> DataFrame:
    """Rules with their columns typed and in the canonical order."""
    return rules.select(F.col("priority").cast("int"), F.col("regex").cast("string"),
                        F.col("label").cast("string"), F.col("importance").cast("int"))


def load_rules_csv(spark: SparkSession, path: str, first_priority: int = 2) -> DataFrame:
    """Rules from a CSV file with a header ``regex,label,importance``
    (a pattern may hold a quoted comma).  Without a ``priority`` column,
    rules are numbered by file order from ``first_priority``, which is the
    rule's line number in the file.

    File order survives because a single small file is read in byte-range
    splits whose row ids grow with the position in the file.  Fields keep their
    outer white space and line breaks, and an empty field is an empty text.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path).na.fill("", ["regex", "label"]))
    if "priority" in raw.columns:
        return load_rules(raw)
    # The window has no partition key on purpose: a rule table is tens of rows.
    order = Window.orderBy(F.monotonically_increasing_id())
    numbered = raw.withColumn("priority", F.row_number().over(order) + F.lit(first_priority - 1))
    return load_rules(numbered)

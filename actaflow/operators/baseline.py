"""Days whose article count is far from what is usual for their weekday."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def median(values: Column, n: int) -> Column:
    """Median of an array of ``n`` numbers."""
    ordered = F.sort_array(values)
    return (F.get(ordered, F.lit((n - 1) // 2)) + F.get(ordered, F.lit(n // 2))) / 2


def unusual_days(rows: DataFrame, weeks: int = 8, factor: float = 5.0) -> DataFrame:
    """Per section and calendar day of warehouse ``rows``, weekends included:
    the number of articles, what is usual, and whether they are far apart.

    ``usual`` is the median of the same weekday in the ``weeks`` before, and
    ``spread`` the median distance from it; medians keep a few odd days, such as
    holidays, from hiding the next one.  A day is unusual if it is over
    ``factor`` times the spread, at least 1, away.  Days too close to the first
    one have no baseline and give nulls.  Repeated rows of an article count once.
    """
    days = rows.agg(F.min("pub_date"), F.max("pub_date")).first()
    calendar = F.sequence(*[F.lit(day).cast("date") for day in days])
    grid = rows.select("secao").distinct().select("secao", F.explode(calendar).alias("pub_date"))
    counts = rows.groupBy("secao", "pub_date").agg(F.count_distinct("row_id").alias("n"))
    filled = grid.join(counts, ["secao", "pub_date"], "left").na.fill(0, ["n"])
    before = Window.partitionBy("secao", F.weekday("pub_date")).orderBy("pub_date").rowsBetween(-weeks, -1)
    usual = filled.withColumn("past", F.collect_list("n").over(before)).withColumn(
        "usual", F.when(F.size("past") == weeks, median(F.col("past"), weeks)))
    spread = usual.withColumn("spread", F.when(F.col("usual").isNotNull(), median(
        F.transform("past", lambda n: F.abs(n - F.col("usual"))), weeks)))
    far = F.abs(F.col("n") - F.col("usual")) > factor * F.greatest("spread", F.lit(1.0))
    return spread.select("pub_date", "secao", "n", "usual", "spread", far.alias("unusual"))

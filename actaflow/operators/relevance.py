"""Expected human rank of articles, learnt from the ranks people gave.

A sparse linear model over the words of each article finds the few words that
tell important articles.  Articles are dealt into folds by their id, and those
of one fold are judged by a model of the other folds, so no article's own rank
has a part in its estimate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actaflow.sources.tables import materialize

FOLDS = 3
#: Places that words are hashed to.
PLACES = 1 << 15
#: Correlation with the rank that a word must exceed to count.
LEAST_CORRELATION = 0.1


def words(text: Column) -> Column:
    """Distinct lower-case words; none for a null text."""
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))


def expected_rank(articles: DataFrame, text: Column, rank: str = "relevancia", key: str = "article_id") -> DataFrame:
    """``articles`` (one row per ``key``) plus ``predicted``, the rank to expect.

    It lies within the range of the ranks it was learnt from.  An article whose
    fold has no ranks to learn from gets the mean of the other articles' ranks,
    or 0 if there are none.
    """
    fold = F.pmod(F.xxhash64(key), F.lit(FOLDS)).cast("int")
    hashed = HashingTF(inputCol="words", outputCol="features", numFeatures=PLACES, binary=True)
    rows = hashed.transform(articles.select("*", fold.alias("fold"), words(text).alias("words"))).drop("words")
    rows = materialize(rows, "ranked_articles")
    ranked = rows.where(F.col(rank).isNotNull()).withColumn("label", F.col(rank).cast("double"))
    count, total = ranked.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    own = F.col(rank).isNotNull().cast("int")
    mean_of_others = F.coalesce(F.try_divide(total - F.coalesce(rank, F.lit(0)), count - own), F.lit(0.0))

    def judged(i: int) -> DataFrame:
        here, others = rows.where(F.col("fold") == i), ranked.where(F.col("fold") != i)
        spread, low, high = others.agg(F.stddev_pop("label"), F.min("label"), F.max("label")).first()
        if not spread:
            return here.withColumn("predicted", mean_of_others if low is None else F.lit(low))
        model = LinearRegression(regParam=LEAST_CORRELATION * spread, elasticNetParam=1.0, maxIter=50).fit(others)
        found = model.transform(here).withColumnRenamed("prediction", "predicted")
        return found.withColumn("predicted", F.greatest(F.lit(low), F.least(F.lit(high), "predicted")))

    return reduce(DataFrame.unionByName, map(judged, range(FOLDS))).drop("fold", "features")

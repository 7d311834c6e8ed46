"""Ranked full-text search.

Articles are scored by BM25: rare words count more, repeated words count less
each time, and long texts are discounted.  A text is reduced to its length and
the counts of the searched words where it is read.  The best rows of each
phrase are chosen in every task before the few left meet.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actaflow.functions.text import once
from actaflow.operators.articles import current_articles
from actaflow.sources.tables import materialize

WORD = r"[\p{L}\p{Nd}]+"


def phrase_words(phrase: str) -> list[str]:
    """The distinct words of a phrase in lower case."""
    plain = "".join(c if c.isalpha() or c.isdecimal() else " " for c in phrase)
    return list(dict.fromkeys(plain.lower().split()))


def search_articles(articles: DataFrame, phrases: Sequence[str], top: int = 10, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """``(phrase, rank, article_id, score)``: the ``top`` current articles for each
    phrase, by score rounded to six decimals, then id.  Articles without any of
    its words are no answer, and those without a text don't count at all."""
    terms = sorted({word for phrase in phrases for word in phrase_words(phrase)})
    if not terms:
        return articles.sparkSession.createDataFrame([], "phrase string, rank int, article_id long, score double")
    words = F.transform(F.regexp_extract_all(F.col("fulltext"), F.lit(WORD), F.lit(0)), F.lower)
    counted = once(words, lambda found: F.struct(
        F.size(found).alias("size"), once(F.filter(found, lambda w: w.isin(terms)), lambda hits: F.array(
            *[F.size(F.filter(hits, lambda w: w == term)) for term in terms])).alias("times")))
    read = articles.select("article_id", "captured_at", F.when(F.col("fulltext").isNotNull(), counted).alias("words"))
    rows = materialize(current_articles(read, keep=F.col("words").isNotNull()).select("article_id", "words.*"), "search-words")
    n, mean, *holding = rows.agg(F.count("*"), F.avg("size"), *[F.count_if(F.col("times")[i] > 0) for i in range(len(terms))]).first()
    weight = {term: log(1 + (n - df + 0.5) / (df + 0.5)) for term, df in zip(terms, holding)}

    def score(phrase: str):
        total = F.lit(0.0)
        for word in phrase_words(phrase):
            times = F.col("times")[terms.index(word)]
            total += weight[word] * (k1 + 1) * times / (times + k1 * (1 - b) + k1 * b * F.col("size") / (mean or 1.0))
        return F.struct(F.lit(phrase).alias("phrase"), F.round(total, 6).alias("score"), (total > 0).alias("found"))

    scored = rows.select("article_id", F.inline(F.array(*[score(p) for p in dict.fromkeys(phrases)]))).where("found")
    best = Window.partitionBy("phrase").orderBy(F.desc("score"), "article_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("phrase", "rank", "article_id", "score")

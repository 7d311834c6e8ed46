"""Citations between published acts.

An act is cited by its title, such as 'Portaria nº 1.234, de 5 de março de 2021'.
Titles are taken from each text where it is read, so only these short lists are
shuffled, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actaflow.functions.regex import PY_SPACE, ci
from actaflow.operators.articles import current_articles

MONTHS = ["janeiro", "fevereiro", "março", "abril", "maio", "junho", "julho", "agosto", "setembro", "outubro", "novembro", "dezembro"]
#: The parts of a title, with white space between them.  The first word is
#: read whole, which also keeps long runs of letters from being tried again
#: from each letter on.
TITLE = f"{PY_SPACE}+".join([r"(?<!\p{L})\p{L}++", "nº", "[0-9.]+,", "de", "[0-9]{1,2}º?", "de", f"(?:{'|'.join(MONTHS)})", "de", "[0-9]{4}(?![0-9])"])


def titles(text: Column) -> Column:
    """Distinct act titles in ``text``, in lower case, with single spaces and
    without dots; none for null."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(ci(TITLE)), F.lit(0))
    plain = lambda t: F.replace(F.regexp_replace(F.lower(t), "(?U)" + PY_SPACE + "+", " "), F.lit("."))
    return F.array_distinct(F.transform(found, plain))


def cited_acts(articles: DataFrame) -> DataFrame:
    """Titles that current articles cite, other than their own.  ``n_found``
    articles of the archive have the title, and ``cited_article_id`` is theirs
    if there is just one."""
    read = articles.select("article_id", "captured_at", titles(F.col("identifica")).alias("own"), titles(F.col("fulltext")).alias("named"))
    current = current_articles(read)
    holders = (current.select("article_id", F.explode("own").alias("title")).groupBy("title")
               .agg(F.count("*").alias("n_found"), F.min("article_id").alias("holder")))
    cited = current.select("article_id", F.explode(F.array_except("named", "own")).alias("title")).join(holders, "title", "left")
    return cited.select("article_id", "title", F.coalesce("n_found", F.lit(0)).cast("long").alias("n_found"),
                        F.when(F.col("n_found") == 1, F.col("holder")).alias("cited_article_id"))

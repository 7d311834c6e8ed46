"""What late captures change in bulletins that were already sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actaflow.operators.classify import Rule
from actaflow.operators.dates import publication_day
from actaflow.operators.digest import digest_items

#: A change in any of these is worth a correction.
PRINTED = ["pub_date", "section", "text", "importance", "url"]


def digest_corrections(articles: DataFrame, rules: list[Rule], secao: int = 2) -> DataFrame:
    """Bulletin items that were added, removed or changed by captures made after
    their publication day.

    Items are made from the captures on time, and from all.  Only articles with
    a late capture can differ, so the text rules run on these alone.
    """
    on_time = publication_day(F.col("captured_at")) <= F.col("pub_date")
    late = articles.where(~on_time).select("article_id").distinct()
    affected = articles.join(late, "article_id", "left_semi")

    def items(rows: DataFrame, version: str) -> DataFrame:
        made = digest_items(rows, rules, secao=secao, labelled_only=True)
        return made.select("article_id", "act_pos", F.struct(*PRINTED).alias("item"), F.lit(version).alias("version"))

    both = items(affected.where(on_time), "sent").unionByName(items(affected, "now"))
    of = lambda version: F.max(F.when(F.col("version") == version, F.col("item"))).alias(version)
    pairs = both.groupBy("article_id", "act_pos").agg(of("sent"), of("now")).where(~F.col("sent").eqNullSafe(F.col("now")))
    change = F.when(F.col("sent").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    shown = F.coalesce("now", "sent")
    return pairs.select(shown["pub_date"].alias("pub_date"), "article_id", "act_pos", change.alias("change"),
                        shown["section"].alias("section"), shown["text"].alias("text"))

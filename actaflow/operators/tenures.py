"""Who held which post, from when to when.

Each personnel act names a person and a post.  An appointment lasts until the
first later dismissal of the same person from the same post.  Only the distinct
days of each person and post are put in order, so a name with very many acts
is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actaflow.functions import rules as R
from actaflow.functions.regex import NON_WORD, PY_SPACE

APPOINTS = r"^(?:nomear|designar)"
PERSON = rf"(?s)^(?:{'|'.join(R.ACT_VERBS)})(?:, a pedido,)?(.*?)(?:,| para | do cargo | da função |\z)"
POST = rf"(?s)(?:^|{NON_WORD})(?:cargo|função)(?={NON_WORD})(?:.*?{NON_WORD})de(?={NON_WORD}|\z)([^,(.]*)"


def personnel_moves(acts: DataFrame) -> DataFrame:
    """``(article_id, act_pos, day, appoints, person, post)`` of each act that
    names a person and a post.  Names are in lower case with single spaces."""
    plain = acts.withColumn("text", F.regexp_replace(F.lower("text"), "(?U)" + PY_SPACE + "+", " "))
    found = plain.select("article_id", "act_pos", F.col("pub_date").alias("day"), F.col("text").rlike(APPOINTS).alias("appoints"),
                         F.trim(F.regexp_extract("text", PERSON, 1)).alias("person"), F.trim(F.regexp_extract("text", POST, 1)).alias("post"))
    return found.where("person != '' and post != ''")


def post_tenures(moves: DataFrame) -> DataFrame:
    """One row for each appointment in ``moves``: ``since`` its day, ``until``
    that of the dismissal which ends it, null while it lasts."""
    of = ["person", "post"]
    days = moves.groupBy(*of, "day").agg(F.bool_or("appoints").alias("appoints"), F.bool_or(~F.col("appoints")).alias("dismisses"))
    later = Window.partitionBy(*of).orderBy(F.unix_date("day")).rangeBetween(1, Window.unboundedFollowing)
    ends = days.withColumn("until", F.min(F.when(F.col("dismisses"), F.col("day"))).over(later)).where("appoints")
    return (moves.where("appoints").join(ends.select(*of, "day", "until"), [*of, "day"])
            .select("article_id", "act_pos", *of, F.col("day").alias("since"), "until"))

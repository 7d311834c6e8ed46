"""Personnel acts: routing, splitting, rank filtering and the cleaning chain.

An article whose text holds an act verb (appoint / dismiss) is cut into an
array of acts in a projection of its own; the acts are trimmed and
rank-filtered inside the array, so every regex runs once per act, and then
become rows with ``inline``.  Each kept act passes, in this order, four
redactions, verb conjugation, rank tags, the phrase rewrite chosen by the
verb, agency acronyms and effective-date removal.  Every step is a narrow projection, so the whole chain runs inside
the tasks that read the articles: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actaflow.functions import text as T


def route_articles(df: DataFrame, text_col: str = "fulltext") -> DataFrame:
    """Add ``has_act``: whether the text holds an act verb."""
    return df.withColumn("has_act", T.has_act(F.col(text_col)))


ACTS = "_acts"


def with_act_array(df: DataFrame, text_col: str = "fulltext") -> DataFrame:
    """Add the raw acts of ``text_col`` as an array column, in a projection
    of its own so that the extraction runs once per article however often
    later steps read the array."""
    return df.withColumn(ACTS, T.split_act_texts(F.col(text_col)))


def trimmed_acts(acts: Column, keep_low_rank: bool = True) -> Column:
    """Array of ``struct(pos, text)``: each act trimmed at its first sentence
    end, with its position in the text.  Without ``keep_low_rank`` the acts
    holding only low rank codes are dropped, positions unchanged.  The
    filter works on the array, so each act is trimmed once and tested on
    the trimmed value, before any row is generated."""
    arr = F.transform(acts, lambda a, i: F.struct(i.alias("pos"), T.trim_act_tail(a).alias("text")))
    return arr if keep_low_rank else F.filter(arr, lambda x: T.keeps_rank(x["text"]))


def split_acts(df: DataFrame, text_col: str = "fulltext", keep_low_rank: bool = True) -> DataFrame:
    """One row per act (``act_pos`` from 0 in text order), each act trimmed
    at its first sentence end.  Rows without act verbs give no rows; with
    ``keep_low_rank`` false, low-rank acts are dropped as well."""
    cols = [c for c in df.columns if c != text_col]
    staged = with_act_array(df, text_col)
    exploded = staged.select(*cols, F.inline(trimmed_acts(F.col(ACTS), keep_low_rank)))
    return exploded.select(*cols, "text", F.col("pos").cast("int").alias("act_pos"))


def drop_low_rank(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop acts holding a low rank code and no high one."""
    return df.where(T.keeps_rank(F.col(text_col)))


def redact_numbers(col: Column) -> Column:
    """Staff, taxpayer, post and case numbers removed, in that order."""
    return T.redact_case_number(T.redact_post_number(T.redact_tax_id(T.redact_staff_id(col))))


def clean_act_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """The cleaning chain after the rank filter, applied to ``text_col``.

    The chain is split into projections at the points where the next step
    reads its input more than once (the verb-dependent phrase rewrite), so
    Catalyst keeps each intermediate text as one value instead of inlining
    the regex chain several times.
    """
    c = F.col(text_col)
    step1 = df.withColumn(text_col, T.standardize_ranks(T.conjugate_verbs(redact_numbers(c))))
    step2 = step1.withColumn(text_col, T.simplify_by_act_type(F.col(text_col)))
    return step2.withColumn(text_col, T.remove_effective_dates(T.abbreviate_agencies(F.col(text_col))))


def clean_acts(df: DataFrame, text_col: str = "fulltext") -> DataFrame:
    """Articles to cleaned acts: split (with tail trim), rank filter on the
    raw act, then the cleaning chain.  ``act_pos`` keeps its split position,
    so dropped acts leave gaps."""
    return clean_act_text(split_acts(df, text_col, keep_low_rank=False))


def clean_other_text(col: Column, n: int = 400) -> Column:
    """Text of an article without acts: preamble removed, then truncated.
    Nothing is redacted."""
    return T.truncate_text(T.remove_preamble(col), n)

"""Digest items, heading statistics, ranking and rendering.

Items come from one pass over the current articles: an article with act
verbs yields its acts, an article without yields itself, both from a single
generator, so act and other items never need a union of two scans.  Heading
statistics, ranks and rendered blocks are aggregates keyed by
``(pub_date, section)`` and then ``pub_date``; both aggregate map-side before
their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actaflow.functions import rules as R
from actaflow.functions import text as T
from actaflow.operators.acts import ACTS, clean_other_text, redact_numbers, trimmed_acts, with_act_array
from actaflow.operators.articles import current_articles, relevant
from actaflow.operators.classify import (Rule, derive_rule_list, first_match_label,
                                         reclassify, weight_of)

ITEM_COLUMNS = ["pub_date", "article_id", "act_pos", "kind", "text", "importance", "section", "url"]
#: What items are made from.
ARTICLE_COLUMNS = ["article_id", "captured_at", "pub_date", "relevancia", "secao", "orgao", "fulltext", "url"]


def candidate_articles(articles: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Current captures ranked relevant that have a text."""
    return current_articles(articles, ARTICLE_COLUMNS + (extra or []), relevant() & F.col("fulltext").isNotNull())


def raw_items(articles: DataFrame, rules: list[Rule], keep: list[str] | None = None,
              labelled_only: bool = False) -> DataFrame:
    """Labelled items before cleaning: one row per act that passes the rank
    filter, already trimmed at its first sentence end, or one row per
    article without acts (``kind`` 'act' / 'other').  An article whose acts
    all hold low ranks gives no row."""
    keep = keep or []
    labelled = articles.withColumn("label", first_match_label(F.col("orgao"), rules))
    if labelled_only:
        labelled = labelled.where(F.col("label").isNotNull())
    staged = with_act_array(labelled, "fulltext")
    acts = F.col(ACTS)
    act_rows = F.transform(trimmed_acts(acts, keep_low_rank=False),
                           lambda x: F.struct(x["pos"].alias("pos"), F.lit("act").alias("kind"),
                                              x["text"].alias("text")))
    other_row = F.array(F.struct(F.lit(0).alias("pos"), F.lit("other").alias("kind"),
                                 F.col("fulltext").alias("text")))
    pieces = F.when(F.size(acts) > 0, act_rows).otherwise(other_row)
    base = ["pub_date", "article_id", "secao", "label", "url"] + keep
    return staged.select(*base, F.inline(pieces)).withColumnRenamed("pos", "act_pos")


def digest_items(articles: DataFrame, rules: list[Rule], keep: list[str] | None = None,
                 secao: int | None = None, labelled_only: bool = False) -> DataFrame:
    """Labelled, cleaned, scored digest items of the relevant current articles.

    Acts are trimmed at their first sentence end, filtered on rank, cleaned
    and relabelled from their text when their heading is presidential; other
    articles lose their preamble and are truncated.  Rows with a null label
    stay, with a null section, unless ``labelled_only``.  ``secao``
    keeps only articles whose current capture is of that section.  ``keep``
    carries extra article columns.

    Both restrictions are applied to the articles, before the text work:
    relabelling never turns a label null or non-null, so dropping null
    labels early gives the same items, and a filter on the derived section
    would otherwise be pushed below the cleaning projections with the whole
    regex chain inlined into it.
    """
    keep = list(keep or [])
    derived = derive_rule_list(rules)
    cands = candidate_articles(articles, keep)
    if secao is not None:
        cands = cands.where(F.col("secao") == secao)
    items = raw_items(cands, rules, keep, labelled_only)
    is_act = F.col("kind") == "act"
    text = F.col("text")
    # One pass for both kinds: each step is a CASE on the kind, so acts and
    # other articles flow through the same projections without a union.
    step1 = items.withColumn("text", F.when(is_act, T.standardize_ranks(T.conjugate_verbs(redact_numbers(text))))
                             .otherwise(clean_other_text(text)))
    step2 = step1.withColumn("text", F.when(is_act, T.simplify_by_act_type(text)).otherwise(text))
    step3 = step2.withColumn("text", F.when(is_act, T.remove_effective_dates(T.abbreviate_agencies(text)))
                             .otherwise(text))
    scored = step3.select(
        "*",
        T.score_importance(text).alias("importance"),
        F.when(is_act, reclassify(F.col("label"), text, rules, derived)).otherwise(F.col("label")).alias("section"))
    return scored.select(*ITEM_COLUMNS, *keep, "secao", "label")


def section_stats(items: DataFrame) -> DataFrame:
    """Per (pub_date, section): max and sum of importance and item count."""
    return (items.where(F.col("section").isNotNull())
            .groupBy("pub_date", "section")
            .agg(F.max("importance").cast("int").alias("max_importance"),
                 F.sum("importance").cast("long").alias("sum_importance"),
                 F.count(F.lit(1)).alias("n_items")))


def join_section_weight(stats: DataFrame, rules: list[Rule]) -> DataFrame:
    """Heading statistics plus the label weight (largest importance among the
    label's rules), looked up in a literal map: one weight per label."""
    return stats.withColumn("weight", weight_of(F.col("section"), rules))


def section_order_key(max_col: Column, sum_col: Column, weight_col: Column, section: Column) -> Column:
    """Ascending sort key: max desc, sum desc, weight desc (nulls last),
    section ascending by code point."""
    return F.struct((-max_col).alias("k1"), (-sum_col).alias("k2"), weight_col.isNull().alias("k3"),
                    (-F.coalesce(weight_col, F.lit(0))).alias("k4"), section.alias("k5"))


def rank_sections(weighted: DataFrame) -> DataFrame:
    """Number each day's headings from 1 by max, sum, weight (nulls last), name."""
    w = Window.partitionBy("pub_date").orderBy(
        F.col("max_importance").desc(), F.col("sum_importance").desc(),
        F.col("weight").desc_nulls_last(), F.col("section").asc())
    return weighted.withColumn("section_rank", F.row_number().over(w).cast("int"))


def item_order_key(items_importance: Column, kind: Column, article_id: Column, act_pos: Column) -> Column:
    """Ascending sort key: importance desc, acts before others, article, position."""
    return F.struct((-items_importance).alias("k1"), kind.alias("k2"),
                    article_id.alias("k3"), act_pos.alias("k4"))


def rank_items(items: DataFrame) -> DataFrame:
    """Number items within (pub_date, section) from 1."""
    w = Window.partitionBy("pub_date", "section").orderBy(
        F.col("importance").desc(), F.col("kind").asc(), F.col("article_id").asc(), F.col("act_pos").asc())
    return items.where(F.col("section").isNotNull()).withColumn("item_rank", F.row_number().over(w).cast("int"))


def item_line(text: Column, url: Column, icon: Column | None = None) -> Column:
    """An item paragraph: icon, space, text and, when present, a link line."""
    icon = T.assign_icon(text) if icon is None else icon
    return F.concat(icon, F.lit(" "), text, F.coalesce(F.concat(F.lit("\n"), url), F.lit("")))


def heading_blocks(items: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per (pub_date, section): statistics, weight and the rendered
    block ('*section*' then each item after a blank line, in item order).

    Lines are built before the shuffle, then gathered per heading and sorted
    by the item key inside the aggregate, so no window is needed.
    """
    lined = (items.where(F.col("section").isNotNull())
             .select("pub_date", "section", "importance",
                     F.struct(item_order_key(F.col("importance"), F.col("kind"), F.col("article_id"),
                                             F.col("act_pos")).alias("k"),
                              item_line(F.col("text"), F.col("url")).alias("line")).alias("item")))
    agg = lined.groupBy("pub_date", "section").agg(
        F.max("importance").cast("int").alias("max_importance"),
        F.sum("importance").cast("long").alias("sum_importance"),
        F.count(F.lit(1)).alias("n_items"),
        F.sort_array(F.collect_list("item")).alias("items"))
    block = F.concat(F.lit("*"), F.col("section"), F.lit("*"),
                     F.array_join(F.transform("items", lambda x: F.concat(F.lit("\n\n"), x["line"])), ""))
    return join_section_weight(agg.select("pub_date", "section", "max_importance", "sum_importance",
                                          "n_items", block.alias("block")), rules)


def render_digests(blocks: DataFrame, title: str = R.DIGEST_TITLE,
                   footer: str = R.DIGEST_FOOTER, trailer: str | None = None) -> DataFrame:
    """One body per day: title, headings in rank order, footer (and an
    optional trailer line), paragraphs joined by a blank line."""
    key = section_order_key(F.col("max_importance"), F.col("sum_importance"), F.col("weight"),
                            F.col("section"))
    per_day = blocks.groupBy("pub_date").agg(
        F.sort_array(F.collect_list(F.struct(key.alias("k"), F.col("block").alias("b")))).alias("bs"))
    pre, post = title.split("{dm}")
    head = F.concat(F.lit(pre), F.date_format("pub_date", "dd/MM"), F.lit(post))
    parts = [head, F.array_join(F.transform("bs", lambda x: x["b"]), "\n\n"), F.lit(footer)]
    if trailer:
        parts.append(F.lit(trailer))
    return per_day.select("pub_date", F.lit(2).alias("secao"), F.concat_ws("\n\n", *parts).alias("body"))

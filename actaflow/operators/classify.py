"""Agency labelling with an ordered rule table.

A rule table has columns ``priority, regex, label, importance``; the rule
with the smallest priority whose pattern is found in the text wins, matched
case-sensitively.  The rules are folded into ``CASE WHEN`` expressions that
every executor evaluates in codegen: no join, no shuffle, and a literal pattern
is a plain substring search.  Blocks of rules are nested, so a rule table of any
length takes the same path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actaflow.functions import rules as R
from actaflow.functions.regex import cs, is_literal
from actaflow.operators.articles import current_articles

#: Rules in one CASE WHEN.
BLOCK = 200


@dataclass(frozen=True)
class Rule:
    priority: int
    regex: str
    label: str
    importance: int


def collect_rules(rules: DataFrame) -> list[Rule]:
    """All rules in priority order."""
    rows = rules.select("priority", "regex", "label", "importance").orderBy("priority").collect()
    return [Rule(r.priority, r.regex, r.label, r.importance) for r in rows]


def rule_matches(col: Column, pattern: str) -> Column:
    """Case-sensitive search of ``pattern`` anywhere in ``col``."""
    if is_literal(pattern):
        return F.instr(col, pattern) > 0
    return col.rlike(cs(pattern))


def _chain(col: Column, rules: list[Rule], value, default: Column | None = None) -> Column | None:
    """Value of the first matching rule, else ``default``; None without rules."""
    expr = default
    for start in reversed(range(0, len(rules), BLOCK)):
        block = F
        for rule in rules[start:start + BLOCK]:
            block = block.when(rule_matches(col, rule.regex), F.lit(value(rule)))
        expr = block if expr is None else block.otherwise(expr)
    return expr


def first_match_label(col: Column, rules: list[Rule]) -> Column:
    """Label of the first matching rule; null when none matches or ``col`` is null."""
    expr = _chain(col, rules, lambda r: r.label)
    return F.lit(None).cast("string") if expr is None else expr


def first_match_importance(col: Column, rules: list[Rule]) -> Column:
    expr = _chain(col, rules, lambda r: r.importance)
    return F.lit(None).cast("int") if expr is None else expr.cast("int")


def classify_first_match(df: DataFrame, rules: list[Rule], col: str = "orgao",
                         label_col: str = "label",
                         importance_col: str | None = "importance") -> DataFrame:
    """Add the first-match label (and its importance) of ``col``."""
    out = df.withColumn(label_col, first_match_label(F.col(col), rules))
    if importance_col:
        out = out.withColumn(importance_col, first_match_importance(F.col(col), rules))
    return out


def rule_usage(articles: DataFrame, rules: DataFrame) -> DataFrame:
    """Each rule with the current articles that it labels (``n_articles``) and
    those that it matches but an earlier rule labels (``n_hidden``).  The rules
    run once per distinct agency name."""
    names = (current_articles(articles, ["orgao"], F.col("orgao").isNotNull())
             .groupBy("orgao").agg(F.count("*").alias("n")))
    matching = F.array_compact(F.array(*[F.when(rule_matches(F.col("orgao"), r.regex), F.lit(r.priority))
                                         for r in collect_rules(rules)]).cast("array<int>"))
    counts = (names.select("n", F.posexplode(matching).alias("before", "priority")).groupBy("priority")
              .agg(F.sum(F.when(F.col("before") == 0, F.col("n"))).alias("n_articles"),
                   F.sum(F.when(F.col("before") > 0, F.col("n"))).alias("n_hidden")))
    return rules.join(counts, "priority", "left").na.fill(0, ["n_articles", "n_hidden"])


def derive_rules(rules: DataFrame, word: str = R.MINISTRY_WORD,
                 replacement: str = R.MINISTER_PATTERN) -> DataFrame:
    """Minister rules: the rules whose pattern names a ministry, with that
    word replaced by the minister's title pattern.  Priority is kept, so the
    derived rules keep the base order."""
    return (rules.where(F.instr(F.col("regex"), word) > 0)
            .select("priority",
                    F.replace(F.col("regex"), F.lit(word), F.lit(replacement)).alias("regex"),
                    "label", "importance"))


def derive_rule_list(rules: list[Rule], word: str = R.MINISTRY_WORD,
                     replacement: str = R.MINISTER_PATTERN) -> list[Rule]:
    """:func:`derive_rules` on an already collected rule list."""
    return [Rule(r.priority, r.regex.replace(word, replacement), r.label, r.importance)
            for r in rules if word in r.regex]


def reclassify(label: Column, text: Column, base: list[Rule], derived: list[Rule],
               eligible=tuple(R.PRESIDENTIAL_LABELS)) -> Column:
    """Relabel rows whose label is in ``eligible`` from their text.

    Rules are tried as the sequence base-then-derived while the label stays
    eligible: the first matching rule with a non-eligible label wins; failing
    that, the last matching rule with an eligible label; failing that, the
    old label.  Other rows keep their label.
    """
    sequence = list(base) + list(derived)
    outside = [r for r in sequence if r.label not in eligible]
    inside = [r for r in reversed(sequence) if r.label in eligible]
    if not sequence:
        return label
    return F.when(label.isin(*eligible), _chain(text, outside + inside, lambda r: r.label, label)).otherwise(label)


def label_weights(rules: list[Rule]) -> dict[str, int]:
    """One weight per label: the largest importance among its rules."""
    weights: dict[str, int] = {}
    for r in rules:
        weights[r.label] = max(r.importance, weights.get(r.label, r.importance))
    return weights


def weight_of(label: Column, rules: list[Rule]) -> Column:
    """Weight of ``label`` from a literal map; null for an unknown label."""
    weights = label_weights(rules)
    if not weights:
        return F.lit(None).cast("int")
    pairs = [x for k, v in weights.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), label).cast("int")

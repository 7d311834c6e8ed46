"""Scan of texts for secrets, with false alarms removed by a random forest.

Long strings with digits are candidates.  A forest trained on labelled
findings judges each by its length, its changes between kinds of characters,
how much of it is common words, the path it was found under and the words
around it.  All of it is DataFrame operations and Spark ML; no Python runs on
the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actaflow.llm.multiset import once

#: Characters of the shortest candidate, and of its surroundings that are shown.
SHORTEST, SHOWN = 16, 160
VALUE = rf"[A-Za-z0-9+/_-]{{{SHORTEST},}}={{0,2}}"
#: What stands before secrets, and before strings that only look like them.
CREDENTIAL = r"(?i)pass|pwd|secret|token|api|key|auth|credential|bearer"
HARMLESS = r"(?i)sha|commit|md5|checksum|digest|hash|uuid|serial|order|invoice|card|track|isbn|build|revision"
ASSIGNED, UNIT = r"[=:]\W*$", "^[0-9]"
TRIAL_PATH = r"(?i)test|example|sample|fixture|mock|docs?/"
CLUES = ["credential", "harmless", "assigned", "unit"]


def with_clues(found: DataFrame) -> DataFrame:
    """Findings (value, before, after, path) with the ``CLUES`` that
    ``candidates`` takes from the words around each."""
    before, after = F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))
    return found.withColumns({"credential": before.rlike(CREDENTIAL), "harmless": before.rlike(HARMLESS),
                              "assigned": before.rlike(ASSIGNED), "unit": after.rlike(UNIT)})


def candidates(docs: DataFrame, text: Column, path: Column, keep: list[str]) -> DataFrame:
    """One row a candidate: the columns ``keep`` of ``docs``, then ``path``, ``at``
    (the number of its word in the text), ``value``, ``before``, ``after`` and
    the ``CLUES``.

    A word may hold several, as in ``name=value``.  The clues come from the whole
    of the two words before it, of its own word up to the value, and of the
    next word.  ``before`` and ``after`` show only the closest characters, so
    that a long word with many values is not copied for each.  Null and
    empty texts have none.
    """
    def values(word: Column) -> Column:
        # No clue reaches from a value into what lies between two of them, so
        # the first piece that gives one holds for all values behind it.
        def first(pieces: Column, pattern: str) -> Column:
            at = F.array_position(F.transform(pieces, lambda x: x.rlike(pattern)), True)
            return F.when(at > 0, at - 1)

        firsts = F.struct(*[x for name, pattern in (("credential", CREDENTIAL), ("harmless", HARMLESS)) for x in (
            word["lead"].rlike(pattern).alias(name), first(word["between"], pattern).alias(name + "_between"),
            first(word["values"], pattern).alias(name + "_value"))])

        def finding(first: Column, value: Column, i: Column) -> Column:
            own = F.get(word["between"], i)
            before = F.when(i == 0, F.concat_ws(" ", word["lead"], own)).otherwise(F.concat(F.substring(F.get(word["values"], i - 1), -SHOWN, SHOWN), own))
            flag = lambda name: first[name] | F.coalesce(first[name + "_between"] <= i, F.lit(False)) | F.coalesce(first[name + "_value"] < i, F.lit(False))
            return F.struct(word["at"].alias("at"), value.alias("value"), F.substring(before, -SHOWN, SHOWN).alias("before"),
                            F.substring(word["after"], 1, SHOWN).alias("after"), flag("credential").alias("credential"), flag("harmless").alias("harmless"),
                            before.rlike(ASSIGNED).alias("assigned"), word["after"].rlike(UNIT).alias("unit"))

        return once(firsts, lambda first: F.transform(word["values"], lambda value, i: finding(first, value, i)))

    def found(words: Column) -> Column:
        word = lambda i: F.coalesce(F.get(words, i), F.lit(""))
        places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: (F.length(word(i)) >= SHORTEST) & word(i).rlike("[0-9]") & word(i).rlike(VALUE))
        return F.filter(F.flatten(F.transform(places, lambda i: once(F.struct(
            i.alias("at"), F.regexp_extract_all(word(i), F.lit(VALUE), F.lit(0)).alias("values"), F.split(word(i), VALUE, -1).alias("between"),
            F.concat_ws(" ", word(i - 2), word(i - 1)).alias("lead"), word(i + 1).alias("after")), values))), lambda x: x["value"].rlike("[0-9]"))

    rows = docs.select(*keep, F.coalesce(path, F.lit("")).alias("path"),
                       F.explode_outer(once(F.split(F.coalesce(text, F.lit("")), r"\s+"), found)).alias("found"))
    return rows.where("found is not null").select(*keep, "path", "found.*")


def common_words(docs: DataFrame, text: Column, size: int = 4096) -> list[str]:
    """The ``size`` words of three letters or more that the most texts hold, ties in
    alphabetical order.  Words that only one text holds are not common."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit("[a-z]{3,}"), F.lit(0)))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where("n > 1")
    return [r.word for r in counts.orderBy(F.desc("n"), "word").limit(size).collect()]


@dataclass(frozen=True)
class Judge:
    """A forest and the words it knows.  Without a forest, every finding has the
    same ``score``."""

    forest: PipelineModel | None
    words: tuple[str, ...]
    score: float


def _features(words: Sequence[str]) -> dict[str, Column]:
    value = F.col("value")
    size = F.length(value)
    share = lambda kind: F.regexp_count(value, F.lit(kind)) / size
    known = F.filter(F.regexp_extract_all(F.lower(value), F.lit("[a-z]{3,}"), F.lit(0)), lambda w: w.isin(*words) if words else F.lit(False))
    return {"f_length": size.cast("double"), "f_digits": share("[0-9]"), "f_upper": share("[A-Z]"), "f_lower": share("[a-z]"),
            "f_runs": share("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"), "f_hex": value.rlike("^[0-9a-f]+$").cast("double"),
            "f_distinct": F.size(F.array_distinct(F.split(value, ""))) / size, "f_words": F.length(F.array_join(known, "")) / size,
            "f_trial_path": F.coalesce(F.col("path"), F.lit("")).rlike(TRIAL_PATH).cast("double"),
            **{"f_" + clue: F.col(clue).cast("double") for clue in CLUES}}


def train_forest(labelled: DataFrame, words: Sequence[str] = (), trees: int = 20, depth: int = 6, seed: int = 7) -> Judge:
    """Judge from findings with clues and a ``label``: 1 for a secret, 0 for a
    false alarm.  ``words`` are those that speak against a secret.

    If all labels are alike, every finding gets that label as its score, and
    without any labels 0.5, as nothing tells false alarms apart.
    """
    rows = labelled.where("value != '' and label is not null")
    labels = [r.label for r in rows.select(F.col("label").cast("double").alias("label")).distinct().collect()]
    if len(labels) < 2:
        return Judge(None, tuple(words), labels[0] if labels else 0.5)
    features = _features(words)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    stages = [VectorAssembler(inputCols=list(features), outputCol="features"), forest]
    model = Pipeline(stages=stages).fit(rows.withColumns(features).select(*features, F.col("label").cast("double")))
    return Judge(model, tuple(words), 0.5)


def judge(found: DataFrame, by: Judge) -> DataFrame:
    """``found`` with ``score``, the probability of a secret."""
    if by.forest is None:
        return found.withColumn("score", F.lit(by.score))
    scored = by.forest.transform(found.withColumns(_features(by.words)))
    return scored.select(*found.columns, vector_to_array("probability")[1].alias("score"))

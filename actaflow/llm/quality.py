"""Text quality scores from boosted trees over document statistics."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actaflow.llm.gbt import Trees, train

#: Labelled texts that a classifier is fitted on at most.
TRAINING_ROWS = 20_000

_KIND = np.full(256, 5)  # other signs
_KIND[[9, 10, 13, 32]] = 0
_KIND[ord("a"):ord("z") + 1] = 1
_KIND[ord("A"):ord("Z") + 1] = 2
_KIND[ord("0"):ord("9") + 1] = 3
_KIND[128:] = 4
_MARKS = b".,;:!?|#*$%&<>{}()[]=\"'-/@_"
_LETTER = re.compile(r"[^\W\d_]")


def statistics(text: str | None) -> list[float]:
    """Numbers that describe the whole text: lengths, shares of character
    kinds and marks, repeated words and lines.  Null counts as empty."""
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(raw, minlength=256)
    size = max(1, len(raw))
    kinds = np.bincount(_KIND, counts, 6) / size
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    n = max(1, len(words))
    distinct = set(words)
    same_as_last = sum(map(str.__eq__, words, words[1:]))
    ends = sum(1 for w in words if not _LETTER.match(w[-1]))
    return [np.log1p(len(raw)), np.log1p(len(words)), np.log1p(len(lines)), len(raw) / n, *kinds,
            *(counts[list(_MARKS)] / n), len(distinct) / n, len(distinct) / n ** 0.7, same_as_last / n, ends / n,
            len(set(lines)) / max(1, len(lines)), len(words) / max(1, len(lines)), len(max(distinct, key=len, default=""))]


def _table(texts) -> np.ndarray:
    return np.array([statistics(t) for t in texts], dtype=float).reshape(len(texts), -1)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> Trees:
    """Trees that tell label 1 from label 0, fitted on at most ``rows``
    labelled texts, the same ones on every run.

    Only the numbers of ``statistics`` reach the Spark driver.  Labels that are
    null or that name no document are passed over.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
              .groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(rows))
    numbers = F.pandas_udf(lambda texts: pd.Series(list(_table(texts))), "array<double>")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # At most `rows` ids and labels: small whatever the size of the corpus.
    sample = texts.join(F.broadcast(chosen), "id").select("id", "label", numbers("text").alias("x")).limit(2 * rows).toPandas()
    sample = sample.sort_values("id", kind="stable")
    if not len(sample):
        return train(np.zeros((0, 1)), np.zeros(0))
    return train(np.stack(sample["x"].to_numpy()), sample["label"].to_numpy())


def quality_score(text: Column, trees: Trees) -> Column:
    """Probability that a text is good, from 0 to 1; null counts as empty."""
    return F.pandas_udf(lambda texts: pd.Series(trees.score(_table(texts)), dtype=float), "double")(text)

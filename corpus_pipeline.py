"""From raw documents to training tokens.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it kept, and its result is written as Parquet before the next step
reads it, so a lost executor never costs more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actaflow.llm import bpe
from actaflow.llm.boilerplate import drop_boilerplate
from actaflow.llm.decontaminate import leaks
from actaflow.llm.jobs import training_labels
from actaflow.llm.quality import fit_quality, quality_score
from actaflow.llm.simhash import near_duplicates
from actaflow.llm.wordcache import tokenizer_path
from actaflow.sources.tables import materialize, table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    trees = fit_quality(spark.read.parquet(table_path(sf_dir, "documents")), training_labels(spark, sf_dir))
    return docs.where(quality_score(F.col("text"), trees) >= 0.5)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many pages."""
    return drop_boilerplate(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` as a single column ``row``, and their ``text``.  Columns added
    beside them can't clash with any of the documents."""
    return docs.select(F.struct("*").alias("row"), "text")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id.  Rows
    that repeat its id and text go.  Documents without an id come after all
    others, under a large number made from their text."""
    text = F.xxhash64("text")
    made = F.shiftrightunsigned(text, 2).bitwiseOR(F.lit(1 << 62))
    rows = whole_rows(docs).select("*", F.coalesce(F.col("row.doc_id").cast("long"), made).alias("row_id"), text.alias("text_hash"))
    groups = near_duplicates(rows, words=3, radius=3, id_col="row_id")
    first = groups.where("row_id = component_id").select("row_id").distinct()
    return rows.join(first, "row_id", "left_semi").dropDuplicates(["row_id", "text_hash"]).select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item.  Rows are told apart
    by a hash of id and text, as ids can be missing or shared."""
    rows = whole_rows(docs).withColumn("row_hash", F.xxhash64("row.doc_id", "text"))
    found = leaks(rows, spark.read.parquet(table_path(sf_dir, "benchmark")), id_col="row_hash")
    return rows.join(found.select("row_hash").distinct(), "row_hash", "left_anti").select("row.*")


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of each document, as little-endian unsigned 32-bit integers."""
    coded = docs.select("doc_id", "source", "lang", bpe.encode(F.col("text"), tokenizer_path("word_bpe_49k.json")).alias("ids"))
    return coded.withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_boilerplate),
    ("SimHash near-dedup", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("BPE encoding", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs

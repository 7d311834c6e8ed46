"""The corpus jobs: each applies one operator of this package to its table.

Every job takes ``(spark, root)``, where ``root`` is the folder of the input
tables, and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actaflow.llm import bpe
from actaflow.llm.boilerplate import drop_boilerplate
from actaflow.llm.decontaminate import leaks
from actaflow.llm.fim import fill_in_middle, restore
from actaflow.llm.pagetext import page_text
from actaflow.llm.quality import fit_quality, quality_score
from actaflow.llm.simhash import near_duplicates
from actaflow.llm.tokencount import token_counts
from actaflow.llm.tokenfiles import read_token_files, write_token_files
from actaflow.llm.vectorcodes import compress
from actaflow.llm.wordcache import tokenizer_path
from actaflow.sources.tables import fresh_dir, materialize, table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, for tests."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "labels").where(~held_out(F.col("doc_id")))


def site_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    docs = _table(spark, root, "documents")
    return drop_boilerplate(docs).select("doc_id", "source", "text")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of documents
    linked to it at three or fewer differing bits."""
    groups = near_duplicates(_table(spark, root, "documents"), words=3, radius=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learnt from its labelled part."""
    docs = _table(spark, root, "documents")
    trees = fit_quality(docs, training_labels(spark, root))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Ids of every document under a word-level BPE, and the text they decode to."""
    path = tokenizer_path("word_bpe_49k.json")
    coded = _table(spark, root, "documents").select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(bpe.decode(F.col("ids"), path), 256).alias("decoded_sha256"))


def byte_token_counts(spark: SparkSession, root: str, limit: int = 512) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it goes
    over a context of ``limit`` tokens."""
    docs = _table(spark, root, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_counts(docs, tokenizer_path("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token-id files of all documents, and what they hold for each document."""
    out = fresh_dir(spark, "token-shards")
    write_token_files(_table(spark, root, "documents"), out, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, out).withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, and which."""
    return leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page."""
    pages = _table(spark, root, "pages").select("page_id", "url", page_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding as eight hexadecimal codes, with its error, the
    error of all vectors of its label, and a digest of the codebooks."""
    codebooks, coded = compress(_table(spark, root, "embeddings"), keep=["label"])
    numbers = ",".join(str(x) for book in codebooks for x in book.flatten())
    coded = materialize(coded, "vector-codes")
    # Written first, so that Spark knows how small it is and need not shuffle the vectors.
    labels = materialize(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digits = F.transform("code", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def infill_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document in fill-in-the-middle form, as digests, and whether it can
    be put together again."""
    made = fill_in_middle(_table(spark, root, "documents"))
    chars = lambda c: F.char_length(c).cast("long")
    return made.select("doc_id", "n", "form", chars("prefix").alias("prefix_chars"), chars("middle").alias("middle_chars"),
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))

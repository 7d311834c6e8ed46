"""Worked cases for the Column text operators.  All texts are made up for the
tests and only imitate the style of gazette acts."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F
from actaflow.operators.dates import publication_day
from actaflow.operators.posts import strip_trailer, topic_hashtag


def one(spark, fn, value):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(fn(F.col("t")).alias("r")).first().r


def test_publication_day(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 15, 2, 30),), (dt.datetime(2018, 1, 15, 3, 0),)], "ts timestamp")
    got = [r.d for r in df.select(publication_day(F.col("ts")).alias("d")).collect()]
    assert got == [dt.date(2018, 1, 14), dt.date(2018, 1, 15)]


def test_topic_hashtag_and_trailer(spark):
    assert one(spark, topic_hashtag, "Desenv. Regional*") == "#Desenv_Regional"
    assert one(spark, strip_trailer, "T\n\nA\n\n👑🎩") == "T\n\nA"
    assert one(spark, strip_trailer, "T\n\nA\n\n👑🎩\n") == "T\n\nA\n"
    assert one(spark, strip_trailer, "T\n\nA\nB") == "T\n\nA\nB"

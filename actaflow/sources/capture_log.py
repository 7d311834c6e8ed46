"""Capture-log exports: one item per captured article link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actaflow.sources.strictjson import json_object


def scan_capture_log(log: DataFrame) -> DataFrame:
    """One row per item (repeated exports collapse; copies are identical),
    with the section stored in the item's JSON payload."""
    secao = json_object(F.col("payload"), "struct<secao: int>")["secao"]
    return (log.dropDuplicates(["item_id"])
            .select("item_id", "source", "url", "pub_date", "captured_at", secao.alias("secao")))

"""Listing pages of the publisher's site.

Each fetched page embeds the day's article list as JSON inside the element
whose opening tag has ``id="params"``.  The JSON is cut out with a regex
and parsed with ``from_json``; a page without the element, or whose JSON is
truncated or lacks the ``jsonArray`` list, parses to null and counts as
failed.  Everything stays a per-row expression, so pages are parsed where
they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actaflow.sources.strictjson import json_object

# The element content: from the end of an opening tag carrying id="params"
# up to the next closing script tag.
PARAMS_PATTERN = r'(?s)<[^>]*\sid="params"[^>]*>(.*?)</script>'
PARAMS_SCHEMA = "struct<jsonArray: array<map<string,string>>>"


def listed_entries(html: Column) -> Column:
    """The ``jsonArray`` of a page as an array of string maps, or null when
    the page holds no parsable params JSON."""
    raw = F.regexp_extract(html, PARAMS_PATTERN, 1)
    return json_object(raw, PARAMS_SCHEMA)["jsonArray"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``entries`` (null when unparsable) instead of markup."""
    return pages.select("page_id", "pub_date", "bucket", listed_entries(F.col("html")).alias("entries"))


def extract_listing(parsed: DataFrame) -> DataFrame:
    """One row per listed entry of every page of ``parse_pages`` that was parsable."""
    exploded = parsed.where(F.col("entries").isNotNull()).select("page_id", "pub_date", "bucket",
                             F.posexplode("entries").alias("entry_pos", "entry"))
    return exploded.select("page_id", "pub_date", "bucket", F.col("entry_pos").cast("int"),
                           F.col("entry")["url"].alias("url"), F.col("entry")["urlTitle"].alias("url_title"),
                           "entry")


def failed_pages(parsed: DataFrame) -> DataFrame:
    """Pages of ``parse_pages`` whose params JSON is missing or unparsable."""
    return parsed.where(F.col("entries").isNull()).select("page_id", "pub_date", "bucket")

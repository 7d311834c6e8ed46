"""The capture funnel on small made-up sources: bucket rules, zero versus
unavailable, failed listing pages and a source that cannot be read."""

import datetime as dt

from pyspark.sql import functions as F

from actaflow.operators import funnel as FN
from actaflow.plans.funnel import capture_funnel
from actaflow.sources.listing import extract_listing, parse_pages

D1, D2 = dt.date(2021, 3, 4), dt.date(2021, 3, 5)


def edition_rows(spark):
    rows = []
    for secao, n in [(1, 10), (2, 20), (3, 30)]:
        rows += [(D1, secao, "Ordinária")] * n
    rows += [(D1, 1, "Extra")] * 2 + [(D1, 3, "Extra")] + [(D1, 2, "Suplemento")] * 5
    return spark.createDataFrame(rows, "pub_date date, secao int, tipo_edicao string")


def page(entries, broken=False):
    body = '{"jsonArray": [' + ", ".join('{"url": "u%d", "urlTitle": "t%d"}' % (i, i) for i in range(entries)) + "]}"
    if broken:
        body = body[:-5]
    return f'<html><script src="a.js"></script><script id="params" type="application/json">{body}</script></html>'


def test_warehouse_buckets(spark):
    r = FN.pivot_buckets(edition_rows(spark)).first()
    assert (r.n_1, r.n_2, r.n_3, r.n_extra, r.total) == (10, 20, 30, 3, 63)
    t = FN.total_excluding(FN.pivot_buckets(edition_rows(spark))).first()
    assert t.total_ex3 == 33


def test_listing_pages(spark):
    pages = spark.createDataFrame(
        [(1, D1, "1", page(3)), (2, D1, "e", page(2)), (3, D1, "2", page(0)),
         (4, D2, "1", page(4)), (5, D2, "2", page(2, broken=True)), (6, D2, "3", "<html>erro</html>")],
        "page_id bigint, pub_date date, bucket string, html string")
    counts = {r.pub_date: r for r in FN.count_listing(pages).collect()}
    assert (counts[D1].n_1, counts[D1].n_2, counts[D1].n_extra, counts[D1].total, counts[D1].status) == (3, 0, 2, 5, "ok")
    assert counts[D2].status == "failed" and counts[D2].total is None
    entries = extract_listing(parse_pages(pages))
    assert entries.count() == 3 + 2 + 4
    assert {r.url for r in entries.where(F.col("page_id") == 1).collect()} == {"u0", "u1", "u2"}
    failed = FN.failed_stage_rows(pages).collect()
    assert len(failed) == 1 and failed[0].error.startswith("Failed site capture: ")


def test_grid_zero_and_unavailable(spark):
    rows = edition_rows(spark)
    log = spark.createDataFrame([("a", "capture", D2), ("a", "capture", D2), ("b", "chatbot", None)],
                                "item_id string, source string, pub_date date")
    stages = FN.stage_counts(log=log, rows=rows)
    grid = FN.stage_grid(FN.source_days(log=log, rows=rows), stages)
    g = {(r.pub_date, r.stage_ord): r for r in grid.collect()}
    assert len(g) == 12
    assert g[(D1, 6)].total == 63 and g[(D2, 6)].total == 0 and g[(D2, 6)].status == "ok"
    assert g[(D2, 3)].total == 1 and g[(D2, 3)].n_1 is None
    assert g[(D1, 3)].total == 0 and g[(D1, 3)].n_1 is None and g[(D1, 3)].total_ex3 == 0
    assert g[(D1, 1)].status == "unavailable" and g[(D1, 1)].total is None
    flags = {(r.pub_date, r.stage_ord): r for r in FN.flag_counts(grid).collect()}
    assert flags[(D1, 1)].shown_total == "-" and flags[(D1, 6)].shown_total == "63"


def test_unreadable_source_leaves_other_stages(spark, sf001):
    tables = {"pages": "listing_pages", "log": "capture_log", "keys": "no_such_table", "rows": "edition_rows"}
    funnel = capture_funnel(spark, sf001, tables)
    by_stage = {r.stage_ord: r for r in funnel.groupBy("stage_ord").agg(
        F.collect_set("status").alias("s"), F.count_if(F.col("total").isNotNull()).alias("n")).collect()}
    assert by_stage[4].s == ["failed"] and by_stage[5].s == ["failed"]
    assert by_stage[6].n > 0 and "ok" in by_stage[2].s
    assert funnel.where((F.col("stage_ord") == 4) & ~F.col("error").startswith("Failed store_s3 capture: ")).count() == 0

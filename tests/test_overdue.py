"""Alerts for captures that are overdue, while made-up pages and log items arrive."""

import datetime as dt
import json
import tempfile

from actaflow.sources.tables import schema_of
from actaflow.streaming.jobs import overdue_query
from actaflow.streaming.overdue import read_alerts

DAY, T0 = dt.date(2021, 3, 4), dt.datetime(2021, 3, 4, 9)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def test_alerts_follow_the_input_and_restarts(spark):
    base = tempfile.mkdtemp(prefix="actaflow-overdue-")

    def arrive(name, pages=(), log=()):
        """The alerts in force once these (links, hour) and (link, source, hour) have arrived."""
        rows = [(i, DAY, "1", 0, at(h), '<script id="params">' + json.dumps({"jsonArray": [{"url": u} for u in urls]}) + "</script>" if urls else "broken")
                for i, (urls, h) in enumerate(pages)]
        spark.createDataFrame(rows, schema_of("listing_pages")).coalesce(1).write.parquet(f"{base}/pages/{name}")
        rows = [(f"{name}{i}", source, url, None, at(h), None) for i, (url, source, h) in enumerate(log)]
        spark.createDataFrame(rows, schema_of("capture_log")).coalesce(1).write.parquet(f"{base}/log/{name}")
        overdue_query(spark, base + "/pages/*", base + "/log/*", base + "/out", base + "/ck").awaitTermination()
        return {r.url: (r.listed_at.replace(tzinfo=None), r.captured_at and r.captured_at.replace(tzinfo=None)) for r in read_alerts(spark, base + "/out").collect()}

    assert arrive("a", [(["u", "v", "w", None], 0)], [("v", "capture", 24), ("w", "chatbot", 1)]) == {}
    # A page that lists nothing moves the clock past the deadline.
    assert arrive("b", [([], 25)]) == {"u": (at(0), None), "w": (at(0), None)}
    # One capture was late; the other was in time, but its log item comes late.
    assert arrive("c", log=[("u", "capture", 30), ("w", "capture", 2)] * 3) == {"u": (at(0), at(30))}
    # An earlier listing turns up: now v was captured too late.
    assert arrive("d", [(["v"], -1), (["x"], 20)]) == {"u": (at(0), at(30)), "v": (at(-1), at(24))}
    assert arrive("e", log=[("y", "capture", 44)]).keys() == {"u", "v"}
    assert arrive("f", log=[("y", "capture", 45)]).keys() == {"u", "v", "x"}


def test_links_share_states(spark):
    """State is kept for groups of links, so that its number doesn't grow with them."""
    base = tempfile.mkdtemp(prefix="actaflow-overdue-")
    urls = [f"made-up-{i}" for i in range(300)]
    html = '<script id="params">' + json.dumps({"jsonArray": [{"url": u} for u in urls]}) + "</script>"
    spark.createDataFrame([(1, DAY, "1", 0, at(0), html)], schema_of("listing_pages")).write.parquet(base + "/pages/a")
    log = [(u, "capture", u, None, at(1), None) for u in urls[::2]] + [("last", "capture", "other", None, at(30), None)]
    spark.createDataFrame(log, schema_of("capture_log")).write.parquet(base + "/log/a")
    query = overdue_query(spark, base + "/pages/*", base + "/log/*", base + "/out", base + "/ck", groups=4)
    query.awaitTermination()
    assert {r.url for r in read_alerts(spark, base + "/out").collect()} == set(urls[1::2])
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4

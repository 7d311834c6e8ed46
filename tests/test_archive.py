"""Sinks and incremental jobs: keyed upserts, stream restarts, CSV and text
round trips, snapshots.  Rows are made up for the tests."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from actaflow.operators import digest as D
from actaflow.operators.articles import current_articles
from actaflow.operators.classify import Rule
from actaflow.sources import csvio
from actaflow.sources.snapshot import snapshot_or_load
from actaflow.sources.tables import schema_of
from actaflow.sources.textfiles import read_texts, write_digests
from actaflow.streaming import jobs, upsert
from actaflow.streaming.upsert import merge_latest, read_merged
from tests.conftest import rows_of

T0 = dt.datetime(2021, 3, 4, 9, 0)
RULES = [Rule(19, "Ministério da Economia", "Economia", 4), Rule(33, "Ministério da Saúde", "Saúde", 3)]


def article(i, hours, rel, text, orgao="Ministério da Economia", day=dt.date(2021, 3, 4)):
    return (i, day, T0 + dt.timedelta(hours=hours), rel, "PORTARIA", 2, "1", day.isoformat(), orgao,
            None, None, text, None, None, f"http://example.org/{i}")


def frame(spark, rows):
    return spark.createDataFrame(rows, schema_of("articles"))


BATCHES = [
    [article(1, 0, 4, "NOMEAR ANA, código DAS 101.5."), article(2, 0, 5, "Exonerar RUI, código DAS 101.6.")],
    [article(1, 5, 2, "NOMEAR ANA de novo."), article(3, 0, 3, "Aviso sem ato."), article(3, 0, 3, "Aviso sem ato.")],
    [article(2, 9, 5, "Dispensar RUI, código FCPE 101.4.", "Ministério da Saúde"), article(4, 0, None, None)],
]


def fresh():
    return tempfile.mkdtemp(prefix="actaflow-archive-")


def test_upsert_is_order_free_and_idempotent(spark):
    all_rows = [r for b in BATCHES for r in b]
    expected = rows_of(current_articles(frame(spark, all_rows)).select(*schema_of("articles").names).collect())
    a, b = fresh() + "/t", fresh() + "/t"
    for batch in BATCHES:
        merge_latest(frame(spark, batch), a)
    merge_latest(frame(spark, BATCHES[1]), a)
    for batch in reversed(BATCHES):
        merge_latest(frame(spark, batch), b)
    got_a = rows_of(read_merged(spark, a, schema_of("articles")).select(*schema_of("articles").names).collect())
    got_b = rows_of(read_merged(spark, b, schema_of("articles")).select(*schema_of("articles").names).collect())
    assert got_a == got_b
    assert len(got_a) == 4
    latest = {r[0]: r for r in got_a}
    assert latest[1][3] == 2 and latest[2][8] == "Ministério da Saúde"
    assert got_a == expected


def merged(spark, table):
    return rows_of(read_merged(spark, table, schema_of("articles")).select(*schema_of("articles").names).collect())


def files_under(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_merge_stopped_before_or_after_its_end_can_be_repeated(spark):
    whole, stopped = fresh() + "/t", fresh() + "/t"
    for batch in BATCHES:
        merge_latest(frame(spark, batch), whole)
    merge_latest(frame(spark, BATCHES[0]), stopped)
    before, first = merged(spark, stopped), files_under(stopped)
    merge_latest(frame(spark, BATCHES[1]), stopped)
    # Without its mark, the second piece is that of a run that was stopped.
    for mark in files_under(stopped).keys() - first.keys():
        if "_SUCCESS" in mark:
            os.remove(mark)
    assert merged(spark, stopped) == before
    for batch in BATCHES[1:] + BATCHES[2:]:
        merge_latest(frame(spark, batch), stopped)
    assert merged(spark, stopped) == merged(spark, whole)
    assert first.items() <= files_under(stopped).items()


def test_pieces_are_joined_and_nothing_changes(spark, monkeypatch):
    monkeypatch.setattr(upsert, "JOINED", 2)
    plain, table = fresh() + "/t", fresh() + "/t"
    for n in range(6):
        batch = [article(1, n, 4, f"texto {n}"), article(10 + n, 0, None, None)]
        merge_latest(frame(spark, batch), table)
        assert len(upsert.live_pieces(spark, table)) <= 3
    monkeypatch.setattr(upsert, "JOINED", 100)
    for n in range(6):
        merge_latest(frame(spark, [article(1, n, 4, f"texto {n}"), article(10 + n, 0, None, None)]), plain)
    assert len(upsert.live_pieces(spark, plain)) == 6
    assert merged(spark, table) == merged(spark, plain)
    # Replaced pieces are not needed any more.
    whole, before = merged(spark, table), upsert.replaced_pieces(spark, table)
    for path in before:
        shutil.rmtree(path.removeprefix("file:"))
    assert before and merged(spark, table) == whole


def test_stopped_joining_leaves_the_old_pieces_in_force(spark, monkeypatch):
    table = fresh() + "/t"
    for batch in BATCHES:
        merge_latest(frame(spark, batch), table)
    before, pieces = merged(spark, table), upsert.live_pieces(spark, table)
    monkeypatch.setattr(upsert, "JOINED", 2)

    def stop(rows):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        upsert.join_pieces(spark, table, stop)
    assert upsert.live_pieces(spark, table) == pieces and merged(spark, table) == before
    upsert.join_pieces(spark, table)
    assert len(upsert.live_pieces(spark, table)) == 1 and merged(spark, table) == before


def test_merge_stops_at_a_piece_that_cannot_be_read(spark):
    table = fresh() + "/t"
    merge_latest(frame(spark, BATCHES[0]), table)
    for path in files_under(table):
        if path.endswith(".crc"):
            os.remove(path)
        elif path.endswith(".parquet"):
            with open(path, "wb") as file:
                file.write(b"no parquet, made up for the test")
    with pytest.raises(Exception, match="(?i)parquet"):
        merge_latest(frame(spark, BATCHES[1]), table)


def test_items_of_a_batch_stopped_between_its_two_writes_count_once(spark, monkeypatch):
    base = fresh()
    frame(spark, BATCHES[0]).coalesce(1).write.parquet(base + "/in/b0")
    out = dict(current=base + "/cur", items=base + "/items", checkpoint=base + "/ck")
    add = jobs.add_piece

    def stop_at_current(rows, table):
        if table == out["current"]:
            raise RuntimeError("stopped")
        add(rows, table)

    monkeypatch.setattr(jobs, "add_piece", stop_at_current)
    with pytest.raises(Exception, match="stopped"):
        jobs.digest_items_query(spark, base + "/in/*", RULES, **out).awaitTermination()
    assert jobs.read_items(spark, out["items"], out["current"]).count() == 0
    monkeypatch.setattr(jobs, "add_piece", add)
    jobs.digest_items_query(spark, base + "/in/*", RULES, **out).awaitTermination()
    got = rows_of(jobs.read_items(spark, out["items"], out["current"]).collect())
    assert got == rows_of(D.digest_items(frame(spark, BATCHES[0]), RULES).select(*D.ITEM_COLUMNS).collect())


def test_digest_item_stream_restarts_without_loss(spark):
    base = fresh()
    src = base + "/in"
    os.makedirs(src)
    out = dict(current=base + "/cur", items=base + "/items", checkpoint=base + "/ck")
    frame(spark, BATCHES[0]).coalesce(1).write.parquet(src + "/b0")
    frame(spark, BATCHES[1]).coalesce(1).write.parquet(src + "/b1")
    jobs.digest_items_query(spark, src + "/*", RULES, max_files=1, **out).awaitTermination()
    first = jobs.read_items(spark, out["items"], out["current"]).count()
    # The stream stops; a new batch lands; the restarted stream picks up from its progress.
    frame(spark, BATCHES[2]).coalesce(1).write.parquet(src + "/b2")
    jobs.digest_items_query(spark, src + "/*", RULES, max_files=1, **out).awaitTermination()
    jobs.digest_items_query(spark, src + "/*", RULES, **out).awaitTermination()
    got = rows_of(jobs.read_items(spark, out["items"], out["current"]).collect())
    batch = D.digest_items(frame(spark, [r for b in BATCHES for r in b]), RULES).select(*D.ITEM_COLUMNS)
    assert got == rows_of(batch.collect())
    assert first > 0
    # Article 1's newer capture is not relevant any more, so its item is gone.
    assert all(r[1] != 1 for r in got)


def test_capture_count_stream_counts_items_once(spark):
    base = fresh()
    schema = schema_of("capture_log")
    d1, d2 = dt.date(2021, 3, 4), dt.date(2021, 3, 5)
    b0 = [("a", "capture", "u", d1, T0, None), ("b", "chatbot", "u", d1, T0, None)]
    b1 = [("a", "capture", "u", d1, T0, None), ("c", "capture", "u", d1, T0 + dt.timedelta(days=30), None),
          ("d", "capture", "u", None, T0, None), ("e", "capture", "u", d2, T0, None)]
    spark.createDataFrame(b0, schema).coalesce(1).write.parquet(base + "/in/b0")
    q = jobs.capture_counts_query(spark, base + "/in/*", base + "/out", base + "/ck", max_files=1)
    q.awaitTermination()
    spark.createDataFrame(b1, schema).coalesce(1).write.parquet(base + "/in/b1")
    jobs.capture_counts_query(spark, base + "/in/*", base + "/out", base + "/ck", max_files=1).awaitTermination()
    got = {(r.source, r.pub_date): r.total for r in spark.read.parquet(base + "/out").collect()}
    assert got == {("capture", d1): 2, ("chatbot", d1): 1, ("capture", d2): 1}


def test_csv_keeps_every_value(spark):
    # Made-up values chosen to break naive CSV handling.
    rows = [(1, T0, None, "", ' a "q", b ', "x\r\ny\nz"), (4, T0, "\0", "a\0%00\\b%25", "\\0%00", "\\\0"), (2, T0, "\xa0Min\xa0", None, "", "  "),
            (3, T0 + dt.timedelta(microseconds=7), "a,b", "l1\nl2", None, None)]
    df = spark.createDataFrame(rows, "article_id bigint, captured_at timestamp, orgao string, fulltext string, "
                                     "data_pub string, url string")
    path = fresh() + "/c"
    back = csvio.csv_roundtrip(df, path)
    assert rows_of(back.collect()) == rows_of(df.collect())
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert files
    head = open(os.path.join(path, files[0]), encoding="utf-8").readline()
    assert head.startswith('"article_id","captured_at"')


def test_text_files_round_trip(spark):
    d1, d2 = dt.date(2021, 3, 4), dt.date(2021, 3, 5)
    rows = [(1, d1, 2, "A\r\n\r\n♟️ é", T0), (2, d1, 2, "B newer", T0 + dt.timedelta(hours=1)),
            (3, d2, 1, "C\n", T0)]
    digests = spark.createDataFrame(rows, schema_of("digests"))
    out = fresh() + "/files"
    got = {(r.secao, r.pub_date): r.body for r in read_texts(spark, *write_digests(digests, out)).collect()}
    assert got == {(2, d1): "B newer", (1, d2): "C\n"}
    # Rewriting one day leaves the other day's file alone.
    write_digests(digests.where(F.col("digest_id") == 1), out)
    back = {(r.secao, r.pub_date): r.body for r in read_texts(spark, out).collect()}
    assert back == {(2, d1): "A\r\n\r\n♟️ é", (1, d2): "C\n"}


def test_snapshot_reuse_and_force(spark):
    path = fresh() + "/snap"
    calls = []

    def compute(v):
        def run():
            calls.append(v)
            return spark.createDataFrame([(v,)], "x int")
        return run

    assert snapshot_or_load(spark, path, compute(1)).first().x == 1
    assert snapshot_or_load(spark, path, compute(2)).first().x == 1
    assert snapshot_or_load(spark, path, compute(3), force=True).first().x == 3
    assert calls == [1, 3]

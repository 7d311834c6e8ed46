"""Citations, search, tenures and bulletin corrections on made-up rows, and
corrections of the test tables against two whole sets of items."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from actaflow.operators import digest as D
from actaflow.operators.baseline import unusual_days
from actaflow.operators.citations import titles
from actaflow.operators.search import search_articles
from actaflow.operators.tenures import personnel_moves, post_tenures
from actaflow.plans import digest
from actaflow.plans.articles import articles, rules_list
from tests.conftest import rows_of

DAY = dt.date(2021, 3, 4)


@pytest.mark.parametrize("text, found", [
    ("Revoga a PORTARIA  Nº\n1.234,\tde 5 de Março de 2021.", ["portaria nº 1234, de 5 de março de 2021"]),
    ("a Instrução Normativa nº 5, de 1º de maio de 2020, e a Lei nº 5, de 1º de maio de 2020",
     ["normativa nº 5, de 1º de maio de 2020", "lei nº 5, de 1º de maio de 2020"]),
    ("Lei nº 5 , de 1 de maio de 2020", []), ("Lei nº 5, de 1 de maio de 20201", []), ("Lei nº5, de 1 de maio de 2020", []), ("", []), (None, []),
    ("x" * 200_000, []),
])
def test_titles(spark, text, found):
    assert spark.createDataFrame([(text,)], "t string").select(titles(F.col("t")).alias("t")).first().t == found


def test_tenures(spark):
    acts = [(1, 0, DAY, "NOMEAR  Ana Lima,\xa0para exercer o cargo em comissão de Chefe, código 1."),
            (2, 0, DAY + dt.timedelta(9), "Exonerar, a pedido, ANA LIMA do cargo de chefe."),
            (3, 0, DAY + dt.timedelta(5), "dispensar Ana Lima da função de Chefe (DAS 4)."),
            (4, 0, DAY + dt.timedelta(5), "Designar Ana Lima para a função de Chefe."),
            (4, 1, DAY + dt.timedelta(9), "Designar Ana Lima para a função de Chefe."),
            (5, 0, DAY, "Nomear, Rui para o cargo de Chefe."), (6, 0, DAY, "Nomear Rui para o cargo."), (7, 0, DAY, "Exonerar Aná Lima do cargo de Chefe.")]
    moves = personnel_moves(spark.createDataFrame(acts, "article_id long, act_pos int, pub_date date, text string"))
    got = {(r.article_id, r.act_pos): (r.person, r.post, (r.since - DAY).days, r.until and (r.until - DAY).days) for r in post_tenures(moves).collect()}
    assert got == {(1, 0): ("ana lima", "chefe", 0, 5), (4, 0): ("ana lima", "chefe", 5, 9), (4, 1): ("ana lima", "chefe", 9, None)}


def test_search_without_answers(spark):
    rows = spark.createDataFrame([(1, dt.datetime(2021, 1, 1), "um dois"), (2, dt.datetime(2021, 1, 1), None)],
                                 "article_id long, captured_at timestamp, fulltext string")
    assert [(r.phrase, r.rank, r.article_id) for r in search_articles(rows, ["DOIS, três", "nada", "um", "um"]).collect()] == [("DOIS, três", 1, 1), ("um", 1, 1)]
    assert search_articles(rows, ["..."]).count() == search_articles(rows.limit(0), ["um"]).count() == 0


def test_a_lost_day_is_unusual(spark):
    rows = [(100 * d + i, DAY + dt.timedelta(d), 1) for d in range(70) for i in range(0 if d == 63 else 20 + d % 7)]
    got = {(r.pub_date - DAY).days: r for r in unusual_days(spark.createDataFrame(rows + rows[:50], "row_id long, pub_date date, secao int")).collect()}
    assert [d for d, r in got.items() if r.unusual] == [63] and got[63].n == 0 and got[63].usual == 20
    assert sorted(d for d, r in got.items() if r.unusual is None) == list(range(56)) and len(got) == 70
    assert unusual_days(spark.createDataFrame([], "row_id long, pub_date date, secao int")).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_corrections_are_the_difference_of_two_bulletins(spark, data_root, name):
    root = os.path.join(data_root, name)
    rows, rules = articles(spark, root), rules_list(spark, root)
    on_time = F.expr("cast(captured_at - interval 3 hours as date) <= pub_date")
    sent, now = [{(r.article_id, r.act_pos): (r.pub_date, r.section, r.text, r.importance, r.url)
                  for r in D.digest_items(some, rules, secao=2, labelled_only=True).collect()} for some in (rows.where(on_time), rows)]
    want = []
    for key in sent.keys() | now.keys():
        old, new = sent.get(key), now.get(key)
        if old != new:
            want.append(((new or old)[0], *key, "added" if not old else "changed" if new else "removed", *(new or old)[1:3]))
    got = digest.digest_corrections(spark, root)
    assert got.columns == ["pub_date", "article_id", "act_pos", "change", "section", "text"]
    assert rows_of(got.collect()) == rows_of(want) and want

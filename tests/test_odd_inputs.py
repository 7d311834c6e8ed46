"""Inputs at the edge of the rules: long rule tables, near-JSON, near-dates,
backslashes in CSV, emptied days, and each rank code and agency by itself."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from actaflow.operators.articles import current_articles, relevant
from actaflow.operators.classify import classify_first_match, collect_rules
from actaflow.operators.dates import day_from_text
from actaflow.plans import digest, posts
from actaflow.plans.articles import simplify_by_act_type
from actaflow.sources.csvio import csv_roundtrip
from actaflow.sources.rules import load_rules_csv
from actaflow.sources.strictjson import json_object
from actaflow.sources.tables import fresh_dir
from actaflow.sources.textfiles import read_texts

# Text, and what becomes of it; taken from the written rules.
RANKS = {
    "cargo, código DAS 101.4, da": "cargo (DAS 4) da", "x CA II, y": "x (CA II) y", "x CA-APO 2 y": "x (CA-APO 2) y",
    "x CDT y": "x (CDT)y", "x CCD-III y": "x (CCD III)y", "x CGE II y": "x (CGE II)y", "x CPAGLO y": "x (CPAGLO) y",
    "x CSP y": "x (CSP)y", "x CSU y": "x (CSU)y", "x CD.2 y": "x (CD 2)y", "x NE y": "x (NE)y", "x CETG VI y": "x (CETG VI)y",
    "x FDS 1 y": "x (FDS 1)y", "x FCPE 101.3 y": "x (FCPE 3) y", "de Natureza Especial": "de  (Natureza Especial)",
    "x CNE 07 y": "x (CNE 07) y", "x CCE 1.15 y": "x (CCE 15) y", "x FCE 2.13 y": "x (FCE 13) y",
}
AGENCIES = {
    "Fundo Nacional de Desenvolvimento da Educacao (FNDE)": "FNDE", "Instituto Brasileiro do Meio Ambiente e dos Recursos Naturais Renovaveis": "IBAMA",
    "Instituto Chico Mendes de Conservação da Biodiversidade - ICMBio": "ICMBio", "Instituto Nacional de Colonização e Reforma Agraria": "INCRA",
    "Fundação Nacional do Indio": "FUNAI", "Coordenação de Aperfeiçoamento de Pessoal de Nivel Superior": "CAPES",
    "Instituto Nacional de Estudos e Pesquisas Educacionais Anísio Teixeira": "INEP", "Conselho Nacional de Desenvolvimento Científico e Tecnologico": "CNPq",
    "Agencia Brasileira de Inteligência": "ABIN", "Instituto Nacional do Seguro Social em": "INSSem",
    "Fundação Instituto Brasileiro de Geografia e Estatística": "IBGE", "AGÊNCIA NACIONAL DE TELECOMUNICAÇÕES": "ANATEL",
    "Conselho Administrativo de Defesa Econômica": "CADE", "Fundação Nacional de Saúde": "FUNASA", "Fundacao Nacional de Saude": "Fundacao Nacional de Saude",
}


def test_long_rule_table_labels_like_a_plain_search(spark):
    rules = [(i, f"={i}[!x]", f"L{i}", 1) for i in range(2500)]
    table = collect_rules(spark.createDataFrame(rules[::-1], "priority int, regex string, label string, importance int"))
    names = ["=3x", "=2499!", "=7x =1234!", "none", None]
    out = classify_first_match(spark.createDataFrame([(n,) for n in names], "orgao string"), table, importance_col=None).collect()
    first = {n: next((label for _, regex, label, _ in rules if n and re.search(regex, n)), None) for n in names}
    assert {r.orgao: r.label for r in out} == first and first["=2499!"] == "L2499"


def test_only_json_is_json(spark):
    texts = ['{"a": 1}', ' {"a": 1} ', "{'a': 1}", '{"a": 1} x', '{"a": 1}, {"a": 2}', '{"a": 1', "", None,
             '{"a": 1}] text', '{"a": 1}, {"end_of_text": "x"}] text', '{"a": 1, "b": NaN}', '{"a": 1, "b": -Infinity}', '[{"a": 1}]', "1", "null"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(json_object(F.col("t"), "struct<a: int>")["a"].alias("a")).collect()
    assert [r.a for r in rows] == [1, 1] + [None] * 13


def test_only_dates_are_dates(spark):
    texts = ["2021-03-04", "+12021-03-04", "2021-3-4", "2021-02-30", " 2021-03-04", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(day_from_text(F.col("t")).alias("d")).collect()
    assert [r.d for r in rows] == [dt.date(2021, 3, 4)] + [None] * 5


def test_csv_keeps_backslashes_and_repeated_hours(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("\\N",), ("\\",), ("\\\\N x",), ("",), (None,), ('a"\r\n,b',)], "t string").crossJoin(
            spark.createDataFrame([(1636263360,), (1636266960,)], "s long")).select("t", F.timestamp_seconds("s").alias("at"))
        back = csv_roundtrip(rows, fresh_dir(spark, "test-csv"))
        assert back.exceptAll(rows).count() == rows.exceptAll(back).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rules_from_csv_follow_the_file(spark, tmp_path):
    path = tmp_path / "rules.csv"
    path.write_text('regex,label,importance\nSaúde,Saúde,3\n"Ciência, Tecnologia",Ciência,2\n', encoding="utf-8")
    rows = load_rules_csv(spark, str(path)).orderBy("priority").collect()
    assert [tuple(r) for r in rows] == [(2, "Saúde", "Saúde", 3), (3, "Ciência, Tecnologia", "Ciência", 2)]


def test_an_article_that_is_no_longer_relevant_is_gone(spark):
    day = lambda n: dt.datetime(2021, 1, n)
    rows = spark.createDataFrame([(1, day(1), 5), (1, day(2), 1), (2, day(1), 1), (2, day(2), 4), (2, day(2), 4)],
                                 "article_id long, captured_at timestamp, relevancia int")
    out = current_articles(rows, ["relevancia"], relevant())
    assert [(r.article_id, r.relevancia) for r in out.collect()] == [(2, 4)]


def test_current_articles_without_a_time_or_an_id(spark):
    """A capture without a time is current only where no other has one; copies count once."""
    day = lambda n: dt.datetime(2021, 1, n)
    rows = spark.createDataFrame([(1, None, "a"), (1, day(1), "b"), (2, None, "c"), (2, None, "c"), (None, day(1), "d"), (None, day(2), "e"),
                                  (3, day(1), None), (3, day(1), None)], "article_id long, captured_at timestamp, fulltext string")
    out = current_articles(rows)
    assert out.columns == rows.columns
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(1, day(1), "b"), (2, None, "c"), (None, day(2), "e"), (3, day(1), None)], key=str)


def test_current_articles_shuffle_their_texts_once(spark):
    """Two of the shuffles are for ids and times only."""
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.createDataFrame([(1, dt.datetime(2021, 1, 1), "a")], "article_id long, captured_at timestamp, fulltext string")
        plan = current_articles(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert plan.count("Exchange hashpartitioning") == 3


def test_a_day_whose_posts_have_gone_is_emptied(spark):
    # Made-up digests; the second time, one has a title that is not known.
    body = "Alterações em cargos altos\n\n*Saúde*\n\nAto um\nhttp://a.example"
    out = fresh_dir(spark, "test-outbox")
    for first in (body, "Outro título" + body[body.index("\n"):]):
        root = fresh_dir(spark, "test-digests")
        spark.createDataFrame([(1, dt.date(2021, 3, 4), 2, first, None), (2, dt.date(2021, 3, 5), 2, body, None)],
                              "digest_id long, pub_date date, secao int, body string, written_at timestamp").write.parquet(root + "/digests.parquet")
        posts.write_outbox(spark, root, out)
        days = {str(r.pub_date) for r in spark.read.parquet(out).select("pub_date").distinct().collect()}
        assert days == ({"2021-03-04", "2021-03-05"} if first == body else {"2021-03-05"})


def test_a_day_whose_items_have_gone_loses_its_bulletin(spark):
    # Made-up articles; the second time, people rank one as irrelevant.
    out = fresh_dir(spark, "test-bulletins")
    for rank in (5, 1):
        root = fresh_dir(spark, "test-articles")
        rows = [(i, dt.date(2021, 3, 3 + i), dt.datetime(2021, 3, 5), r, "PORTARIA", 2, "1", "Ministério da Saúde", "Nomear ANA para o cargo de chefe.")
                for i, r in ((1, rank), (2, 5))]
        frame = spark.createDataFrame(rows, "article_id long, pub_date date, captured_at timestamp, relevancia int, identifica string, "
                                            "secao int, edicao string, orgao string, fulltext string")
        frame.write.parquet(root + "/articles.parquet")
        spark.createDataFrame([(1, "Saúde", "Saúde", 3)], "priority int, regex string, label string, importance int").write.parquet(root + "/label_rules.parquet")
        bodies = digest.daily_digest(spark, root, out).collect()
        stored = {(r.pub_date, r.body) for r in read_texts(spark, out).collect()}
        assert stored == {(r.pub_date, r.body) for r in bodies}
        assert {r.pub_date.day for r in bodies} == ({4, 5} if rank == 5 else {5})


def test_only_texts_with_acts_are_compared_by_capture(spark):
    # Made-up articles; the latest capture of the first has lost its act.
    root, day = fresh_dir(spark, "test-articles"), dt.date(2021, 3, 4)
    rows = [(1, day, dt.datetime(2021, 3, 5), "Nomear ANA."), (1, day, dt.datetime(2021, 3, 6), "Nada a dizer."),
            (2, day, dt.datetime(2021, 3, 5), "Nomear RUI."), (2, day, dt.datetime(2021, 3, 5), "Nomear RUI."), (3, day, dt.datetime(2021, 3, 5), None)]
    spark.createDataFrame(rows, "article_id long, pub_date date, captured_at timestamp, fulltext string").write.parquet(root + "/articles.parquet")
    spark.createDataFrame([(1, "Saúde", "Saúde", 3)], "priority int, regex string, label string, importance int").write.parquet(root + "/label_rules.parquet")
    acts = digest.attach_parent(spark, root)
    assert [(r.article_id, r.act_pos) for r in acts.collect()] == [(2, 0)]
    below = acts._jdf.queryExecution().sparkPlan().toString().split("Join", 1)[1]
    assert "RLIKE(fulltext" in below


def test_verbs_are_conjugated_once(spark):
    # Made-up articles.
    root = fresh_dir(spark, "test-articles")
    rows = [(1, dt.datetime(2021, 3, 5), "Nomear ANA para exercer o cargo de chefe. Exonerar RUI do cargo em comissão de chefe."), (2, dt.datetime(2021, 3, 5), None)]
    spark.createDataFrame(rows, "article_id long, captured_at timestamp, fulltext string").write.parquet(root + "/articles.parquet")
    acts = simplify_by_act_type(spark, root)
    assert sorted((r.act_pos, r.text) for r in acts.collect()) == [(0, "Nomeia ANA chefe."), (1, "Exonera RUI do cargo de chefe.")]
    assert acts._jdf.queryExecution().optimizedPlan().toString().count("exonerar ?") == 1

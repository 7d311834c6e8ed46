"""Rule files, the use of each rule, and learnt relevance.  Rows are made up
for the tests."""

import datetime as dt
import random
import statistics
import tempfile

from actaflow.operators.classify import rule_usage
from actaflow.plans.articles import predict_relevance
from actaflow.sources.rules import load_rules_csv
from actaflow.sources.tables import schema_of

DAY, T0 = dt.date(2021, 3, 4), dt.datetime(2021, 3, 4, 9)


def article(i, orgao=None, rank=None, text=None, secao=2, hours=0):
    return (i, DAY, T0 + dt.timedelta(hours=hours), rank, "PORTARIA", secao, "1", None, orgao, None, None, text, None, None, None)


def test_rules_file_keeps_order_and_fields(spark):
    path = tempfile.mkdtemp(prefix="rules-") + "/rules.csv"
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write('regex,label,importance\r\n"Saúde, Geral",Saúde,3\r\n\\bEconomia,"A ""b"" ",4\r\n"x\ny", c,1\r\n"",,2\r\n')
    got = [tuple(r) for r in load_rules_csv(spark, path).orderBy("priority").collect()]
    assert got == [(2, "Saúde, Geral", "Saúde", 3), (3, "\\bEconomia", 'A "b" ', 4), (4, "x\ny", " c", 1), (5, "", "", 2)]


def test_rule_usage_counts_applied_and_hidden_matches(spark):
    rules = spark.createDataFrame([(2, "Economia", "E", 1), (3, "Minist.rio", "M", 1), (4, "Nada", "E", 1)],
                                  "priority int, regex string, label string, importance int")
    rows = [article(1, "Ministério da Economia"), article(2, "Ministério da Saúde"), article(3, "Ministério"), article(4),
            article(2, "Economia", hours=2), article(3, "Ministério"), article(5, "Outro")]
    used = rule_usage(spark.createDataFrame(rows, schema_of("articles")), rules)
    assert {r.priority: (r.n_articles, r.n_hidden) for r in used.collect()} == {2: (2, 0), 3: (1, 1), 4: (0, 0)}
    assert rule_usage(spark.createDataFrame(rows, schema_of("articles")), rules.limit(0)).count() == 0


def predictions(spark, rows):
    root = tempfile.mkdtemp(prefix="ranks-")
    spark.createDataFrame(rows, schema_of("articles")).write.parquet(root + "/articles.parquet")
    return {r.article_id: r for r in predict_relevance(spark, root).collect()}


def test_relevance_is_learnt_from_a_telling_word(spark):
    chance = random.Random(5)
    others = [f"palavra{i}" for i in range(500)]
    rows = []
    for i in range(1500):
        telling = chance.random() < 0.3
        text = " ".join(chance.sample(others, 40) + ["Ministro"] * telling)
        rows.append(article(i, "Órgão", None if i % 5 == 0 else 4 if telling else 1, text))
    got = predictions(spark, rows)
    ranked = [r for r in got.values() if r.relevancia is not None]
    error = statistics.fmean((r.predicted - r.relevancia) ** 2 for r in ranked)
    assert len(got) == 1500 and error < 0.1 * statistics.pvariance([r.relevancia for r in ranked])
    assert all(1 <= r.predicted <= 4 for r in got.values())
    order = sorted(got.values(), key=lambda r: (-r.predicted, r.article_id))
    assert [r.day_rank for r in order] == list(range(1, 1501))


def test_relevance_with_few_or_no_ranks(spark):
    assert predictions(spark, []) == {}
    none = predictions(spark, [article(1), article(2, text="a"), article(3, secao=3)])
    assert {i: r.predicted for i, r in none.items()} == {1: 0.0, 2: 0.0}
    few = predictions(spark, [article(1, rank=2), article(2, rank=4, text=""), article(3), article(3, rank=5, hours=-1)])
    assert few[1].predicted == 4.0 and few[2].predicted == 2.0 and 2 <= few[3].predicted <= 4

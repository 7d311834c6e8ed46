"""The worked bulletin: eight made-up articles of one day through labelling,
act splitting, cleaning, scoring, ranking and rendering, then back into
posts.  Names, numbers and links are invented for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from actaflow.operators import digest as D
from actaflow.operators import posts as P
from actaflow.operators.classify import Rule

DAY = dt.date(2021, 3, 4)
ONE = ("O MINISTRO resolve: NOMEAR ANA LIMA, matrícula SIAPE nº 1234567, para exercer o cargo em comissão de "
       "Diretora, código DAS 101.5, a partir de 3 de março de 2021. Esta Portaria entra em vigor hoje.")
TEXTS = {
    1: (5, "Ministério da Economia", ONE),
    2: (4, "Ministério da Saúde/Agência Nacional de Vigilância Sanitária",
        "resolve: Art. 1º Exonerar, a pedido, RUI MELO, CPF nº ***.123.456-**, do cargo em comissão de Secretário, "
        "código DAS 101.6. Art. 2º Designar EVA REIS para exercer a função de Chefe, código FCPE 101.2."),
    3: (3, "Presidência da República/Casa Civil",
        "NOMEAR IVO DIAS para exercer o cargo de Assessor do Ministério da Defesa, código CCE 2.15."),
    4: (5, "Atos do Poder Executivo", "resolve: NOMEAR LIA PAZ para exercer o cargo de Ministra de Estado da Educação."),
    5: (3, "Ministério da Economia", "O SECRETÁRIO resolve: Instituir grupo de trabalho; os membros designarão um relator."),
    6: (4, "Banco Central do Brasil", "resolve: Dispensar TEO LUZ da função comissionada de Gerente, código FCPE 101.4."),
    7: (2, "Ministério da Economia", ONE),
    8: (None, "Ministério da Economia", ONE),
}
RULES = [
    Rule(2, "Atos do Poder Executivo", "Atos do Executivo", 5), Rule(16, "Ministério da Defesa", "Defesa", 3),
    Rule(19, "Ministério da Economia", "Economia", 4), Rule(21, "Ministério da Educação", "Educação", 5),
    Rule(28, "Ministério da Mulher, da Família e dos Direitos Humanos", "Direitos Humanos", 3),
    Rule(29, "Direitos Humanos", "Direitos Humanos", 3),
    Rule(31, "Agência Nacional de Vigilância Sanitária", "ANVISA", 1), Rule(33, "Ministério da Saúde", "Saúde", 3),
    Rule(46, "Presidência da República", "Presidência", 5),
    Rule(47, "Ministério do Trabalho e Previdência", "Trabalho e Previdência", 5),
]
EXPECTED_ITEMS = {
    1: ("Economia", 5, "Nomeia ANA LIMA Diretora (DAS 5)."),
    2: ("ANVISA", 6, "Exonera, a pedido, RUI MELO do cargo de Secretário (DAS 6)."),
    3: ("Defesa", 0, "Nomeia IVO DIAS Assessor do Ministério da Defesa (CCE 15)."),
    4: ("Educação", 0, "Nomeia LIA PAZ Ministra de Estado da Educação."),
    5: ("Economia", 0, "Instituir grupo de trabalho; os membros designarão um relator."),
    6: (None, 4, "Dispensa TEO LUZ da função de Gerente (FCPE 4)."),
}
EXPECTED_BODY = """♟️ *Alterações em cargos altos (04/03)* ♟️

*ANVISA*

💼 Exonera, a pedido, RUI MELO do cargo de Secretário (DAS 6).
http://example.org/2

*Economia*

🎩 Nomeia ANA LIMA Diretora (DAS 5).
http://example.org/1

💬 Instituir grupo de trabalho; os membros designarão um relator.
http://example.org/5

*Educação*

▪️ Nomeia LIA PAZ Ministra de Estado da Educação.
http://example.org/4

*Defesa*

🎩 Nomeia IVO DIAS Assessor do Ministério da Defesa (CCE 15).
http://example.org/3

*Example Publisher*
_Subscribe:_
http://example.org/join

👑🎩"""


@pytest.fixture(scope="module")
def worked_articles(spark):
    rows = [(i, DAY, dt.datetime(2021, 3, 4, 9, 0), rel, 2, org, txt, f"http://example.org/{i}")
            for i, (rel, org, txt) in TEXTS.items()]
    # An older capture of article 1 that the current one replaces, and an exact repeat.
    rows.append((1, DAY, dt.datetime(2021, 3, 4, 8, 0), 5, 2, "Ministério da Economia", "NOMEAR OUTRA PESSOA.", "x"))
    rows.append(rows[0])
    return spark.createDataFrame(rows, "article_id bigint, pub_date date, captured_at timestamp, relevancia int, "
                                       "secao int, orgao string, fulltext string, url string")


@pytest.fixture(scope="module")
def items(worked_articles):
    return D.digest_items(worked_articles, RULES)


def test_items(items):
    got = {r.article_id: (r.section, r.importance, r.text) for r in items.collect()}
    assert got == EXPECTED_ITEMS
    kinds = {r.article_id: (r.kind, r.act_pos) for r in items.collect()}
    assert kinds[5] == ("other", 0) and kinds[2] == ("act", 0) and kinds[1] == ("act", 0)


def test_low_rank_act_leaves_gap(worked_articles):
    # The second act of article 2 holds a low rank code only and is dropped.
    acts = D.digest_items(worked_articles, RULES).where(F.col("article_id") == 2)
    assert [r.act_pos for r in acts.collect()] == [0]


def test_labelled_only_keeps_same_items(worked_articles, items):
    only = D.digest_items(worked_articles, RULES, secao=2, labelled_only=True)
    want = sorted((r.article_id, r.act_pos, r.text) for r in items.collect() if r.section is not None)
    assert sorted((r.article_id, r.act_pos, r.text) for r in only.collect()) == want


def test_heading_ranks(items):
    ranked = D.rank_sections(D.join_section_weight(D.section_stats(items), RULES))
    got = [r.section for r in ranked.orderBy("section_rank").collect()]
    assert got == ["ANVISA", "Economia", "Educação", "Defesa"]


def test_rendered_body(items):
    footer = "*Example Publisher*\n_Subscribe:_\nhttp://example.org/join"
    body = D.render_digests(D.heading_blocks(items, RULES), footer=footer, trailer="👑🎩").first().body
    assert body == EXPECTED_BODY


def test_body_to_posts(spark):
    digests = spark.createDataFrame([(1, DAY, 2, EXPECTED_BODY)], "digest_id bigint, pub_date date, secao int, body string")
    heads = P.headlines_of(digests, marker="Example Publisher")
    posts = P.sequence_posts(P.compose_posts(heads)).orderBy("seq").collect()
    assert [p.text.rsplit("/", 1)[1] for p in posts] == ["3", "4", "5", "1", "2"]
    assert posts[0].text == ("#Defesa  #Cargo_Alto  #2021-03-04\n"
                             "🎩 Nomeia IVO DIAS Assessor do Ministério da Defesa (CCE 15).\nhttp://example.org/3")


def test_unknown_title_and_heading_rules(spark):
    body = "Um título qualquer\n\n*Saúde*\n\n🚑 Item A\nhttp://a\n\n🚑 Item B\n\n*Boletim Exemplo*\n_x_\nhttp://j"
    d = spark.createDataFrame([(7, DAY, 1, body)], "digest_id bigint, pub_date date, secao int, body string")
    tags = P.tag_titles(d).first()
    assert tags.title_tag is None and tags.error == "unknown title"
    heads = P.headlines_of(d).orderBy("topic_pos", "headline_pos").collect()
    assert [(h.heading, h.headline) for h in heads] == [("*Saúde*", "🚑 Item A\nhttp://a"), ("*Saúde*", "🚑 Item B\n")]

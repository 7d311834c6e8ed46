"""Fill-in-the-middle texts against the same rules in plain Python."""

import hashlib
import random
import re

import pytest

from actaflow.llm.fim import cut_bytes, fill_in_middle, restore

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_python(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = UNIT.findall(text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return doc_id, len(units), "spm", prefix, middle, suffix, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", prefix, middle, suffix, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_cut_of_random_bytes():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("a\t\n\x0b\r\x08\x0e\x1f \x20!é中😀\x00\xa0") for _ in range(rng.randrange(30)))
        units = UNIT.findall(text)
        for k in range(len(units) + 1):
            assert cut_bytes(text.encode(), k) == (len(units), len("".join(units[:k]).encode()))


def test_matches_plain_python(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice(["word", "é中", " ", "\n", "😀", "<", "P>", "\xa0"]) for _ in range(rng.randrange(40)))) for i in range(400)]
    rows += [(400, None), (401, ""), (402, " "), (None, "no id at all"), (403, "a <M> b"), (404, "x " * 300_000), (3, "a repeated id"), (3, "a repeated id")]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, n long, cut string")
    made = fill_in_middle(docs)
    got = made.select("*", restore(made["output"], made["form"]).alias("restored")).collect()
    assert sorted((tuple(r)[:-1] for r in got), key=repr) == sorted((plain_python(*r) for r in rows), key=repr)
    assert sorted(r.restored for r in got) == sorted(t or "" for _, t in rows)
    assert {r.form for r in got} == {"plain", "spm", "psm"}


@pytest.mark.parametrize("rate, form", [(0, "plain"), (100, "psm")])
def test_rates(spark, rate, form):
    docs = spark.range(50).selectExpr("id as doc_id", "'one two three' as text")
    assert {r.form for r in fill_in_middle(docs, rate=rate, suffix_first=0).collect()} == {form}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0

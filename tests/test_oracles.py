"""Each job with reference SQL gives the same rows as that SQL run in DuckDB
over the same tables (order ignored), on the small tables and on the odd ones."""

import os

import duckdb
import pytest

from actaflow.plans import archive, articles, digest, funnel, posts, research
from actaflow.plans.oracles import ORACLE_SQL
from tests.conftest import rows_of

TABLES = ["articles", "label_rules", "edition_rows", "listing_pages", "capture_log", "object_keys", "digests", "weekly_rows"]
PLANS = [articles, digest, funnel, posts, archive, research]


def job(name):
    for mod in PLANS:
        fn = getattr(mod, name, None)
        if callable(fn) and fn.__module__ == mod.__name__:
            return fn
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, duck, root, name):
    got = job(name)(spark, root)
    cols = got.columns
    cur = duck.execute(ORACLE_SQL[name])
    assert [d[0] for d in cur.description] == cols
    want = rows_of(cur.fetchall())
    have = rows_of(got.collect())
    assert len(have) == len(want)
    assert have == want

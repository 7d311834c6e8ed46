"""Vector codes against Lloyd's algorithm in plain numpy."""

import numpy as np
import pytest

from actaflow.llm import covertree
from actaflow.llm.vectorcodes import compress


def lloyd(vectors, parts=8, entries=16, rounds=6):
    """(codebooks, codes, errors) by comparing everything with everything."""
    points = np.floor(vectors.astype(np.float64) * 4096).astype(np.int64)
    books, codes, errors = [], [], 0
    for own in np.split(points, parts, axis=1):
        book = own[:entries].copy()
        for i in range(rounds + 1):
            apart = ((own[:, None] - book[None]) ** 2).sum(2)
            code = apart.argmin(1)
            for entry in np.unique(code) if i < rounds else []:
                book[entry] = own[code == entry].sum(0) // (code == entry).sum()
        books.append(book)
        codes.append(code)
        errors = errors + apart.min(1)
    return books, np.array(codes).T, errors


def random_vectors(n, seed):
    """Made-up vectors: clusters, copies, and some on a grid for ties."""
    rng = np.random.default_rng(seed)
    out = rng.normal(size=(12, 64))[rng.integers(12, size=n)] + rng.normal(size=(n, 64)) * rng.choice([0, 0.01, 0.5], size=(n, 1))
    out[::5] = rng.integers(-1, 2, size=(len(out[::5]), 64)) / 4
    return out.astype(np.float32)


@pytest.mark.parametrize("n", [1, 5, 17, 3000])
def test_tree_assigns_like_brute_force(n):
    points = np.floor(random_vectors(n, n)[:, :8] * 4096).astype(np.int64)
    tree = covertree.Tree.from_bytes(covertree.build(points).to_bytes())
    assert sorted(tree.order) == list(range(n)) and (tree.points == points[tree.order]).all()
    for centres in (points[:16], np.repeat(points[:1], 3, axis=0)):
        nearest, sums, counts = covertree.assign(tree, centres)
        want = ((tree.points[:, None] - centres[None]) ** 2).sum(2).argmin(1)
        assert (nearest == want).all()
        assert (counts == np.bincount(want, minlength=len(centres))).all()
        assert all((sums[i] == tree.points[want == i].sum(0)).all() for i in range(len(centres)))


def test_subtrees_are_assigned_whole():
    """Of far clusters only the upper nodes are compared."""
    rng = np.random.default_rng(3)
    centres = np.arange(4)[:, None] * np.array([[10 ** 6] * 8])
    points = centres[rng.integers(4, size=4000)] + rng.integers(1000, size=(4000, 8))
    compared, exact = [], covertree._apart
    covertree._apart = lambda a, b: (compared.append(len(a)), exact(a, b))[1]
    try:
        covertree.assign(covertree.build(points), centres)
    finally:
        covertree._apart = exact
    assert sum(compared) < 50


@pytest.mark.parametrize("n", [3, 700])
def test_matches_plain_numpy(spark, n):
    vectors = random_vectors(n, 7)
    books, codes, errors = lloyd(vectors)
    rows = [(i, v.tolist(), i % 3 or None, 1) for i, v in enumerate(vectors)]
    odd = [(-1, None, 1, 1), (-2, [float("nan")] * 64, 1, 1), (-3, [float("inf")] * 64, 1, 1), (-4, [None] * 64, 1, 1), (-5, [], 1, 1), (n, [1.0] * 8, 1, 1)]
    table = spark.createDataFrame(odd + rows, "vec_id long, embedding array<float>, label int, error int").repartition(5)
    got_books, coded = compress(table, keep=["label"])
    assert all((a == b).all() for a, b in zip(got_books, books, strict=True))
    assert coded.columns == ["vec_id", "label", "code", "error"]
    assert sorted(map(tuple, coded.collect())) == [(i, i % 3 or None, codes[i].tolist(), errors[i]) for i in range(n)]


def test_no_usable_vector(spark):
    books, coded = compress(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert books == [] and coded.count() == 0


def test_codes_of_a_whole_table(spark, sf001):
    """The job's digits, error sums and digest on the test table."""
    import hashlib

    from actaflow.llm.jobs import vector_codes

    rows = spark.read.parquet(sf001 + "/embeddings.parquet").orderBy("vec_id").collect()
    books, codes, errors = lloyd(np.array([r.embedding for r in rows], np.float32))
    of_label = {}
    for row, error in zip(rows, errors):
        of_label[row.label] = of_label.get(row.label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.flatten()).encode()).hexdigest()
    assert sorted(map(tuple, vector_codes(spark, sf001).collect())) == [
        (r.vec_id, "".join(f"{x:02x}" for x in code), error, of_label[r.label], digest) for r, code, error in zip(rows, codes, errors)]

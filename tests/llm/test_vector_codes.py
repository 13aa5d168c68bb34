"""Vector codes against measuring every part against every entry."""

import numpy as np
import pyarrow as pa
import pytest

from citysense.llm import vector_codes


def plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks of (id, vector) rows, by brute force."""
    rows = sorted(rows)
    x = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    bounds = np.arange(parts + 1) * x.shape[1] // parts
    codes, error, books = [], 0, []
    for a, b in zip(bounds, bounds[1:]):
        book = x[:entries, a:b].copy()
        nearest = lambda: ((x[:, None, a:b] - book) ** 2).sum(axis=2)
        for _ in range(rounds):
            own = nearest().argmin(axis=1)
            book = np.array([x[own == e, a:b].sum(axis=0) // (own == e).sum() if (own == e).any() else book[e] for e in range(len(book))])
        codes.append(nearest().argmin(axis=1))
        error = error + nearest().min(axis=1)
        books.append(book)
    return sorted((i, "".join(f"{c:02x}" for c in code), int(e)) for (i, _), code, e in zip(rows, np.column_stack(codes), error)), books


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(7)
    made = [(i, random.normal(size=10).round(1).tolist()) for i in range(900)]
    return made + [(i, made[i % 2][1]) for i in range(900, 1300)] + [(5, made[8][1])]  # large groups of copies, a repeated id


def test_equals_brute_force(spark, vectors):
    odd = [(2000, None), (2001, [float("nan")] * 10), (2002, [0.5, None] * 5), (2003, [float("-inf")] * 10)]
    table = spark.createDataFrame([(i, v, i and i % 3, "x") for i, v in vectors + odd],
                                  "vec_id long, embedding array<double>, label int, code string").repartition(3)
    codes, books = vector_codes.compressed_vectors(table, parts=4, entries=20)
    want, want_books = plain(vectors, 4, 20, 2)
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in codes.collect()) == want
    assert all((a == b).all() for a, b in zip(books, want_books))
    assert all(r["label"] == r["vec_id"] % 3 for r in codes.collect())


def test_few_and_uneven_vectors(spark):
    table = spark.createDataFrame([(1, [0.0, 1.0], None), (2, [0.0, 1e300], None), (3, [1.0], None)], "vec_id long, embedding array<double>, label int")
    codes, books = vector_codes.compressed_vectors(table)
    assert sorted(tuple(r) for r in codes.collect()) == [(1, None, "00" * 16, 0), (2, None, "00" * 15 + "01", 0), (3, None, None, None)]
    codes, books = vector_codes.compressed_vectors(table.filter("false"))
    assert codes.collect() == [] and books == []


def test_tree_rules_out_entries_and_keeps_ties(monkeypatch):
    random = np.random.default_rng(11)
    points = random.integers(-9, 9, (3000, 3)) + 100 * random.integers(0, 4, (3000, 1))
    entries = points[:40]
    tree = vector_codes.BallTree.grown(points)
    exact = ((points[:, None] - entries) ** 2).sum(axis=2)
    code, error = tree.codes(entries)
    assert (code == exact.argmin(axis=1)).all() and (error == exact.min(axis=1)).all()
    measured = sum(len(numbers) for numbers, _, whole in tree.owners(points[::1000]) if not whole)
    assert measured < len(points) / 2
    assert sorted(tree.order) == list(range(len(points))) and (tree.total[0] == points.sum(axis=0)).all()


def test_blocks_are_bounded(monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 100)
    values = pa.array([[i, -i] for i in range(250)], pa.list_(pa.int64()))
    batch = pa.RecordBatch.from_arrays([pa.array(range(250)), pa.nulls(250, pa.int32()), values], ["vec_id", "label", "values"])
    blocks = list(vector_codes._plant(2, 2)([batch]))
    assert [len(b.column("vec_ids")[0]) for b in blocks] == [100, 100, 50]
    points = np.concatenate([tree.points[np.argsort(tree.order)] for b in blocks for tree in list(vector_codes._trees(b.column("trees")[0].as_py(), 2))[:1]])
    assert (points[:, 0] == np.arange(250)).all()

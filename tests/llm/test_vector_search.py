"""Vector searches against brute force, with ties, repeated rows and unusable vectors."""

import numpy as np
import pytest
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from citysense.llm import nearest_vectors, top_products


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(1)
    made = [(i, random.normal(size=8).tolist()) for i in range(400)]
    made += [(i, made[i % 3][1]) for i in range(400, 450)]  # ties
    return made


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(450, None), (451, [float("nan")] * 8), (500, [0.5, None] * 4), (550, [float("inf")] * 8)]
    return spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")


def ranked(vectors, score):
    out = []
    for i, q in vectors[::50]:
        found = sorted((-score(np.array(q), np.array(x)), j) for j, x in vectors if j != i)[:5]
        out += [(i, k + 1, j) for k, (_, j) in enumerate(found)]
    return out


def test_products_are_exact(table, vectors):
    whole = lambda v: np.floor(256 * v).astype(int)
    rows = sorted(tuple(r)[:3] for r in top_products.top_products(table).collect())
    assert rows == ranked(vectors, lambda q, x: int(whole(q) @ whole(x)))
    assert top_products.top_products(table.filter("false")).count() == 0


def test_full_visit_is_exact_and_default_finds_most(table, vectors):
    cosine = lambda q, x: round(float(q @ x / np.sqrt((q @ q) * (x @ x))), 12)
    want = ranked(vectors, cosine)
    assert sorted(tuple(r)[:3] for r in nearest_vectors.nearest_vectors(table, visited=1).collect()) == want
    found = {(r["query_id"], r["vec_id"]) for r in nearest_vectors.nearest_vectors(table).collect()}
    assert len(found & {(q, x) for q, _, x in want}) >= 0.9 * len(want)
    assert nearest_vectors.nearest_vectors(table.filter("false")).count() == 0


def test_queries_meet_candidates_in_bounded_blocks(table, vectors, monkeypatch):
    apply = PandasCogroupedOps.applyInArrow

    def bounded(self, search, schema):
        def checked(points, asked):
            assert len(asked) <= 100
            return search(points, asked)
        return apply(self, checked, schema)

    nearest = lambda: sorted(map(tuple, nearest_vectors.nearest_vectors(table, visited=1, query_step=1).collect()))
    want = nearest()
    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", bounded)
    monkeypatch.setattr(nearest_vectors, "BLOCK_ROWS", 50)
    assert nearest() == want


def test_small_tables_give_all_neighbours(table):
    few = table.filter("vec_id < 6")
    assert len(nearest_vectors.nearest_vectors(few).collect()) == 5


@pytest.mark.parametrize("search", [top_products.top_products, nearest_vectors.nearest_vectors])
def test_results_can_be_counted_and_selected(table, search):
    found = search(table)
    rows = found.collect()
    assert found.count() == len(rows) == 45
    assert sorted(r["vec_id"] for r in found.select("vec_id").collect()) == sorted(r["vec_id"] for r in rows)

"""Exact quantiles against numpy, with ties, extremes and a group that holds most rows."""

import numpy as np

from citysense.operators.quantiles import exact_quantiles


def test_quantiles_equal_numpy(spark):
    random = np.random.default_rng(2)
    groups = {"hot": random.normal(0, 50, 20_000).round(2), "ties": np.repeat([1.0, 2.0, -3.0], [500, 3, 400]), "one": np.array([7.5]),
              "wide": np.array([0.0, -1e300, 1e300, 1e-300, -1e-300, 2.0]), "tight": 1 + np.arange(4000) * 2.0 ** -52}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("hot", None), (None, 1.0), ("empty", None)]
    asked = [0.0, 0.25, 0.5, 0.9, 1.0]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v double").repartition(5), ["g"], "v", asked)
    got = {r["g"]: r["quantiles"] for r in found.collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert np.allclose(got[g], np.quantile(values, asked), rtol=1e-12, atol=0), g

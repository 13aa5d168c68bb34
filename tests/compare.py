"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, con, sql, digits=6, columns=True):
    got_rows = rows_of_spark(spark_df)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want_rows = [tuple(r) for r in res.fetchall()]
    if columns:
        assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    got = sorted((tuple(_norm(x, digits) for x in r) for r in got_rows), key=_key)
    want = sorted((tuple(_norm(x, digits) for x in r) for r in want_rows), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-6, abs_tol=10 ** -(digits - 1)), (g, w)
            else:
                assert a == b, (g, w)

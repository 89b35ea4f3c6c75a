"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _close(a, b, rel, abs_):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same(spark_df, want_result, key: list[str] | None = None,
                rel: float = 1e-9, abs_: float = 1e-9):
    """Compare row sets; float values with a tolerance, keyed rows matched by key.

    ``want_result`` is (column names, rows) as returned by ``duck_rows``.
    """
    columns = list(spark_df.columns)
    names, want_raw = want_result
    assert names == columns, (names, columns)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in want_raw]
    assert len(got) == len(want), (len(got), len(want))
    if key:
        idx = [columns.index(k) for k in key]
        gk = {tuple(r[i] for i in idx): r for r in got}
        wk = {tuple(r[i] for i in idx): r for r in want}
        assert len(gk) == len(got), "duplicate keys in result"
        assert gk.keys() == wk.keys(), sorted(set(gk) ^ set(wk))[:5]
        bad = [(k, gk[k], wk[k]) for k in wk if not _close(gk[k], wk[k], rel, abs_)]
        assert not bad, bad[:3]
    else:
        g = sorted(got, key=repr)
        w = sorted(want, key=repr)
        bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, rel, abs_)]
        assert not bad, bad[:3]

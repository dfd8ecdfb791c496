"""Order-insensitive, float-tolerant comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if hasattr(v, "toArray"):
        v = v.toArray().tolist()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def close(a, b, tol: float = 1e-6) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def _key(row):
    return repr(tuple(round(x, 4) if isinstance(x, float) else x for x in row))


def same_rows(got: list[tuple], exp: list[tuple], tol: float = 1e-6) -> tuple[bool, str]:
    if len(got) != len(exp):
        return False, f"{len(got)} rows against {len(exp)}"
    g, e = sorted(got, key=_key), sorted(exp, key=_key)
    bad = [(a, b) for a, b in zip(g, e) if not close(a, b, tol)]
    return (not bad), (f"{len(bad)} rows differ, first {bad[0]}" if bad else "")


def assert_matches_sql(df, con, sql: str, tol: float = 1e-6) -> None:
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    assert df.columns == cols
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    exp = [tuple(norm(v) for v in r) for r in res.fetchall()]
    ok, why = same_rows(got, exp, tol)
    assert ok, why

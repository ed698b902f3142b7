"""Compare a Spark result with reference SQL run in DuckDB, row by row on a key."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _close(a, b):
    """Equal, or floats that were rounded apart on either side of a half."""
    return a == b or isinstance(a, float) and isinstance(b, float) and abs(a - b) < 1.5e-6


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same(df, con, sql, key=None, ordered=False):
    """Spark rows equal DuckDB rows: same columns, same multiset of rows (floats to 6 places)."""
    got = [r.asDict(recursive=True) for r in df.collect()]
    cols = df.columns
    ref = con.sql(sql)
    ref_cols = list(ref.columns)
    assert ref_cols == cols, f"columns differ: {cols} vs {ref_cols}"
    want = [dict(zip(ref_cols, r)) for r in ref.fetchall()]
    g, w = rows_of(got, cols), rows_of(want, cols)
    if not ordered:
        keyf = (lambda t: tuple((x is None, str(x)) for x in t))
        g, w = sorted(g, key=keyf), sorted(w, key=keyf)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs reference {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if a != b and not all(map(_close, a, b))]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} reference={bad[0][1]}"
    return len(g)

"""Small helpers shared by the tests."""

from __future__ import annotations

import math


def rows(df, *order):
    """Collects a DataFrame as a list of dicts, sorted by ``order`` (or all columns)."""
    keys = list(order) or df.columns
    out = [r.asDict(recursive=True) for r in df.collect()]
    return sorted(out, key=lambda r: tuple(_sortable(r[k]) for k in keys))


def _sortable(v):
    if v is None:
        return (0, "")
    if isinstance(v, float) and math.isnan(v):
        return (1, "")
    return (2, v) if not isinstance(v, (list, dict)) else (3, repr(v))


def close(a, b, tol=1e-9):
    """Equality of nested values with a relative tolerance for floats."""
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(close(a[k], b[k], tol) for k in a)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(left, right, tol=1e-9):
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert close(a, b, tol), (a, b)

"""Compare a Spark result with rows from DuckDB, ignoring row order.

Floating-point values are compared with a relative tolerance, since the two
engines may add in different orders."""

from __future__ import annotations

import datetime
import math
import os


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default."""
    return os.environ["TEST_DATA_DIR"]


def _coarse(v):
    if isinstance(v, bool) or v is None or isinstance(v, int):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.6g}") + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_coarse(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__"):
        return float(f"{float(v):.6g}") + 0.0
    return v


def _close(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) or hasattr(a, "__float__") and hasattr(b, "__float__"):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _key(row):
    return tuple((x is None, str(x)) for x in _coarse(tuple(row)))


def diff_rows(actual, expected, limit: int = 5):
    """Return a short description of the difference, or None when equal."""
    a = sorted((tuple(r) for r in actual), key=_key)
    e = sorted((tuple(r) for r in expected), key=_key)
    if len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e)):
        return None
    se = {_key(r) for r in e}
    sa = {_key(r) for r in a}
    only_a = [r for r in a if _key(r) not in se][:limit]
    only_e = [r for r in e if _key(r) not in sa][:limit]
    return f"{len(a)} vs {len(e)} rows; only spark: {only_a}; only sql: {only_e}"

"""Order-free comparison of result rows with a relative tolerance on doubles."""

from __future__ import annotations

import math


def _key(row):
    """Non-float columns first, then floats at full precision (NaN and null last)."""
    exact = tuple(repr(v) for v in row if not isinstance(v, float))
    floats = tuple((1, 0.0) if math.isnan(v) else (0, v) for v in row if isinstance(v, float))
    return exact, floats


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got, expected) -> tuple[bool, str]:
    """Whether two row collections hold the same rows, up to order and float rounding."""
    if len(got) != len(expected):
        return False, f"{len(got)} rows, expected {len(expected)}"
    g = sorted((tuple(r) for r in got), key=_key)
    e = sorted((tuple(r) for r in expected), key=_key)
    for x, y in zip(g, e):
        if len(x) != len(y) or not all(_same(a, b) for a, b in zip(x, y)):
            return False, f"first difference: {x} != {y}"
    return True, ""

"""Trailing acute and chronic loads equal a direct sum over calendar days."""

from __future__ import annotations

import datetime as dt
import math

from athlete_load.plans.loads import load_trend

BASE = dt.date(2026, 1, 1)


def _days():
    """Made-up daily totals for the test: days 6 and 7 apart, 27 and 28 apart, a zero-load
    day, an athlete whose only load is zero, and a second athlete on the same dates."""
    offsets_a = [0, 6, 7, 13, 27, 28, 29, 55, 90]
    rows = [("A", BASE + dt.timedelta(days=d), float(100 + 10 * i), 1) for i, d in enumerate(offsets_a)]
    rows.append(("A", BASE + dt.timedelta(days=91), 0.0, 1))
    rows += [("B", BASE + dt.timedelta(days=d), 50.0, 2) for d in (0, 1, 2)]
    rows.append(("C", BASE, 0.0, 1))
    return rows


def _expected(rows):
    out = {}
    for athlete, day, _, _ in rows:
        def total(span):
            return sum(m for a, d, m, _ in rows if a == athlete and 0 <= (day - d).days < span)
        acute, chronic = total(7), total(28)
        out[(athlete, day)] = (acute, chronic, None if chronic == 0 else acute / (chronic / 4))
    return out


def test_load_trend_equals_direct_sums(spark):
    rows = _days()
    df = spark.createDataFrame(rows, "athlete string, day date, day_m double, sessions long")
    got = {(r.athlete, r.day): (r.acute_7d_m, r.chronic_28d_m, r.acwr) for r in load_trend(df).collect()}
    want = _expected(rows)
    assert set(got) == set(want)
    for key, (acute, chronic, ratio) in want.items():
        g = got[key]
        assert math.isclose(g[0], acute) and math.isclose(g[1], chronic), key
        assert (g[2] is None and ratio is None) or math.isclose(g[2], ratio), key

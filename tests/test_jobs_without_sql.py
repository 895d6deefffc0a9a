"""Jobs whose result SQL cannot state exactly: approximate quantiles and the report folder.

Quantiles are checked against the exact ranks of the same input values; the
report index is checked against the tables it wrote.
"""

from __future__ import annotations

import math
import os

import pytest

from athlete_load.plans import loads, report


def _rank_ok(values: list[float], q: float, p: float) -> bool:
    """q is a value whose rank among ``values`` lies within 0.01 n of p n."""
    n = len(values)
    s = sorted(values)
    lo = sum(1 for v in s if v < q)
    hi = sum(1 for v in s if v <= q)
    if hi == lo:
        return False
    tol = 0.01 * n + 1
    return lo - tol <= p * n <= hi + tol


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_position_peak_quantiles(spark, tables_root, scale):
    tables = os.path.join(tables_root, scale)
    got = {r.position: r for r in loads.position_peak_quantiles(spark, tables).collect()}
    roster = {r.display_name: r.position for r in spark.read.parquet(f"{tables}/athletes.parquet").collect()}
    values: dict[str, list[float]] = {}
    for r in loads.peak_true_intensity(spark, tables).filter("window_min = 1").collect():
        pos = roster.get(r.athlete)
        if pos is not None and r.m_per_min is not None:
            values.setdefault(pos, []).append(r.m_per_min)
    assert set(got) == set(values)
    for pos, vals in values.items():
        assert got[pos].n == len(vals)
        assert _rank_ok(vals, got[pos].p50, 0.5) and _rank_ok(vals, got[pos].p90, 0.9)


def test_session_report_index_matches_written_tables(spark, tables_root, tmp_path):
    tables = os.path.join(tables_root, "sf0.001")
    index = report.session_report_tables(spark, tables, output=str(tmp_path / "report")).collect()
    names = {r.table for r in index}
    assert names == {"flagged_minutes", "squad_overview", "peaks_total", "peaks_high_speed", "peaks_sprint"}
    for r in index:
        assert spark.read.parquet(r.path).count() == r.rows
    wide = spark.read.parquet(next(r.path for r in index if r.table == "peaks_total"))
    assert {f"peak_{k}min" for k in range(1, 11)} <= set(wide.columns)
    flagged = spark.read.parquet(next(r.path for r in index if r.table == "flagged_minutes"))
    for r in flagged.collect():
        if r.dist_m is not None:
            assert r.over_100 == (r.dist_m > 100)
            assert math.isclose(r.score, r.dist_m / 180.0)


def test_name_variants_on_made_up_names(spark):
    from athlete_load.plans.quality import name_variants
    # Made-up player names for the test: case and outer-space variants of one name,
    # a name with an inner double space (a different name), and a name with no variant.
    names = ["Ana Lee", "ana lee", " ANA LEE\t", "Ana  Lee", "Bo Ng", "Ana Lee"]
    feed = spark.createDataFrame([(n,) for n in names], "player_display_name string")
    got = {r.name_key: (r.variants, r.rows) for r in name_variants(feed).collect()}
    assert got == {"ana lee": (3, 4)}

"""Effort runs equal a direct scan of each series, with runs crossing chunk boundaries."""

from __future__ import annotations

import math
import random

from athlete_load.operators.efforts import effort_summary
from athlete_load.operators.kinematics import kinematic_chunks
from athlete_load.settings import Settings
from athlete_load.sources.unit_exports import unit_series

SMALL = Settings(chunk_rows=7, block_lines=5)
SCHEMA = "file_name string, line_no long, seconds double, velocity double, acceleration double"


def _rows():
    """Made-up samples for the test: two series with long and short runs above 5.5 m/s,
    a missing speed inside a run, a spike above 12 m/s (zeroed) and copies of lines."""
    rnd = random.Random(3)
    rows = []
    for name in ("S1 Export for Ann Lee U1.csv", "S1 Export for Bo Ng U2.csv"):
        for line in range(1, 61):
            v = rnd.choice([2.0, 6.0, 6.5, 8.0, 8.0, 6.2])
            if line == 20:
                v = None
            if line == 33:
                v = 13.0
            rows.append((name, line, line * 0.1, v, 0.1))
    rows += rows[:5]
    return rows


def _expected(rows, zone, min_samples):
    series = {}
    for name, line, _, v, _ in rows:
        series.setdefault(name, {})[line] = v
    out = {}
    for name, lines in series.items():
        runs, n = [], 0
        for line in sorted(lines):
            v = lines[line]
            v = 0.0 if v is not None and v > 12.0 else v
            if v is not None and v > zone:
                n += 1
            else:
                if n:
                    runs.append(n)
                n = 0
        if n:
            runs.append(n)
        kept = [r for r in runs if r >= min_samples]
        if kept:
            out[name.split(" ")[3] + " " + name.split(" ")[4]] = (len(kept), sum(kept) / len(kept) * 0.1)
    return out


def test_effort_runs_equal_direct_scan(spark):
    rows = _rows()
    kin = kinematic_chunks(unit_series(spark.createDataFrame(rows, SCHEMA), SMALL), SMALL, halo_rows=1)
    zones = {"hs": 5.5, "sprint": 7.0}
    found = effort_summary(kin, zones, 3, 0.1).collect()
    for name, zone in zones.items():
        got = {r.athlete: (r[f"{name}_efforts"], r[f"{name}_effort_mean_s"]) for r in found if r[f"{name}_efforts"]}
        want = _expected(rows, zone, 3)
        assert set(got) == set(want), name
        for athlete, (count, mean) in want.items():
            assert got[athlete][0] == count and math.isclose(got[athlete][1], mean), (name, athlete)

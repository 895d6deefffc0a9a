"""The peak operator against a direct row-by-row computation on small series.

The settings shrink a minute to six samples and cut series into chunks of seven
rows numbered in blocks of five lines, so every series crosses several chunks,
halos and blocks. The rows are made up for the test and include the faults of
real exports: a continuation file, repeated lines, missing and NaN readings, a
speed spike, a clock that steps back and dropouts.
"""

from __future__ import annotations

import math

import pytest

from athlete_load.operators.kinematics import kinematic_chunks
from athlete_load.operators.peaks import ALL_METRICS, peak_values, peak_windows
from athlete_load.settings import Settings
from athlete_load.sources.unit_exports import unit_series

SMALL = Settings(sample_period_s=10.0, windows_min=(1, 2, 3), chunk_rows=7, block_lines=5)
SCHEMA = ("file_name string, line_no long, device_time string, seconds double, velocity double, "
          "acceleration double, heart_rate int, player_load double")


def _series(n: int, t0: float, seed: int):
    """n readings (seconds, velocity, acceleration) on a 10 s clock with faults."""
    out = []
    t = t0
    for i in range(n):
        step = 10.0
        if i % 11 == 5:
            step = 25.0            # dropout: counts as one period
        if i % 13 == 7:
            step = -30.0           # clock steps back: adds nothing
        if i % 17 == 3:
            step = 4.0             # short step
        t = round(t + step, 2)
        v = round(((i * 7 + seed) % 19) * 0.5, 2)
        a = round((((i * 5 + seed) % 9) - 4) * 0.37, 2)
        out.append([t, v, a])
    return out


def _rows():
    rows = []
    # A long series split over a plain file and its continuation, with faults.
    long_a = _series(30, 0.0, 1)
    long_a[8][1] = 30.0            # spike above the limit: counts as 0
    long_a[20][1] = float("nan")   # NaN speed: missing
    long_b = _series(16, long_a[-1][0], 3)
    long_b[4][2] = None            # missing acceleration
    for i, (s, v, a) in enumerate(long_a):
        rows.append(("S1 Export for Ana Lee-Moss U17.csv", 10 + i, None, s, v, a, 150, 0.1))
    for i, (s, v, a) in enumerate(long_b):
        rows.append(("S1 Export for Ana Lee-Moss U17 (2).csv", 10 + i, None, s, v, a, 150, 0.1))
    # Exact copies of delivered lines.
    rows += rows[3:6]
    # A clean series in another session.
    for i, (s, v, a) in enumerate(_series(40, 100.0, 5)):
        rows.append(("M+2 Export for Jo Ek U02.csv", 10 + i, None, s, v, a, 160, 0.2))
    # A series shorter than the longest window.
    for i, (s, v, a) in enumerate(_series(12, 0.0, 2)):
        rows.append(("S1 Export for Bo Ng U05.CSV", 10 + i, None, s, v, a, None, None))
    # A file whose name does not fit the export pattern is not a series.
    rows.append(("notes for S1.txt", 10, None, 1.0, 1.0, 1.0, None, None))
    return rows


def _fixed(x, scale):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return int(round(x * scale))


def _expected(rows, settings: Settings):
    """Peak values per (session, athlete, window) computed directly from the rows."""
    lines = {}
    for r in rows:
        lines[(r[0], r[1])] = r
    series = {}
    for (name, line), r in lines.items():
        if not name.lower().endswith(".csv") or " Export for " not in name:
            continue
        tokens = name.split(" ")
        session, athlete = tokens[0], f"{tokens[3]} {tokens[4]}"
        part = 2 if " (2)." in name else 1
        order_name = name.replace(" (2).", ".")
        series.setdefault((session, athlete), []).append((order_name, part, line, r))
    cap = int(round(settings.sample_period_s * 1000))
    out = {}
    for key, items in series.items():
        items.sort(key=lambda x: x[:3])
        t = [_fixed(x[3][3], 1000) for x in items]
        raw = [_fixed(x[3][4], 10**6) for x in items]
        v = [None if u is None else (0 if settings.max_speed_ms is not None
                                     and u > int(round(settings.max_speed_ms * 10**6)) else u) for u in raw]
        acc = [None if _fixed(x[3][5], 10**6) is None else abs(_fixed(x[3][5], 10**6)) for x in items]
        dt = []
        for i in range(len(items)):
            d = None if i == 0 or t[i] is None or t[i - 1] is None else t[i] - t[i - 1]
            dt.append(0 if d is None or d < 0 else min(d, cap))
        hs_u, sp_u = int(round(settings.hs_ms * 10**6)), int(round(settings.sprint_ms * 10**6))
        dist = [None if v[i] is None else v[i] * dt[i] for i in range(len(items))]
        hs = [None if v[i] is None else (dist[i] if v[i] > hs_u else 0) for i in range(len(items))]
        sp = [None if v[i] is None else (dist[i] if v[i] > sp_u else 0) for i in range(len(items))]
        values = {"m_per_min": (dist, v), "hs_m_per_min": (hs, v), "sprint_m_per_min": (sp, v),
                  "avg_accel": (acc, acc)}
        for k in settings.windows_min:
            n = settings.window_rows(k)
            first = settings.warmup_rows if settings.warmup == "longest" else n
            row = {}
            for name, (vals, missing) in values.items():
                best = end = None
                for r in range(1, len(items) + 1):
                    if r < first or v[r - 1] is None or acc[r - 1] is None:
                        continue
                    if settings.nulls == "propagate" and any(m is None for m in missing[:r]):
                        continue
                    total = sum(x for x in vals[r - n:r] if x is not None)
                    if best is None or total > best:
                        best, end = total, r
                row[name + "_end"] = end
                if best is None:
                    row[name] = None
                elif name == "avg_accel":
                    row[name] = best / (n * 10**6)
                else:
                    row[name] = best / (k * 10**9)
            if any(row[m] is not None for m in values):
                out[(*key, k)] = row
    return out


@pytest.mark.parametrize("settings", [
    SMALL,
    SMALL.with_(warmup="own", nulls="zero"),
    SMALL.with_(max_speed_ms=None, warmup="own"),
], ids=["classic-rules", "every-window", "spikes-kept"])
def test_peaks_equal_direct_computation(spark, settings):
    rows = spark.createDataFrame(_rows(), SCHEMA)
    kin = kinematic_chunks(unit_series(rows, settings), settings)
    got = {(r.session, r.athlete, r.window_min): r.asDict()
           for r in peak_values(peak_windows(kin, settings), settings).collect()}
    want = _expected(_rows(), settings)
    assert set(got) == set(want)
    for key, row in want.items():
        for m in ALL_METRICS:
            a, b = got[key][m.name], row[m.name]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12), (key, m.name, a, b)


def test_series_numbering_crosses_blocks_and_parts(spark):
    rows = spark.createDataFrame(_rows(), SCHEMA)
    got = unit_series(rows, SMALL).where("session = 'S1' AND athlete = 'Ana Lee-Moss'").orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(1, 47))
    # The continuation file follows the plain file.
    assert got[29].t_s == _series(30, 0.0, 1)[-1][0]
    assert got[30].t_s == _series(16, _series(30, 0.0, 1)[-1][0], 3)[0][0]
    # NaN speed is read as missing.
    assert got[20].speed_ms is None


@pytest.mark.parametrize("settings", [SMALL, SMALL.with_(warmup="own", nulls="zero")],
                         ids=["classic-rules", "every-window"])
def test_peak_ends_equal_direct_computation(spark, settings):
    rows = spark.createDataFrame(_rows(), SCHEMA)
    kin = kinematic_chunks(unit_series(rows, settings), settings)
    got = {(r.session, r.athlete, r.window_min): r.asDict()
           for r in peak_windows(kin, settings, with_end=True).collect()}
    want = _expected(_rows(), settings)
    assert set(got) == set(want)
    for key, row in want.items():
        for m in ALL_METRICS:
            assert got[key][f"{m.name}_end_seq"] == row[m.name + "_end"], (key, m.name)

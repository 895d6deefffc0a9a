"""Sprint bouts, top speeds and the drop after the hardest spell against plain scans of made-up series."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from athlete_load.plans import speed
from athlete_load.settings import Settings

SAMPLES = "file_name string, line_no long, seconds double, velocity double, acceleration double"
SESSIONS = ("session_code string, feed_session_id string, session_date date, kind string, starts_at timestamp, "
            "venue string, notes string, updated_at timestamp")
# Windows of a few samples and chunks shorter than them, so that every sum crosses chunks.
SMALL = Settings(sample_period_s=10.0, chunk_rows=11, block_lines=5)


def _series(seed: int, rows: int) -> list[tuple[float | None, float | None]]:
    """Made-up times and speeds: gaps, backward steps, missing values, spikes, runs above 7 m/s."""
    rnd = random.Random(seed)
    clock, fast, out = 0.0, False, []
    for _ in range(rows):
        clock += rnd.choice([10.0, 10.0, 10.0, 0.5, -3.0])
        fast = fast if rnd.random() < 0.7 else not fast
        v = rnd.choice([7.5, 8.25]) if fast else rnd.choice([0.0, 2.5, 6.0, 7.0])
        out.append((None if rnd.random() < 0.03 else clock, rnd.choice([None, 13.0]) if rnd.random() < 0.04 else v))
    return out


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    """A table folder with three made-up series of different athletes, and the series."""
    folder = str(tmp_path_factory.mktemp("series"))
    series = {"Ann Lee": _series(1, 300), "Bo Ng": _series(2, 95), "Cy Ode": _series(3, 20)}
    rows = [(f"S1 Export for {athlete} 7.csv", i, t, v, 0.1)
            for athlete, samples in series.items() for i, (t, v) in enumerate(samples, 10)]
    spark.createDataFrame(rows + rows[:7], SAMPLES).write.parquet(f"{folder}/unit_samples.parquet")
    return folder, series


def _clean(samples):
    """Speed without spikes, forward step and capped step of each sample."""
    before, out = None, []
    for t, v in samples:
        step = max(0.0, t - before) if t is not None and before is not None else 0.0
        out.append((0.0 if v is not None and v > 12 else v, step, min(step, SMALL.sample_period_s)))
        before = t
    return out


def _bouts(samples, least: int):
    runs, run = [], None
    for i, (v, step, capped) in enumerate(_clean(samples), 1):
        if v is not None and v > 7:
            run = run or [i, i, 0.0]
            run[1], run[2] = i, run[2] + v * capped
        elif run:
            runs.append(run)
            run = None
    runs = [r for r in runs + ([run] if run else []) if r[1] - r[0] + 1 >= least]
    steps = [step for _, step, _ in _clean(samples)]
    bouts = []
    for r in runs:
        rest = sum(steps[bouts[-1][-1][0][1]:r[0]]) if bouts else None
        if bouts and rest <= 21:
            bouts[-1].append((r, rest))
        else:
            bouts.append([(r, None)])
    kept = [b for b in bouts if len(b) >= 3]
    return [(i, b[0][0][0], b[-1][0][1], len(b), sum(r[2] for r, _ in b), sum(rest for _, rest in b[1:]) / (len(b) - 1))
            for i, b in enumerate(kept, 1)]


def test_bouts_equal_a_plain_scan(spark, made):
    folder, series = made
    got = {}
    for r in speed.repeated_sprint_bouts(spark, folder, SMALL, min_sprint_s=20.0).orderBy("athlete", "bout").collect():
        got.setdefault(r.athlete, []).append((r.bout, r.first_seq, r.last_seq, r.sprints, r.sprint_m, r.mean_rest_s))
    want = {athlete: found for athlete, samples in series.items() if (found := _bouts(samples, 2))}
    assert want and set(got) == set(want)
    for athlete, bouts in want.items():
        assert got[athlete] == [pytest.approx(b) for b in bouts]


def test_drop_equals_a_plain_scan(spark, made):
    folder, series = made
    got = {r.athlete: r for r in speed.post_peak_drop(spark, folder, SMALL).collect()}
    n = SMALL.window_rows(5)
    assert set(got) == {athlete for athlete, samples in series.items() if len(samples) >= n}
    for athlete, r in got.items():
        metres = [round((v or 0.0) * capped, 6) for v, _, capped in _clean(series[athlete])]
        spells = [round(sum(metres[end - n:end]), 6) for end in range(n, len(metres) + 1)]
        last = n + spells.index(max(spells))
        after = sum(metres[last:last + n]) / 5 if last + n <= len(metres) else None
        assert r.last_seq == last and math.isclose(r.peak_m_per_min, max(spells) / 5)
        assert r.next_m_per_min == (None if after is None else pytest.approx(after))
        assert math.isclose(r.mean_m_per_min, sum(metres) / (len(metres) / SMALL.samples_per_minute))


def test_top_speed_days(spark, tmp_path):
    """Made-up sessions: exactly 95 %, two on one day, a standing athlete, one without a speed."""
    day = dt.date(2026, 3, 1)
    tops = [("A", 0, 8.0), ("B", 3, 7.6), ("C", 3, 7.59), ("D", 9, 5.0), ("E", 10, 10.0), ("F", 11, None)]
    rows = [(f"{code} Export for Ann Lee 7.csv", 10, 0.0, v, 0.1) for code, _, v in tops]
    rows += [("A Export for Bo Ng 7.csv", 10, 0.0, 0.0, 0.1), ("Z Export for Bo Ng 7.csv", 10, 0.0, 5.0, 0.1)]
    spark.createDataFrame(rows, SAMPLES).write.parquet(f"{tmp_path}/unit_samples.parquet")
    spark.createDataFrame([(code, None, day + dt.timedelta(days=d), "Match", None, None, None, dt.datetime(2026, 4, 1))
                           for code, d, _ in tops], SESSIONS).write.parquet(f"{tmp_path}/sessions.parquet")
    got = {(r.session, r.athlete): (r.near_top, r.days_since, r.share) for r in
           speed.top_speed_exposure(spark, str(tmp_path)).collect()}
    assert got == {("A", "Ann Lee"): (True, None, 1.0), ("B", "Ann Lee"): (True, 3, 0.95),
                   ("C", "Ann Lee"): (False, 3, 7.59 / 8), ("D", "Ann Lee"): (False, 6, 0.625),
                   ("E", "Ann Lee"): (True, 7, 1.0), ("A", "Bo Ng"): (False, None, None)}


def test_profile_line(spark, tmp_path):
    """Made-up accelerations on a line, below it, on a bin's limit and copied."""
    rows, line = [], 10
    for tenth in range(30, 80, 2):
        for accel in (6.0 - 0.06 * (tenth + 1), 6.0 - 0.06 * (tenth + 1), 0.01):
            rows.append(("S1 Export for Ann Lee 7.csv", line, 0.0, tenth / 10, accel))
            line += 1
    rows += [("S1 Export for Bo Ng 7.csv", 10, 0.0, 5.0, 3.0), ("S1 Export for Bo Ng 7.csv", 11, 0.0, 2.9, 5.0),
             ("S1 Export for Cy Ode 7.csv", 10, 0.0, 5.0, 3.0), ("S1 Export for Cy Ode 7.csv", 11, 0.0, 6.0, 3.0)]
    spark.createDataFrame(rows + rows[:4], SAMPLES).write.parquet(f"{tmp_path}/unit_samples.parquet")
    got = {r.athlete: r for r in speed.acceleration_speed_profile(spark, str(tmp_path)).collect()}
    assert set(got) == {"Ann Lee", "Cy Ode"} and got["Cy Ode"].s0 is None
    ann = got["Ann Lee"]
    assert (ann.bins, ann.a0, ann.slope, ann.s0) == pytest.approx((25, 6.0, -0.6, 10.0))

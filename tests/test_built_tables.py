"""Jobs that find nothing in small tables, over tables built to give each of them rows.

All athletes, sessions, files and readings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from athlete_load.plans import peaks

ROWS = 6_600  # eleven minutes at ten samples a second
NOON = dt.datetime(2026, 1, 5, 12)
HEADER = "Timestamp,Seconds,Velocity,Acceleration"

# Constant speed of each athlete: 124.5, 180 and 360 metres a minute.
SPEEDS = {"Ana Lee": 2.075, "Bo Ng": 3.0, "Cy Ray": 6.0}


def _export(path, speed, rows, header=HEADER):
    texts = [*["preamble"] * 7, ",", header, *(f"x,{i / 10},{speed},0.5" for i in range(rows))]
    return [{"file_path": path, "line_no": i + 1, "text": t} for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def built(tables_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("built")
    day = "landing/FIRST/2026-01-05/"
    tables = {
        "unit_samples": [
            {"file_name": f"Match1 Export for {name} 7.csv", "line_no": 10 + i, "device_time": "12:00:00.0",
             "seconds": i / 10, "velocity": speed, "acceleration": -0.5, "heart_rate": 120, "player_load": 0.0}
            for name, speed in SPEEDS.items() for i in range(ROWS)],
        "feed_samples": [
            {"file_name": "feed_01_20260105.csv", "row_no": 2 + 2 * i + k, "drill_title": "Game", "session_id": "01",
             "player_display_name": name, "unit_serial": "u", "elapsed_time": i / 10, "speed_ms": 2.075, "heart_rate_bpm": 99}
            for k, name in enumerate(["Ana Lee", "Ana Lee "]) for i in range(ROWS)],
        "export_lines": [
            *_export(day + "Match1 Export for Ana Lee 7.csv", 3.0, ROWS),
            *_export(day + "Match 1 Export for Ana Lee 7.csv", 3.0, 2),
            *_export(day + "S2 Export for Bo Ng 8.csv", 3.0, 2, "Timestamp,Seconds,Velocity"),
            {"file_path": day + "notes.txt", "line_no": 1, "text": "hello"}],
        "athletes": [{"athlete_id": 1, "display_name": "Ana Lee", "first_name": "Ana", "last_name": "Lee", "squad": "FIRST",
                      "position": "Wing", "joined_at": NOON}],
        "speed_thresholds": [{"athlete": "Ana Lee", "hs_ms": v, "sprint_ms": 7.0, "set_on": NOON.date(), "set_by": "x"}
                             for v in (2.0, 5.0)],
        "sessions": [{"session_code": "S2", "feed_session_id": "01", "session_date": NOON.date(), "kind": "match\t",
                      "starts_at": NOON, "updated_at": NOON}],
        "file_arrivals": [
            {"file_name": name, "folder": day, "landed_at": NOON + dt.timedelta(hours=hours), "checksum": "c", "channel": "sync"}
            for name, hours in [("S2 Export for Bo Ng 8.csv", 48), ("feed_01_20260105.csv", 49)]],
    }
    for name, rows in tables.items():
        schema = pq.read_schema(os.path.join(tables_root, "sf0.001", f"{name}.parquet"))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def test_peaks_worked_by_hand(spark, built):
    """124.5 rounds to the even 124, and 360 metres a minute aren't plausible."""
    found = peaks.peak_summary_strict(spark, built).collect()
    assert {(r.athlete, r.m_per_min) for r in found} == {("Ana Lee", 124.0), ("Bo Ng", 180.0)}
    assert {r.window_min for r in found} == set(range(1, 11))

"""Restated peaks and the erasure of an athlete, on made-up files and names."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.testing import assertDataFrameEqual

from athlete_load.plans import corrections
from athlete_load.settings import Settings
from athlete_load.sources.tables import read_table
from test_speed_jobs import SAMPLES, SESSIONS

START = dt.datetime(2026, 3, 1, 10)


def test_restated_peaks(spark, tmp_path):
    """One athlete's second file is late, another's only file is, a third's landed on the limit."""
    small = Settings(sample_period_s=10.0, windows_min=(1,), chunk_rows=11, block_lines=5)
    files = {"S1 Export for Ann Lee 7.csv": (2.0, 1), "S1 Export for Ann Lee 7 (2).csv": (5.0, 49),
             "S1 Export for Bo Ng 8.csv": (3.0, 72), "S1 Export for Cy Ode 9.csv": (4.0, 48)}
    rows = [(name, i, 10.0 * i, v, 0.1) for name, (v, _) in files.items() for i in range(10, 30)]
    spark.createDataFrame(rows, SAMPLES).write.parquet(f"{tmp_path}/unit_samples.parquet")
    landings = [(name, "in/", START + dt.timedelta(hours=h)) for name, (_, h) in files.items()]
    landings += [(name, "again/", at + dt.timedelta(days=9)) for name, _, at in landings]
    spark.createDataFrame(landings, "file_name string, folder string, landed_at timestamp_ntz").write.parquet(
        f"{tmp_path}/file_arrivals.parquet")
    spark.createDataFrame([("S1", None, START.date(), "Match", START, None, None, START)],
                          SESSIONS.replace("timestamp", "timestamp_ntz")).write.parquet(f"{tmp_path}/sessions.parquet")
    got = {(r.athlete, r.change, r.old_m_per_min, r.new_m_per_min)
           for r in corrections.peak_restatement(spark, str(tmp_path), small).collect()}
    assert got == {("Ann Lee", "changed", 120.0, 300.0), ("Bo Ng", "added", None, 180.0)}


@pytest.fixture
def club(spark, tmp_path):
    """Made-up tables with spellings of one name, a longer name that starts alike, and repeated rows."""
    files = ["S1 Export for Ann Lo 7.csv", "S1 export for ANN LO.csv", "S1 Export for Ann Lo-Ka 7.csv",
             "S1 Export for Joann Lo 7.csv", "odd"]
    names = ["Ann Lo", " ann lo\t", "Ann Lo-Ka", "Änn Lo"]
    tables = {"unit_samples": ("file_name", files), "file_arrivals": ("file_name", files),
              "export_lines": ("file_path", [f"in/Export for Ann Lo 7/{f}" for f in files]),
              "feed_samples": ("player_display_name", names), "athletes": ("display_name", names),
              "speed_thresholds": ("athlete", names)}
    for table, (column, values) in tables.items():
        spark.createDataFrame([(i, v) for i, v in enumerate(values) for _ in range(2)], f"n int, {column} string"
                              ).write.parquet(f"{tmp_path}/club/{table}.parquet")
    return f"{tmp_path}/club", tables


def test_erasure_leaves_all_others(spark, club, tmp_path):
    folder, tables = club
    out = f"{tmp_path}/erased"
    counts = {r.table_name: (r.rows_removed, r.rows_kept)
              for r in corrections.athlete_erasure(spark, folder, "ANN Lo ", output=out).collect()}
    assert counts == {table: (4, 2 * len(values) - 4) for table, (_, values) in tables.items()}
    for table in tables:
        assertDataFrameEqual(read_table(spark, out, table), read_table(spark, folder, table).filter("n > 1"))
    again = corrections.athlete_erasure(spark, out, "Ann Lo", output=f"{tmp_path}/twice").collect()
    assert {r.rows_removed for r in again} == {0}


def test_erasure_refuses_to_overwrite_its_input(spark, club):
    with pytest.raises(ValueError):
        corrections.athlete_erasure(spark, club[0], "Ann Lo", output=club[0] + "/")
    with pytest.raises(ValueError):
        corrections.athlete_erasure(spark, club[0], " ")

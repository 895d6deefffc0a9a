"""The two ways of giving samples their file-name keys agree.

Few files: names are parsed once per file and the keys broadcast back. Many
files: each row's name is parsed where the row is. Both must give every row
the same keys, including rows of files whose names do not fit the pattern.
"""

from __future__ import annotations

import os

import pytest

from athlete_load.plans.peaks import warmup_effect
from athlete_load.plans.quality import short_series_report
from athlete_load.plans.report import written_branches
from athlete_load.sources.tables import read_table
from athlete_load.sources.unit_exports import distinct_lines, series_lengths, unit_series, with_name_keys

COLUMNS = ["file_name", "line_no", "_fits", "session", "athlete", "_order_name", "_part"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_per_row_keys_equal_broadcast_keys(spark, tables_root, scale):
    rows = distinct_lines(read_table(spark, os.path.join(tables_root, scale), "unit_samples"))
    joined = with_name_keys(rows).select(*COLUMNS)
    per_row = with_name_keys(rows, max_files=0).select(*COLUMNS)
    assert joined.count() == rows.count()
    assert joined.exceptAll(per_row).count() == 0
    assert per_row.exceptAll(joined).count() == 0
    assert joined.filter("NOT _fits").count() + joined.filter("_fits").count() == joined.count()


# Made-up file names for the test: fitting ones, a continuation part, an upper-case
# extension, and names that must be rejected (two-word session, missing unit,
# wrong extension, double spaces).
ODD_NAMES = [
    "S01 Export for Ann Lee U7.csv",
    "S01 Export for Ann Lee U7 (2).csv",
    "S02 Export for Bo Park U9.CSV",
    "Cup Final Export for Ann Lee U7.csv",
    "S03 Export for Ann Lee.csv",
    "S03 Export for Ann Lee U7.txt",
    "S04  Export for Ann Lee U7.csv",
]


def test_per_row_keys_equal_broadcast_keys_on_odd_names(spark):
    rows = spark.createDataFrame(
        [(name, line, float(line), 1.0, 0.5) for name in ODD_NAMES for line in (1, 2, 2)],
        "file_name string, line_no long, seconds double, velocity double, acceleration double")
    joined = with_name_keys(rows).select(*COLUMNS)
    per_row = with_name_keys(rows, max_files=0).select(*COLUMNS)
    assert sorted(joined.collect()) == sorted(per_row.collect())
    fits = {r.file_name: (r._fits, r.session, r.athlete, r._part) for r in joined.collect()}
    assert fits["S01 Export for Ann Lee U7.csv"] == (True, "S01", "Ann Lee", 1)
    assert fits["S01 Export for Ann Lee U7 (2).csv"] == (True, "S01", "Ann Lee", 2)
    assert fits["S02 Export for Bo Park U9.CSV"][0] is True
    for bad in ODD_NAMES[3:]:
        assert fits[bad] == (False, None, None, None)


def test_lines_move_before_copies_are_looked_for(spark, tmp_path):
    """No task holds all lines of its part of a file in memory, and samples move once to be numbered."""
    # Made-up readings; every third line is delivered twice.
    rows = spark.range(4_000).selectExpr(
        "'S1 Export for Ana Lee 7.csv' AS file_name", "if(id < 3000, id, 3 * (id - 3000)) AS line_no",
        "0.1D * if(id < 3000, id, 3 * (id - 3000)) AS seconds", "5D AS velocity", "0D AS acceleration")
    rows.write.parquet(f"{tmp_path}/lines")
    series = unit_series(spark.read.parquet(f"{tmp_path}/lines"))
    plan = series._jdf.queryExecution().sparkPlan().toString()
    lines = [line for line in plan.splitlines() if "Aggregate" in line and "line_no" in line and "bit_or" not in line]
    assert lines and all(plan.index("REPARTITION_BY_COL") > plan.index(line) for line in lines)
    assert sorted(r.seq for r in series.collect()) == list(range(1, 3_001))
    assert series_lengths(spark.read.parquet(f"{tmp_path}/lines")).first().samples == 3_000


def test_jobs_with_two_results_number_samples_once(spark, tmp_path):
    """The warm-up effect takes one pass; both branches of the report read the same numbered samples."""
    # Made-up readings of one athlete.
    spark.range(1_000).selectExpr(
        "'S1 Export for Ana Lee 7.csv' AS file_name", "id AS line_no", "id / 10D AS seconds", "5D AS velocity",
        "0D AS acceleration").write.parquet(f"{tmp_path}/unit_samples.parquet")
    effect = warmup_effect(spark, str(tmp_path))
    assert effect._jdf.queryExecution().sparkPlan().toString().count("REPARTITION_BY_COL") == 1
    assert [(round(r.own_peak), r.parity_peak, r.hidden) for r in effect.collect()] == [(300, None, None)]
    minutes, peaks = written_branches(spark.read.parquet(f"{tmp_path}/unit_samples.parquet"), f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out/_samples").count() == 1_000
    assert minutes.count() == 2 and peaks.count() == 0


def test_short_series_are_counted_from_blocks(spark, tmp_path):
    """No task holds single lines; copies count once."""
    # Made-up readings; a hundred lines are delivered twice.
    spark.range(1_000).selectExpr(
        "'S1 Export for Ana Lee 7.csv' AS file_name", "id % 900 AS line_no", "0D AS seconds", "5D AS velocity",
        "0D AS acceleration").write.parquet(f"{tmp_path}/unit_samples.parquet")
    short = short_series_report(spark, str(tmp_path))
    assert "REPARTITION_BY_COL" not in short._jdf.queryExecution().sparkPlan().toString()
    assert [(r.samples, r.longest_window_min) for r in short.collect()] == [(900, 1)]

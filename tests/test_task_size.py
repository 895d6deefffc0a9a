"""Samples that compress well are still dealt to tasks by their number."""

from __future__ import annotations

from pyspark.sql import functions as F

from athlete_load.operators import series
from athlete_load.plans.peaks import export_kinematics
from athlete_load.settings import DEFAULT
from athlete_load.sources.unit_exports import distinct_lines, unit_series

LINES = 20_000
SMALL = DEFAULT.with_(block_lines=64, chunk_rows=100)


def _rows_by_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_no_task_takes_most_samples(spark, monkeypatch):
    monkeypatch.setattr(series, "TASK_ROWS", 1_000)
    # A recording made up for the test: one athlete at one speed, in two files, every line delivered twice.
    lines = spark.range(2 * LINES).selectExpr(
        f"IF(id % {LINES} < 15000, 'S1 Export for Ann Lee 1.csv', 'S1 Export for Ann Lee 1 (2).csv') AS file_name",
        f"id % {LINES} AS line_no", f"id % {LINES} / 10 AS seconds", "3D AS velocity", "0D AS acceleration")
    samples = unit_series(lines, SMALL)
    kin = export_kinematics(lines, SMALL, halo_rows=1).filter(series.OWN)
    for df in (distinct_lines(lines, SMALL.block_lines), samples, kin):
        shares = _rows_by_task(df)
        assert sum(shares) == LINES
        assert max(shares) < LINES / 5
    assert samples.agg(F.min("seq"), F.max("seq"), F.count_distinct("seq")).first() == (1, LINES, LINES)

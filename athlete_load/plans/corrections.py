"""Corrections after publication: peaks that late files change, and the erasure of one athlete's data."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from athlete_load.functions import names
from athlete_load.operators.joins import join_side_table
from athlete_load.plans.landing import late_files
from athlete_load.plans.peaks import KEY, PEAK_PERIOD_REPORT_SQL, export_peaks
from athlete_load.settings import DEFAULT, Settings
from athlete_load.sources import sinks
from athlete_load.sources.tables import read_table
from athlete_load.sources.unit_exports import name_keys

RATES = ["m_per_min", "hs_m_per_min", "sprint_m_per_min"]
# The column of each table that names the athlete, or the export file that holds their data.
NAME_COLUMNS = {"feed_samples": "player_display_name", "athletes": "display_name", "speed_thresholds": "athlete"}
FILE_COLUMNS = {"unit_samples": "file_name", "export_lines": "file_path", "file_arrivals": "file_name"}


def peak_restatement(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Rows of the peak report that differ from the one published before late files landed.

    A file is late by its first landing in any folder. Both reports are computed for
    those series alone that have a late file: no other can differ.
    """
    samples = read_table(spark, tables_dir, "unit_samples")
    landed = read_table(spark, tables_dir, "file_arrivals").groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at")).withColumn("folder", F.lit(""))
    late = late_files(landed, read_table(spark, tables_dir, "sessions")).select(
        "file_name", F.lit(True).alias("_late")).distinct()
    files = name_keys(samples.groupBy("file_name").agg(F.count(F.lit(1)).alias("_rows"))).filter("_fits").join(
        late, "file_name", "left").select("session", "athlete", "file_name", F.col("_late").isNotNull().alias("_late"))
    restated = files.filter("_late").select("session", "athlete").distinct()
    files = files.join(restated, ["session", "athlete"], "left_semi").select("file_name", "_late")
    rows = join_side_table(samples, files, ["file_name"], "inner")

    def report(of: DataFrame, age: str) -> DataFrame:
        return export_peaks(of.drop("_late"), settings).select(
            *KEY, F.lit(True).alias(age), *[F.col(rate).alias(f"{age}_{rate}") for rate in RATES])

    both = report(rows, "new").join(report(rows.filter(~F.col("_late")), "old"), KEY, "full")
    same = reduce(Column.__and__, [F.col(f"old_{rate}").eqNullSafe(F.col(f"new_{rate}")) for rate in RATES])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed")
    return both.withColumn("change", change).filter("change IS NOT NULL").select(
        *KEY, "change", *[f"{age}_{rate}" for rate in RATES for age in ("old", "new")])


def _of_athlete(table: str, athlete: str) -> tuple[str, Column]:
    """The column of ``table`` that tells whose a row is, and whether it is the athlete's."""
    key = names.name_key(F.lit(athlete))
    if table in NAME_COLUMNS:
        column = NAME_COLUMNS[table]
        return column, names.name_key(F.col(column)) == key
    column = FILE_COLUMNS[table]
    file = names.case_folded(names.base_name(F.col(column)))
    return column, F.contains(file, F.concat(F.lit("export for "), key, F.lit(" "))) | F.contains(
        file, F.concat(F.lit("export for "), key, F.lit(".")))


def athlete_erasure(spark: SparkSession, tables_dir: str, athlete: str = "Teodor Vask-Amuri",
                    output: str | None = None) -> DataFrame:
    """Write all tables that hold athletes' data without one athlete, and count what went and what stayed.

    Names match without regard to case and outer white space; export files match by the
    name in theirs, whatever else it holds. The new tables are ``<output>/<table>.parquet``;
    the input stays as it is. Rows kept are counted in the written tables. Each name is
    tested once, not once per row.
    """
    if not athlete.strip():
        raise ValueError("an athlete's name is needed")
    tag = hashlib.sha256(athlete.encode()).hexdigest()[:12]
    root = (output or sinks.job_output(spark, f"athlete_erasure/{tag}", tables_dir)).rstrip("/")
    if root == tables_dir.rstrip("/"):
        raise ValueError("the output folder must not be the input folder")
    counts = []
    for table in [*FILE_COLUMNS, *NAME_COLUMNS]:
        rows = read_table(spark, tables_dir, table)
        column, theirs = _of_athlete(table, athlete)
        found = rows.groupBy(column).agg(F.count(F.lit(1)).alias("_rows")).filter((F.col("_rows") > 0) & theirs)
        kept = join_side_table(rows, found.select(column), [column], "left_anti")
        kept.select(*rows.columns).write.mode("overwrite").parquet(f"{root}/{table}.parquet")
        removed = found.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows_removed"))
        left = read_table(spark, root, table).agg(F.count(F.lit(1)).alias("rows_kept"))
        counts.append(removed.join(left).select(F.lit(table).alias("table_name"), "rows_removed", "rows_kept"))
    return reduce(DataFrame.unionByName, counts)


# Reference SQL (DuckDB).

_LATE_FILES = """late AS (SELECT a.file_name FROM (SELECT file_name, min(landed_at) AS landed_at FROM file_arrivals GROUP BY 1) a
  JOIN (SELECT session_code, arg_max(session_date, updated_at) AS day,
          arg_max(starts_at, updated_at) FILTER (WHERE starts_at IS NOT NULL) AS starts FROM sessions GROUP BY 1) s
    ON split_part(a.file_name, ' ', 1) = s.session_code
  WHERE a.landed_at - coalesce(starts, CAST(day AS TIMESTAMP)) > INTERVAL 48 HOUR)"""

PEAK_RESTATEMENT_SQL = f"WITH {_LATE_FILES}, n AS ({PEAK_PERIOD_REPORT_SQL}), o AS (" + PEAK_PERIOD_REPORT_SQL.replace(
    "FROM unit_samples", "FROM unit_samples WHERE file_name NOT IN (SELECT file_name FROM late)") + """)
SELECT session, athlete, window_min,
  CASE WHEN o.session IS NULL THEN 'added' WHEN n.session IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.m_per_min AS old_m_per_min, n.m_per_min AS new_m_per_min, o.hs_m_per_min AS old_hs_m_per_min,
  n.hs_m_per_min AS new_hs_m_per_min, o.sprint_m_per_min AS old_sprint_m_per_min, n.sprint_m_per_min AS new_sprint_m_per_min
FROM n FULL JOIN o USING (session, athlete, window_min)
WHERE o.session IS NULL OR n.session IS NULL OR (n.m_per_min, n.hs_m_per_min, n.sprint_m_per_min)
  IS DISTINCT FROM (o.m_per_min, o.hs_m_per_min, o.sprint_m_per_min)"""

ATHLETE_ERASURE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) FILTER (WHERE {test}) AS rows_removed, "
    f"count(*) FILTER (WHERE NOT {test}) AS rows_kept FROM {table}"
    for table, test in [
        *[(t, f"(lower(trim({c})) = 'teodor vask-amuri')") for t, c in NAME_COLUMNS.items()],
        *[(t, f"regexp_matches({c}, '(?i)export for teodor vask-amuri[ .][^/]*$')") for t, c in FILE_COLUMNS.items()]])

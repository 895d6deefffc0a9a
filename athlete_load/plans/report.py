"""Report-ready tables: wide peak tables and the session report deliverable.

The session report computes the per-sample distances once and feeds both the
minute branch (flagged minutes, squad overview) and the peak branch (three wide
tables, one column per window length, pivoted on the integer window length so
that ``peak_2min`` always holds the 2-minute value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from athlete_load.functions import names
from athlete_load.operators.kinematics import kinematic_chunks, own_rows
from athlete_load.operators.minutes import minute_profile
from athlete_load.operators.peaks import DISTANCE_METRICS, peak_windows, plausible_rounded
from athlete_load.plans.landing import latest_sessions
from athlete_load.plans.minutes import MINUTE_PROFILE_REPORT_SQL, grade_minutes, squad_overview
from athlete_load.plans.peaks import PEAK_PERIOD_REPORT_SQL, REPORT_PEAKS_SQL, peak_summary
from athlete_load.plans.sql_common import EXPORT_NAME_RE
from athlete_load.settings import DEFAULT, NO_SPIKE_REMOVAL, Settings
from athlete_load.sources import sinks
from athlete_load.sources.tables import read_table
from athlete_load.sources.unit_exports import unit_series

# Report metric names for the three distance rates, in report order.
WIDE_METRICS = {"total": "m_per_min", "high_speed": "hs_m_per_min", "sprint": "sprint_m_per_min"}


def wide_peaks(report: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per athlete, session and metric; one ``peak_<k>min`` column per window length."""
    long = report.select(
        "athlete", "session", "window_min",
        F.inline(F.array(*[F.struct(F.lit(name).alias("metric"), F.col(col).alias("value"))
                           for name, col in WIDE_METRICS.items()])))
    wide = long.groupBy("athlete", "session", "metric").pivot("window_min", list(settings.windows_min)).agg(
        F.first("value"))
    return wide.select("athlete", "session", "metric",
                       *[F.col(str(k)).cast("double").alias(f"peak_{k}min") for k in settings.windows_min])


def peak_table_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three wide peak tables of the report, stacked with a metric column."""
    return wide_peaks(peak_summary(spark, tables_dir))


def report_branches(samples: DataFrame, settings: Settings = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """The two expensive branches of the report, from the same numbered samples: the minute
    profile and the distance peaks (spikes kept, window ends inside the bucketed span)."""
    report_settings = NO_SPIKE_REMOVAL.with_(windows_min=settings.windows_min)
    kin = kinematic_chunks(samples, report_settings)
    minutes = minute_profile(own_rows(kinematic_chunks(samples, report_settings, halo_rows=1)), report_settings)
    peaks = plausible_rounded(
        peak_windows(kin, report_settings, metrics=DISTANCE_METRICS, end_bucket="t_ms"),
        report_settings, metrics=DISTANCE_METRICS)
    return minutes, peaks


def session_report(minutes: DataFrame, peaks: DataFrame, settings: Settings = DEFAULT) -> dict[str, DataFrame]:
    """The report's tables: graded minutes, squad overview and the three wide peak tables."""
    wide = wide_peaks(peaks, settings)
    tables = {"flagged_minutes": grade_minutes(minutes), "squad_overview": squad_overview(minutes)}
    for name in WIDE_METRICS:
        tables[f"peaks_{name}"] = wide.filter(F.col("metric") == name).drop("metric")
    return tables


def written_branches(unit_rows: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """The minute and peak branches as written tables, so that the sample-level work runs
    once per branch however many report tables are derived from them. The samples are
    numbered once for both and written too."""
    unit_series(unit_rows, NO_SPIKE_REMOVAL).write.mode("overwrite").parquet(f"{root}/_samples")
    minutes, peaks = report_branches(unit_rows.sparkSession.read.parquet(f"{root}/_samples"))
    return (sinks.write_table(minutes, f"{root}/_minutes", ["session", "athlete", "minute"]),
            sinks.write_table(peaks, f"{root}/_peaks", ["session", "athlete", "window_min"]))


def latest_day_sessions(spark: SparkSession, tables_dir: str) -> list[str]:
    """Codes of all recorded sessions of the latest day that has any."""
    files = read_table(spark, tables_dir, "unit_samples").select("file_name").distinct()
    recorded = files.select(names.export_session(F.col("file_name")).alias("session_code")).dropna().distinct()
    dated = latest_sessions(read_table(spark, tables_dir, "sessions")).dropna(subset=["session_date"]).join(
        recorded, "session_code", "left_semi")
    last = dated.groupBy("session_date").agg(F.collect_set("session_code").alias("codes")).orderBy(
        F.desc("session_date")).first()
    return last["codes"] if last else []


def chosen_session_report(spark: SparkSession, tables_dir: str, sessions: Sequence[str] | None = None,
                          output: str | None = None) -> DataFrame:
    """The report on the given session codes only; without any, on the latest day's sessions.

    The report tables are written as ``session_report_tables`` writes them, wide peak
    tables included. Returned are the same figures in long form: ``section`` names the
    table, ``position`` is the minute or window length. Only files of the chosen
    sessions are processed; codes without files add nothing.
    """
    root = output or sinks.job_output(spark, "chosen_session_report", tables_dir)
    codes = sorted(set(latest_day_sessions(spark, tables_dir) if sessions is None else sessions))
    rows = read_table(spark, tables_dir, "unit_samples")
    rows = rows.filter(names.first_space_token(F.col("file_name")).isin(codes) if codes else F.lit(False))
    minutes, peaks = written_branches(rows, root)
    for name, table in session_report(minutes, peaks).items():
        table.write.mode("overwrite").parquet(f"{root}/{name}")

    def section(name: str, table: DataFrame, position: str, value: str) -> DataFrame:
        return table.select(F.lit(name).alias("section"), "session", "athlete",
                            F.col(position).cast("int").alias("position"), F.col(value).cast("double").alias("value"))

    overview = squad_overview(minutes).withColumn("session", F.lit(None).cast("string"))
    found = section("minutes", minutes, "minute", "dist_m").unionByName(
        section("overview", overview, "minute", "dist_m"))
    for name, rate in WIDE_METRICS.items():
        found = found.unionByName(section(f"peak_{name}", peaks, "window_min", rate))
    return found


def session_report_tables(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the session report as one deliverable folder and return its index: one row
    per table with its path and row count."""
    root = output or sinks.job_output(spark, "session_report", tables_dir)
    minutes, peaks = written_branches(read_table(spark, tables_dir, "unit_samples"), root)
    index = None
    for name, df in session_report(minutes, peaks).items():
        path = f"{root}/{name}"
        df.write.mode("overwrite").parquet(path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), "rows")
        index = part if index is None else index.unionByName(part)
    return index


# Reference SQL (DuckDB).

PEAK_TABLE_WIDE_SQL = f"WITH report AS ({PEAK_PERIOD_REPORT_SQL}),\n" + """long AS (
  SELECT athlete, session, 'total' AS metric, window_min, m_per_min AS v FROM report
  UNION ALL SELECT athlete, session, 'high_speed', window_min, hs_m_per_min FROM report
  UNION ALL SELECT athlete, session, 'sprint', window_min, sprint_m_per_min FROM report)
SELECT athlete, session, metric, """ + ", ".join(
    f"max(v) FILTER (WHERE window_min = {k}) AS peak_{k}min" for k in range(1, 11)) + """
FROM long GROUP BY athlete, session, metric"""

CHOSEN_SESSION_REPORT_SQL = f"""WITH m AS ({MINUTE_PROFILE_REPORT_SQL}), p AS ({REPORT_PEAKS_SQL}),
recorded AS (SELECT DISTINCT regexp_extract(file_name, '{EXPORT_NAME_RE}', 1) AS session FROM unit_samples
  WHERE regexp_matches(file_name, '{EXPORT_NAME_RE}')),
dated AS (SELECT session_code AS session, session_date FROM sessions WHERE session_code IN (FROM recorded)
  QUALIFY row_number() OVER (PARTITION BY session_code ORDER BY updated_at DESC) = 1),
chosen AS (SELECT session FROM dated WHERE session_date = (SELECT max(session_date) FROM dated)),
cm AS (SELECT * FROM m WHERE session IN (FROM chosen)), cp AS (SELECT * FROM p WHERE session IN (FROM chosen))
SELECT 'minutes' AS section, session, athlete, minute AS position, dist_m AS value FROM cm
UNION ALL SELECT 'overview', NULL, athlete, minute, sum(dist_m) FROM cm GROUP BY athlete, minute
UNION ALL SELECT 'peak_total', session, athlete, window_min, m_per_min FROM cp
UNION ALL SELECT 'peak_high_speed', session, athlete, window_min, hs_m_per_min FROM cp
UNION ALL SELECT 'peak_sprint', session, athlete, window_min, sprint_m_per_min FROM cp"""

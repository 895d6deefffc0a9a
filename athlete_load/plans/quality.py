"""Ingest-quality and coverage jobs: file names, faulty readings, clock faults, roster coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from athlete_load.functions import names
from athlete_load.functions.numbers import MS_PER_S, finite_or_null, ms
from athlete_load.operators.series import OWN, chunk_series, chunk_window
from athlete_load.plans.peaks import unit_kinematics
from athlete_load.plans.sql_common import EXPORT_NAME_RE, UNIT_SERIES_CTE
from athlete_load.settings import DEFAULT, Settings
from athlete_load.sources.tables import read_table
from athlete_load.sources.unit_exports import fitting_lines, numbered_lines, series_lengths

SERIES = ["session", "athlete"]


def filename_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct export file name parsed into session, athlete, unit and part."""
    files = read_table(spark, tables_dir, "unit_samples").select("file_name").distinct()
    n = F.col("file_name")
    return files.select("file_name", names.export_name_fits(n).alias("valid"),
                        names.export_session(n).alias("session"), names.export_athlete(n).alias("athlete"),
                        names.export_unit(n).alias("unit"), names.export_part(n).alias("part"))


def ingest_quality_report(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per export file: repeated lines and counts of missing or faulty readings."""
    rows = read_table(spark, tables_dir, "unit_samples")
    totals = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    numbered = numbered_lines(rows, settings.block_lines).select(
        "file_name", "seq",
        finite_or_null(F.col("velocity")).alias("speed"), ms(F.col("seconds")).alias("t_ms"),
        F.col("acceleration").alias("accel"))
    # Back steps compare each line with the previous line of its file; files are cut into
    # bounded chunks with a one-line halo, so a very long file never sits in one task.
    chunked = chunk_series(numbered, settings.chunk_rows, 1)
    step = F.col("t_ms") - F.lag("t_ms").over(chunk_window(["file_name"]))
    per_line = chunked.select("file_name", OWN, "speed", "t_ms", "accel", step.alias("step")).filter(F.col(OWN))
    stats = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("speed").isNull()).alias("null_speed"),
        F.count_if(F.col("speed") > F.lit(12.0)).alias("spike_speed"),
        F.count_if(F.col("speed") < F.lit(0.0)).alias("negative_speed"),
        F.count_if(F.col("t_ms").isNull()).alias("null_time"),
        F.count_if(F.col("accel").isNull()).alias("null_accel"),
        F.count_if(F.col("step") < 0).alias("back_steps"))
    return totals.join(stats, "file_name").select(
        "file_name", "rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        "null_speed", "spike_speed", "negative_speed", "null_time", "null_accel", "back_steps")


def clock_fault_summary(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per athlete session: backward clock steps, capped gaps, missing times, longest gap, span."""
    kin = unit_kinematics(spark, tables_dir, settings, halo_rows=1)
    cap = int(round(settings.sample_period_s * MS_PER_S))
    step = F.col("t_ms") - F.lag("t_ms").over(chunk_window(SERIES))
    rows = kin.select(*SERIES, "seq", OWN, "t_ms", step.alias("step")).filter(F.col(OWN))
    timed = F.when(F.col("t_ms").isNotNull(), F.struct("seq", "t_ms"))
    agg = rows.groupBy(*SERIES).agg(
        F.count_if(F.col("step") < 0).alias("back_steps"),
        F.count_if(F.col("step") > F.lit(cap)).alias("gaps"),
        F.count_if(F.col("t_ms").isNull()).alias("null_times"),
        F.max(F.when(F.col("step") > 0, F.col("step"))).alias("longest"),
        F.min(timed).alias("first"), F.max(timed).alias("last"))
    return agg.select(
        *SERIES, "back_steps", "gaps", "null_times",
        (F.coalesce(F.col("longest"), F.lit(0)) / F.lit(float(MS_PER_S))).alias("longest_gap_s"),
        ((F.col("last.t_ms") - F.col("first.t_ms")) / F.lit(float(MS_PER_S))).alias("span_s"))


def series_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and speed faults per series; counting needs no ordering, so no numbering."""
    lines = fitting_lines(read_table(spark, tables_dir, "unit_samples"))
    speed = finite_or_null(F.col("velocity"))
    return lines.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(speed > F.lit(12.0)).alias("spikes"),
        F.count_if(speed.isNull()).alias("null_speed"),
        F.max(speed).alias("max_raw_speed"))


def speed_spike_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of speed spikes per athlete session, before they are zeroed."""
    c = series_counts(spark, tables_dir)
    return c.select(*SERIES, "samples", "spikes", "null_speed",
                    (F.col("spikes") / F.col("samples")).alias("spike_share"), "max_raw_speed")


def short_series_report(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Athlete sessions too short for the longest window, with the longest window that fits."""
    c = series_lengths(read_table(spark, tables_dir, "unit_samples"), settings).filter(
        F.col("samples") < F.lit(settings.longest_rows))
    return c.select(*SERIES, "samples",
                    F.floor(F.col("samples") / F.lit(settings.samples_per_minute)).cast("int")
                    .alias("longest_window_min"))


def orphan_session_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files whose session code is missing from the session catalogue."""
    rows = read_table(spark, tables_dir, "unit_samples")
    per_file = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    # Gated on the per-file count so the name test stays above the aggregate (once per
    # file) instead of being moved onto every row.
    per_file = per_file.filter(F.when(F.col("rows") > 0, names.export_name_fits(F.col("file_name")))).withColumn(
        "session", names.export_session(F.col("file_name")))
    codes = read_table(spark, tables_dir, "sessions").select(F.col("session_code").alias("session")).distinct()
    return per_file.join(codes, "session", "left_anti").select("file_name", "session", "rows")


def _athlete_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_lengths(read_table(spark, tables_dir, "unit_samples"))


def unrostered_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes in export files who are not on the roster (trialists, misspelt names)."""
    roster = read_table(spark, tables_dir, "athletes").select(F.col("display_name").alias("athlete"))
    per_series = _athlete_stats(spark, tables_dir)
    return (per_series.join(roster, "athlete", "left_anti").groupBy("athlete")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("samples").alias("samples")))


def roster_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every rostered athlete: sessions and samples in the exports, and the last session date."""
    per_series = _athlete_stats(spark, tables_dir)
    dates = read_table(spark, tables_dir, "sessions").groupBy(F.col("session_code").alias("session")).agg(
        F.max("session_date").alias("session_date"))
    per_athlete = (per_series.join(dates, "session", "left").groupBy(F.col("athlete").alias("display_name"))
                   .agg(F.count(F.lit(1)).alias("sessions"), F.sum("samples").alias("samples"),
                        F.max("session_date").alias("last_session_date")))
    roster = read_table(spark, tables_dir, "athletes").select("athlete_id", "display_name", "squad")
    return roster.join(per_athlete, "display_name", "left").select(
        "athlete_id", "display_name", "squad",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"), "last_session_date")


def feed_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed player names that differ only in case or outer white space."""
    return name_variants(read_table(spark, tables_dir, "feed_samples"))


def name_variants(feed: DataFrame) -> DataFrame:
    """Per normalised name with more than one spelling: the spellings and their rows.

    Rows are first counted per distinct display name (a map-side combined
    aggregate), so the name is normalised once per name, not once per row.
    """
    per_name = feed.groupBy("player_display_name").agg(F.count(F.lit(1)).alias("rows"))
    keyed = per_name.select(
        F.when(F.col("rows") > 0, names.name_key(F.col("player_display_name"))).alias("name_key"), "rows")
    return (keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").alias("rows"))
            .filter(F.col("variants") > 1))


# Reference SQL (DuckDB).

FILENAME_KEYS_SQL = f"""SELECT file_name, regexp_matches(file_name, '{EXPORT_NAME_RE}') AS valid,
  CASE WHEN regexp_matches(file_name, '{EXPORT_NAME_RE}') THEN regexp_extract(file_name, '{EXPORT_NAME_RE}', 1) END AS session,
  CASE WHEN regexp_matches(file_name, '{EXPORT_NAME_RE}') THEN regexp_extract(file_name, '{EXPORT_NAME_RE}', 2) || ' ' ||
    regexp_extract(file_name, '{EXPORT_NAME_RE}', 3) END AS athlete,
  CASE WHEN regexp_matches(file_name, '{EXPORT_NAME_RE}') THEN regexp_extract(file_name, '{EXPORT_NAME_RE}', 4) END AS unit,
  CASE WHEN regexp_matches(file_name, '{EXPORT_NAME_RE}') THEN
    CASE WHEN regexp_extract(file_name, '{EXPORT_NAME_RE}', 5) <> '' THEN 2 ELSE 1 END END AS part
FROM (SELECT DISTINCT file_name FROM unit_samples)"""

INGEST_QUALITY_REPORT_SQL = """WITH t AS (SELECT file_name, count(*) AS rows FROM unit_samples GROUP BY file_name),
d AS (SELECT DISTINCT ON (file_name, line_no) * FROM unit_samples),
s AS (SELECT *, seconds < lag(seconds) OVER (PARTITION BY file_name ORDER BY line_no) AS back FROM d)
SELECT file_name, t.rows, t.rows - count(*) AS duplicate_rows,
  count(*) FILTER (WHERE velocity IS NULL OR isnan(velocity)) AS null_speed,
  count(*) FILTER (WHERE velocity > 12 AND NOT isnan(velocity)) AS spike_speed,
  count(*) FILTER (WHERE velocity < 0) AS negative_speed,
  count(*) FILTER (WHERE seconds IS NULL) AS null_time,
  count(*) FILTER (WHERE acceleration IS NULL) AS null_accel,
  count(*) FILTER (WHERE back) AS back_steps
FROM s JOIN t USING (file_name) GROUP BY file_name, t.rows"""

CLOCK_FAULT_SUMMARY_SQL = f"""WITH {UNIT_SERIES_CTE},
d AS (SELECT *, t_s - lag(t_s) OVER (PARTITION BY session, athlete ORDER BY seq) AS step FROM unit_series)
SELECT session, athlete,
  count(*) FILTER (WHERE step < 0) AS back_steps,
  count(*) FILTER (WHERE step > 0.1 + 1e-9) AS gaps,
  count(*) FILTER (WHERE t_s IS NULL) AS null_times,
  coalesce(max(step) FILTER (WHERE step > 0), 0) AS longest_gap_s,
  arg_max(t_s, seq) FILTER (WHERE t_s IS NOT NULL) - arg_min(t_s, seq) FILTER (WHERE t_s IS NOT NULL) AS span_s
FROM d GROUP BY session, athlete"""

SPEED_SPIKE_SUMMARY_SQL = f"""WITH {UNIT_SERIES_CTE}
SELECT session, athlete, count(*) AS samples, count(*) FILTER (WHERE speed_ms > 12) AS spikes,
  count(*) FILTER (WHERE speed_ms IS NULL) AS null_speed,
  count(*) FILTER (WHERE speed_ms > 12) / count(*) AS spike_share, max(speed_ms) AS max_raw_speed
FROM unit_series GROUP BY session, athlete"""

SHORT_SERIES_REPORT_SQL = f"""WITH {UNIT_SERIES_CTE}
SELECT session, athlete, count(*) AS samples, CAST(floor(count(*) / 600) AS INTEGER) AS longest_window_min
FROM unit_series GROUP BY session, athlete HAVING count(*) < 6000"""

ORPHAN_SESSION_FILES_SQL = f"""SELECT file_name, regexp_extract(file_name, '{EXPORT_NAME_RE}', 1) AS session,
  count(*) AS rows FROM unit_samples
WHERE regexp_matches(file_name, '{EXPORT_NAME_RE}')
  AND regexp_extract(file_name, '{EXPORT_NAME_RE}', 1) NOT IN (SELECT session_code FROM sessions)
GROUP BY file_name"""

UNROSTERED_ATHLETES_SQL = f"""WITH {UNIT_SERIES_CTE}
SELECT athlete, count(DISTINCT session) AS sessions, count(*) AS samples FROM unit_series
WHERE athlete NOT IN (SELECT display_name FROM athletes) GROUP BY athlete"""

ROSTER_USAGE_SQL = f"""WITH {UNIT_SERIES_CTE},
s AS (SELECT athlete, session, count(*) AS n FROM unit_series GROUP BY athlete, session),
d AS (SELECT s.*, (SELECT max(session_date) FROM sessions WHERE session_code = s.session) AS sd FROM s)
SELECT a.athlete_id, a.display_name, a.squad, count(d.session) AS sessions, coalesce(sum(d.n), 0) AS samples,
  max(d.sd) AS last_session_date
FROM athletes a LEFT JOIN d ON d.athlete = a.display_name GROUP BY a.athlete_id, a.display_name, a.squad"""

FEED_NAME_VARIANTS_SQL = """SELECT lower(regexp_replace(player_display_name, '^\\s+|\\s+$', '', 'g')) AS name_key,
  count(DISTINCT player_display_name) AS variants, count(*) AS rows
FROM feed_samples GROUP BY 1 HAVING count(DISTINCT player_display_name) > 1"""

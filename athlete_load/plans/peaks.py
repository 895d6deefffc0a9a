"""Peak-period jobs: the highest rolling 1 to 10 minute intensities per athlete session.

Each job takes the Spark session and the folder holding the club's tables.
The main job, ``peak_period_report``, follows the classic peak rules
(warm-up to the longest window, missing values hiding later windows, the
"any metric below 250" plausibility filter, rounding ties to even);
``peak_true_intensity`` gives the natural reading (every window that fits,
missing values add nothing).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from athlete_load.functions.buckets import minute_bucket_ms
from athlete_load.functions.numbers import MICRO, NM_PER_M
from athlete_load.operators.joins import join_side_table
from athlete_load.operators.kinematics import kinematic_chunks, own_rows
from athlete_load.operators.peaks import (ACCEL, ALL_METRICS, DISTANCE, DISTANCE_METRICS, HIGH_SPEED, SPRINT,
                                          Metric, peak_values, peak_windows, plausible_rounded)
from athlete_load.operators.thresholds import current_thresholds
from athlete_load.plans.sql_common import (FEED_SERIES_CTE, UNIT_SERIES_CTE, kinematics_cte, long_peaks_sql,
                                           round_even_sql, window_sums_cte, bucket_sql)
from athlete_load.settings import DEFAULT, NO_SPIKE_REMOVAL, Settings
from athlete_load.sources import sinks
from athlete_load.sources.feed import feed_series
from athlete_load.sources.tables import read_table
from athlete_load.sources.unit_exports import unit_series

KEY = ["session", "athlete", "window_min"]
TRUE_INTENSITY = DEFAULT.with_(warmup="own", nulls="zero")

REPORT_SCHEMA = T.StructType([
    T.StructField("session", T.StringType()),
    T.StructField("athlete", T.StringType()),
    T.StructField("window_min", T.IntegerType()),
    T.StructField("m_per_min", T.DoubleType()),
    T.StructField("hs_m_per_min", T.DoubleType()),
    T.StructField("sprint_m_per_min", T.DoubleType()),
    T.StructField("avg_accel", T.DoubleType()),
])


def unit_kinematics(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT, **kw) -> DataFrame:
    return export_kinematics(read_table(spark, tables_dir, "unit_samples"), settings, **kw)


def export_kinematics(unit_rows: DataFrame, settings: Settings = DEFAULT, *, keep: tuple[str, ...] = (),
                      **kw) -> DataFrame:
    """``kinematic_chunks`` of the given export rows, which are counted once to deal them out."""
    rows = unit_rows.count()
    return kinematic_chunks(unit_series(unit_rows, settings, keep=keep, rows=rows), settings, rows=rows, **kw)


def feed_kinematics_chunks(spark: SparkSession, tables_dir: str, settings: Settings = NO_SPIKE_REMOVAL,
                           keep: tuple[str, ...] = ()) -> DataFrame:
    samples = feed_series(read_table(spark, tables_dir, "feed_samples"), settings, keep=keep)
    return kinematic_chunks(samples, settings, active_clock=True)


def _single_metric(spark, tables_dir, metric, settings):
    kin = unit_kinematics(spark, tables_dir, settings)
    return peak_values(peak_windows(kin, settings, metrics=[metric]), settings, metrics=[metric])


def peak_distance(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Peak rolling total distance rate (m/min) per athlete session and window length."""
    return _single_metric(spark, tables_dir, DISTANCE, settings)


def peak_high_speed(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Peak rolling high-speed distance rate (above the high-speed zone)."""
    return _single_metric(spark, tables_dir, HIGH_SPEED, settings)


def peak_sprint(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Peak rolling sprint distance rate (above the sprint zone)."""
    return _single_metric(spark, tables_dir, SPRINT, settings)


def peak_accel(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Peak rolling mean absolute acceleration, a mean over samples, not time-weighted."""
    return _single_metric(spark, tables_dir, ACCEL, settings)


def peak_summary(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Four peak metrics side by side, plausibility-filtered and rounded (not written)."""
    return export_peaks(read_table(spark, tables_dir, "unit_samples"), settings)


def export_peaks(unit_rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """``peak_summary`` of the given export rows."""
    kin = export_kinematics(unit_rows, settings)
    return plausible_rounded(peak_windows(kin, settings), settings)


def peak_period_report(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT,
                       output: str | None = None) -> DataFrame:
    """The main peak job: the summary written as a table keyed by session, athlete and
    window length; a re-run overwrites it."""
    path = output or sinks.job_output(spark, "peak_period_report", tables_dir)
    return sinks.write_table(peak_summary(spark, tables_dir, settings), path, KEY)


def peak_timing(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """When each distance peak happens, so analysts can see where in a session peaks fall.

    Per athlete session and window length: the peak total-distance rate under the
    main report's rules (unrounded, unfiltered), the positions of the first and
    last rows of the best window (the earliest such window on ties) and the
    device-clock time of its last row.
    """
    kin = unit_kinematics(spark, tables_dir, settings)
    pk = peak_windows(kin, settings, metrics=[DISTANCE], with_end=True)
    out = peak_values(pk, settings, metrics=[DISTANCE], extra=("m_per_min_end_seq", "m_per_min_end_ms"))
    rows = F.col("window_min").cast("long") * F.lit(settings.samples_per_minute)
    return out.select(
        *KEY, "m_per_min",
        (F.col("m_per_min_end_seq") - rows + F.lit(1)).alias("start_seq"),
        F.col("m_per_min_end_seq").alias("end_seq"),
        (F.col("m_per_min_end_ms").cast("double") / F.lit(1000.0)).alias("end_t_s"))


def peak_summary_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary keeping only rows whose metrics are all below the plausibility limit."""
    return peak_summary(spark, tables_dir, DEFAULT.with_(keep="all"))


def peak_true_intensity(spark: SparkSession, tables_dir: str, settings: Settings = TRUE_INTENSITY,
                        metrics: Sequence[Metric] = ALL_METRICS) -> DataFrame:
    """Every window that fits counts, and missing samples add nothing; unrounded, unfiltered."""
    kin = unit_kinematics(spark, tables_dir, settings)
    return peak_values(peak_windows(kin, settings, metrics=metrics, complete_end=False), settings, metrics=metrics)


def report_peaks(spark: SparkSession, tables_dir: str, settings: Settings = NO_SPIKE_REMOVAL) -> DataFrame:
    """The report's three distance peaks: spikes kept, window ends inside the bucketed span."""
    kin = unit_kinematics(spark, tables_dir, settings)
    pk = peak_windows(kin, settings, metrics=DISTANCE_METRICS, end_bucket="t_ms")
    return plausible_rounded(pk, settings, metrics=DISTANCE_METRICS)


def feed_peaks(feed_rows: DataFrame, settings: Settings = NO_SPIKE_REMOVAL) -> DataFrame:
    """Squad-feed distance peaks on the active clock, filtered and rounded."""
    kin = kinematic_chunks(feed_series(feed_rows, settings), settings, active_clock=True)
    pk = peak_windows(kin, settings, metrics=DISTANCE_METRICS, complete_end=False, end_bucket="active_ms")
    return plausible_rounded(pk, settings, metrics=DISTANCE_METRICS)


FEED_PEAK_SCHEMA = T.StructType([f for f in REPORT_SCHEMA.fields if f.name != "avg_accel"])


def feed_peak_export(spark: SparkSession, tables_dir: str, output: str | None = None,
                     run_date=None) -> DataFrame:
    """The feed upload job: feed peaks exported as CSV in a folder named with the run date.

    The export is written by as many tasks as the result has partitions (no
    single-task funnel), as part files of the dated folder. Re-running for the
    same landed files and date overwrites the same export. Returns the exported
    rows as read back from the CSV.
    """
    root = output or sinks.job_output(spark, "feed_peak_export", tables_dir)
    path = f"{root}/{sinks.dated_name('feed_peaks', run_date)}"
    sinks.write_csv(feed_peaks(read_table(spark, tables_dir, "feed_samples")), path)
    return sinks.read_csv(spark, path, FEED_PEAK_SCHEMA)


def export_roundtrip(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the peak report as CSV (header, NA for nulls) and read it back unchanged."""
    path = output or sinks.job_output(spark, "export_roundtrip", tables_dir)
    sinks.write_csv(peak_summary(spark, tables_dir), path)
    return sinks.read_csv(spark, path, REPORT_SCHEMA)


def peak_relative_zones(spark: SparkSession, tables_dir: str, settings: Settings = TRUE_INTENSITY) -> DataFrame:
    """High-speed and sprint peaks with each athlete's own current thresholds."""
    th = current_thresholds(read_table(spark, tables_dir, "speed_thresholds"), settings).select(
        "athlete", "hs_ms", "sprint_ms")
    squad = {"hs_ms": settings.hs_ms, "sprint_ms": settings.sprint_ms}
    unit_rows = read_table(spark, tables_dir, "unit_samples")
    rows = unit_rows.count()
    samples = unit_series(unit_rows, settings, rows=rows)
    samples = join_side_table(samples, th, ["athlete"]).fillna(squad)
    kin = kinematic_chunks(samples, settings, rows=rows,
                           hs_u=F.round(F.col("hs_ms") * MICRO).cast("long"),
                           sprint_u=F.round(F.col("sprint_ms") * MICRO).cast("long"))
    pk = peak_windows(kin, settings, metrics=[HIGH_SPEED, SPRINT], complete_end=False)
    return (join_side_table(peak_values(pk, settings, metrics=[HIGH_SPEED, SPRINT]), th, ["athlete"])
            .fillna(squad)
            .select("session", "athlete", "window_min", "hs_ms", "sprint_ms", "hs_m_per_min", "sprint_m_per_min"))


def warmup_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the longest-window warm-up hides early one-minute peaks, per athlete session."""
    kin = unit_kinematics(spark, tables_dir, DEFAULT)
    # The parity rule: one-minute windows ending after the ten-minute warm-up, missing values propagating.
    settings = DEFAULT.with_(windows_min=(1,), warmup_min=max(DEFAULT.windows_min))
    own, parity = replace(DISTANCE, name="own_peak", every_window=True), replace(DISTANCE, name="parity_peak")
    peaks = peak_values(peak_windows(kin, settings, metrics=[own, parity]), settings, metrics=[own, parity])
    return peaks.select("session", "athlete", "own_peak", "parity_peak",
                        (F.col("own_peak") - F.col("parity_peak")).alias("hidden"))


def peak_vs_best_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute rolling peak against the best fixed clock minute of each session."""
    settings = TRUE_INTENSITY.with_(windows_min=(1,))
    kin = unit_kinematics(spark, tables_dir, settings)
    peak = peak_values(peak_windows(kin, settings, metrics=[DISTANCE], complete_end=False),
                       settings, metrics=[DISTANCE])
    minutes = (own_rows(kin).withColumn("bucket", minute_bucket_ms(F.col("t_ms"), settings))
               .filter(F.col("bucket").isNotNull())
               .groupBy("session", "athlete", "bucket").agg(F.sum("dist_nm").alias("nm")))
    best = minutes.groupBy("session", "athlete").agg(
        (F.max(F.coalesce(F.col("nm"), F.lit(0))).cast("double") / F.lit(float(NM_PER_M))).alias("best_minute_m"))
    return (peak.select("session", "athlete", F.col("m_per_min").alias("peak_1min"))
            .join(best, ["session", "athlete"], "left")
            .withColumn("ratio", F.when(F.col("best_minute_m") != 0,
                                        F.col("peak_1min") / F.col("best_minute_m"))))


# Reference SQL (DuckDB) for the peak jobs.

def _unit_peak_sql(metrics: dict[str, tuple[str, str, str]], spikes: bool = True,
                   series_cte: str = UNIT_SERIES_CTE, series: str = "unit_series") -> str:
    return f"""WITH {series_cte},
{kinematics_cte(series, 'kin', spikes=spikes)},
{window_sums_cte('kin', 'win', {'d': 'dist_nm', 'h': 'hs_nm', 's': 'sprint_nm', 'a': 'acc_u'})},
long AS ({long_peaks_sql('win', metrics)})
"""


_PARITY_DIST = "seq >= 6000 AND v_u IS NOT NULL AND acc_u IS NOT NULL AND seen_null_speed = 0"
_PARITY_ACC = "seq >= 6000 AND v_u IS NOT NULL AND acc_u IS NOT NULL AND seen_null_accel = 0"
_OWN = "seq >= {n}"

PEAK_DISTANCE_SQL = _unit_peak_sql({"m_per_min": ("d", _PARITY_DIST, "rate")}) + \
    "SELECT session, athlete, window_min, m_per_min FROM long WHERE m_per_min IS NOT NULL"
PEAK_HIGH_SPEED_SQL = _unit_peak_sql({"hs_m_per_min": ("h", _PARITY_DIST, "rate")}) + \
    "SELECT session, athlete, window_min, hs_m_per_min FROM long WHERE hs_m_per_min IS NOT NULL"
PEAK_SPRINT_SQL = _unit_peak_sql({"sprint_m_per_min": ("s", _PARITY_DIST, "rate")}) + \
    "SELECT session, athlete, window_min, sprint_m_per_min FROM long WHERE sprint_m_per_min IS NOT NULL"
PEAK_ACCEL_SQL = _unit_peak_sql({"avg_accel": ("a", _PARITY_ACC, "mean")}) + \
    "SELECT session, athlete, window_min, avg_accel FROM long WHERE avg_accel IS NOT NULL"

_FOUR = {"m_per_min": ("d", _PARITY_DIST, "rate"), "hs_m_per_min": ("h", _PARITY_DIST, "rate"),
         "sprint_m_per_min": ("s", _PARITY_DIST, "rate"), "avg_accel": ("a", _PARITY_ACC, "mean")}


def _report_select(metrics: list[str], strict: bool = False, accel: bool = True) -> str:
    tests = [f"({m} < 250)" for m in metrics]
    if strict:
        keep = " AND ".join(f"coalesce({t}, true)" for t in tests)
    else:
        keep = " OR ".join(f"coalesce({t}, false)" for t in tests)
    cols = [f"{round_even_sql('fx_' + m, 'den_' + m)} AS {m}" for m in metrics if m != "avg_accel"]
    if accel:
        cols.append("avg_accel")
    present = " OR ".join(f"{m} IS NOT NULL" for m in metrics)
    return f"SELECT session, athlete, window_min, {', '.join(cols)} FROM long WHERE ({present}) AND ({keep})"


PEAK_PERIOD_REPORT_SQL = _unit_peak_sql(_FOUR) + _report_select(list(_FOUR))


def peak_report_sql(series_cte: str, series: str) -> str:
    """The main peak report over any series CTE with the unit-series columns."""
    return _unit_peak_sql(_FOUR, series_cte=series_cte, series=series) + _report_select(list(_FOUR))
PEAK_SUMMARY_STRICT_SQL = _unit_peak_sql(_FOUR) + _report_select(list(_FOUR), strict=True)
EXPORT_ROUNDTRIP_SQL = PEAK_PERIOD_REPORT_SQL

PEAK_TRUE_INTENSITY_SQL = _unit_peak_sql({
    "m_per_min": ("d", _OWN, "rate"), "hs_m_per_min": ("h", _OWN, "rate"),
    "sprint_m_per_min": ("s", _OWN, "rate"), "avg_accel": ("a", _OWN, "mean")}) + \
    "SELECT session, athlete, window_min, m_per_min, hs_m_per_min, sprint_m_per_min, avg_accel FROM long " \
    "WHERE m_per_min IS NOT NULL"

_REPORT_END = _PARITY_DIST + f" AND {bucket_sql('t_ms')} IS NOT NULL"
REPORT_PEAKS_SQL = _unit_peak_sql({
    "m_per_min": ("d", _REPORT_END, "rate"), "hs_m_per_min": ("h", _REPORT_END, "rate"),
    "sprint_m_per_min": ("s", _REPORT_END, "rate")}, spikes=False) + \
    _report_select(["m_per_min", "hs_m_per_min", "sprint_m_per_min"], accel=False)

_FEED_END = f"seq >= 6000 AND seen_null_speed = 0 AND {bucket_sql('active_ms')} IS NOT NULL"
FEED_PEAK_EXPORT_SQL = f"""WITH {FEED_SERIES_CTE},
{kinematics_cte('feed_series', 'kin', spikes=False, active=True)},
{window_sums_cte('kin', 'win', {'d': 'dist_nm', 'h': 'hs_nm', 's': 'sprint_nm'})},
long AS ({long_peaks_sql('win', {'m_per_min': ('d', _FEED_END, 'rate'), 'hs_m_per_min': ('h', _FEED_END, 'rate'),
                                 'sprint_m_per_min': ('s', _FEED_END, 'rate')})})
""" + _report_select(["m_per_min", "hs_m_per_min", "sprint_m_per_min"], accel=False)

_PEAK_ENDS = " UNION ALL ".join(
    f"SELECT session, athlete, {k} AS window_min, seq, t_ms, d_{k} AS fx FROM win "
    f"WHERE {_PARITY_DIST} AND d_{k} IS NOT NULL" for k in range(1, 11))
PEAK_TIMING_SQL = f"""WITH {UNIT_SERIES_CTE},
{kinematics_cte('unit_series', 'kin')},
{window_sums_cte('kin', 'win', {'d': 'dist_nm'})},
ends AS ({_PEAK_ENDS}),
best AS (SELECT * FROM ends
  QUALIFY row_number() OVER (PARTITION BY session, athlete, window_min ORDER BY fx DESC, seq) = 1)
SELECT session, athlete, window_min, fx / (window_min * 1000000000.0) AS m_per_min,
  seq - 600 * window_min + 1 AS start_seq, seq AS end_seq, t_ms / 1000.0 AS end_t_s FROM best"""

WARMUP_EFFECT_SQL = f"WITH own AS ({PEAK_TRUE_INTENSITY_SQL}), parity AS ({PEAK_DISTANCE_SQL})" + """
SELECT o.session, o.athlete, o.m_per_min AS own_peak, p.m_per_min AS parity_peak,
  o.m_per_min - p.m_per_min AS hidden
FROM own o LEFT JOIN parity p ON p.session = o.session AND p.athlete = o.athlete AND p.window_min = 1
WHERE o.window_min = 1"""

PEAK_VS_BEST_MINUTE_SQL = f"""WITH own AS ({PEAK_TRUE_INTENSITY_SQL}),
{UNIT_SERIES_CTE}, {kinematics_cte('unit_series', 'kin')},
m AS (SELECT session, athlete, {bucket_sql('t_ms')} AS bucket, sum(dist_nm) AS nm FROM kin
      WHERE {bucket_sql('t_ms')} IS NOT NULL GROUP BY ALL),
best AS (SELECT session, athlete, max(coalesce(nm, 0)) / 1e9 AS best_minute_m FROM m GROUP BY ALL)
SELECT o.session, o.athlete, o.m_per_min AS peak_1min, b.best_minute_m,
  CASE WHEN b.best_minute_m <> 0 THEN o.m_per_min / b.best_minute_m END AS ratio
FROM own o LEFT JOIN best b USING (session, athlete) WHERE o.window_min = 1"""

PEAK_RELATIVE_ZONES_SQL = f"""WITH {UNIT_SERIES_CTE},
cur AS (SELECT athlete, coalesce(hs_ms, 5.5) AS hs_ms, coalesce(sprint_ms, 7.0) AS sprint_ms FROM speed_thresholds
        QUALIFY row_number() OVER (PARTITION BY athlete ORDER BY set_on DESC, hs_ms DESC NULLS LAST,
                                   sprint_ms DESC NULLS LAST) = 1),
th AS (SELECT u.*, coalesce(c.hs_ms, 5.5) AS hs_ms, coalesce(c.sprint_ms, 7.0) AS sprint_ms
       FROM unit_series u LEFT JOIN cur c USING (athlete)),
{kinematics_cte('th', 'kin0')},
kin AS (SELECT * REPLACE (
    CASE WHEN v_u IS NULL THEN NULL WHEN v_u > CAST(round(hs_ms * 1e6) AS BIGINT) THEN dist_nm ELSE 0 END AS hs_nm,
    CASE WHEN v_u IS NULL THEN NULL WHEN v_u > CAST(round(sprint_ms * 1e6) AS BIGINT) THEN dist_nm ELSE 0 END
      AS sprint_nm) FROM kin0),
{window_sums_cte('kin', 'win', {'h': 'hs_nm', 's': 'sprint_nm'})},
long AS ({long_peaks_sql('win', {'hs_m_per_min': ('h', _OWN, 'rate'), 'sprint_m_per_min': ('s', _OWN, 'rate')})}),
used AS (SELECT DISTINCT session, athlete, hs_ms, sprint_ms FROM th)
SELECT l.session, l.athlete, l.window_min, u.hs_ms, u.sprint_ms, l.hs_m_per_min, l.sprint_m_per_min
FROM long l JOIN used u USING (session, athlete) WHERE l.hs_m_per_min IS NOT NULL"""

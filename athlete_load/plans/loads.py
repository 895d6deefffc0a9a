"""Training-load and season jobs built on the per-sample distances and the peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from athlete_load.functions.numbers import MICRO, MS_PER_S, NM_PER_M, fixed_to_double
from athlete_load.operators.efforts import effort_summary
from athlete_load.operators.joins import join_side_table
from athlete_load.operators.kinematics import kinematic_chunks, own_rows
from athlete_load.operators.peaks import DISTANCE
from athlete_load.operators import thresholds as zones
from athlete_load.plans.landing import latest_sessions
from athlete_load.plans.peaks import PEAK_TRUE_INTENSITY_SQL, TRUE_INTENSITY, peak_true_intensity, unit_kinematics
from athlete_load.plans.samples import _feed_kin
from athlete_load.plans.sql_common import FEED_SERIES_CTE, UNIT_SERIES_CTE, kinematics_cte
from athlete_load.settings import DEFAULT, Settings
from athlete_load.sources.tables import read_table
from athlete_load.sources.unit_exports import unit_series

SERIES = ["session", "athlete"]
# Top-k of the squad leaderboard.
LEADERBOARD_SIZE = 5


def _load_totals(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("samples"),
        fixed_to_double(F.sum("dt_ms"), MS_PER_S).alias("active_s"),
        fixed_to_double(F.coalesce(F.sum("dist_nm"), F.lit(0)), NM_PER_M).alias("total_m"),
        fixed_to_double(F.coalesce(F.sum("hs_nm"), F.lit(0)), NM_PER_M).alias("hs_m"),
        fixed_to_double(F.coalesce(F.sum("sprint_nm"), F.lit(0)), NM_PER_M).alias("sprint_m"),
        (F.sum("acc_u").cast("double") / F.count("acc_u") / F.lit(float(MICRO))).alias("mean_abs_accel"))


def session_load_totals(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Total, high-speed and sprint distance, active time and acceleration load per athlete session."""
    rows = own_rows(unit_kinematics(spark, tables_dir, settings, halo_rows=1))
    return _load_totals(rows, SERIES)


def relative_zone_distances(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Zone distances per athlete session with each athlete's own current thresholds."""
    th = zones.current_thresholds(read_table(spark, tables_dir, "speed_thresholds"), settings).select(
        "athlete", "hs_ms", "sprint_ms")
    unit_rows = read_table(spark, tables_dir, "unit_samples")
    rows = unit_rows.count()
    samples = unit_series(unit_rows, settings, rows=rows)
    samples = join_side_table(samples, th, ["athlete"]).fillna(
        {"hs_ms": settings.hs_ms, "sprint_ms": settings.sprint_ms})
    kin = own_rows(kinematic_chunks(samples, settings, halo_rows=1, rows=rows,
                                    hs_u=F.round(F.col("hs_ms") * MICRO).cast("long"),
                                    sprint_u=F.round(F.col("sprint_ms") * MICRO).cast("long")))
    tot = _load_totals(kin, SERIES + ["hs_ms", "sprint_ms"])
    return tot.select(*SERIES, "hs_ms", "sprint_ms", "total_m", "hs_m", "sprint_m")


def drill_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances per athlete and drill within each squad feed session."""
    rows = own_rows(_feed_kin(spark, tables_dir, keep=("drill_title",)))
    tot = _load_totals(rows, SERIES + ["drill_title"])
    return tot.select(*SERIES, "drill_title", "samples", "active_s", "total_m", "hs_m", "sprint_m")


def current_thresholds(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each athlete's current individual thresholds, falling back to the squad zones."""
    return zones.current_thresholds(read_table(spark, tables_dir, "speed_thresholds"), settings)


def threshold_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes whose threshold history holds different values for the same day."""
    return zones.threshold_conflicts(read_table(spark, tables_dir, "speed_thresholds"))


def _dated_series(spark: SparkSession, tables_dir: str, series: DataFrame) -> DataFrame:
    latest = latest_sessions(read_table(spark, tables_dir, "sessions")).select(
        F.col("session_code").alias("session"), "session_date", "kind")
    return series.join(latest, "session")


def athlete_weekly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly distance, high-speed and sprint distance and session count per athlete."""
    dated = _dated_series(spark, tables_dir, session_load_totals(spark, tables_dir))
    return (dated.withColumn("week_start", F.date_trunc("week", F.col("session_date")).cast("date"))
            .groupBy("athlete", "week_start")
            .agg(F.sum("total_m").alias("total_m"), F.sum("hs_m").alias("hs_m"),
                 F.sum("sprint_m").alias("sprint_m"), F.count(F.lit(1)).alias("sessions")))


# Trailing spans (days, including the day itself) of the acute and chronic loads,
# and the number of acute spans in the chronic one.
ACUTE_DAYS = 7
CHRONIC_DAYS = 28


def load_trend(days: DataFrame) -> DataFrame:
    """Add trailing acute (7-day) and chronic (28-day) loads and their ratio to daily totals.

    ``days`` holds one row per athlete and ``day`` with ``day_m``. The sums run over
    the trailing calendar days, the day included; days without a row add nothing.
    ``acwr`` is the acute sum over the chronic sum's weekly mean, null when that
    mean is 0. The window holds one row per athlete and day, so it is bounded by
    the calendar, not by the number of samples.
    """
    by_day = Window.partitionBy("athlete").orderBy(F.unix_date("day"))
    acute = F.sum("day_m").over(by_day.rangeBetween(-(ACUTE_DAYS - 1), 0))
    chronic = F.sum("day_m").over(by_day.rangeBetween(-(CHRONIC_DAYS - 1), 0))
    weekly_mean = F.col("chronic_28d_m") / F.lit(CHRONIC_DAYS / ACUTE_DAYS)
    return (days.select("*", acute.alias("acute_7d_m"), chronic.alias("chronic_28d_m"))
            .withColumn("acwr", F.when(weekly_mean != 0, F.col("acute_7d_m") / weekly_mean)))


def athlete_load_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acute and chronic distance load per athlete and training day, and their ratio.

    For every day on which an athlete has at least one dated session: the day's
    total distance and session count, then ``load_trend``.
    """
    dated = _dated_series(spark, tables_dir, session_load_totals(spark, tables_dir))
    days = dated.groupBy("athlete", F.col("session_date").alias("day")).agg(
        F.sum("total_m").alias("day_m"), F.count(F.lit(1)).alias("sessions"))
    return load_trend(days).select("athlete", "day", "day_m", "sessions", "acute_7d_m", "chronic_28d_m", "acwr")


def session_quarters(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Distance rates in the four quarters of each session's active time, to show how athletes fade.

    A sample belongs to the quarter in which its active clock lies, the end included.
    ``share_of_first`` compares each quarter's rate with the first one's. Missing speeds
    add no distance; series without active time are left out.
    """
    kin = own_rows(unit_kinematics(spark, tables_dir, settings, halo_rows=1, active_clock=True)).select(
        *SERIES, "active_ms", "dt_ms", "dist_nm", "hs_nm")
    whole = kin.groupBy(*SERIES).agg(F.sum("dt_ms").alias("whole_ms")).where("whole_ms > 0")
    quarter = F.greatest(F.lit(1), F.ceil(4 * F.col("active_ms") / F.col("whole_ms"))).cast("int")
    totals = kin.join(whole, SERIES).groupBy(*SERIES, quarter.alias("quarter")).agg(
        (F.sum("dt_ms") / F.lit(60.0 * MS_PER_S)).alias("active_min"),
        fixed_to_double(F.coalesce(F.sum("dist_nm"), F.lit(0)), NM_PER_M).alias("total_m"),
        fixed_to_double(F.coalesce(F.sum("hs_nm"), F.lit(0)), NM_PER_M).alias("hs_m"))
    rated = totals.withColumn("m_per_min", F.when(F.col("active_min") > 0, F.col("total_m") / F.col("active_min")))
    first = F.max(F.when(F.col("quarter") == 1, F.col("m_per_min"))).over(Window.partitionBy(*SERIES))  # four rows
    return rated.withColumn("first", first).withColumn(
        "share_of_first", F.when(F.col("first") > 0, F.col("m_per_min") / F.col("first"))).drop("first")


def high_speed_efforts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT,
                       min_effort_s: float = 1.0) -> DataFrame:
    """High-speed and sprint efforts per athlete session.

    An effort is a maximal run of consecutive samples whose speed (after spike
    removal) is above the zone, lasting at least ``min_effort_s`` (counted in
    samples). A missing speed ends a run. Every series gets a row: 0 efforts
    and a null mean length when it has none.
    """
    kin = unit_kinematics(spark, tables_dir, settings, halo_rows=1)
    min_samples = max(1, int(round(min_effort_s / settings.sample_period_s)))
    return effort_summary(kin, {"hs": settings.hs_ms, "sprint": settings.sprint_ms}, min_samples,
                          settings.sample_period_s)


def _one_minute_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_true_intensity(spark, tables_dir, TRUE_INTENSITY.with_(windows_min=(1,)), metrics=[DISTANCE])


def session_kind_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and highest one-minute peaks per session kind."""
    dated = _dated_series(spark, tables_dir, _one_minute_peaks(spark, tables_dir))
    return dated.groupBy("kind").agg(F.count(F.lit(1)).alias("series"), F.avg("m_per_min").alias("mean_peak"),
                                     F.max("m_per_min").alias("max_peak"))


def session_squad_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: athletes tracked, their mean total distance, and the top one-minute peak."""
    totals = session_load_totals(spark, tables_dir).groupBy("session").agg(
        F.count(F.lit(1)).alias("athletes"), F.avg("total_m").alias("mean_total_m"))
    top = _one_minute_peaks(spark, tables_dir).groupBy("session").agg(
        F.min(F.struct((-F.col("m_per_min")).alias("neg"), F.col("athlete"))).alias("t"))
    return totals.join(top, "session", "left").select(
        "session", "athletes", "mean_total_m", F.col("t.athlete").alias("top_athlete"),
        (-F.col("t.neg")).alias("top_peak"))


def season_best(peaks: DataFrame) -> DataFrame:
    """Best peak rates per athlete and window length over all sessions."""
    return peaks.groupBy("athlete", "window_min").agg(
        F.min(F.struct((-F.col("m_per_min")).alias("neg"), F.col("session"))).alias("b"),
        F.max("hs_m_per_min").alias("best_hs_m_per_min"),
        F.max("sprint_m_per_min").alias("best_sprint_m_per_min"),
        F.count(F.lit(1)).alias("sessions"),
    ).select("athlete", "window_min", (-F.col("b.neg")).alias("best_m_per_min"),
             F.col("b.session").alias("best_session"), "best_hs_m_per_min", "best_sprint_m_per_min", "sessions")


def season_best_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each athlete's best peak rates per window length, and the session of each best."""
    return season_best(peak_true_intensity(spark, tables_dir))


def squad_peak_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top rostered athletes of each squad by their best one-minute peak rate."""
    best = _one_minute_peaks(spark, tables_dir).groupBy(F.col("athlete").alias("display_name")).agg(
        F.max("m_per_min").alias("best"))
    roster = read_table(spark, tables_dir, "athletes").select("athlete_id", "display_name", "squad")
    ranked = roster.join(best, "display_name").withColumn(
        "rank", F.row_number().over(Window.partitionBy("squad").orderBy(F.col("best").desc(), "athlete_id")))
    return ranked.filter(F.col("rank") <= LEADERBOARD_SIZE).select(
        "squad", F.col("rank").cast("int"), "athlete_id", "display_name", "best")


def position_peak_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of one-minute peaks per playing position."""
    roster = read_table(spark, tables_dir, "athletes").select(F.col("display_name").alias("athlete"), "position")
    joined = _one_minute_peaks(spark, tables_dir).join(roster, "athlete").filter(F.col("position").isNotNull())
    q = F.percentile_approx("m_per_min", [0.5, 0.9], 10000)
    return joined.groupBy("position").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "position", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# Reference SQL (DuckDB).

_UNIT_KIN = f"WITH {UNIT_SERIES_CTE}, {kinematics_cte('unit_series', 'kin')}"
_TOTALS = """SELECT session, athlete, count(*) AS samples, sum(dt_ms) / 1000.0 AS active_s,
  coalesce(sum(dist_nm), 0) / 1e9 AS total_m, coalesce(sum(hs_nm), 0) / 1e9 AS hs_m,
  coalesce(sum(sprint_nm), 0) / 1e9 AS sprint_m, avg(acc_u) / 1e6 AS mean_abs_accel
FROM kin GROUP BY session, athlete"""
SESSION_LOAD_TOTALS_SQL = _UNIT_KIN + " " + _TOTALS

_LATEST = """latest AS (SELECT session_code AS session, session_date,
    upper(substr(trim(kind), 1, 1)) || lower(substr(trim(kind), 2)) AS kind
  FROM sessions QUALIFY row_number() OVER (PARTITION BY session_code ORDER BY updated_at DESC) = 1)"""

ATHLETE_WEEKLY_LOAD_SQL = _UNIT_KIN + f", tot AS ({_TOTALS}), {_LATEST}" + """
SELECT athlete, CAST(date_trunc('week', session_date) AS DATE) AS week_start, sum(total_m) AS total_m,
  sum(hs_m) AS hs_m, sum(sprint_m) AS sprint_m, count(*) AS sessions
FROM tot JOIN latest USING (session) GROUP BY athlete, week_start"""

ATHLETE_LOAD_TREND_SQL = _UNIT_KIN + f", tot AS ({_TOTALS}), {_LATEST}" + """,
d AS (SELECT athlete, session_date AS day, sum(total_m) AS day_m, count(*) AS sessions
      FROM tot JOIN latest USING (session) GROUP BY athlete, session_date),
w AS (SELECT *,
  sum(day_m) OVER (PARTITION BY athlete ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
    AS acute_7d_m,
  sum(day_m) OVER (PARTITION BY athlete ORDER BY day RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
    AS chronic_28d_m FROM d)
SELECT athlete, day, day_m, sessions, acute_7d_m, chronic_28d_m,
  CASE WHEN chronic_28d_m / 4.0 <> 0 THEN acute_7d_m / (chronic_28d_m / 4.0) END AS acwr FROM w"""

HIGH_SPEED_EFFORTS_SQL = _UNIT_KIN + """,
a AS (SELECT session, athlete, seq, coalesce(v_u > 5500000, false) AS hs, coalesce(v_u > 7000000, false) AS sp
      FROM kin),
p AS (SELECT *, coalesce(lag(hs) OVER w, false) AS hs_prev, coalesce(lag(sp) OVER w, false) AS sp_prev
      FROM a WINDOW w AS (PARTITION BY session, athlete ORDER BY seq)),
b AS (SELECT *,
  sum(CASE WHEN hs AND NOT hs_prev THEN 1 ELSE 0 END)
    OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hs_run,
  sum(CASE WHEN sp AND NOT sp_prev THEN 1 ELSE 0 END)
    OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sp_run
  FROM p WINDOW w AS (PARTITION BY session, athlete ORDER BY seq)),
hr AS (SELECT session, athlete, hs_run, count(*) AS n FROM b WHERE hs GROUP BY session, athlete, hs_run),
sr AS (SELECT session, athlete, sp_run, count(*) AS n FROM b WHERE sp GROUP BY session, athlete, sp_run),
he AS (SELECT session, athlete, count(*) AS hs_efforts, avg(n) * 0.1 AS hs_effort_mean_s
       FROM hr WHERE n >= 10 GROUP BY session, athlete),
se AS (SELECT session, athlete, count(*) AS sprint_efforts, avg(n) * 0.1 AS sprint_effort_mean_s
       FROM sr WHERE n >= 10 GROUP BY session, athlete),
ser AS (SELECT DISTINCT session, athlete FROM kin)
SELECT s.session, s.athlete, coalesce(he.hs_efforts, 0) AS hs_efforts, he.hs_effort_mean_s,
  coalesce(se.sprint_efforts, 0) AS sprint_efforts, se.sprint_effort_mean_s
FROM ser s LEFT JOIN he USING (session, athlete) LEFT JOIN se USING (session, athlete)"""

SESSION_QUARTERS_SQL = f"""WITH {UNIT_SERIES_CTE}, {kinematics_cte('unit_series', 'kin', active=True)},
q AS (SELECT *, max(active_ms) OVER (PARTITION BY session, athlete) AS t FROM kin),
r AS (SELECT session, athlete,
    CAST(CASE WHEN 4 * active_ms <= t THEN 1 WHEN 4 * active_ms <= 2 * t THEN 2 WHEN 4 * active_ms <= 3 * t THEN 3
         ELSE 4 END AS INTEGER) AS quarter,
    sum(dt_ms) / 60000.0 AS active_min, coalesce(sum(dist_nm), 0) / 1e9 AS total_m, coalesce(sum(hs_nm), 0) / 1e9 AS hs_m
  FROM q WHERE t > 0 GROUP BY ALL),
m AS (SELECT *, CASE WHEN active_min > 0 THEN total_m / active_min END AS m_per_min FROM r)
SELECT m.*, CASE WHEN f.m_per_min > 0 THEN m.m_per_min / f.m_per_min END AS share_of_first
FROM m LEFT JOIN m f ON f.session = m.session AND f.athlete = m.athlete AND f.quarter = 1"""

CURRENT_THRESHOLDS_SQL = """SELECT athlete, coalesce(hs_ms, 5.5) AS hs_ms, coalesce(sprint_ms, 7.0) AS sprint_ms, set_on
FROM speed_thresholds QUALIFY row_number() OVER (PARTITION BY athlete
  ORDER BY set_on DESC, hs_ms DESC NULLS LAST, sprint_ms DESC NULLS LAST) = 1"""

THRESHOLD_CONFLICTS_SQL = """SELECT athlete, set_on, count(*) AS pairs
FROM (SELECT DISTINCT athlete, set_on, hs_ms, sprint_ms FROM speed_thresholds)
GROUP BY athlete, set_on HAVING count(*) > 1"""

RELATIVE_ZONE_DISTANCES_SQL = f"""WITH {UNIT_SERIES_CTE},
cur AS ({CURRENT_THRESHOLDS_SQL}),
th AS (SELECT u.*, coalesce(c.hs_ms, 5.5) AS hs_ms, coalesce(c.sprint_ms, 7.0) AS sprint_ms
       FROM unit_series u LEFT JOIN cur c USING (athlete)),
{kinematics_cte('th', 'kin0')},
kin AS (SELECT *, CASE WHEN v_u IS NULL THEN NULL WHEN v_u > CAST(round(hs_ms * 1e6) AS BIGINT) THEN dist_nm
    ELSE 0 END AS hs2, CASE WHEN v_u IS NULL THEN NULL WHEN v_u > CAST(round(sprint_ms * 1e6) AS BIGINT)
    THEN dist_nm ELSE 0 END AS sp2 FROM kin0)
SELECT session, athlete, hs_ms, sprint_ms, coalesce(sum(dist_nm), 0) / 1e9 AS total_m,
  coalesce(sum(hs2), 0) / 1e9 AS hs_m, coalesce(sum(sp2), 0) / 1e9 AS sprint_m
FROM kin GROUP BY session, athlete, hs_ms, sprint_ms"""

_TRUE_1 = f"true_peaks AS ({PEAK_TRUE_INTENSITY_SQL})"

SEASON_BEST_PEAKS_SQL = f"WITH {_TRUE_1}" + """
SELECT athlete, window_min, max(m_per_min) AS best_m_per_min, arg_min(session, (-m_per_min, session)) AS best_session,
  max(hs_m_per_min) AS best_hs_m_per_min, max(sprint_m_per_min) AS best_sprint_m_per_min, count(*) AS sessions
FROM true_peaks GROUP BY athlete, window_min"""

SESSION_KIND_INTENSITY_SQL = f"WITH {_TRUE_1}, {_LATEST}" + """
SELECT kind, count(*) AS series, avg(m_per_min) AS mean_peak, max(m_per_min) AS max_peak
FROM true_peaks JOIN latest USING (session) WHERE window_min = 1 GROUP BY kind"""

SESSION_SQUAD_SUMMARY_SQL = _UNIT_KIN + f", tot AS ({_TOTALS}), {_TRUE_1.replace('WITH ', 'WITH ', 1)}" + """,
one AS (SELECT * FROM true_peaks WHERE window_min = 1),
top AS (SELECT session, arg_min(athlete, (-m_per_min, athlete)) AS top_athlete, max(m_per_min) AS top_peak
        FROM one GROUP BY session)
SELECT t.session, count(*) AS athletes, avg(total_m) AS mean_total_m, any_value(top.top_athlete) AS top_athlete,
  any_value(top.top_peak) AS top_peak
FROM tot t LEFT JOIN top USING (session) GROUP BY t.session"""

SQUAD_PEAK_LEADERBOARD_SQL = f"WITH {_TRUE_1}" + """,
best AS (SELECT athlete, max(m_per_min) AS best FROM true_peaks WHERE window_min = 1 GROUP BY athlete),
r AS (SELECT a.squad, a.athlete_id, a.display_name, b.best,
        row_number() OVER (PARTITION BY a.squad ORDER BY b.best DESC, a.athlete_id) AS rank
      FROM athletes a JOIN best b ON b.athlete = a.display_name)
SELECT squad, CAST(rank AS INTEGER) AS rank, athlete_id, display_name, best FROM r WHERE rank <= 5"""


DRILL_LOAD_SUMMARY_SQL = f"""WITH {FEED_SERIES_CTE}, {kinematics_cte('feed_series', 'kin', spikes=False)}
SELECT session, athlete, drill_title, count(*) AS samples, sum(dt_ms) / 1000.0 AS active_s,
  coalesce(sum(dist_nm), 0) / 1e9 AS total_m, coalesce(sum(hs_nm), 0) / 1e9 AS hs_m,
  coalesce(sum(sprint_nm), 0) / 1e9 AS sprint_m
FROM kin GROUP BY session, athlete, drill_title"""

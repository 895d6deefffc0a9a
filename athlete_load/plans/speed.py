"""Top speeds, accelerations, repeated sprints and the drop after the hardest spell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from athlete_load.functions.numbers import MICRO, MS_PER_S, NM_PER_M, finite_or_null, fixed_to_double, micro
from athlete_load.operators.efforts import runs_above
from athlete_load.operators.kinematics import threshold_micro
from athlete_load.operators.series import OWN, chunk_window, running
from athlete_load.plans.loads import _LATEST, _dated_series
from athlete_load.plans.peaks import unit_kinematics
from athlete_load.plans.sql_common import UNIT_SERIES_CTE, kinematics_cte
from athlete_load.settings import DEFAULT, Settings
from athlete_load.sources.tables import read_table
from athlete_load.sources.unit_exports import fitting_lines, with_name_keys

SERIES = ["session", "athlete"]
NEAR_TOP_PERCENT = 95
# The acceleration-speed line starts at this speed (m/s), in bins of this width.
PROFILE_FROM_MS = 3.0
PROFILE_BIN_MS = 0.2
POINTS_PER_BIN = 2
FLAT_SLOPE = -1e-6  # lines no steeper than this never reach an acceleration of 0
# Repeated sprints: the longest rest within a bout, and the fewest sprints of one.
LONGEST_REST_S = 21.0
LEAST_SPRINTS = 3
SPELL_MIN = 5


def _clean_speed(settings: Settings) -> Column:
    """Speed of an export row in millionths, spikes as 0."""
    raw = micro(F.col("velocity"))
    if settings.max_speed_ms is None:
        return raw
    return F.when(raw > threshold_micro(settings.max_speed_ms), F.lit(0).cast("long")).otherwise(raw)


def top_speed_exposure(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """How close each session came to the athlete's top speed so far, and the days since one last did.

    Sessions without a date or without any speed are left out. The largest speed per
    file is taken first: order and repeated lines don't matter for it, so the samples
    themselves aren't shuffled.
    """
    files = read_table(spark, tables_dir, "unit_samples").groupBy("file_name").agg(
        F.max(_clean_speed(settings)).alias("top_u"))
    series = with_name_keys(files).filter("_fits").groupBy(*SERIES).agg(F.max("top_u").alias("top_u"))
    dated = _dated_series(spark, tables_dir, series).where("top_u IS NOT NULL AND session_date IS NOT NULL")
    by_day = Window.partitionBy("athlete").orderBy(F.unix_date("session_date"))  # one row per session
    best = dated.withColumn("best_u", F.max("top_u").over(by_day.rangeBetween(Window.unboundedPreceding, 0)))
    near = best.withColumn("near_top", (F.col("best_u") > 0)
                           & (F.col("top_u") * 100 >= F.col("best_u") * NEAR_TOP_PERCENT))
    last = F.max(F.when(F.col("near_top"), F.col("session_date"))).over(
        by_day.rangeBetween(Window.unboundedPreceding, -1))
    return near.select(
        *SERIES, "session_date", fixed_to_double(F.col("top_u"), MICRO).alias("top_speed"),
        fixed_to_double(F.col("best_u"), MICRO).alias("best_speed"),
        F.when(F.col("best_u") > 0, F.col("top_u") / F.col("best_u")).alias("share"), "near_top",
        F.datediff("session_date", last).alias("days_since"))


def acceleration_speed_profile(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each athlete's greatest accelerations as a line over speed, from all their sessions.

    The line runs through the largest accelerations of every speed bin: ``a0`` is its
    acceleration at speed 0, ``s0`` the speed at which it reaches 0. Athletes with a single
    bin have none. Rows that can't be points are dropped before any shuffle, and of the
    others each task passes on only the largest per athlete and bin.
    """
    width = int(round(PROFILE_BIN_MS * MICRO))
    rows = read_table(spark, tables_dir, "unit_samples").select(
        "file_name", "line_no", _clean_speed(settings).alias("v_u"), finite_or_null(F.col("acceleration")).alias("accel"))
    rows = fitting_lines(rows.filter((F.col("v_u") >= threshold_micro(PROFILE_FROM_MS)) & (F.col("accel") > 0)))
    binned = rows.select("athlete", "accel", F.expr(f"v_u div {width}").alias("bin"))
    largest = F.row_number().over(Window.partitionBy("athlete", "bin").orderBy(F.desc("accel")))
    points = binned.withColumn("rank", largest).filter(F.col("rank") <= POINTS_PER_BIN)
    x, y = (F.col("bin") * 2 + 1) * width / F.lit(2.0 * MICRO), F.col("accel")
    lines = points.groupBy("athlete").agg(
        F.count_if(F.col("rank") == 1).alias("bins"), F.regr_intercept(y, x).alias("a0"),
        F.regr_slope(y, x).alias("slope")).filter("bins >= 2")
    return lines.withColumn("s0", F.when(F.col("slope") < FLAT_SLOPE, -F.col("a0") / F.col("slope")))


def repeated_sprint_bouts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT,
                          min_sprint_s: float = 1.0) -> DataFrame:
    """Bouts of at least three sprints with at most 21 s of rest between one and the next.

    A sprint is a run above the sprint zone of at least ``min_sprint_s``, counted in
    samples. Rest is measured on the device clock with its gaps; backward steps add nothing.
    """
    kin = unit_kinematics(spark, tables_dir, settings, halo_rows=1)
    min_samples = max(1, int(round(min_sprint_s / settings.sample_period_s)))
    sprints = runs_above(kin, {"sprint": settings.sprint_ms}).filter(
        F.col("run").isNotNull() & (F.col("samples") >= min_samples))
    in_order = Window.partitionBy(*SERIES).orderBy("first_seq")  # one row per sprint, not per sample
    rested = sprints.withColumn("rest_ms", F.col("first_ms") - F.lag("last_ms").over(in_order))
    joins = F.coalesce(F.col("rest_ms") <= int(round(LONGEST_REST_S * MS_PER_S)), F.lit(False))
    grouped = rested.withColumn("joins", joins).withColumn("group", F.count_if(~F.col("joins")).over(in_order))
    bouts = grouped.groupBy(*SERIES, "group").agg(
        F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"), F.count(F.lit(1)).alias("sprints"),
        fixed_to_double(F.sum("dist_nm"), NM_PER_M).alias("sprint_m"),
        (F.avg(F.when(F.col("joins"), F.col("rest_ms"))) / F.lit(float(MS_PER_S))).alias("mean_rest_s"))
    return bouts.filter(F.col("sprints") >= LEAST_SPRINTS).select(
        *SERIES, F.row_number().over(in_order).alias("bout"), "first_seq", "last_seq", "sprints", "sprint_m",
        "mean_rest_s")


def post_peak_drop(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Distance rates right after each session's hardest five minutes, against its average.

    Spells are counted in samples; missing speeds add no distance. Series shorter than a
    spell are left out. Every sample ends one spell and also the five minutes after an
    earlier one, so the largest entry over both holds the hardest spell together with
    what followed, in one pass and with partial maxima.
    """
    n = settings.window_rows(SPELL_MIN)
    window, so_far = chunk_window(SERIES), running(SERIES)
    sums = unit_kinematics(spark, tables_dir, settings, halo_rows=2 * n).select(
        *SERIES, "_chunk", OWN, "seq", "dist_nm", "hs_nm",
        *[F.coalesce(F.sum(nm).over(so_far), F.lit(0)).alias(total) for nm, total in (("dist_nm", "d"), ("hs_nm", "h"))])

    def before(total: str, rows: int) -> Column:
        return F.coalesce(F.lag(total, rows).over(window), F.lit(0))

    sums = sums.withColumns({"d1": before("d", n), "d2": before("d", 2 * n), "h1": before("h", n)})

    def spell(least_seq: int, nm: Column, last_seq: Column, after: Column, after_hs: Column) -> Column:
        # Larger distance first, then the earlier spell, then the entry that knows what followed.
        return F.when(F.col(OWN) & (F.col("seq") >= least_seq), F.struct(
            nm.alias("nm"), (-last_seq).alias("earlier"), after.alias("next"), after_hs.alias("next_hs")))

    unknown = F.lit(None).cast("long")
    ending = spell(n, F.col("d") - F.col("d1"), F.col("seq"), unknown, unknown)
    followed = spell(2 * n, F.col("d1") - F.col("d2"), F.col("seq") - n, F.col("d") - F.col("d1"),
                     F.col("h") - F.col("h1"))
    series = sums.select(*SERIES, OWN, "dist_nm", "hs_nm", F.greatest(ending, followed).alias("spell")).filter(OWN).groupBy(
        *SERIES).agg(F.max("spell").alias("s"), F.count(F.lit(1)).alias("rows"),
                     F.coalesce(F.sum("dist_nm"), F.lit(0)).alias("nm"), F.coalesce(F.sum("hs_nm"), F.lit(0)).alias("hs_nm"))
    minutes = F.col("rows") / F.lit(float(settings.samples_per_minute))

    def share(of: str, mean: str) -> Column:
        return F.when(F.col(mean) > 0, F.col(of) / F.col(mean))

    return series.filter("s IS NOT NULL").select(
        *SERIES, (-F.col("s.earlier")).alias("last_seq"),
        fixed_to_double(F.col("s.nm"), SPELL_MIN * NM_PER_M).alias("peak_m_per_min"),
        fixed_to_double(F.col("s.next"), SPELL_MIN * NM_PER_M).alias("next_m_per_min"),
        (fixed_to_double(F.col("nm"), NM_PER_M) / minutes).alias("mean_m_per_min"),
        fixed_to_double(F.col("s.next_hs"), SPELL_MIN * NM_PER_M).alias("next_hs_m_per_min"),
        (fixed_to_double(F.col("hs_nm"), NM_PER_M) / minutes).alias("mean_hs_m_per_min"),
    ).withColumns({"next_share": share("next_m_per_min", "mean_m_per_min"),
                   "next_hs_share": share("next_hs_m_per_min", "mean_hs_m_per_min")})


# Reference SQL (DuckDB).

_UNIT_KIN = f"WITH {UNIT_SERIES_CTE}, {kinematics_cte('unit_series', 'kin')}"

TOP_SPEED_EXPOSURE_SQL = _UNIT_KIN + f", {_LATEST}" + """,
t AS (SELECT session, athlete, session_date, max(v_u) AS top FROM kin JOIN latest USING (session)
      GROUP BY ALL HAVING max(v_u) IS NOT NULL),
b AS (SELECT *, (SELECT max(top) FROM t o WHERE o.athlete = t.athlete AND o.session_date <= t.session_date) AS best FROM t),
n AS (SELECT *, best > 0 AND top * 100 >= best * 95 AS near_top FROM b)
SELECT session, athlete, session_date, top / 1e6 AS top_speed, best / 1e6 AS best_speed,
  CASE WHEN best > 0 THEN top / best END AS share, near_top,
  date_diff('day', (SELECT max(o.session_date) FROM n o WHERE o.near_top AND o.athlete = n.athlete
                    AND o.session_date < n.session_date), session_date) AS days_since
FROM n"""

ACCELERATION_SPEED_PROFILE_SQL = _UNIT_KIN + """,
r AS (SELECT athlete, v_u // 200000 AS bin, accel_ms2 AS a FROM kin WHERE v_u >= 3000000 AND accel_ms2 > 0
      QUALIFY row_number() OVER (PARTITION BY athlete, v_u // 200000 ORDER BY accel_ms2 DESC) <= 2),
p AS (SELECT athlete, bin, a, bin / 5.0 + 0.1 AS v FROM r),
m AS (SELECT athlete, count(DISTINCT bin) AS bins, avg(a) AS ma, avg(v) AS mv FROM p GROUP BY athlete),
s AS (SELECT athlete, bins, ma, mv, sum((v - mv) * (a - ma)) / sum((v - mv) * (v - mv)) AS slope
      FROM p JOIN m USING (athlete) WHERE bins >= 2 GROUP BY ALL)
SELECT athlete, bins, ma - slope * mv AS a0, slope,
  CASE WHEN slope < -0.000001 THEN mv - ma / slope END AS s0 FROM s"""

REPEATED_SPRINT_BOUTS_SQL = _UNIT_KIN + """,
c AS (SELECT *, sum(CASE WHEN d_ms > 0 THEN d_ms ELSE 0 END) OVER (PARTITION BY session, athlete ORDER BY seq) AS clock FROM kin),
i AS (SELECT *, seq - row_number() OVER (PARTITION BY session, athlete ORDER BY seq) AS island FROM c WHERE v_u > 7000000),
s AS (SELECT session, athlete, min(seq) AS f, max(seq) AS l, min(clock) AS cf, max(clock) AS cl, sum(dist_nm) AS nm
      FROM i GROUP BY session, athlete, island HAVING count(*) >= 10),
r AS (SELECT *, cf - lag(cl) OVER (PARTITION BY session, athlete ORDER BY f) AS rest FROM s),
g AS (SELECT *, count(*) FILTER (WHERE rest IS NULL OR rest > 21000) OVER (PARTITION BY session, athlete ORDER BY f) AS grp FROM r),
b AS (SELECT session, athlete, min(f) AS first_seq, max(l) AS last_seq, count(*) AS sprints, sum(nm) / 1e9 AS sprint_m,
        avg(rest) FILTER (WHERE rest <= 21000) / 1000.0 AS mean_rest_s
      FROM g GROUP BY session, athlete, grp HAVING count(*) >= 3)
SELECT *, CAST(row_number() OVER (PARTITION BY session, athlete ORDER BY first_seq) AS INTEGER) AS bout FROM b"""

POST_PEAK_DROP_SQL = _UNIT_KIN + """,
w AS (SELECT *, sum(coalesce(dist_nm, 0)) OVER last AS spell, count(*) OVER after AS following,
    sum(coalesce(dist_nm, 0)) OVER after AS next_nm, sum(coalesce(hs_nm, 0)) OVER after AS next_hs_nm
  FROM kin WINDOW last AS (PARTITION BY session, athlete ORDER BY seq ROWS BETWEEN 2999 PRECEDING AND CURRENT ROW),
    after AS (PARTITION BY session, athlete ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND 3000 FOLLOWING)),
p AS (SELECT * FROM w WHERE seq >= 3000
      QUALIFY row_number() OVER (PARTITION BY session, athlete ORDER BY spell DESC, seq) = 1),
m AS (SELECT session, athlete, coalesce(sum(dist_nm), 0) / 1e9 / (count(*) / 600.0) AS mean_m_per_min,
    coalesce(sum(hs_nm), 0) / 1e9 / (count(*) / 600.0) AS mean_hs_m_per_min FROM kin GROUP BY session, athlete),
r AS (SELECT session, athlete, seq AS last_seq, spell / 5e9 AS peak_m_per_min,
    CASE WHEN following = 3000 THEN next_nm / 5e9 END AS next_m_per_min,
    CASE WHEN following = 3000 THEN next_hs_nm / 5e9 END AS next_hs_m_per_min FROM p)
SELECT *, CASE WHEN mean_m_per_min > 0 THEN next_m_per_min / mean_m_per_min END AS next_share,
  CASE WHEN mean_hs_m_per_min > 0 THEN next_hs_m_per_min / mean_hs_m_per_min END AS next_hs_share
FROM r JOIN m USING (session, athlete)"""

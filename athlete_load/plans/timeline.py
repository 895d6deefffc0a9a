"""A squad's session on the wall clock, which units that start at different times share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from athlete_load.functions.numbers import NM_PER_M, fixed_to_double
from athlete_load.operators.kinematics import own_rows
from athlete_load.plans.peaks import unit_kinematics
from athlete_load.plans.sql_common import UNIT_SERIES_CTE, kinematics_cte
from athlete_load.settings import DEFAULT, Settings

# A time of day, HH:MM:SS with or without decimals.
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?\z"


def squad_clock_timeline(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Squad distance in every minute of the wall clock, per session.

    Samples are placed by the device's time of day alone; those without a valid one
    are left out. An athlete counts in each minute with a sample, even if all its
    distances are missing.
    """
    kin = unit_kinematics(spark, tables_dir, settings, keep=("device_time",), halo_rows=1)
    rows = own_rows(kin).filter(F.col("device_time").rlike(CLOCK_TIME))
    # One row per athlete and minute first, so that counting athletes needs no second pass over the samples.
    athletes = rows.groupBy("session", F.substring("device_time", 1, 5).alias("clock_minute"), "athlete").agg(
        F.sum("dist_nm").alias("dist_nm"), F.sum("hs_nm").alias("hs_nm"))
    squad = athletes.groupBy("session", "clock_minute").agg(
        F.count(F.lit(1)).alias("athletes"),
        fixed_to_double(F.coalesce(F.sum("dist_nm"), F.lit(0)), NM_PER_M).alias("total_m"),
        fixed_to_double(F.coalesce(F.sum("hs_nm"), F.lit(0)), NM_PER_M).alias("hs_m"))
    return squad.withColumn("mean_m", F.col("total_m") / F.col("athletes"))


# Reference SQL (DuckDB).

_CLOCK_SERIES_CTE = UNIT_SERIES_CTE.replace(
    "acceleration\n  FROM unit_samples", "acceleration, device_time\n  FROM unit_samples").replace(
    "AS accel_ms2\n  FROM unit_named", "AS accel_ms2, device_time\n  FROM unit_named")
SQUAD_CLOCK_TIMELINE_SQL = f"WITH {_CLOCK_SERIES_CTE}, {kinematics_cte('unit_series', 'kin')}" + f"""
SELECT session, substr(device_time, 1, 5) AS clock_minute, count(DISTINCT athlete) AS athletes,
  coalesce(sum(dist_nm), 0) / 1e9 AS total_m, coalesce(sum(hs_nm), 0) / 1e9 AS hs_m,
  coalesce(sum(dist_nm), 0) / 1e9 / count(DISTINCT athlete) AS mean_m
FROM kin WHERE regexp_matches(device_time, '{CLOCK_TIME}') GROUP BY session, substr(device_time, 1, 5)"""

"""Per-sample distances from speed and the repaired sample interval.

Distance comes from speed, not position: each sample contributes its speed
times the interval since the previous sample of the series. The interval is
repaired first: a missing or negative step (a clock that jumped back) adds
nothing, and a step longer than one sample period (a dropout or a pause)
counts as one period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from athlete_load.functions.numbers import MICRO, MS_PER_S, NM_PER_M, fixed_to_double, micro, ms
from athlete_load.operators.series import CHUNK, OWN, chunk_series, chunk_window, dealt, running, with_carry
from athlete_load.settings import DEFAULT, Settings

SERIES = ("session", "athlete")


def repaired_interval_ms(t_ms: Column, prev_ms: Column, settings: Settings) -> Column:
    cap = int(round(settings.sample_period_s * MS_PER_S))
    d = t_ms - prev_ms
    return (F.when(d.isNull() | (d < 0), F.lit(0))
            .when(d > F.lit(cap), F.lit(cap))
            .otherwise(d)).cast("long")


def threshold_micro(value: float) -> Column:
    return F.lit(int(round(value * MICRO))).cast("long")


def kinematic_chunks(samples: DataFrame, settings: Settings = DEFAULT, *,
                     keys: Sequence[str] = SERIES, halo_rows: int | None = None,
                     hs_u: Column | None = None, sprint_u: Column | None = None,
                     active_clock: bool = False, rows: int | None = None) -> DataFrame:
    """Chunk the numbered samples and derive fixed-point kinematics per row.

    Input columns: ``keys``, ``seq``, ``t_s``, ``speed_ms``, ``accel_ms2``.
    Added: ``t_ms``, ``dt_ms``, ``raw_u`` (speed as read), ``v_u`` (speed after spike
    removal), ``dist_nm``, ``hs_nm``, ``sprint_nm``, ``acc_u`` (|acceleration|), and
    with ``active_clock`` ``active_ms``, the running sum of ``dt_ms`` from the series start.
    ``hs_u``/``sprint_u`` override the squad zones with per-row thresholds (micro m/s).
    ``rows``, the number of samples where it is known, bounds what one task holds.
    """
    halo = settings.longest_rows if halo_rows is None else halo_rows
    halo = max(halo, 1)
    w = chunk_window(keys)
    hs = threshold_micro(settings.hs_ms) if hs_u is None else hs_u
    sprint = threshold_micro(settings.sprint_ms) if sprint_u is None else sprint_u
    raw = micro(F.col("speed_ms"))
    if settings.max_speed_ms is None:
        v = raw
    else:
        v = F.when(raw > threshold_micro(settings.max_speed_ms), F.lit(0).cast("long")).otherwise(raw)
    df = (
        chunk_series(samples, settings.chunk_rows, halo)
        .withColumn("t_ms", ms(F.col("t_s")))
        .withColumn("raw_u", raw)
        .withColumn("v_u", v)
        .withColumn("acc_u", F.abs(micro(F.col("accel_ms2"))))
        .withColumn("_hs_u", hs)
        .withColumn("_sprint_u", sprint)
    )
    if rows is not None:
        df = dealt(df, [*keys, CHUNK], rows)
    df = df.withColumn("dt_ms", repaired_interval_ms(F.col("t_ms"), F.lag("t_ms").over(w), settings))
    dist = F.col("v_u") * F.col("dt_ms")
    df = df.select(
        "*",
        dist.alias("dist_nm"),
        F.when(F.col("v_u") > F.col("_hs_u"), dist).when(F.col("v_u").isNotNull(), F.lit(0).cast("long")).alias("hs_nm"),
        F.when(F.col("v_u") > F.col("_sprint_u"), dist).when(F.col("v_u").isNotNull(), F.lit(0).cast("long")).alias("sprint_nm"),
    ).drop("_hs_u", "_sprint_u")
    if active_clock:
        df = with_carry(df, keys, {"_dt": F.sum("dt_ms")})
        local = F.sum(F.when(F.col(OWN), F.col("dt_ms")).otherwise(F.lit(0))).over(running(keys))
        df = df.withColumn("active_ms", F.col("_dt_before") + local).drop("_dt_before")
    return df


def kinematic_columns() -> list[Column]:
    """The public per-sample columns of ``kinematic_chunks`` as doubles in SI units."""
    return [
        fixed_to_double(F.col("dt_ms"), MS_PER_S).alias("dt_s"),
        fixed_to_double(F.col("v_u"), MICRO).alias("speed"),
        fixed_to_double(F.col("dist_nm"), NM_PER_M).alias("dist_m"),
        fixed_to_double(F.col("hs_nm"), NM_PER_M).alias("hs_dist_m"),
        fixed_to_double(F.col("sprint_nm"), NM_PER_M).alias("sprint_dist_m"),
        fixed_to_double(F.col("acc_u"), MICRO).alias("abs_accel"),
    ]


def own_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col(OWN))

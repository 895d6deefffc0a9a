"""Efforts: runs of consecutive samples above a speed zone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from athlete_load.operators.kinematics import SERIES, own_rows, threshold_micro
from athlete_load.operators.series import chunk_window, running_totals


def runs_above(kin: DataFrame, zones: Mapping[str, float]) -> DataFrame:
    """Maximal runs of consecutive samples faster than each zone's limit (m/s), all zones in one pass.

    ``kin`` is chunked with a halo of at least one row. A missing speed ends a run. Returns
    per series, ``zone`` and ``run``: ``samples``, ``first_seq``, ``last_seq``, ``dist_nm``, and
    ``first_ms`` and ``last_ms`` on a clock that adds up the device's forward steps, gaps in
    full. The samples outside every run of a zone are in one row with a null ``run``, so
    each series has rows.

    Run numbers count starts from the beginning of the series, so a run that crosses
    chunks keeps its number. Samples are added up before they are told apart by zone.
    """
    window = chunk_window(SERIES)
    above = kin.withColumns({f"_{zone}": F.coalesce(F.col("v_u") > threshold_micro(limit), F.lit(False))
                             for zone, limit in zones.items()})
    starts = {f"_{zone}_run": (F.col(f"_{zone}") & ~F.lag(f"_{zone}", 1, False).over(window)).cast("long")
              for zone in zones}
    step = F.greatest(F.lit(0), F.coalesce(F.col("t_ms") - F.lag("t_ms").over(window), F.lit(0))).cast("long")
    numbered = own_rows(running_totals(above, SERIES, {**starts, "_clock": step}))
    parts = numbered.groupBy(
        *SERIES, *[F.when(F.col(f"_{zone}"), F.col(f"_{zone}_run")).alias(f"_{zone}_run") for zone in zones]).agg(
        F.count(F.lit(1)).alias("samples"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.sum("dist_nm").alias("dist_nm"), F.min("_clock").alias("first_ms"), F.max("_clock").alias("last_ms"))
    by_zone = F.explode(F.array(*[
        F.struct(F.lit(zone).alias("zone"), F.col(f"_{zone}_run").alias("run")) for zone in zones]))
    return parts.withColumn("_of", by_zone).groupBy(
        *SERIES, F.col("_of.zone").alias("zone"), F.col("_of.run").alias("run")).agg(
        F.sum("samples").alias("samples"), F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"),
        F.sum("dist_nm").alias("dist_nm"), F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))


def effort_summary(kin: DataFrame, zones: Mapping[str, float], min_samples: int, sample_period_s: float) -> DataFrame:
    """Per series and zone, ``<zone>_efforts``, the number of runs of at least ``min_samples``
    samples, and ``<zone>_effort_mean_s``, their mean length, null where there is none."""
    def length(zone: str):
        return F.when((F.col("zone") == zone) & F.col("run").isNotNull() & (F.col("samples") >= min_samples),
                      F.col("samples"))

    return runs_above(kin, zones).groupBy(*SERIES).agg(*[
        column for zone in zones for column in (
            F.count(length(zone)).alias(f"{zone}_efforts"),
            (F.avg(length(zone)) * F.lit(sample_period_s)).alias(f"{zone}_effort_mean_s"))])

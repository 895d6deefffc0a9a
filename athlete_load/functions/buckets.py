"""Minute buckets and the report's per-minute grading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from athlete_load.functions.numbers import MS_PER_S
from athlete_load.settings import DEFAULT, Settings

# Lower edges (m) of the report's intensity bands 1 to 5; band 6 runs from the
# last edge to BAND_TOP inclusive, and values outside BAND_BOTTOM..BAND_TOP get none.
BAND_EDGES = (10.0, 60.0, 90.0, 120.0, 180.0)
BAND_BOTTOM = -1.0
BAND_TOP = 200.0
# A minute above this many metres is flagged in the report.
FLAG_METRES = 100.0
# The per-minute score maps 0..SCORE_SCALE metres linearly onto 0..1.
SCORE_SCALE = 180.0


def minute_bucket_ms(t_ms: Column, settings: Settings = DEFAULT) -> Column:
    """Right-closed bucket index of a time in integer ms: (origin, origin + width] is 1.

    Null for a null time or a time outside (origin, last edge].
    """
    origin = int(round(settings.bucket_origin_s * MS_PER_S))
    width = int(round(settings.bucket_width_s * MS_PER_S))
    last = int(round(settings.bucket_last_edge_s * MS_PER_S))
    above = t_ms - F.lit(origin)
    # ceil(above / width) for above > 0, in exact integer arithmetic.
    idx = ((above + F.lit(width - 1) - F.pmod(above + F.lit(width - 1), F.lit(width))) / F.lit(width))
    return F.when((t_ms > F.lit(origin)) & (t_ms <= F.lit(last)), idx.cast("int"))


def intensity_band(dist_m: Column) -> Column:
    lo = [BAND_BOTTOM, *BAND_EDGES]
    expr = None
    for i, edge in enumerate(lo):
        hi = BAND_EDGES[i] if i < len(BAND_EDGES) else None
        cond = dist_m >= F.lit(edge)
        cond = cond & (dist_m < F.lit(hi)) if hi is not None else cond & (dist_m <= F.lit(BAND_TOP))
        expr = F.when(cond, F.lit(i + 1)) if expr is None else expr.when(cond, F.lit(i + 1))
    return expr.cast("int")


def over_flag(dist_m: Column) -> Column:
    return dist_m > F.lit(FLAG_METRES)


def minute_score(dist_m: Column) -> Column:
    return dist_m / F.lit(SCORE_SCALE)

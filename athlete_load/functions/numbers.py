"""Exact fixed-point arithmetic on sample values.

Times are held in integer milliseconds and speeds and accelerations in integer
millionths, so a distance is an integer number of nanometres. Sums are then
exact in any order and across any partitioning, rounding ties are decided on
the exact decimal value, and values become doubles only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_S = 1000
MICRO = 1_000_000
# A distance is speed (1e-6 m/s) times interval (1e-3 s): nanometres.
NM_PER_M = MICRO * MS_PER_S


def finite_or_null(c: Column) -> Column:
    """NaN and infinities become null, as missing readings."""
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None)).otherwise(c).cast("double")


def to_fixed(c: Column, scale: int) -> Column:
    """A decimal reading as an exact integer count of 1/scale units."""
    return F.round(finite_or_null(c) * F.lit(float(scale))).cast("long")


def ms(c: Column) -> Column:
    return to_fixed(c, MS_PER_S)


def micro(c: Column) -> Column:
    return to_fixed(c, MICRO)


def fixed_to_double(c: Column, scale: float) -> Column:
    return c.cast("double") / F.lit(float(scale))


def round_half_even_ratio_sql(num: str, den: int) -> str:
    """SQL text of ``num / den`` rounded to a whole number, ties to even, exactly on longs.

    ``num`` is the SQL text of a long expression; the result is a double, null
    for a null ``num``. Text rather than a Column so that plans with many such
    columns are built in one call per column.
    """
    d = int(den)
    r = f"pmod({num}, {d}L)"
    # num - r is a multiple of den and far below 2**53, so the quotient is exact.
    q = f"CAST(({num} - {r}) / {d}L AS BIGINT)"
    up = f"(2 * {r} > {d}L OR (2 * {r} = {d}L AND pmod({q}, 2L) = 1L))"
    return f"CAST({q} + CASE WHEN {up} THEN 1L ELSE 0L END AS DOUBLE)"

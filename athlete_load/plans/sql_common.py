"""Shared DuckDB SQL fragments for the reference SQL of the jobs.

Each job that can state its result in SQL keeps that SQL as a constant beside
its code; tests run it in DuckDB over the same Parquet tables and compare. The
SQL is written independently of the Spark plan: plain window functions over
whole series with true ``ROWS BETWEEN`` frames. The same fixed-point
conversion (ms, millionths) keeps both sides exact.
"""

from __future__ import annotations

EXPORT_NAME_RE = r"^([^ ]+) Export for ([^ ]+) ([^ ]+) ([^ ]+)( \(2\))?\.(?i:csv)$"

# Distinct lines of fitting layout-A files, ordered into series.
UNIT_SERIES_CTE = f"""
unit_lines AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, seconds, velocity, acceleration
  FROM unit_samples
),
unit_named AS (
  SELECT *,
    regexp_extract(file_name, '{EXPORT_NAME_RE}', 1) AS session,
    regexp_extract(file_name, '{EXPORT_NAME_RE}', 2) || ' ' || regexp_extract(file_name, '{EXPORT_NAME_RE}', 3) AS athlete,
    regexp_replace(file_name, ' \\(2\\)(\\.(?i:csv))$', '\\1') AS order_name,
    CASE WHEN regexp_extract(file_name, '{EXPORT_NAME_RE}', 5) <> '' THEN 2 ELSE 1 END AS part
  FROM unit_lines
  WHERE regexp_matches(file_name, '{EXPORT_NAME_RE}')
),
unit_series AS (
  SELECT session, athlete,
    CAST(row_number() OVER (PARTITION BY session, athlete ORDER BY order_name, part, line_no) AS BIGINT) AS seq,
    CASE WHEN isnan(seconds) OR isinf(seconds) THEN NULL ELSE seconds END AS t_s,
    CASE WHEN isnan(velocity) OR isinf(velocity) THEN NULL ELSE velocity END AS speed_ms,
    CASE WHEN isnan(acceleration) OR isinf(acceleration) THEN NULL ELSE acceleration END AS accel_ms2
  FROM unit_named
)"""

FEED_SERIES_CTE = """
feed_series AS (
  SELECT session_id AS session, player_display_name AS athlete,
    CAST(row_number() OVER (PARTITION BY session_id, player_display_name ORDER BY file_name, row_no) AS BIGINT) AS seq,
    CASE WHEN isnan(elapsed_time) THEN NULL ELSE elapsed_time END AS t_s,
    CASE WHEN isnan(speed_ms) THEN NULL ELSE speed_ms END AS speed_ms,
    CAST(NULL AS DOUBLE) AS accel_ms2,
    drill_title
  FROM feed_samples
)"""


def kinematics_cte(source: str, name: str, spikes: bool = True, active: bool = False) -> str:
    """Fixed-point kinematics of series ``source`` as CTE ``name``."""
    speed = ("CASE WHEN speed_ms > 12 THEN 0 ELSE CAST(round(speed_ms * 1000000) AS BIGINT) END"
             if spikes else "CAST(round(speed_ms * 1000000) AS BIGINT)")
    active_col = (",\n    sum(dt_ms) OVER (PARTITION BY session, athlete ORDER BY seq "
                  "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS active_ms") if active else ""
    return f"""
{name}_fx AS (
  SELECT *, CAST(round(t_s * 1000) AS BIGINT) AS t_ms, {speed} AS v_u,
    abs(CAST(round(accel_ms2 * 1000000) AS BIGINT)) AS acc_u
  FROM {source}
),
{name}_dt AS (
  SELECT *, t_ms - lag(t_ms) OVER (PARTITION BY session, athlete ORDER BY seq) AS d_ms FROM {name}_fx
),
{name}_iv AS (
  SELECT *, CAST(CASE WHEN d_ms IS NULL OR d_ms < 0 THEN 0 WHEN d_ms > 100 THEN 100 ELSE d_ms END AS BIGINT) AS dt_ms
  FROM {name}_dt
),
{name} AS (
  SELECT *, v_u * dt_ms AS dist_nm,
    CASE WHEN v_u IS NULL THEN NULL WHEN v_u > 5500000 THEN v_u * dt_ms ELSE 0 END AS hs_nm,
    CASE WHEN v_u IS NULL THEN NULL WHEN v_u > 7000000 THEN v_u * dt_ms ELSE 0 END AS sprint_nm{active_col}
  FROM {name}_iv
)"""


def bucket_sql(t_ms: str) -> str:
    """Right-closed minute bucket of a time in ms, as in the minute profile."""
    return (f"CASE WHEN {t_ms} > -1000 AND {t_ms} <= 10799000 "
            f"THEN CAST(ceil(({t_ms} + 1000) / 60000.0) AS INTEGER) END")


def window_sums_cte(source: str, name: str, columns: dict[str, str]) -> str:
    """True sliding-frame sums of 600k rows, k = 1..10, for each (alias -> column)."""
    parts = []
    for k in range(1, 11):
        for alias, col in columns.items():
            parts.append(
                f"CASE WHEN count(*) OVER (PARTITION BY session, athlete ORDER BY seq ROWS BETWEEN {600 * k - 1} "
                f"PRECEDING AND CURRENT ROW) = {600 * k} THEN sum(coalesce({col}, 0)) OVER (PARTITION BY session, "
                f"athlete ORDER BY seq ROWS BETWEEN {600 * k - 1} PRECEDING AND CURRENT ROW) END AS {alias}_{k}")
    return f"""
{name} AS (
  SELECT *,
    max(CASE WHEN v_u IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY session, athlete ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen_null_speed,
    max(CASE WHEN acc_u IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY session, athlete ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen_null_accel,
    {(','+chr(10)+'    ').join(parts)}
  FROM {source}
)"""


def long_peaks_sql(source: str, metrics: dict[str, tuple[str, str, str]]) -> str:
    """Unpivot per-k maxima to one row per series and window_min.

    ``metrics`` maps output column -> (window-sum alias, validity condition, kind), where
    kind is "rate" (sum / k / 1e9, m/min) or "mean" (sum / (600k) / 1e6). The
    condition may use ``{n}`` for the window's row count. Values are unrounded;
    ``fx_`` columns carry the exact maxima for rounding.
    """
    unions = []
    for k in range(1, 11):
        cols = []
        for out, (alias, cond, kind) in metrics.items():
            c = cond.replace("{n}", str(600 * k))
            fx = f"max(CASE WHEN {c} THEN {alias}_{k} END)"
            div = f"{k} * 1000000000.0" if kind == "rate" else f"{600 * k} * 1000000.0"
            cols.append(f"{fx} / ({div}) AS {out}, {fx} AS fx_{out}, "
                        f"CAST({k if kind == 'rate' else 600 * k} AS BIGINT) * "
                        f"{1000000000 if kind == 'rate' else 1000000} AS den_{out}")
        unions.append(f"SELECT session, athlete, {k} AS window_min, {', '.join(cols)} "
                      f"FROM {source} GROUP BY session, athlete")
    return "\nUNION ALL\n".join(unions)


def round_even_sql(fx: str, den: str) -> str:
    """fx / den rounded half to even, exactly, for non-negative integers."""
    q = f"({fx} // {den})"
    r = f"({fx} % {den})"
    return (f"CAST(CASE WHEN {fx} IS NULL THEN NULL WHEN 2 * {r} > {den} OR (2 * {r} = {den} AND {q} % 2 = 1) "
            f"THEN {q} + 1 ELSE {q} END AS DOUBLE)")

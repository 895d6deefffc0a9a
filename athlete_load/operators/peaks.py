"""Peak rolling intensities: the highest trailing 1 to 10 minute rates per series.

A trailing window of n samples ending at row r sums rows r-n+1..r. Spark would
re-aggregate a bounded sliding frame for every row (cost n per row, 33,000
additions per row for the ten default windows), so every window is instead the
difference of a running sum and its ``lag`` by n rows: constant cost per row at
any length. Running sums and lags are taken inside bounded chunks of a series
whose halo holds the longest window (see ``operators.series``); exact integer
fixed point makes the differences exact.

Validity of a window end r follows the classic peak report unless the settings
say otherwise:

* ``warmup="longest"``: r must be at least the longest window's length, for
  every window (so early peaks are not seen); ``"own"``: r >= n.
* ``nulls="propagate"``: a missing speed (for the distance metrics) or a
  missing acceleration (for ``accel``) hides that window end and every later
  one in the series; ``"zero"``: missing values add nothing.
* ``complete_end``: the end row needs both speed and acceleration.
* ``end_bucket``: the end row's clock must fall inside the bucketed span.

Each chunk yields its partial maxima; under ``"propagate"`` only chunks up to
and including the first one holding a missing value contribute. Both steps are
aggregations with a map-side combine, so a long series never lands in one task.

The per-window columns (metrics times window lengths) are written as SQL text,
one parse per column, rather than composed from Column objects: that builds the
same plan with a few dozen calls into the JVM instead of tens of thousands.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from athlete_load.functions.buckets import minute_bucket_ms
from athlete_load.functions.numbers import MICRO, NM_PER_M, round_half_even_ratio_sql
from athlete_load.operators.series import CHUNK, OWN
from athlete_load.settings import DEFAULT, Settings

SERIES = ("session", "athlete")


@dataclass(frozen=True)
class Metric:
    name: str          # public column name
    value: str         # fixed-point per-row column
    missing: str       # the reading whose absence hides later windows
    is_rate: bool      # True: window sum / minutes (m/min); False: window mean over samples
    # True: whatever the settings say, every window that fits counts and missing values add nothing.
    every_window: bool = False

    def scale(self) -> int:
        return NM_PER_M if self.is_rate else MICRO


DISTANCE = Metric("m_per_min", "dist_nm", "v_u", True)
HIGH_SPEED = Metric("hs_m_per_min", "hs_nm", "v_u", True)
SPRINT = Metric("sprint_m_per_min", "sprint_nm", "v_u", True)
ACCEL = Metric("avg_accel", "acc_u", "acc_u", False)
DISTANCE_METRICS = (DISTANCE, HIGH_SPEED, SPRINT)
ALL_METRICS = (DISTANCE, HIGH_SPEED, SPRINT, ACCEL)


def _divisor(metric: Metric, k: int, settings: Settings) -> int:
    """Exact integer that turns a fixed-point window sum into the public value."""
    if metric.is_rate:
        return k * NM_PER_M
    return settings.window_rows(k) * MICRO


def _q(name: str) -> str:
    return f"`{name}`"


def _spec(keys: Sequence[str], order: str, frame: str = "") -> str:
    parts = ", ".join(_q(k) for k in keys)
    return f"(PARTITION BY {parts} ORDER BY {_q(order)}{frame})"


_RUNNING = " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_BEFORE = " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _any(conds: Sequence[str]) -> str:
    return "(" + " OR ".join(conds) + ")"


def peak_windows(kin: DataFrame, settings: Settings = DEFAULT, *,
                 metrics: Sequence[Metric] = ALL_METRICS, keys: Sequence[str] = SERIES,
                 complete_end: bool = True, end_bucket: str | None = None,
                 with_end: bool = False) -> DataFrame:
    """Per series and window length, the largest fixed-point window sum of each metric.

    ``kin`` comes from ``kinematics.kinematic_chunks``. Returns ``keys``,
    ``window_min`` and ``<metric.name>_fx`` (null where the metric has no valid end),
    one row per series and window length with at least one valid end. With
    ``with_end``, also ``<metric.name>_end_seq`` and ``<metric.name>_end_ms``: the
    position and clock (ms) of the row where the best window ends, the earliest
    such row on ties. The maxima are then taken over (sum, earlier end) pairs,
    still partial per chunk and combined per series.
    """
    chunk_keys = [*keys, CHUNK]
    w = _spec(chunk_keys, "seq")
    run = _spec(chunk_keys, "seq", _RUNNING)
    propagate = settings.nulls == "propagate"
    sources = sorted({m.missing for m in metrics})

    base: Column = F.col(OWN)
    if complete_end:
        base = base & F.col("v_u").isNotNull() & F.col("acc_u").isNotNull()
    if end_bucket:
        base = base & minute_bucket_ms(F.col(end_bucket), settings).isNotNull()
    df = kin.select(
        *[_q(k) for k in dict.fromkeys([*keys, "seq", CHUNK, OWN, *sources, *(["t_ms"] if with_end else [])])],
        base.alias("_base"),
        *[F.expr(f"coalesce(sum({_q(m.value)}) OVER {run}, 0L) AS {_q('_c_' + m.name)}") for m in metrics],
        *[F.expr(f"max(CAST({_q(s)} IS NULL AS INT)) OVER {run} AS {_q('_seen_' + s)}") for s in sources],
    )

    ends = []
    for k in settings.windows_min:
        n = settings.window_rows(k)
        first_end = settings.warmup_rows if settings.warmup == "longest" else n
        for m in metrics:
            ok = f"{_q(OWN)} AND seq >= {n}" if m.every_window else f"_base AND seq >= {first_end}"
            if propagate and not m.every_window:
                ok += f" AND {_q('_seen_' + m.missing)} = 0"
            c = _q(f"_c_{m.name}")
            ends.append(F.expr(f"CASE WHEN {ok} THEN {c} - coalesce(lag({c}, {n}) OVER {w}, 0L) END "
                               f"AS {_q(f'_e_{m.name}_{k}')}"))
    ends_df = df.select(
        *[_q(k) for k in chunk_keys], *ends, *(["seq", "t_ms"] if with_end else []),
        *[F.expr(f"CASE WHEN {_q(OWN)} THEN CAST({_q(s)} IS NULL AS INT) END AS {_q('_null_' + s)}")
          for s in sources],
    )
    partial = [f"_p_{m.name}_{k}" for k in settings.windows_min for m in metrics]
    def best(p: str) -> str:
        e = _q("_e_" + p[3:])
        if not with_end:
            return f"max({e})"
        return f"max(CASE WHEN {e} IS NOT NULL THEN named_struct('v', {e}, 's', -seq, 't', t_ms) END)"

    per_chunk = ends_df.groupBy(*chunk_keys).agg(
        *[F.expr(f"{best(p)} AS {_q(p)}") for p in partial],
        *[F.expr(f"max({_q('_null_' + s)}) AS {_q('_has_' + s)}") for s in sources],
    )
    if propagate:
        before = _spec(keys, CHUNK, _BEFORE)
        per_chunk = per_chunk.select(
            *[_q(k) for k in keys],
            *[F.expr(f"CASE WHEN {str(m.every_window).lower()} OR coalesce(max({_q('_has_' + m.missing)}) OVER {before}, 0) = 0 "
                     f"THEN {_q(f'_p_{m.name}_{k}')} END AS {_q(f'_p_{m.name}_{k}')}")
              for k in settings.windows_min for m in metrics])
    per_series = per_chunk.groupBy(*keys).agg(*[F.expr(f"max({_q(p)}) AS {_q(p)}") for p in partial])
    structs = []
    for k in settings.windows_min:
        if with_end:
            fields = ", ".join(
                f"'{m.name}_fx', {_q(f'_p_{m.name}_{k}')}.v, '{m.name}_end_seq', -{_q(f'_p_{m.name}_{k}')}.s, "
                f"'{m.name}_end_ms', {_q(f'_p_{m.name}_{k}')}.t" for m in metrics)
        else:
            fields = ", ".join(f"'{m.name}_fx', {_q(f'_p_{m.name}_{k}')}" for m in metrics)
        structs.append(f"named_struct('window_min', CAST({k} AS INT), {fields})")
    long = per_series.select(*[_q(k) for k in keys], F.expr(f"inline(array({', '.join(structs)}))"))
    return long.filter(F.expr(_any([f"{_q(m.name + '_fx')} IS NOT NULL" for m in metrics])))


def peak_values(peaks: DataFrame, settings: Settings = DEFAULT, *,
                metrics: Sequence[Metric] = ALL_METRICS, keys: Sequence[str] = SERIES,
                extra: Sequence[str] = ()) -> DataFrame:
    """Unrounded public values of ``peak_windows`` output, with ``extra`` columns kept."""
    return peaks.select(*[_q(k) for k in keys], "window_min",
                        *[F.expr(f"{_value(m, settings)} AS {_q(m.name)}") for m in metrics],
                        *[_q(c) for c in extra])


def _by_window(settings: Settings, fn) -> str:
    """SQL CASE over ``window_min`` with ``fn(k)`` for each window length k."""
    branches = " ".join(f"WHEN window_min = {k} THEN {fn(k)}" for k in settings.windows_min)
    return f"CASE {branches} END"


def _value(m: Metric, settings: Settings) -> str:
    fx = _q(f"{m.name}_fx")
    return _by_window(settings, lambda k: f"CAST({fx} AS DOUBLE) / {float(_divisor(m, k, settings))!r}")


def _below_limit(m: Metric, settings: Settings) -> str:
    fx = _q(f"{m.name}_fx")
    return _by_window(settings, lambda k: f"{fx} < {int(round(settings.max_rate * _divisor(m, k, settings)))}L")


def plausible_rounded(peaks: DataFrame, settings: Settings = DEFAULT, *,
                      metrics: Sequence[Metric] = ALL_METRICS, keys: Sequence[str] = SERIES) -> DataFrame:
    """The report form: the plausibility filter on unrounded values, then rounding.

    ``keep="any"`` keeps a row when any non-null metric is below ``max_rate``
    (the classic report's rule); ``"all"`` when every non-null metric is.
    Distance rates are rounded to whole numbers, ties to even, from the exact
    sums; mean accelerations are left unrounded.
    """
    strict = settings.keep == "all"
    tests = [f"coalesce({_below_limit(m, settings)}, {str(strict).lower()})" for m in metrics]
    keep = "(" + (" AND " if strict else " OR ").join(tests) + ")"
    out = []
    for m in metrics:
        if m.is_rate:
            fx = _q(f"{m.name}_fx")
            value = _by_window(settings, lambda k, fx=fx, m=m: round_half_even_ratio_sql(
                fx, _divisor(m, k, settings)))
        else:
            value = _value(m, settings)
        out.append(F.expr(f"{value} AS {_q(m.name)}"))
    return peaks.filter(F.expr(keep)).select(*[_q(k) for k in keys], "window_min", *out)

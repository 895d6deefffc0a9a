"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["unit_samples", "export_lines", "feed_samples", "athletes", "speed_thresholds",
          "sessions", "file_arrivals"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, tables_dir: str, sql: str, key: list[str], rel: float = 1e-9) -> int:
    """Rows must match one to one on ``key``, values within a relative tolerance."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got = [r.asDict() for r in spark_df.collect()]
    assert set(spark_df.columns) >= set(cols), (spark_df.columns, cols)
    exp = [dict(zip(cols, r)) for r in expected]

    def k(r):
        return tuple(str(r[c]) for c in key)

    gi = {k(r): r for r in got}
    ei = {k(r): r for r in exp}
    assert len(gi) == len(got), "duplicate keys in Spark result"
    missing = sorted(set(ei) - set(gi))[:5]
    extra = sorted(set(gi) - set(ei))[:5]
    assert not missing and not extra, f"missing={missing} extra={extra} (got {len(gi)}, want {len(ei)})"
    bad = []
    for kk, e in ei.items():
        g = gi[kk]
        for c in cols:
            if not _close(g[c], e[c], rel=rel):
                bad.append((kk, c, g[c], e[c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
    return len(got)


def _plain(v):
    """Rows, lists and dicts as hashable tuples; NaN as None; dates as text."""
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _plain(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "as_py"):
        v = v.as_py()
    return _norm(v)


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif isinstance(v, (int,)) and not isinstance(v, bool):
            out.append((1, f"{float(v):.6g}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _deep_close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_deep_close(x, y, rel) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and isinstance(b, str) or hasattr(b, "isoformat") and isinstance(a, str):
        return str(a) == str(b)
    if _close(a, b, rel=rel):
        return True
    # DuckDB and Spark may render the same date or decimal differently.
    return str(a) == str(b)


def assert_same_rows(spark_df, tables_dir: str, sql: str, rel: float = 1e-9) -> int:
    """The Spark result and the SQL result hold the same rows, as multisets.

    Columns are matched by name; every column of the SQL result must be in the
    Spark result. Floating values may differ within ``rel``.
    """
    cols, expected = duckdb_rows(tables_dir, sql)
    missing_cols = [c for c in cols if c not in spark_df.columns]
    assert not missing_cols, (missing_cols, spark_df.columns)
    got = [tuple(_plain(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    exp = [tuple(_plain(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row count: got {len(got)}, want {len(exp)}"
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    bad = [(g, e) for g, e in zip(got, exp) if not _deep_close(g, e, rel)]
    assert not bad, f"{len(bad)} of {len(exp)} rows differ, first: {bad[:3]}"
    return len(got)

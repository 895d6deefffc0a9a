"""Series numbering equals a direct sort, for contiguous and gapped blocks alike.

Both must give 1, 2, 3 ... in series order across blocks and files.
"""

from __future__ import annotations

import random

from athlete_load.operators.series import number_series

SCHEMA = "session string, athlete string, file string, line long, v double"


def _rows():
    """Made-up rows for the test: one contiguous file, one file with gaps, one file
    holding two interleaved series, and a series split over two files."""
    rows = [("S1", "A", "f1", line, float(line)) for line in range(1, 24)]
    rows += [("S1", "B", "f2", line, float(line)) for line in range(3, 40, 3)]
    rows += [("S2", "A" if line % 2 else "B", "f3", line, float(line)) for line in range(1, 30)]
    rows += [("S3", "C", "f4", line, float(line)) for line in range(5, 17)]
    rows += [("S3", "C", "f5", line, float(line)) for line in range(1, 9) if line != 4]
    rows += [("S4", "D", "f6", line, 0.0) for line in (-130, -1, 0, 62, 63, 64, 127, 128, 1023, 1024, 5_000_000_000)]
    random.Random(7).shuffle(rows)
    return rows


def _expected(rows):
    series = {}
    for s, a, f, line, _ in rows:
        series.setdefault((s, a), []).append((f, line))
    out = {}
    for key, items in series.items():
        for i, (f, line) in enumerate(sorted(items), start=1):
            out[(*key, f, line)] = i
    return out


def test_numbering_equals_direct_sort(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    want = _expected(rows)
    for block_lines in (4, 10, 64, 100, 1000):
        got = {(r.session, r.athlete, r.file, r.line): r.seq
               for r in number_series(df, ["session", "athlete"], ["file", "line"], block_lines).collect()}
        assert got == want, block_lines

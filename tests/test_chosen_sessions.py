"""The report on chosen sessions holds their rows only, whatever else is chosen."""

from __future__ import annotations

import os

from athlete_load.plans import report


def test_report_on_one_of_several_sessions(spark, tables_root, tmp_path):
    tables = os.path.join(tables_root, "sf0.001")

    def rows(codes, name):
        found = report.chosen_session_report(spark, tables, codes, str(tmp_path / name)).collect()
        return {tuple(r) for r in found}

    codes = sorted({r["session"] for r in spark.read.parquet(f"{tables}/unit_samples.parquet").selectExpr(
        "split(file_name, ' ')[0] AS session").distinct().collect()})[:2]
    one, both = rows([codes[0], codes[0], "no such session"], "one"), rows(codes, "both")
    assert one and {r[1] for r in one} == {codes[0], None}
    assert {r for r in both if r[1] == codes[0]} == {r for r in one if r[1]}
    assert {r[1] for r in both} == {*codes, None}
    for name in ("flagged_minutes", "peaks_total", "peaks_high_speed", "peaks_sprint"):
        assert {r["session"] for r in spark.read.parquet(str(tmp_path / "one" / name)).collect()} <= {codes[0]}
    assert rows([], "none") == set()

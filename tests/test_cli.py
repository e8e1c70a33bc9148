"""The command line, run in-process on the test session."""

from __future__ import annotations

from strataflow.__main__ import main


def test_run_and_lint(spark, small_dir, capsys, tmp_path):
    assert main(["run", "gold_high_water_mark", small_dir, "--show", "1"]) == 0
    assert "latest_date" in capsys.readouterr().out
    out = str(tmp_path / "out")
    assert main(["run", "audit_gold_layer", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 3
    assert main(["lint", small_dir]) == 1
    assert "missing_keys" in capsys.readouterr().out
    assert main(["run", "no_such_job", small_dir]) == 2

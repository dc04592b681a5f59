"""The command line runs a job and a full load."""

from __future__ import annotations

from martlet.__main__ import job_names, main


def test_lists_every_job():
    names = job_names()
    assert "load_mart" in names and "sales_by_year_territory_group" in names
    assert "summarize" in names and "stream_fact_upsert" in names


def test_run_and_load(spark, small_dir, tmp_path, capsys):
    out = str(tmp_path / "result")
    assert main(["run", "sales_by_year_territory_group", small_dir, "--out", out,
                 "--show", "0"]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["load", small_dir, "--out", str(tmp_path / "mart")]) == 0
    assert "mart written to" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "mart" / "fact_sales")).count() > 0

"""The command-line runner lists and runs jobs."""

from tallyflow import cli


def test_every_listed_job_is_callable():
    jobs = cli.available_jobs()
    assert len(jobs) >= 68 and "employee_hire_cohorts" in jobs
    assert all(callable(job) for job in jobs.values())


def test_run_writes_the_result(spark, sf0001, tmp_path, capsys):
    out = str(tmp_path / "top")
    assert cli.main(["run", "daily_top_pages", "--data", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert cli.main(["list"]) == 0
    assert "word_count" in capsys.readouterr().out

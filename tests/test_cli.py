from __future__ import annotations

from spokewise.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"hourly_profile", "spatial_join", "run_batch_job", "ingest_archives"} <= listed
    assert listed == set(available_jobs())


def test_runs_a_job_into_a_new_folder(spark, sf001, tmp_path):
    out = str(tmp_path / "profile")
    assert main(["hourly_profile", sf001, out]) == 0
    assert spark.read.parquet(out).count() > 0

"""The command-line runner."""

from ledgerlens.__main__ import main


def test_run_writes_a_job_result(spark, sf_dir, tmp_path):
    target = str(tmp_path / "anchors")
    assert main(["period_anchors", sf_dir, "--out", target], spark=spark) == 0
    assert spark.read.parquet(target).count() == 1

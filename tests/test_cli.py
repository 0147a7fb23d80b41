"""The command-line runner lists jobs and writes a job's result."""

import tempfile

from pulsewatch.__main__ import jobs, main


def test_run_writes_parquet(spark, data_root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/directory"
    assert main(["run", "machine_directory", "--input", f"{data_root}/sf0.001", "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["machine_name", "first_seen", "last_seen", "beats", "partitions", "hubs"]
    assert written.count() > 0

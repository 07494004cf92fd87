import os
import tempfile

from rowaudit.__main__ import jobs, main
from tests.conftest import data_folder


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"audit_run", "rejection_breakdown", "stream_audit"} <= listed == set(jobs())


def test_runs_a_job_to_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "health")
    assert main(["health_summary", data_folder("sf0.001"), "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert row["Total_Processed"] == row["Total_Clean"] + row["Total_Quarantine"]


def test_explains_a_job(spark, capsys):
    assert main(["top_products", data_folder("sf0.001"), "--explain"]) == 0
    assert "TakeOrderedAndProject" in capsys.readouterr().out

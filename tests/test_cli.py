"""End-to-end CLI tests, from CSV input to reports and alerts."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from haulscope import cli
from haulscope.catalog import JOBS
from tests.comparison import assert_rows_equal
from tests.tables import HEADER, write_tables

LINES = [
    "2024-03-04 08:00:00,Van_1,45.0,1.0,In Transit,Heavy,30,50.0,1,Storm",
    "2024-03-04 08:05:00,Van_1,45.0,1.1,In Transit,Clear,10,60.0,0,None",
    "too,short",
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Run a command in the test Spark session and return stdout; ``~`` expands to ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    (tmp_path / "export.csv").write_text("\n".join([HEADER, *LINES]))
    write_tables(tmp_path, places=[{"plat": 45.0, "plon": 1.0, "town": "Alba"}])

    def run_command(command):
        cli.main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_list_describes_every_job(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(JOBS)


def test_every_job_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in docs_text] == []


def test_compact_prints_replaced_directories(spark, run, tmp_path):
    for batch_id in range(3):
        spark.range(2).write.parquet(f"{tmp_path}/alerts/batch={batch_id}")
    replaced_dirs = [f"{tmp_path}/alerts/batch={batch_id}" for batch_id in range(2)]
    assert run("compact --table ~/alerts").split() == replaced_dirs


def test_refine_then_report(run, tmp_path):
    (tmp_path / "settings.txt").write_text(
        f"--places={tmp_path}/places.parquet\n--radius-km=5"
    )
    run("refine --raw ~/export.csv --out ~/refined @~/settings.txt")
    report = " ".join(run("report --results ~/refined").split())
    for row in (
        "Van_1 | 55.0 | 1",
        "Storm | 1",
        "Alba | 30.0 | 1",
        "Location not found | 10.0 | 2",
    ):
        assert row in report


def test_replay_then_monitor(run, tmp_path, caplog):
    run("replay --raw ~/export.csv --out ~")
    stdout = run(
        "run stream_monitor_job --topic-folder ~/topic --out ~/monitor --set echo=5"
    )
    for line in (
        "CRITICAL ALERT: Asset Van_1",
        "INFO: Asset Van_1",
        "Asset=Van_1 | AvgWait=20.0",
    ):
        assert line in stdout and line in caplog.text
    assert "alerts: batch 0 read" in caplog.text
    assert (tmp_path / "export.csv").exists()


def test_handles_export_with_extra_missing_and_reordered_columns(run, spark, tmp_path):
    (tmp_path / "wide.csv").write_text(
        "Asset_ID,Pallets (kg.),Traffic_Status,Longitude,Latitude,Waiting_Time,Shipment_Status\n"
        "Van_1,820,Heavy,1.0,45.0,30,In Transit\n"
    )
    run("refine --raw ~/wide.csv --out ~/refined --places ~/places.parquet")
    report = " ".join(run("report --results ~/refined").split())
    assert "Van_1 | null | 0" in report and "Alba | 30.0 | 1" in report

    run("replay --raw ~/wide.csv --out ~")
    assert (
        '"Pallets (kg.)":"820"'
        in spark.read.parquet(f"{tmp_path}/topic").first().payload
    )
    assert "CRITICAL ALERT" in run("run traffic_alerts_stream --topic-folder ~/topic")


def test_ingest_and_validate(run, spark, tmp_path):
    run("ingest --raw ~/export.csv --out ~/loaded")
    assert spark.read.parquet(f"{tmp_path}/loaded/readings").count() == 3
    assert "export.csv" in run("validate --raw ~/export.csv --out ~/checked")
    quarantine_df = spark.read.parquet(f"{tmp_path}/checked/quarantine")
    assert_rows_equal(quarantine_df, [("export.csv", 4, "too,short", "short_row")])


def test_job_settings_are_forwarded_or_rejected(run, spark, tmp_path):
    run("run traffic_alerts_from_latest --data ~ --set start_at=now --save ~/saved")
    assert spark.read.parquet(f"{tmp_path}/saved").isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        run("run delay_cube --data ~ --save ~")
    with pytest.raises(SystemExit, match="no setting split"):
        run("run delay_cube --data ~ --set split=2024-03-01")

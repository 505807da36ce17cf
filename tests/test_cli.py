import dataclasses
import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from logkiln import cli, schemas
from logkiln.cli.reports import REPORTS
from logkiln.runtime import create_small_df
from logkiln.settings import PASSWORD_ENV_VAR, Settings
from logkiln.streaming import monitors
from tests.support import (
    march_ts,
    audit_steps,
    make_log_line,
    march,
    collect_paths,
    make_request,
    make_requests_df,
    store_requests,
    write_log,
)

# Synthetic test data.
MALFORMED_LINE = "this is no log line"


@pytest.fixture
def run(spark, warehouse, log_dir, tmp_path):
    """Provide a function that runs the CLI against the test warehouse and returns the exit code."""
    write_log(
        log_dir,
        "access.log-20260308",
        [make_log_line(march_ts(8), "/"), make_log_line(march_ts(8, 12, 1), "/a")],
    )
    write_log(
        log_dir,
        "access.log-20260309.gz",
        [make_log_line(march_ts(9), "/b", 500), MALFORMED_LINE],
    )
    settings_items = dataclasses.asdict(warehouse.settings).items()
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        "".join(
            f"{key} = {json.dumps(value)}\n" for key, value in settings_items if value
        )
    )
    return lambda *args: cli.main(
        ["--settings", str(settings_path), *map(str, args)], spark
    )


def test_exit_code_reports_whether_all_dates_succeeded(run, warehouse, caplog):
    assert run("run", "2026-03-08") == 0
    assert run("run", "2026-03-07") == 1
    assert "No log file for 2026-03-07" in caplog.text
    assert run("catch-up") == 1
    assert collect_paths(warehouse.stored_requests()) == ["/", "/a"]


def test_pipeline_steps_can_run_individually(run, warehouse, capsys):
    assert run("stage", "--first", "2026-03-09") == 1
    steps = ["stage --last 2026-03-08", "archive --verify", "load", "marts", "clean-up"]
    assert [run(*step.split()) for step in steps] == [0] * len(steps)

    successful_steps = [
        (8, step, "success") for step in ("parse", "gcs", "mysql", "dbt")
    ]
    assert audit_steps(warehouse) == [(9, "dq", "failed"), *successful_steps]
    assert collect_paths(warehouse.stored_requests()) == ["/", "/a"]
    assert warehouse.staged_dates() == [march(9)]

    assert run("quarantine") == 0
    assert MALFORMED_LINE in capsys.readouterr().out


def test_all_reports_run_against_warehouse(run, spark, tmp_path):
    run("catch-up")
    for name in REPORTS:
        assert (
            run("--output", tmp_path / name, "report", name, "--first", "2026-03-08")
            == 0
        )
    transitions_df = spark.read.parquet(str(tmp_path / "transitions"))
    assert transitions_df.collect() == [("/", "/a", 1, 1, 1.0)]

    label = {"remote_ip": "10.0.0.1", "is_bot": True, "labelled_on": march(1)}
    create_small_df(spark, [label], schemas.LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels")
    )
    assert (
        run("bots", tmp_path / "labels", "2026-03-13")
        == run("forecast", "2026-03-09")
        == 0
    )


def test_imports_history_then_deletes_and_expires_days(run, spark, warehouse, tmp_path):
    history = [make_request(f"{day}", march_ts(day)) for day in (1, 2, 3)]
    make_requests_df(spark, history).write.parquet(str(tmp_path / "history"))
    assert run("import", tmp_path / "history") == 0
    assert (
        run("delete-day", "2026-03-02")
        == run("expire", 1, "--today", "2026-03-03")
        == 0
    )
    assert collect_paths(warehouse.stored_requests()) == ["/3"]


def test_sql_binds_typed_parameters_and_rejects_unbound_ones(
    run, spark, warehouse, tmp_path
):
    store_requests(
        warehouse,
        [
            make_request("it's", march_ts(8)),
            make_request("it's", march_ts(9)),
            make_request("other", march_ts(8)),
        ],
    )
    query = "SELECT count(*) AS n FROM stg_access_log WHERE event_date = :day AND path = :path"
    param_args = ["--param", "day=2026-03-08", "--param", "path=/it's"]
    assert run("--output", tmp_path / "answer", "sql", query, *param_args) == 0
    assert spark.read.parquet(str(tmp_path / "answer")).collect() == [(1,)]
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        run("sql", query, *param_args[:2])
    assert spark.catalog.currentDatabase() == "default"


def test_stream_processes_available_data_and_stops(run, warehouse):
    assert run("stream", "parse-loss", "--files-per-batch", 1) == 0
    parse_loss_df = (
        warehouse.table(monitors.PARSE_LOSS).read().select("log_date", "passed")
    )
    assert sorted(parse_loss_df.collect()) == [(march(8), True), (march(9), False)]
    with pytest.raises(SystemExit, match="needs --source"):
        run("stream", "alerts")


def test_example_settings_are_valid():
    example = Settings.from_file(Path(__file__).parent.parent / "logkiln.example.toml")
    assert example.max_loss_pct == Settings().max_loss_pct


def test_password_is_read_from_environment_and_hidden_from_repr(tmp_path, monkeypatch):
    # Dummy password used only in this test.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "not-a-real-password")
    (tmp_path / "settings.toml").write_text(
        '[jdbc]\nurl = "jdbc:mysql://db.example/logs"'
    )
    settings = Settings.from_file(tmp_path / "settings.toml")
    assert settings.jdbc.password == "not-a-real-password"
    assert "not-a-real-password" not in repr(settings)

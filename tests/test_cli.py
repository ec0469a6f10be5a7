"""Tests for the CLI and its settings file. The password and the malformed line are synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import at, make_df, notification, request, rows_of
from topupwatch import cli
from topupwatch.jobs.ingest import read_quarantined_lines
from topupwatch.settings import Settings
from topupwatch.sinks import tables
from topupwatch.sinks.jdbc import MYSQL
from topupwatch.streaming.landing import get_landed_messages_table

EXAMPLE = Path(__file__).parents[1] / "settings.example.toml"


@pytest.fixture
def settings(tmp_path, feed, province_file):
    entries = {
        "province_file": province_file,
        "work_folder": tmp_path,
        "captured_messages": feed.folder,
    }
    path = tmp_path / "settings.toml"
    path.write_text("".join(f'{name} = "{value}"\n' for name, value in entries.items()))
    return str(path)


@pytest.fixture
def logs(tmp_path):
    (tmp_path / "logs").mkdir()
    lines = [
        *map(json.dumps, [request(), notification(), notification(at(days=-9))]),
        "{cut off",
    ]
    (tmp_path / "logs" / "a.log").write_text("\n".join(lines))
    return str(tmp_path / "logs")


def test_example_settings_load_without_exposing_password(spark, monkeypatch):
    monkeypatch.delenv("TOPUP_DB_PASSWORD", raising=False)
    with pytest.raises(ValueError, match="TOPUP_DB_PASSWORD"):
        Settings.load(EXAMPLE)
    monkeypatch.setenv("TOPUP_DB_PASSWORD", "made-up")
    example = Settings.load(EXAMPLE)
    database = example.report_store(spark)
    assert (database.dialect, database.properties["password"]) == (MYSQL, "made-up")
    assert "made-up" not in f"{example} {database}"
    source = replace(
        example.source(), find_partitions=lambda _: {"topup": 8, "topup-east": 4}
    )
    assert source.reader_options(None, None)["maxOffsetsPerTrigger"] == str(12 * 1200)


def test_unknown_setting_raises_error(settings):
    Path(settings).write_text(Path(settings).read_text() + 'grup = "x"')
    with pytest.raises(ValueError, match="grup"):
        Settings.load(settings)


def test_lists_and_runs_queries(spark, sample_tables, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.get_named_queries())
    cli.main(
        ["query", "top_provinces", sample_tables, "--output", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10


@pytest.mark.parametrize(
    "job", [name for name in vars(cli.StreamJobs) if not name.startswith("_")]
)
def test_streaming_job_commits_batch_in_catch_up_mode(
    settings, feed, logs, tmp_path, job
):
    model_path = str(tmp_path / "model")
    if job == "request_scores":
        cli.main(["train", logs, model_path])
    feed.add(request(), notification())
    cli.main(
        ["stream", settings, job, "--catch-up", "--logs", logs, "--model", model_path]
    )
    assert (tmp_path / "checkpoints" / job / "query" / "commits" / "0").exists()


def test_stop_file_terminates_streaming_job(spark, settings, tmp_path):
    (tmp_path / "checkpoints" / "landing").mkdir(parents=True)
    (tmp_path / "checkpoints" / "landing" / cli.STOP_FILE).touch()
    cli.main(["stream", settings, "landing"])
    assert spark.streams.active == []


def test_batch_commands_write_their_tables(settings, logs, store, capsys):
    for command in ("request-reports", "decode", "screen"):
        cli.main([command, settings, logs])
    cli.main(["compact", settings, tables.TYPED_LINES.name])
    cli.main(["superseded", settings])
    assert [
        tables.TYPED_LINES.name in path for path in capsys.readouterr().out.splitlines()
    ] == [True, True]
    assert rows_of(store.table(tables.REQUEST_FAILURES).read()) == [("Alpha", 0, "0.0")]
    assert (
        store.table(tables.TYPED_LINES).read().select("line_id").distinct().count() == 4
    )
    assert rows_of(read_quarantined_lines(store).select("line_text")) == [("{cut off",)]


def test_backfill_preserves_days_outside_date_range(spark, settings, logs, store):
    existing_row = ("2024022112", 500, 9.0)
    store.table(tables.HOURLY_RECHARGE).replace(
        make_df(spark, [existing_row], tables.HOURLY_RECHARGE.columns)
    )
    cli.main(["backfill", settings, logs, "2024-03-01", "2024-03-01"])
    assert rows_of(store.table(tables.HOURLY_RECHARGE).read()) == [
        existing_row,
        ("2024030112", 1, 1000.0),
    ]


def test_decode_and_screen_preserve_output_from_other_folders(
    settings, logs, store, tmp_path
):
    (tmp_path / "next day").mkdir()
    (tmp_path / "next day" / "a.log").write_text("{cut off too")
    for folder in (logs, str(tmp_path / "next day"), f"{logs}/"):
        for command in ("decode", "screen"):
            cli.main([command, settings, folder])
    assert store.table(tables.TYPED_LINES).read().count() == 5
    assert rows_of(read_quarantined_lines(store).select("line_text")) == [
        ("{cut off",),
        ("{cut off too",),
    ]


def test_batch_leaders_match_existing_jdbc_table_schema(spark, settings, feed):
    Path(settings).write_text(
        Path(settings).read_text() + 'reports = "jdbc:derby:memory:leaders;create=true"'
    )
    table = Settings.load(settings).report_store(spark).table(tables.TOP_PROVINCES)
    table.replace(make_df(spark, [("Beta", "0.5", 2)], tables.TOP_PROVINCES.columns))
    feed.add(notification())
    cli.main(["stream", settings, "batch_leaders", "--catch-up"])
    assert rows_of(table.read()) == [("Alpha", "1.0", 1), ("Beta", "0.5", 2)]


def test_maintenance_commands_run_their_jobs(
    spark, settings, feed, logs, store, tmp_path
):
    feed.add(*[feed.message(notification(), at(days=days)) for days in (0, 2)])
    cli.main(["load", settings, logs, "7"])
    cli.main(["replay-quarantine", settings])
    cli.main(["backlog", settings, str(feed.folder), "march"])
    for job in ("monitor", "landing"):
        cli.main(["stream", settings, job, "--catch-up"])
    cli.main(["expire", settings, "--days", "1"])
    assert rows_of(store.table(tables.LOAD_LEDGER).read()) == [("a.log", 7, 4)]
    assert rows_of(store.table(tables.BATCH_LOG).read()) == [
        (1, "topup", 0, 0, 2, 2, 0, 2, 2000.0)
    ]
    assert rows_of(
        get_landed_messages_table(spark, str(tmp_path / "landed"))
        .read()
        .select("offset_no")
    ) == [(1,)]

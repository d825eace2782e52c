"""Tests for the CLI and its settings file."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from reportdock import __main__ as command_line
from reportdock import Settings
from reportdock.jobs import JOBS
from tests.samples import UNIVERSE, staged
from tests.tables import values


def test_cli_runs_job_with_settings_file(spark, workspace, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    work = workspace(
        research_staging=[staged(1), staged(2, contributor="B")], **UNIVERSE
    )
    settings_path = tmp_path / "settings.json"
    output_dir = str(tmp_path / "output")
    overrides = {"backfill_from": "2024-03-01", "backfill_excluded_brokers": ["B"]}
    settings_path.write_text(json.dumps(overrides))
    path_args = [
        "--source",
        work.source,
        "--workspace",
        work.folder,
        "--output",
        output_dir,
    ]
    command_line.main(["missing_backlog", *path_args, "--settings", str(settings_path)])
    assert values(spark.read.parquet(output_dir), "versionid") == [1]


def test_cli_date_window_defaults_to_current_date(
    spark, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    today_row = staged(2, date_published=datetime.now(UTC).date())
    source_dir = workspace(research_staging=[staged(1), today_row]).source
    output_dir = str(tmp_path / "output")
    command_line.main(["date_window", "--source", source_dir, "--output", output_dir])
    assert values(spark.read.parquet(output_dir), "versionid") == [2]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"- `{name}`: " not in readme] == []


@pytest.mark.parametrize("name", ["workspce", "backfill_excluded_brokers"])
def test_settings_reject_unknown_key_or_string_for_list_field(name):
    with pytest.raises(TypeError, match=name):
        Settings.from_json(json.dumps({name: "x"}))

"""Tests for the corpus operators' command-line interface."""

import pyarrow.parquet as pq
import pytest

from reportdock.llm import __main__ as command_line
from tests.llm.corpus import make_document_rows, write_corpus


def test_writes_output_and_refuses_to_overwrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    source = write_corpus(
        tmp_path, documents=make_document_rows(["Released under the MIT License."])
    )
    arguments = [
        "license_findings",
        "--source",
        source,
        "--output",
        str(tmp_path / "found"),
    ]
    command_line.main(arguments)
    assert pq.read_table(tmp_path / "found")["labels"].to_pylist() == ["mit"]
    with pytest.raises(Exception, match="already exists"):
        command_line.main(arguments)


def test_help_describes_operators(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert "The article of every page" in capsys.readouterr().out

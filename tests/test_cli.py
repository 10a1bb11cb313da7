"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from starfold import cli
from starfold.sources.store import Store
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--tables" in capsys.readouterr().out


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^### (\w+)", jobs_doc, re.M) == [
        job.__name__ for job in cli.JOBS.values()
    ]


def test_options_are_passed_to_job(spark, hostile_tables, store, tmp_path):
    output = str(tmp_path / "result")
    path_args = ["--tables", hostile_tables, "--store", store, "--output", output]
    cli.main(["recommend-top-movies", *path_args, "--user-ids", "3", "5", "--k", "2"])
    recommendations = collect_sorted_rows(spark.read.parquet(output))
    assert [row[0] for row in recommendations] == [3, 3, 5, 5]
    assert (
        collect_sorted_rows(Store(spark, None, store).read("recommendations"))
        == recommendations
    )


def test_streaming_job_reads_from_source_option(hostile_tables, empty_tables, capsys):
    source = f"{hostile_tables}/feedback_*.parquet"
    cli.main(["stream-daily-feedback", "--tables", empty_tables, "--source", source])
    assert "2025-03-09" in capsys.readouterr().out

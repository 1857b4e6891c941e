"""Test the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from shopsignal import cli
from shopsignal.plans import statistics_sql
from tests.compare import assert_matches_sql


def parse_cli_args(command_line):
    return vars(cli.build_parser().parse_args(command_line.split()))


def test_option_group_preserves_per_job_defaults():
    assert parse_cli_args("factor-recommendations tables")["regularization"] == 0.5
    assert parse_cli_args("als-pair-scores tables")["regularization"] == 0.01


def test_rejects_invalid_choice():
    with pytest.raises(SystemExit):
        parse_cli_args("backtest-stored-pairs datasets --classifier guesswork")


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name, job in cli.discover_jobs().items()
        if f"- `{job.__name__}`: " not in readme
    ] == []


def test_run_job_saves_and_prints_result(spark, awkward_source, tmp_path, capsys):
    cli.run_job(
        spark,
        **parse_cli_args(f"entity-counts {awkward_source} --save {tmp_path}/counts"),
    )
    assert "log_users" in capsys.readouterr().out
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/counts"),
        awkward_source,
        statistics_sql.ENTITY_COUNTS,
    )

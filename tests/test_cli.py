"""Tests for the command-line interface."""

import pytest

from celldrift import cli
from celldrift.rules import AlarmRule, RestRules
from tests.compare import collect_sorted
from tests.rows import make_cell_history, write_tables


@pytest.fixture(scope="module")
def parser():
    return cli.build_parser()


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_job_uses_its_defaults_when_no_options_are_given(parser, name):
    job = cli.discover_jobs()[name]
    job_kwargs = cli.build_job_kwargs(job, parser.parse_args([name, "data"]))
    assert tuple(job_kwargs.values()) == (job.__defaults__ or ())


def test_options_populate_job_parameters_and_rules(parser):
    command = "pack_voltage_alarm data --load-days 20250701 20250702 --min-cells 30 --min-share .8"
    args = parser.parse_args(command.split())
    assert cli.build_job_kwargs(cli.discover_jobs()[args.job], args) == {
        "output_dir": None,
        "load_days": ["20250701", "20250702"],
        "rules": RestRules(min_cells=30),
        "alarm_rule": AlarmRule(min_share=0.8),
    }


def test_save_option_writes_result_as_parquet(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    data_dir = write_tables(tmp_path, soc_history=make_cell_history("A", [7.0]))
    cli.main(
        ["--save", f"{data_dir}/result", "bad_cells", data_dir, "--warn-days", "1"]
    )
    assert collect_sorted(spark.read.parquet(f"{data_dir}/result"), "vin", "peak") == [
        ("A", 7.0)
    ]

"""Tests that the CLI exposes every job and forwards its options."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from carrel import cli
from carrel.jobs import JOBS
from tests.helpers import write_tables


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_write_job_requires_output_dir():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["load_lending_tables", "in"])


def test_job_runs_with_given_directories_and_date(spark, tmp_path, capsys):
    loan = (1, 1, 1, None, date(2030, 1, 1), date(2030, 1, 9))
    input_dir = write_tables(tmp_path / "in", loans=[loan])
    output_dir = str(tmp_path / "out")
    cli.main(
        [
            "assess_fines",
            input_dir,
            output_dir,
            "--today",
            "2030-01-10",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert pq.read_table(tmp_path / "result")["issued_on"].to_pylist() == [
        date(2030, 1, 10)
    ]

    cli.main(["locate", output_dir])
    assert f"{output_dir}/fines/" in capsys.readouterr().out
    cli.main(["frequent_borrowers", input_dir, "--min-loans", "1"])
    assert "loans_count" in capsys.readouterr().out

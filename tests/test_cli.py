"""Test the command-line interface."""

from datetime import date

import pytest

from shiftbook.catalog import get_entry_points
from shiftbook.cli import main
from tests.builders import punch, build_master_tables


def test_help_lists_every_job_and_report(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_entry_points())


def test_prints_report_to_stdout(spark, tables, capsys):
    main(
        [
            "roster_gaps",
            tables(**build_master_tables("A")),
            "--start",
            "2024-03-01",
            "--end",
            "2024-03-04",
        ]
    )
    assert "2024-03-01|2024-03-03" in capsys.readouterr().out

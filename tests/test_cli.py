"""Tests for the command-line interface."""

import subprocess
import sys
from pathlib import Path

import pytest

import cartlens
from cartlens.cli import COMMANDS, main
from cartlens.sources.data_folder import table_paths
from tests.support import read_text_lines


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "usage: cartlens" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["top-items-from-lines", "only-input"],
        ["top-items", "in", "out", "--k", "many"],
        ["buyer-share", "height", "log", "profiles"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    root = Path(cartlens.__file__).parent.parent
    command = [sys.executable, "-m", "cartlens", *arguments]
    result = subprocess.run(
        command, cwd=root, capture_output=True, text=True, timeout=120
    )
    assert result.returncode == 2 and "usage: cartlens" in result.stderr


@pytest.mark.usefixtures("spark")
def test_job_applies_options_and_does_not_overwrite_output(
    awkward_dir, tmp_path, capsys
):
    inputs = table_paths(awkward_dir, "user_log", "user_info")
    arguments = [
        "top-young-merchants",
        *inputs,
        str(tmp_path),
        "--day",
        "0701",
        "--k",
        "3",
    ]
    assert main(arguments) == 0
    assert (
        len(read_text_lines(tmp_path)) == 3 and "seller_id" in capsys.readouterr().out
    )
    assert main(arguments) == 1
    assert "already exists" in capsys.readouterr().err


def test_runs_plan_by_name(spark, awkward_dir, tmp_path, capsys):
    assert (
        main(["plan", "log_quality_report", awkward_dir, "--output", str(tmp_path)])
        == 0
    )
    assert spark.read.parquet(str(tmp_path)).count() == 11
    assert main(["plan", "no_such_plan", awkward_dir]) == 1
    assert "log_quality_report" in capsys.readouterr().err

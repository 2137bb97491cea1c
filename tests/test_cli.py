"""Tests for the command-line interface."""

import pytest

from creditloom import cli
from tests.comparing import assert_tables_equal, run_sql_definition

pytestmark = pytest.mark.usefixtures("spark")


def test_job_prints_and_saves_result(spark, small_dir, output, capsys):
    assert (
        cli.main(
            ["riskiest-cohorts", small_dir, "--count", "3", "--save-in", output.root]
        )
        == 0
    )
    assert "avg_risk_probability" in capsys.readouterr().out
    saved_df = spark.read.parquet(output.path("riskiest_cohorts"))
    assert_tables_equal(
        saved_df,
        run_sql_definition("riskiest_cohorts", small_dir).slice(0, 3),
        ordered=True,
    )


def test_sql_statement_accepts_bind_parameters(small_dir, capsys):
    statement = "SELECT DISTINCT location FROM dim_borrower_profiles WHERE location = ?"
    options = ["--statement", statement, "--parameters", "Suburban"]
    assert cli.main(["parameterised-warehouse-query", small_dir, *options]) == 0
    assert "|Suburban|" in capsys.readouterr().out


def test_missing_input_prints_error_and_returns_nonzero_exit_code(tmp_path, capsys):
    assert cli.main(["run-feature-stage", str(tmp_path / "signals.csv")]) == 1
    assert "signals is absent" in capsys.readouterr().err


@pytest.mark.parametrize("arguments", [["--help"], ["signals-to-warehouse", "--help"]])
def test_help_describes_jobs(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(arguments)
    assert "Run every stage" in capsys.readouterr().out


def test_combine_deliveries_accepts_named_paths(small_dir, capsys):
    assert (
        cli.main(["combine-deliveries", f"north={small_dir}/borrower_signals.parquet"])
        == 0
    )
    assert "north|" in capsys.readouterr().out

"""Tests for drift reporting across many measures."""

import re
from unittest.mock import Mock

import pytest

from creditloom.operators import quantiles
from creditloom.operators.drift import stability_report
from tests.comparing import assert_rows_equal

# The JVM does not JIT-compile methods larger than this many bytes, however often they run.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def planned_at_once(spark):
    original_aqe_setting = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", original_aqe_setting)


def test_quantile_and_binning_codegen_stays_under_jit_limit_with_many_measures(
    spark, planned_at_once, monkeypatch, capsys
):
    running_totals_spy = Mock(wraps=quantiles.with_running_totals)
    monkeypatch.setattr(quantiles, "with_running_totals", running_totals_spy)
    measures = [f"x{i}" for i in range(14)]
    measure_exprs = (f"nullif(id, 0) * {i + 1}D AS x{i}" for i in range(14))
    baseline_df = spark.range(101).selectExpr(
        "if(id < 0, null, 'a') AS kind", *measure_exprs
    )
    current_df = baseline_df.selectExpr("1 AS month", "*")
    report_df = stability_report(
        baseline_df, current_df, measures, group="kind", period="month"
    )

    for df in (running_totals_spy.call_args.args[0], report_df):
        df.explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    assert max(method_sizes) < JIT_METHOD_SIZE_LIMIT, method_sizes
    means = {name: 50.5 * factor for factor, name in enumerate(measures, start=1)}
    assert_rows_equal(
        report_df,
        [(1, "a", name, 101, 101, mean, mean, 0) for name, mean in means.items()],
    )

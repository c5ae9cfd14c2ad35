"""Physical plans: the store reaches each statistic through one shuffle of
the full data, keyed on the cell, and no Python runs on executors.

The other exchanges in these plans aggregate small configuration tables
(limits, rules, the file choice per variable-month)."""

import os
import re

import pytest

from seastate.plans import reports

ONE_CELL_SHUFFLE = [
    "combine_criteria",
    "monthly_climatology",
    "year_month_means",
    "extreme_climatology",
    "weather_windows",
    "window_flags",
    "workable_run_lengths",
    "waiting_on_weather",
    "season_window_calendar",
    "exceedance_episodes",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(spark, name, data_dir):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return getattr(reports, name)(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def _cell_exchanges(plan):
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    return [k for k in keys if re.search(r"\bcell_id#", k)]


@pytest.mark.parametrize("name", ONE_CELL_SHUFFLE)
def test_one_full_data_shuffle(spark, data_root, name):
    plan = _plan(spark, name, os.path.join(data_root, "odd"))
    assert len(_cell_exchanges(plan)) == 1, plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_ice_seasons_collapse_repeats_before_the_series_shuffle(spark, data_root):
    plan = _plan(spark, "ice_season_length", os.path.join(data_root, "odd"))
    assert len(_cell_exchanges(plan)) == 2
    assert not any(node in plan for node in PYTHON_NODES)


def test_delivered_scan_prunes_columns_and_pushes_the_period(spark, data_root):
    plan = _plan(spark, "monthly_climatology", os.path.join(data_root, "odd"))
    scans = [line for line in plan.splitlines() if "exceed_delivery" in line and "FileScan" in line]
    assert scans
    for line in scans:
        assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,1990-01-01T00:00)" in line


@pytest.mark.parametrize("name", ["stack_sources", "compare_sources"])
def test_mean_and_quantiles_of_a_source_share_one_summary(spark, data_root, name):
    plan = _plan(spark, name, os.path.join(data_root, "odd"))
    scans = [line for line in plan.splitlines() if "exceed_delivery" in line and "FileScan" in line]
    # The store's rows and, from two columns, the choice among its files.
    assert len(scans) == 2, plan

"""How rows are spread over tasks: by their number, not by their compressed size."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seastate.operators import delivery, quality, rules, suitability
from seastate.sources import gridfiles, tables

DELIVERY = "cell_id long, lat double, lon double, variable string, threshold float, time timestamp_ntz, exceed_count float, source_file string"
SAMPLES = ("variable string, cell_id long, lat double, lon double, ts timestamp_ntz, value float, valid_time timestamp_ntz, "
           "source_file string, received_at timestamp_ntz")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def calm_days(spark):
    """Equal counts of 40 cells, which compress to almost nothing."""
    rows = [(c, 54.0, float(c), "10ws", 18.0, dt.datetime(1995, m, d), 0.0, f"/s/{m}.nc") for c in range(40) for m in (1, 2) for d in (1, 2, 3)]
    return spark.createDataFrame(rows, DELIVERY)


@pytest.fixture()
def wind(spark):
    rows = [("10ws", c, 54.0, 5.0, dt.datetime(1995, 1, 1, h), 9.0, None, "f", dt.datetime(1995, 2, 1)) for c in range(40) for h in range(6)]
    return spark.createDataFrame(rows, SAMPLES)


def test_combination_days_are_spread_by_rows(spark, calm_days, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    calm = rules.normalize_rules(spark.createDataFrame([("c", "10ws", "18", None)], "combination string, variable string, limit string, allowed_hours int"))
    days = suitability.combine_criteria(delivery.load_delivery(calm_days, rules.limits_table(spark, [("10ws", "18")])), calm)
    assert days.rdd.getNumPartitions() == 24
    assert days.count() == 240


def test_file_choice_sorts_no_repeated_names(calm_days):
    chosen = delivery.first_files(calm_days.withColumns({"year": F.year("time"), "month": F.month("time")}))
    assert "HashAggregate(keys=[variable" in plan(chosen)
    assert sorted(r.source_file for r in chosen.collect()) == ["/s/1.nc", "/s/2.nc"]


def test_samples_are_spread_by_rows(wind, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    assert quality.latest_delivery_samples(wind).rdd.getNumPartitions() == 24


def test_sample_summary_moves_rows_once(wind):
    assert plan(quality.sample_key_summary(wind)).count("Exchange hashpartitioning") == 1


def test_array_files_are_read_by_several_tasks(spark, calm_days, scratch_dir):
    files = calm_days.withColumn("source_file", F.concat("source_file", F.dayofmonth("time").cast("string")))
    assert gridfiles.write_delivery_files(files, f"{scratch_dir}/files").count() == 6
    read = gridfiles.read_delivery_files(spark, f"{scratch_dir}/files")
    assert read.rdd.getNumPartitions() == 2
    assert read.count() == 240

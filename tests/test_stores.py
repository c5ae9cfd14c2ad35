"""Stores and jobs: file choice, missing months, rewrites, upserts and grid files."""

import datetime as dt
import glob
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from seastate.operators import delivery, rules
from seastate.plans import jobs
from seastate.sources import gridfiles
from seastate.sources.tables import read_table

DELIVERY = "cell_id long, lat double, lon double, variable string, threshold float, time timestamp_ntz, exceed_count float, source_file string"


def month_rows(year, month, name, count=0.0):
    d = dt.date(year, month, 1)
    rows = []
    while d.month == month:
        for thr in (10.0, 18.0, 21.0):
            rows.append((1, 54.0, 5.0, "10ws", thr, dt.datetime(d.year, d.month, d.day), count, name))
        d += dt.timedelta(days=1)
    return rows


@pytest.fixture()
def two_years(spark):
    rows = []
    for year in (1991, 1992):
        for month in range(1, 13):
            if (year, month) == (1991, 3):
                continue
            rows += month_rows(year, month, f"/store/{year}_{month:02d}_10ws.nc")
    rows += month_rows(1991, 4, "/store/1991_04_10ws_copy.nc", count=5.0)
    return spark.createDataFrame(rows, DELIVERY)


def test_missing_months_and_first_file(spark, two_years):
    missing = delivery.missing_months(spark, two_years, ["10ws"], 1991, 1992).collect()
    assert [(r.variable, r.year, r.month) for r in missing] == [("10ws", 1991, 3)]
    ff = delivery.first_file_per_month(two_years).where("year = 1991 AND month = 4").collect()
    chosen = {r.source_file: r.chosen for r in ff}
    assert chosen == {"/store/1991_04_10ws.nc": True, "/store/1991_04_10ws_copy.nc": False}
    lim = rules.limits_table(spark, [("10ws", "10"), ("10ws", "18"), ("10ws", "21")])
    loaded = delivery.load_delivery(two_years, lim, 1991, 1992)
    per = {r.criterion: r.n for r in loaded.groupBy("criterion").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per == {"10ws_exceed10": 700, "10ws_exceed18": 700, "10ws_exceed21": 700}
    assert loaded.where("exceed_count <> 0").count() == 0
    dates = {r.date for r in loaded.select("date").distinct().collect()}
    assert dt.date(1992, 2, 29) in dates and dt.date(1992, 12, 31) in dates


def _hourly(spark, months, value):
    """Two days of wind in each month of 2001."""
    rows = [("10ws", 1, 54.0, 5.0, dt.datetime(2001, m, d, h), value) for m in months for d in (1, 2) for h in range(24)]
    return spark.createDataFrame(rows, "variable string, cell_id long, lat double, lon double, ts timestamp_ntz, value float")


def test_grid_files_round_trip(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    lim = rules.limits_table(spark)
    loaded = delivery.load_delivery(read_table(spark, data_dir, "exceed_delivery"), lim).where(F.year("date") == 1995)
    manifest, written = gridfiles.export_grid_files(loaded, scratch_dir)
    cols = ["variable", "threshold", "cell_id", "lat", "lon", "date", "exceed_count"]
    orig = loaded.select(*cols)
    for part_bytes in (gridfiles.PART_BYTES, 1000):  # whole files, then many parts of each
        back = gridfiles.ingest_grid_files(spark, scratch_dir, part_bytes=part_bytes)
        assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0
    m = manifest.where("variable = '10ws' AND month = 1").first()
    assert m.file_name == "1995_01_01_to_1995_01_31_10ws_timestep_60_daily_thresh_exceed"
    # One file for each variable and month.
    files = {os.path.basename(f) for f in glob.glob(os.path.join(scratch_dir, "*"))}
    assert files == {f"{r.file_name}.npz" for r in manifest.collect()} and len(files) == written.count() == manifest.count()


def test_slices_are_whole_days_of_one_file(monkeypatch):
    monkeypatch.setattr(gridfiles, "SLICE_ROWS", 25)
    rows = pd.DataFrame([(name, day, i) for name, n in (("a", 10), ("b", 60)) for day in range(5) for i in range(n)], columns=["file_name", "date", "i"])
    slices = list(gridfiles._slices(rows[i : i + 7] for i in range(0, len(rows), 7)))
    pd.testing.assert_frame_equal(pd.concat(slices), rows)
    days = [key for s in slices for key in s[["file_name", "date"]].drop_duplicates().itertuples(index=False)]
    assert len(days) == len(set(days)) == 10 and all(s["file_name"].nunique() == 1 for s in slices)
    assert max(len(s) for s in slices) <= 120


def test_a_map_of_several_regions_is_one_file(spark, scratch_dir):
    rows = [(i, 50.0 + i % 40 / 2, i // 40 - 10.0, "10ws", 10.0, dt.datetime(1995, 1, d), 1.0, "a.nc") for i in range(1600) for d in (1, 2)]
    written = gridfiles.write_delivery_files(spark.createDataFrame(rows, DELIVERY), scratch_dir).collect()
    assert [(r.n_rows, r.n_lat, r.n_lon, r.n_days) for r in written] == [(3200, 40, 40, 2)]
    assert gridfiles.read_delivery_files(spark, scratch_dir).exceptAll(spark.createDataFrame(rows, DELIVERY)).count() == 0


def test_products_round_trip_and_missing_report(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    lim = rules.limits_table(spark)
    loaded = delivery.load_delivery(read_table(spark, data_dir, "exceed_delivery"), lim)
    r = rules.normalize_rules(read_table(spark, data_dir, "limit_rules"))
    paths = jobs.climatology_job(spark, loaded, r, scratch_dir, "1990_1999")
    assert [os.path.basename(p) for p in paths] == ["windows", "mean", "extremes"]
    out, missing = jobs.read_products(spark, paths, "1990_1999", ["crew_access", "no_such_combination"])
    assert {x.combination for x in out.select("combination").distinct().collect()} == {"crew_access"}
    assert {(x.statistic, x.combination) for x in missing.collect()} == {
        ("windows", "no_such_combination"), ("mean", "no_such_combination"), ("extremes", "no_such_combination")}


def test_siting_report_tables_equal_the_single_reports(spark, data_root):
    from seastate.plans import reports

    data_dir = os.path.join(data_root, "odd")
    manifest = {r.report: r for r in reports.siting_report_job(spark, data_dir).collect()}
    assert set(manifest) == {"comparison", "map_layers", "isolines", "area_profile"}
    for name, single in (("comparison", reports.compare_sources), ("map_layers", reports.map_layers_table),
                         ("area_profile", reports.area_profile_table), ("isolines", reports.isoline_crossings)):
        got = spark.read.parquet(manifest[name].path)
        want = single(spark, data_dir)
        assert manifest[name].n_rows == want.count()
        cols = want.columns
        assert rows_of(got.select(*cols)) == rows_of(want), name


def rows_of(df):
    def norm(v):
        return (v is None, round(v, 9) if isinstance(v, float) else (v if v is not None else 0))

    return sorted(tuple(norm(v) for v in r) for r in df.collect())

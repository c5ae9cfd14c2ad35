"""Small hand-built cases for the rules the statistics depend on."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from seastate.operators import areas as area_ops
from seastate.operators import climatology, rules, suitability, verification, windows

D = dt.date
CELL = (0, 0.0, 0.0)
EXC = "criterion string, variable string, threshold double, cell_id long, lat double, lon double, date date, exceed_count long"


def days_of(year):
    d = D(year, 1, 1)
    while d.year == year:
        yield d
        d += dt.timedelta(days=1)


def rule_table(spark, rows):
    df = spark.createDataFrame(rows, "combination string, variable string, limit string, allowed_hours int")
    return rules.normalize_rules(df)


# Two daily series for 2001 and their combination, checked for every month --


@pytest.fixture(scope="module")
def scenario(spark):
    rows = []
    for d in days_of(2001):
        rows.append(("dum1_exceed1", "dum1", 1.0, *CELL, d, 1 if d.month == 1 else 0))
        rows.append(("dum2_exceed2", "dum2", 2.0, *CELL, d, 2 if d.month <= 2 else 0))
    ex = spark.createDataFrame(rows, EXC)
    r = rule_table(spark, [("th1", "dum1", "1", None), ("th2", "dum2", "2", None),
                           ("combined", "dum1", "1", None), ("combined", "dum2", "2", None)])
    days = suitability.combine_criteria(ex, r)
    products = climatology.climatology_products(days).collect()
    return {(p.statistic, p.combination, p.month, p.window_days, p.quantile): p.fraction for p in products}


@pytest.mark.parametrize("comb", ["th1", "th2", "combined"])
def test_scenario_january_is_never_workable(scenario, comb):
    assert scenario[("mean", comb, 1, None, None)] == 0
    assert scenario[("windows", comb, 1, 3, None)] == 0
    assert scenario[("extremes", comb, 1, None, 0.5)] == 0


def test_scenario_full_year(scenario):
    s = scenario
    assert s[("mean", "th1", 2, None, None)] == 1
    assert s[("windows", "th1", 2, 3, None)] == pytest.approx(27 / 28)
    assert s[("windows", "th1", 2, 5, None)] == pytest.approx(26 / 28)
    assert s[("windows", "th1", 2, 7, None)] == pytest.approx(25 / 28)
    for comb in ("th2", "combined"):
        assert s[("mean", comb, 2, None, None)] == 0
        assert s[("windows", comb, 3, 3, None)] == pytest.approx(30 / 31)
        assert s[("windows", comb, 3, 7, None)] == pytest.approx(28 / 31)
        assert s[("mean", comb, 3, None, None)] == 1
    for comb in ("th1", "th2", "combined"):
        for q in (0.05, 0.5, 0.95):
            assert s[("extremes", comb, 6, None, q)] == 1
        assert s[("windows", comb, 6, 7, None)] == 1
        assert s[("windows", comb, 12, 3, None)] == pytest.approx(30 / 31)
        assert s[("windows", comb, 12, 5, None)] == pytest.approx(29 / 31)
        assert s[("windows", comb, 12, 7, None)] == pytest.approx(28 / 31)


# Thresholds --------------------------------------------------------------


# Suitability ----------------------------------------------------------------


@pytest.mark.parametrize(
    "allowed,literal,expected",
    [
        (0, False, [True, False, False, False, False, False]),
        (3, False, [True, True, True, True, False, False]),
        (3, True, [True, False, True, True, False, False]),
    ],
)
def test_tolerance(spark, allowed, literal, expected):
    df = spark.createDataFrame([(c,) for c in [0, 1, 2, 3, 4, None]], "c long").coalesce(1)
    got = [r.ok for r in df.select(suitability.within_tolerance(F.col("c"), F.lit(allowed), literal).alias("ok")).collect()]
    assert got == expected


def test_criteria_align_as_inner_join(spark):
    rows = []
    for i, ice in enumerate([0, 1, None, "absent"]):
        d = D(2001, 1, 1 + i)
        rows.append(("10ws_exceed10", "10ws", 10.0, *CELL, d, 0))
        if ice != "absent":
            rows.append(("avg_sithick_exceed0.05", "avg_sithick", 0.05, *CELL, d, ice))
    ex = spark.createDataFrame(rows, EXC)
    for wind_tolerance in (0, 3):
        r = rule_table(spark, [("c", "10ws", "10", wind_tolerance), ("c", "avg_sithick", "0.05", None)])
        days = sorted(suitability.combine_criteria(ex, r).collect(), key=lambda x: x.date)
        assert [d.suitable for d in days] == [True, False, False]
        assert climatology.monthly_climatology(suitability.combine_criteria(ex, r)).first().fraction == pytest.approx(1 / 3)


def test_rules_merge_spellings_and_reject_text(spark):
    r = rule_table(spark, [("a", "10ws", " 18", 2), ("a", "10ws", "18.0", None), ("a", "avg_sithick", "0.05", 0)]).collect()
    got = {(x.criterion, x.allowed_hours, x.n_criteria) for x in r}
    assert got == {("10ws_exceed18", 0, 2), ("avg_sithick_exceed0.05", 0, 2)}
    with pytest.raises(Exception, match="not a number"):
        rule_table(spark, [("a", "10ws", "eighteen", None)]).collect()


# Windows ------------------------------------------------------------------------


def flags(spark, dates, suitable, w, gaps="bridge"):
    rows = [("c", *CELL, d, s) for d, s in zip(dates, suitable)]
    days = spark.createDataFrame(rows, "combination string, cell_id long, lat double, lon double, date date, suitable boolean")
    out = windows.window_flags(days, windows=[w], gaps=gaps).orderBy("date").collect()
    return [r.flag for r in out]


@pytest.mark.parametrize(
    "w,expected",
    [(1, [1, 1, 1, 1, 0, 1, 1, 1]), (3, [0, 1, 1, 0, 0, 0, 1, 0]), (4, [0, 0, 1, 0, 0, 0, 0, 0]), (9, [0] * 8)],
)
def test_window_frames(spark, w, expected):
    dates = [D(2001, 3, 1 + i) for i in range(8)]
    assert flags(spark, dates, [bool(x) for x in [1, 1, 1, 1, 0, 1, 1, 1]], w) == expected


def test_windows_cross_year_end(spark):
    dates = [D(2000, 12, 30), D(2000, 12, 31), D(2001, 1, 1), D(2001, 1, 2)]
    assert flags(spark, dates, [True] * 4, 3) == [0, 1, 1, 0]


def test_gaps_bridge_or_break(spark):
    dates = [D(2001, 1, d) for d in (1, 2, 3, 6, 7, 8)]
    assert flags(spark, dates, [True] * 6, 3) == [0, 1, 1, 1, 1, 0]
    assert flags(spark, dates, [True] * 6, 3, gaps="break") == [0, 1, 0, 0, 1, 0]


# Several years -------------------------------------------------------------------


def test_quantiles_weight_years_and_mean_pools_days(spark):
    rows = []
    for year, n_ok in ((2002, 0), (2003, 14), (2004, 29)):
        for i, d in enumerate(x for x in days_of(year) if x.month == 2):
            rows.append(("c", *CELL, d, i < n_ok))
    days = spark.createDataFrame(rows, "combination string, cell_id long, lat double, lon double, date date, suitable boolean")
    yearly = sorted(r.fraction for r in climatology.year_month_means(days).collect())
    assert yearly == [0, 0.5, 1]
    q = {r.quantile: r.fraction for r in climatology.extreme_climatology(climatology.year_month_means(days)).collect()}
    assert q[0.05] == pytest.approx(0.05) and q[0.5] == pytest.approx(0.5) and q[0.95] == pytest.approx(0.95)
    assert climatology.monthly_climatology(days).first().fraction == pytest.approx(43 / 85)


# Areas ---------------------------------------------------------------------------


@pytest.mark.parametrize(
    "row60,expected,renormalized",
    [((1.0, 1.0), 2 / 3, 2 / 3), ((1.0, None), 2 / 3, 2 / 3), ((None, None), 1 / 3, 0.5)],
)
def test_area_mean_two_stages(spark, row60, expected, renormalized):
    vals = [(1, 0.0, 0.0, 1.0), (2, 0.0, 1.0, 0.0), (3, 60.0, 0.0, row60[0]), (4, 60.0, 1.0, row60[1])]
    rows = spark.createDataFrame([("c", 1, cid, la, lo, f) for cid, la, lo, f in vals],
                                 "combination string, month int, cell_id long, lat double, lon double, fraction double")
    for bounds in ((-1.0, 61.0, -1.0, 2.0), (61.0, -1.0, 2.0, -1.0)):
        areas = spark.createDataFrame([("box", "Box", *bounds, "both")], "area string, title string, lat_a double, lat_b double, "
                                      "lon_a double, lon_b double, role string")
        got = area_ops.area_weighted_mean(rows, areas, ["combination", "month"]).first().fraction
        assert got == pytest.approx(expected)
        got = area_ops.area_weighted_mean(rows, areas, ["combination", "month"], renormalize=True).first().fraction
        assert got == pytest.approx(renormalized)


def test_compare_sources_difference(spark):
    model = spark.createDataFrame(
        [("k", cid, la, lo, 1, None, f) for cid, la, lo, f in [(1, 0.0, 0.0, 1.0), (2, 0.0, 1.0, 0.0), (3, 60.0, 0.0, 1.0), (4, 60.0, 1.0, 1.0)]],
        "criterion string, cell_id long, lat double, lon double, month int, quantile double, fraction double")
    rea = spark.createDataFrame([("k", 9, 30.0, 0.5, 1, None, 0.5)],
                                "criterion string, cell_id long, lat double, lon double, month int, quantile double, fraction double")
    areas = spark.createDataFrame([("box", "Box", -1.0, 61.0, -1.0, 2.0, "verification")],
                                  "area string, title string, lat_a double, lat_b double, lon_a double, lon_b double, role string")
    labels = spark.createDataFrame([("k", "label")], "criterion string, label string")
    r = verification.compare_sources(model, rea, areas, labels).first()
    assert r.quantile is None and r.difference == pytest.approx(1 / 6)


# Map tables ---------------------------------------------------------------------------


# Statistics properties --------------------------------------------------------------------


def test_window_likelihood_never_rises_with_length(spark):
    import random

    rnd = random.Random(7)
    rows = [("c", *CELL, d, rnd.random() < 0.8) for d in days_of(2001) if rnd.random() < 0.95]
    days = spark.createDataFrame(rows, "combination string, cell_id long, lat double, lon double, date date, suitable boolean")
    ww = windows.weather_windows(days, windows=[1, 3, 5, 7]).collect()
    by = {}
    for r in ww:
        by.setdefault(r.month, {})[r.window_days] = r.fraction
    mean = {r.month: r.fraction for r in climatology.monthly_climatology(days).collect()}
    for m, f in by.items():
        assert f[1] == pytest.approx(mean[m])
        assert f[1] >= f[3] >= f[5] >= f[7]
        assert all(0 <= v <= 1 and not math.isnan(v) for v in f.values())


def test_workable_runs_match_a_plain_scan(spark):
    import random

    rnd = random.Random(11)
    # Made-up series with gaps and alternating spells, checked against a plain loop.
    dates = [d for d in days_of(2003) if rnd.random() < 0.9]
    ok = [rnd.random() < 0.7 for _ in dates]
    rows = [("c", *CELL, d, s) for d, s in zip(dates, ok)]
    days = spark.createDataFrame(rows, "combination string, cell_id long, lat double, lon double, date date, suitable boolean")
    got = {(r.month, r.run_days): r.n_runs for r in windows.run_length_distribution(days).collect()}
    want, start, n = {}, None, 0
    for d, s in zip(dates + [None], ok + [False]):
        if s:
            start, n = (start or d), n + 1
        elif n:
            want[(start.month, n)] = want.get((start.month, n), 0) + 1
            start, n = None, 0
    assert got == want

"""Ice seasons, the window season calendar, waiting on weather and exceedance episodes on small
hand-built series."""

import datetime as dt
import random

from seastate.operators import rules, seasons, suitability, windows

D = dt.date
EXC = "criterion string, variable string, threshold double, cell_id long, lat double, lon double, date date, exceed_count long"
ICE = ("avg_sithick_exceed0.4", "avg_sithick", 0.4)


def test_ice_seasons_counts_runs_and_bounds(spark):
    c1 = (1, 70.0, 20.0)
    c2 = (2, 70.0, 20.25)
    flags = {
        D(2000, 12, 30): [1], D(2000, 12, 31): [1], D(2001, 1, 1): [1],  # a run across the year end
        D(2001, 1, 2): [0],
        D(2001, 1, 3): [1, None],  # a day listed twice, one copy unknown
        D(2001, 1, 4): [None],  # unknown: breaks the run and counts as missing
        D(2001, 1, 5): [1],
        D(2001, 1, 7): [1], D(2001, 1, 9): [1],  # 8 January has no row: not consecutive
        D(2001, 6, 29): [1], D(2001, 6, 30): [1], D(2001, 7, 1): [1], D(2001, 7, 2): [1],  # split at 1 July
    }
    rows = [(*ICE, *c1, d, v) for d, vs in flags.items() for v in vs]
    rows += [(*ICE, *c2, D(2001, 1, d), 0) for d in range(1, 11)]
    rows += [("10ws_exceed18", "10ws", 18.0, *c1, D(2001, 1, 1), 5)]  # wind is not an ice criterion
    out = {(r.cell_id, r.season): r for r in seasons.ice_seasons(spark.createDataFrame(rows, EXC)).collect()}
    assert set(out) == {(1, 2000), (1, 2001), (2, 2000)}
    s = out[(1, 2000)]
    assert (s.criterion, s.n_days, s.n_missing, s.n_ice_days, s.longest_run) == (ICE[0], 11, 1, 9, 3)
    assert (s.first_ice_date, s.last_ice_date) == (D(2000, 12, 30), D(2001, 6, 30))
    s = out[(1, 2001)]
    assert (s.n_days, s.n_missing, s.n_ice_days, s.longest_run) == (2, 0, 2, 2)
    assert (s.first_ice_date, s.last_ice_date) == (D(2001, 7, 1), D(2001, 7, 2))
    s = out[(2, 2000)]
    assert (s.n_days, s.n_ice_days, s.longest_run, s.first_ice_date, s.last_ice_date) == (10, 0, 0, None, None)


def _brute_calendar(dates, ok, w, level):
    by_day = {}
    for i, d in enumerate(dates):
        flag = i + w <= len(dates) and all(ok[i:i + w])
        by_day.setdefault(d.strftime("%m-%d"), []).append(1 if flag else 0)
    likely = sorted(k for k, v in by_day.items() if sum(v) / len(v) >= level)
    return len(by_day), len(likely), (likely[0] if likely else None), (likely[-1] if likely else None)


def test_window_season_calendar_matches_a_plain_scan(spark):
    rng = random.Random(7)
    dates, ok = [], []
    d = D(2000, 1, 1)
    while d.year < 2004:
        if d != D(2002, 5, 14):  # a missing date, bridged like the weather windows
            dates.append(d)
            calm = 4 <= d.month <= 9
            ok.append(rng.random() < (0.9 if calm else 0.3))
        d += dt.timedelta(days=1)
    ex = spark.createDataFrame(
        [("10ws_exceed10", "10ws", 10.0, 5, 60.0, 5.0, x, 0 if s else 4) for x, s in zip(dates, ok)], EXC
    )
    r = rules.normalize_rules(
        spark.createDataFrame([("calm", "10ws", "10", None)], "combination string, variable string, limit string, allowed_hours int")
    )
    days = suitability.combine_criteria(ex, r)
    for w, level in ((5, 0.5), (3, 0.75)):
        got = seasons.window_season_calendar(days, window_days=w, level=level).collect()
        assert len(got) == 1
        g = got[0]
        assert (g.window_days, g.level) == (w, level)
        assert (g.n_calendar_days, g.n_likely_days, g.first_day, g.last_day) == _brute_calendar(dates, ok, w, level)


def test_window_season_calendar_without_likely_days(spark):
    dates = [D(2001, 1, 1) + dt.timedelta(days=i) for i in range(20)]
    ex = spark.createDataFrame([("10ws_exceed10", "10ws", 10.0, 5, 60.0, 5.0, x, 12) for x in dates], EXC)
    r = rules.normalize_rules(
        spark.createDataFrame([("calm", "10ws", "10", None)], "combination string, variable string, limit string, allowed_hours int")
    )
    g = seasons.window_season_calendar(suitability.combine_criteria(ex, r)).collect()[0]
    assert (g.n_calendar_days, g.n_likely_days, g.first_day, g.last_day) == (20, 0, None, None)


def _brute_waits(dates, ok, w):
    starts = [i + w <= len(dates) and all(ok[i:i + w]) for i in range(len(dates))]
    waits = []
    for i, d in enumerate(dates):
        nxt = next((dates[j] for j in range(i, len(dates)) if starts[j]), None)
        waits.append(None if nxt is None else (nxt - d).days)
    out = {}
    for d, x in zip(dates, waits):
        out.setdefault(d.month, []).append(x)
    return {
        m: (len(v), sum(x is None for x in v),
            (sum(x for x in v if x is not None) / len(known)) if (known := [x for x in v if x is not None]) else None,
            max(known) if known else None)
        for m, v in out.items()
    }


def test_waiting_on_weather_matches_a_plain_scan(spark):
    rng = random.Random(11)
    dates, ok = [], []
    d = D(2001, 1, 1)
    while d < D(2002, 3, 1):
        if d not in (D(2001, 6, 3), D(2001, 6, 4)):  # missing dates, bridged
            dates.append(d)
            ok.append(rng.random() < (0.8 if 4 <= d.month <= 9 else 0.35) and d < D(2002, 2, 20))
        d += dt.timedelta(days=1)
    ex = spark.createDataFrame(
        [("10ws_exceed10", "10ws", 10.0, 5, 60.0, 5.0, x, 0 if s else 4) for x, s in zip(dates, ok)], EXC
    )
    r = rules.normalize_rules(
        spark.createDataFrame([("calm", "10ws", "10", None)], "combination string, variable string, limit string, allowed_hours int")
    )
    got = windows.waiting_on_weather(suitability.combine_criteria(ex, r)).collect()
    for w in (3, 5, 7):
        want = _brute_waits(dates, ok, w)
        rows = {g.month: g for g in got if g.window_days == w}
        assert set(rows) == set(want)
        for m, (n, cens, mean, mx) in want.items():
            g = rows[m]
            assert (g.n_days, g.n_censored, g.max_wait_days) == (n, cens, mx)
            assert (g.mean_wait_days is None and mean is None) or abs(g.mean_wait_days - mean) < 1e-9


def _brute_episodes(days):
    """days: {date: count or None}, one criterion and cell."""
    out, run = {}, []
    d = min(days)
    end = max(days) + dt.timedelta(days=1)
    while d <= end:
        c = days.get(d)
        if c is not None and c >= 1:
            run.append(d)
        elif run:
            out.setdefault(run[0].month, []).append(len(run))
            run = []
        d += dt.timedelta(days=1)
    return {m: (len(v), sum(v), sum(v) / len(v), max(v)) for m, v in out.items()}


def test_exceedance_episodes_match_a_plain_scan(spark):
    rng = random.Random(3)
    days = {}
    d = D(2001, 1, 1)
    while d < D(2001, 7, 1):
        if d != D(2001, 3, 10):  # no row that day: an episode ends
            r = rng.random()
            days[d] = None if r < 0.05 else (rng.randint(1, 24) if r < 0.45 else 0)
        d += dt.timedelta(days=1)
    days[D(2001, 1, 31)], days[D(2001, 2, 1)], days[D(2001, 2, 2)] = 5, 6, 7  # an episode across a month end
    days[D(2001, 2, 3)] = 0
    rows = [("10ws_exceed21", "10ws", 21.0, 9, 61.0, 19.0, x, c) for x, c in days.items()]
    rows += [("10ws_exceed18", "10ws", 18.0, 9, 61.0, 19.0, D(2001, 1, 1), 3)]  # another criterion, its own series
    got = {(g.criterion, g.month): g for g in seasons.exceedance_episodes(spark.createDataFrame(rows, EXC)).collect()}
    want = _brute_episodes(days)
    assert {m for c, m in got if c == "10ws_exceed21"} == set(want)
    for m, (n, total, mean, mx) in want.items():
        g = got[("10ws_exceed21", m)]
        assert (g.n_episodes, g.n_days, g.max_days) == (n, total, mx)
        assert abs(g.mean_days - mean) < 1e-9
    g = got[("10ws_exceed18", 1)]
    assert (g.n_episodes, g.n_days, g.max_days) == (1, 1, 1)


def test_window_season_calendar_names_the_first_day(spark):
    dates = [D(2001, 5, 1) + dt.timedelta(days=i) for i in range(20)]
    ex = spark.createDataFrame(
        [("10ws_exceed10", "10ws", 10.0, 5, 60.0, 5.0, x, 0 if 10 <= x.day <= 14 else 12) for x in dates], EXC)
    r = rules.normalize_rules(
        spark.createDataFrame([("calm", "10ws", "10", None)], "combination string, variable string, limit string, allowed_hours int")
    )
    g = seasons.window_season_calendar(suitability.combine_criteria(ex, r)).collect()[0]
    assert (g.n_likely_days, g.first_day, g.last_day) == (1, "05-10", "05-10")

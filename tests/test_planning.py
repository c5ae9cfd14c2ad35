"""Campaigns and zones against brute force on small made-up series and grids."""

import datetime as dt
import random

import numpy as np
import pytest

from seastate.operators.areas import area_days
from seastate.operators.campaigns import next_finish, simulate_campaigns
from seastate.operators.zones import workable_zones

FIRST = dt.date(1990, 1, 1)


def _campaign(workable, start, tasks, window):
    """Day by day: tasks done and the last day of the last one."""
    day, done, last = start, 0, None
    while done < tasks and day + window <= len(workable):
        if all(workable[day : day + window]):
            done, last, day = done + 1, day + window - 1, day + window
        else:
            day += 1
    return done, last if done == tasks else None


@pytest.mark.parametrize("window", [1, 3, 9])
def test_next_finish_of_short_series(window):
    assert list(next_finish(np.array([1, 1, 1, 0, 1], bool), window)) == {1: [0, 1, 2, 4, 4, 5], 3: [2, 5, 5, 5, 5, 5], 9: [5] * 6}[window]


def test_campaigns_match_day_by_day_simulation(spark):
    rng = random.Random(3)
    flags = {cell: [rng.random() < share for _ in range(365)] for cell, share in ((1, 0.9), (2, 0.6), (3, 0.0))}
    rows = [("Work", c, 55.0, 6.0 + c, FIRST + dt.timedelta(days=i), ok) for c, f in flags.items() for i, ok in enumerate(f) if ok or i % 2]
    days = spark.createDataFrame(rows, "combination string, cell_id long, lat double, lon double, date date, suitable boolean")
    got = simulate_campaigns(days, tasks=4, windows=(3, 5), first_year=1990, last_year=1990).collect()
    assert len(got) == 3 * 2 * 12
    for r in got:
        start = (r.start_date - FIRST).days
        done, last = _campaign(flags[r.cell_id], start, 4, r.window_days)
        assert r.tasks_done == done
        assert r.finish_date == (None if last is None else FIRST + dt.timedelta(days=last))
        assert r.duration_days == (None if last is None else last - start + 1)


def test_zones_match_flood_fill(spark):
    rng = random.Random(5)
    share = {(y, x): rng.choice([0.3, 0.5, 0.72, 0.95, None]) for y in range(9) for x in range(11)}
    rows = [("model", "wind", 1, y * 100 + x, 50 + y * 0.25, 4 + x * 0.25, f) for (y, x), f in share.items()]
    stats = spark.createDataFrame(rows, "source string, criterion string, month int, cell_id long, lat double, lon double, fraction double")
    got = {(r.level, r.cell_id): (r.zone, r.zone_cells) for r in workable_zones(stats, (0.5, 0.7)).collect()}
    want = {}
    for level in (0.5, 0.7):
        open_cells = {c for c, f in share.items() if f is not None and f >= level}
        while open_cells:
            zone, edge = set(), [min(open_cells)]
            while edge:
                y, x = edge.pop()
                if (y, x) in open_cells:
                    open_cells.remove((y, x))
                    zone.add(y * 100 + x)
                    edge += [(y + 1, x), (y - 1, x), (y, x + 1), (y, x - 1)]
            want |= {(level, c): (min(zone), len(zone)) for c in zone}
    assert got == want


def test_whole_area_days_match_a_loop_over_the_cells(spark):
    rng = random.Random(8)
    cells = {1: (54.0, 5.0), 2: (54.5, 5.5), 3: (55.0, 9.0), 4: (10.0, 10.0)}
    rows = [(c, i, cell, *cells[cell], FIRST + dt.timedelta(days=i), rng.random() < 0.8)
            for c in ("A", "B") for i in range(30) for cell in cells if (c, cell) != ("B", 2) and rng.random() < 0.9]
    days = spark.createDataFrame(rows, "combination string, i int, cell_id long, lat double, lon double, date date, suitable boolean")
    boxes = {"west": (53.0, 56.0, 4.0, 6.0), "all": (50.0, 60.0, 0.0, 10.0), "empty": (0.0, 1.0, 0.0, 1.0)}
    areas = spark.createDataFrame([(a, a, "profile", *b) for a, b in boxes.items()],
                                  "area string, title string, role string, lat_a double, lat_b double, lon_a double, lon_b double")
    want = set()
    for area, (south, north, west, east) in boxes.items():
        for c in ("A", "B"):
            own = [r for r in rows if r[0] == c and south <= r[3] <= north and west <= r[4] <= east]
            for i in {r[1] for r in own}:
                today = [r[6] for r in own if r[1] == i]
                if len(today) == len({r[2] for r in own}):
                    want.add((c, area, FIRST + dt.timedelta(days=i), all(today)))
    assert {tuple(r) for r in area_days(days, areas).collect()} == want

"""Installation campaigns: successive tasks that each wait for their weather."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config

COLUMNS = (
    "combination string, cell_id bigint, lat double, lon double, window_days int, start_date date, "
    "tasks_done int, finish_date date, duration_days int"
)


def next_finish(workable: np.ndarray, window: int) -> np.ndarray:
    """For each day, the last day of the earliest ``window`` workable days in a row
    that start on it or later; the number of days if there are none."""
    n = len(workable)
    total = np.concatenate([[0], np.cumsum(workable)])
    finish = np.full(n + 1, n)
    starts = np.flatnonzero(total[window:] - total[:-window] == window) if n >= window else np.empty(0, int)
    finish[starts] = starts + window - 1
    return np.minimum.accumulate(finish[::-1])[::-1]


def simulate_campaigns(
    days: DataFrame,
    tasks: int = 10,
    windows: Sequence[int] = config.WINDOWS,
    first_year: int = config.FIRST_YEAR,
    last_year: int = config.LAST_YEAR,
) -> DataFrame:
    """Campaigns of ``tasks`` tasks from the first day of every month of the
    period, for each combination, cell and window length.

    A task takes the earliest run of workable days after the task before it. Dates
    without a suitable combination-day aren't workable. ``finish_date`` and
    ``duration_days`` are null where the period ends before the last task. A group
    is one cell's series, bounded by the days of the period; all its campaigns
    advance together, one task at a time.
    """
    first, end = dt.date(first_year, 1, 1), dt.date(last_year + 1, 1, 1)
    origin, n = np.datetime64(first), (end - first).days
    months = np.arange(np.datetime64(first, "M"), np.datetime64(end, "M")).astype("datetime64[D]")
    from_day = (months - origin).astype(int)

    def simulate(series: pd.DataFrame) -> pd.DataFrame:
        workable = np.zeros(n, bool)
        suitable = series.loc[series["suitable"], "day"].to_numpy()
        workable[suitable] = True
        parts = []
        for window in windows:
            finish = next_finish(workable, window)
            free, done, last = from_day.copy(), np.zeros(len(months), int), np.full(len(months), n)
            for _ in range(tasks):
                last = finish[free]
                done += last < n
                free = np.minimum(last + 1, n)
            over = last < n
            dates = [first + dt.timedelta(days=int(d)) if ok else None for d, ok in zip(last, over, strict=True)]
            lasted = pd.array(np.where(over, last - from_day + 1, 0), dtype="Int32")
            lasted[~over] = pd.NA
            parts.append(pd.DataFrame({"window_days": window, "start_date": months.astype(object), "tasks_done": done, "finish_date": dates, "duration_days": lasted}))
        out = pd.concat(parts, ignore_index=True)
        for place, name in enumerate(("combination", "cell_id", "lat", "lon")):
            out.insert(place, name, series[name].iloc[0])
        return out

    day = F.date_diff("date", F.lit(first)).alias("day")
    in_period = F.col("date").between(F.lit(first), F.lit(end - dt.timedelta(days=1)))
    rows = days.where(in_period).select("combination", "cell_id", "lat", "lon", day, "suitable")
    return rows.groupBy("combination", "cell_id").applyInPandas(simulate, COLUMNS)

"""Seasons: when in the year ice is present and when windows are likely.

* Ice seasons: per ice criterion, cell and winter season (1 July to 30 June,
  labelled by the year in which it starts), how many days the limit is
  exceeded, the first and last such day and the longest run of consecutive
  calendar days over the limit. These feed ice-class decisions for vessels
  and structures.
* Window season calendar: per combination and cell, the calendar days from
  which a weather window of a given length is likely (the share of years in
  which the day is the centre of a fully workable window reaches a level),
  with the first and last such day, for planning installation seasons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from .windows import flag_column, with_window_flags

CELL = ("cell_id", "lat", "lon")
SEASON_START_MONTH = 7


def season_of(date_col: str = "date", start_month: int = SEASON_START_MONTH):
    """Year in which the season holding the date starts."""
    d = F.col(date_col)
    return F.when(F.month(d) >= start_month, F.year(d)).otherwise(F.year(d) - 1).cast("int")


def ice_seasons(
    exceedance: DataFrame,
    variables=config.ICE_VARIABLES,
    start_month: int = SEASON_START_MONTH,
) -> DataFrame:
    """Per ice criterion, cell and season: ``n_days`` present, ``n_missing``
    (no known flag), ``n_ice_days``, ``first_ice_date``, ``last_ice_date``
    and ``longest_run`` of consecutive calendar days over the limit.

    A day listed more than once counts once; it is over the limit when any
    of its known flags is. Runs are split at the season boundary.

    Repeated days collapse in a partial aggregation before the first
    shuffle, so no repeated key moves as a hot group. The running count
    along each season's days then shuffles the de-duplicated rows by
    (criterion, cell, season), a group of at most 366 rows, and both
    aggregations reuse that partitioning.
    """
    keys = ["criterion", "cell_id", "season"]
    rows = exceedance.where(F.col("variable").isin(list(variables))).select(
        "criterion", *CELL, "date", "exceed_count", season_of("date", start_month).alias("season")
    )
    per_day = rows.groupBy(*keys, "lat", "lon", "date").agg(
        F.max("exceed_count").alias("exceed_count")
    )
    ice = F.coalesce(F.col("exceed_count") >= 1, F.lit(False))
    along = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Consecutive calendar days over the limit share one value of
    # (day number - ice days so far); other days get no run.
    run = F.when(ice, F.unix_date("date") - F.sum(ice.cast("int")).over(along))
    marked = per_day.withColumn("is_ice", ice).withColumn("run", run)
    runs = marked.groupBy(*keys, "lat", "lon", "run").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("exceed_count").isNull()).alias("n_missing"),
        F.count_if("is_ice").alias("n_ice_days"),
        F.min(F.when(F.col("is_ice"), F.col("date"))).alias("first_ice_date"),
        F.max(F.when(F.col("is_ice"), F.col("date"))).alias("last_ice_date"),
    )
    out = runs.groupBy(*keys, "lat", "lon").agg(
        F.sum("n_days").alias("n_days"),
        F.sum("n_missing").alias("n_missing"),
        F.sum("n_ice_days").alias("n_ice_days"),
        F.min("first_ice_date").alias("first_ice_date"),
        F.max("last_ice_date").alias("last_ice_date"),
        F.coalesce(F.max(F.when(F.col("run").isNotNull(), F.col("n_ice_days"))), F.lit(0)).alias("longest_run"),
    )
    return out.select(
        "criterion", *CELL, "season", "n_days", "n_missing", "n_ice_days", "first_ice_date", "last_ice_date",
        F.col("longest_run").cast("bigint"),
    )


def window_season_calendar(days: DataFrame, window_days: int = 5, level: float = 0.5) -> DataFrame:
    """Per combination and cell: ``n_likely_days``, the number of calendar
    days (``MM-dd``) whose window likelihood reaches ``level``, and the first
    and last of them; ``n_calendar_days`` counts the calendar days seen.

    The likelihood of a calendar day is the share of its occurrences (one
    per year with that day) that are the first of ``window_days`` rows which are
    all workable, so work can start on them. The combination
    days come partitioned by cell, and both aggregations key on a superset
    of ``cell_id``, so the calendar adds no shuffle.
    """
    flag = flag_column(window_days)
    series = Window.partitionBy("combination", "cell_id").orderBy("date")
    # Flags mark a window's centre, which lies half a window after its first day.
    flagged = with_window_flags(days, windows=(window_days,)).withColumn(flag, F.lead(flag, window_days // 2, 0).over(series))
    per_day = flagged.groupBy("combination", *CELL, F.date_format("date", "MM-dd").alias("calendar_day")).agg(
        F.avg(flag).alias("likelihood")
    )
    likely = F.col("likelihood") >= level
    out = per_day.groupBy("combination", *CELL).agg(
        F.count(F.lit(1)).alias("n_calendar_days"),
        F.count_if(likely).alias("n_likely_days"),
        F.min(F.when(likely, F.col("calendar_day"))).alias("first_day"),
        F.max(F.when(likely, F.col("calendar_day"))).alias("last_day"),
    )
    return out.select(
        "combination", *CELL, F.lit(window_days).alias("window_days"), F.lit(float(level)).alias("level"),
        "n_calendar_days", "n_likely_days", "first_day", "last_day",
    )


def exceedance_episodes(exceedance: DataFrame, min_count: int = 1) -> DataFrame:
    """Persistence of conditions over a limit: per criterion, cell and
    calendar month of an episode's first day, ``n_episodes``, ``n_days``
    over the limit, ``mean_days`` and ``max_days`` per episode.

    An episode is a run of consecutive calendar days whose count reaches
    ``min_count`` (hours over a wind limit, or the daily ice flag); a day
    without a row or with a missing count ends it. Only days over the limit
    are kept before the single shuffle by (criterion, cell); the run number
    along each series and both aggregations reuse that partitioning. Under
    the store's layout a series holds at most one row per day.
    """
    over = exceedance.where(F.col("exceed_count") >= min_count).select("criterion", *CELL, "date")
    series = Window.partitionBy("criterion", "cell_id").orderBy("date")
    # Consecutive days share one value of (day number - position among over days).
    run = F.unix_date("date") - F.row_number().over(series)
    episodes = over.withColumn("run", run).groupBy("criterion", *CELL, "run").agg(
        F.min("date").alias("start"), F.count(F.lit(1)).alias("days")
    )
    return episodes.groupBy("criterion", *CELL, F.month("start").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.sum("days").alias("n_days"),
        F.avg("days").cast("double").alias("mean_days"),
        F.max("days").alias("max_days"),
    )

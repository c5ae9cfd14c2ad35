"""Weather windows: centred frames along each cell's series of days.

A frame of ``w`` days is the day with ``w // 2`` rows before it and
``(w - 1) // 2`` rows after it, so ``w = 4`` spans offsets -2..+1. Frames
count rows, so a missing date is bridged; with ``gaps="break"`` frames are
calendar dates instead. Frames cross month and year ends; incomplete frames
at the ends of a series are not flagged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config


def _frame(keys: Sequence[str], w: int, gaps: str):
    spec = Window.partitionBy(*keys)
    before, after = -(w // 2), (w - 1) // 2
    if gaps == "bridge":
        return spec.orderBy("date").rowsBetween(before, after)
    if gaps == "break":
        return spec.orderBy(F.unix_date("date")).rangeBetween(before, after)
    raise ValueError(f"gaps must be 'bridge' or 'break', not {gaps!r}")


def flag_column(w: int) -> str:
    return f"flag_{w}"


def with_window_flags(
    days: DataFrame,
    keys: Sequence[str] = ("combination", "cell_id"),
    windows: Sequence[int] = config.WINDOWS,
    gaps: str = "bridge",
) -> DataFrame:
    """Adds ``flag_<w>`` (0/1) per window length: 1 when every one of the
    ``w`` days of the frame exists and is suitable. All lengths share one sort
    and one Window operator."""
    ok = F.col("suitable").cast("int")
    out = days
    for w in windows:
        out = out.withColumn(flag_column(w), F.coalesce((F.sum(ok).over(_frame(keys, w, gaps)) == w), F.lit(False)).cast("int"))
    return out


def window_flags(days: DataFrame, windows: Sequence[int] = config.WINDOWS, gaps: str = "bridge") -> DataFrame:
    """One row per combination, cell, date and window length with ``flag``."""
    flagged = with_window_flags(days, windows=windows, gaps=gaps)
    stack = F.explode(
        F.array(*[F.struct(F.lit(w).alias("window_days"), F.col(flag_column(w)).alias("flag")) for w in windows])
    ).alias("s")
    return flagged.select("combination", "cell_id", "date", stack).select(
        "combination", "cell_id", "date", "s.window_days", "s.flag"
    )


def weather_windows(days: DataFrame, windows: Sequence[int] = config.WINDOWS, gaps: str = "bridge") -> DataFrame:
    """Per combination, cell, calendar month and window length: the share of
    existing days at the centre of a fully suitable frame, all years pooled.
    The window lengths are aggregated side by side and unpivoted last."""
    return likelihood(with_window_flags(days, windows=windows, gaps=gaps), windows)


def likelihood(flagged: DataFrame, windows: Sequence[int] = config.WINDOWS) -> DataFrame:
    """Monthly share of flagged days per combination, cell and length, from
    rows carrying ``flag_<w>`` columns."""
    agg = flagged.groupBy("combination", "cell_id", "lat", "lon", F.month("date").alias("month")).agg(
        *[F.avg(flag_column(w)).alias(flag_column(w)) for w in windows]
    )
    stack = F.explode(
        F.array(*[F.struct(F.lit(w).alias("window_days"), F.col(flag_column(w)).alias("fraction")) for w in windows])
    ).alias("s")
    return agg.select("combination", "cell_id", "lat", "lon", "month", stack).select(
        "combination", "cell_id", "lat", "lon", F.col("month").cast("int"), "s.window_days", "s.fraction"
    )


def centered_rolling_mean(series: DataFrame, w: int = 3, keys: Sequence[str] = ("cell_id",)) -> DataFrame:
    """Centred moving mean of ``exceed_count`` over ``w`` rows per key; NULL
    unless all ``w`` rows exist and are non-null."""
    f = Window.partitionBy(*keys).orderBy("date").rowsBetween(-(w // 2), (w - 1) // 2)
    return series.withColumn(
        "rolling_mean",
        F.when(F.count("exceed_count").over(f) == w, F.avg("exceed_count").over(f)),
    )


def workable_runs(days: DataFrame, keys: Sequence[str] = ("combination", "cell_id")) -> DataFrame:
    """Runs of consecutive workable days per key: ``start`` date, ``run_days``.

    Days are consecutive when they follow each other in the key's series
    (missing dates are bridged, as for weather windows). A run is found as an
    island: the difference between a day's position in the series and its
    position among workable days is constant within a run.
    """
    series = Window.partitionBy(*keys).orderBy("date")
    ranked = days.withColumn("pos", F.row_number().over(series)).where(F.col("suitable"))
    ranked = ranked.withColumn("island", F.col("pos") - F.row_number().over(series))
    return ranked.groupBy(*keys, "island").agg(
        F.min("date").alias("start"), F.count(F.lit(1)).alias("run_days"), F.first("lat").alias("lat"), F.first("lon").alias("lon")
    ).drop("island")


def run_length_distribution(days: DataFrame) -> DataFrame:
    """How many runs of each length start in each calendar month, per
    combination and cell."""
    runs = workable_runs(days)
    return runs.groupBy("combination", "cell_id", "lat", "lon", F.month("start").cast("int").alias("month"), "run_days").agg(
        F.count(F.lit(1)).alias("n_runs")
    ).withColumn("run_days", F.col("run_days").cast("int"))


def waiting_on_weather(days: DataFrame, windows: Sequence[int] = config.WINDOWS) -> DataFrame:
    """Waiting time for a weather window, per combination, cell, calendar
    month and window length: from each day, the calendar days until the next
    run of ``w`` workable rows starts (0 when one starts that day).

    ``n_days`` counts the days of the month, ``n_censored`` those with no
    later window in the series, and ``mean_wait_days`` / ``max_wait_days``
    summarise the others. Runs count rows, as for the weather windows, so a
    missing date is bridged.

    The next start is a running minimum along the days in reverse order
    (unbounded preceding to current row), which Spark evaluates
    incrementally, one pass per cell series. Both Window operators and the
    monthly aggregation share the ``cell_id`` partitioning of the days.
    """
    keys = ("combination", "cell_id")
    ok = F.col("suitable").cast("int")
    ahead = Window.partitionBy(*keys).orderBy("date")
    out = days
    for w in windows:
        starts = F.coalesce(F.sum(ok).over(ahead.rowsBetween(0, w - 1)) == w, F.lit(False))
        out = out.withColumn(f"start_{w}", F.when(starts, F.col("date")))
    behind = Window.partitionBy(*keys).orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for w in windows:
        nxt = F.min(f"start_{w}").over(behind)
        out = out.withColumn(f"wait_{w}", F.date_diff(nxt, F.col("date")))
    agg = out.groupBy("combination", "cell_id", "lat", "lon", F.month("date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"),
        *[F.count_if(F.col(f"wait_{w}").isNull()).alias(f"n_censored_{w}") for w in windows],
        *[F.avg(f"wait_{w}").alias(f"mean_wait_{w}") for w in windows],
        *[F.max(f"wait_{w}").alias(f"max_wait_{w}") for w in windows],
    )
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(w).alias("window_days"),
                    F.col(f"n_censored_{w}").alias("n_censored"),
                    F.col(f"mean_wait_{w}").cast("double").alias("mean_wait_days"),
                    F.col(f"max_wait_{w}").cast("int").alias("max_wait_days"),
                )
                for w in windows
            ]
        )
    ).alias("s")
    return agg.select("combination", "cell_id", "lat", "lon", "month", "n_days", stack).select(
        "combination", "cell_id", "lat", "lon", "month", "s.window_days", "n_days", "s.n_censored",
        "s.mean_wait_days", "s.max_wait_days",
    )

"""Monthly statistics of suitable days.

* mean: share of suitable days per calendar month, all years pooled;
* yearly shares: the same share per year and month;
* extremes: quantiles across years of the yearly shares (bad, typical and
  good year), linear interpolation, years without days skipped;
* windows: share of days at the centre of a fully suitable frame.

The pooled mean weights days, the quantiles weight years, so the mean is not
the mean of the yearly shares when years differ in length or coverage.

All statistics of a run come from one per-year-month summary, computed in a
single pass over the combination-days; the summary is a few hundred rows per
cell, so the final groupings are cheap and stay on the ``cell_id``
partitioning of the days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from .windows import flag_column, with_window_flags

CELL = ("cell_id", "lat", "lon")


def _share(n: str | Column, d: str | Column) -> Column:
    return F.try_divide(F.col(n) if isinstance(n, str) else n, F.col(d) if isinstance(d, str) else d).cast("double")


def monthly_climatology(days: DataFrame, keys: Sequence[str] = ("combination",)) -> DataFrame:
    """Share of suitable days per key, cell and calendar month, pooled."""
    return days.groupBy(*keys, *CELL, F.month("date").cast("int").alias("month")).agg(
        F.avg(F.col("suitable").cast("int")).alias("fraction")
    )


def year_month_means(days: DataFrame, keys: Sequence[str] = ("combination",)) -> DataFrame:
    """Share of suitable days per key, cell, year and month."""
    return days.groupBy(
        *keys, *CELL, F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month")
    ).agg(F.avg(F.col("suitable").cast("int")).alias("fraction"))


def _stack_quantiles(values: Column, quantiles: Sequence[float]) -> Column:
    return F.explode(
        F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), values.alias("fraction"))
    )


def extreme_climatology(
    yearly: DataFrame,
    quantiles: Sequence[float] = config.QUANTILES,
    keys: Sequence[str] = ("combination",),
    approximate: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Quantiles across years of the yearly shares, per key, cell and month.

    ``percentile`` is exact and interpolates linearly, like NumPy. A group
    holds one value per year, so exact quantiles are cheap. ``approximate``
    uses ``percentile_approx``, which returns one of the yearly values.
    """
    qs = [float(q) for q in quantiles]
    if approximate:
        agg = F.percentile_approx("fraction", qs, accuracy)
    else:
        agg = F.percentile("fraction", qs)
    out = yearly.where(F.col("fraction").isNotNull()).groupBy(*keys, *CELL, "month").agg(agg.alias("values"))
    return out.select(*keys, *CELL, "month", _stack_quantiles(F.col("values"), qs).alias("q")).select(
        *keys, *CELL, "month", F.col("q.quantile").alias("quantile"), F.col("q.fraction").alias("fraction")
    )


def monthly_summary(
    days: DataFrame,
    windows: Sequence[int] = config.WINDOWS,
    keys: Sequence[str] = ("combination",),
    place: Sequence[str] = CELL,
) -> DataFrame:
    """Per key, place, year and month: ``n_days``, ``n_suitable`` and
    ``flag_<w>`` counts of days centred in a fully suitable window. A place is
    a grid cell by default; its first column identifies it."""
    flagged = with_window_flags(days, keys=(*keys, place[0]), windows=windows) if windows else days
    return flagged.groupBy(
        *keys, *place, F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("suitable")).alias("n_suitable"),
        *[F.sum(flag_column(w)).alias(flag_column(w)) for w in windows],
    )


PRODUCT_COLUMNS = ("statistic", "combination", "cell_id", "lat", "lon", "month", "window_days", "quantile", "fraction")


def products_from_summary(
    summary: DataFrame,
    windows: Sequence[int] = config.WINDOWS,
    quantiles: Sequence[float] = config.QUANTILES,
    statistics: Sequence[str] = ("windows", "mean", "extremes"),
    place: Sequence[str] = CELL,
) -> DataFrame:
    """The three statistics as one long table ``statistic, combination,
    cell_id, lat, lon, month, window_days, quantile, fraction``; unused
    ``window_days`` or ``quantile`` is NULL. ``place`` names the columns in
    place of the cell's, as in ``monthly_summary``.

    One aggregation per combination, cell and month computes the pooled
    counts, the window counts and the quantiles of the yearly shares side by
    side, and its rows are unpivoted last. The summary is therefore read
    once, whichever statistics a consumer keeps.
    """
    keys = ["combination", *place, "month"]
    qs = [float(q) for q in quantiles]
    aggs = [
        F.sum("n_days").alias("n_days"),
        F.sum("n_suitable").alias("n_suitable"),
        *[F.sum(flag_column(w)).alias(flag_column(w)) for w in windows],
    ]
    if "extremes" in statistics:
        aggs.append(F.percentile(_share("n_suitable", "n_days"), qs).alias("yearly_quantiles"))
    pooled = summary.groupBy(*keys).agg(*aggs)

    def item(statistic: str, window_days, quantile, fraction: Column) -> Column:
        return F.struct(
            F.lit(statistic).alias("statistic"),
            F.lit(window_days).cast("int").alias("window_days"),
            F.lit(quantile).cast("double").alias("quantile"),
            fraction.cast("double").alias("fraction"),
        )

    items = []
    if "windows" in statistics:
        items += [item("windows", w, None, _share(flag_column(w), "n_days")) for w in windows]
    if "mean" in statistics:
        items.append(item("mean", None, None, _share("n_suitable", "n_days")))
    if "extremes" in statistics:
        items += [item("extremes", None, q, F.element_at("yearly_quantiles", i + 1)) for i, q in enumerate(qs)]
    out = pooled.select(*keys, F.explode(F.array(*items)).alias("p"))
    return out.select("p.statistic", *keys, "p.window_days", "p.quantile", "p.fraction")


def select_slice(products: DataFrame, statistic: str, month: int | None = None, window_days: int | None = None,
                 quantile: float | None = None) -> DataFrame:
    """One slice of a product table picked by value, never by position, so
    products holding other or fewer months, lengths or quantiles work the
    same; a value that is absent gives no rows."""
    cond = F.col("statistic") == statistic
    for col, value in (("month", month), ("window_days", window_days), ("quantile", quantile)):
        if value is not None:
            cond = cond & (F.col(col) == value)
    return products.where(cond)


def climatology_products(
    days: DataFrame,
    windows: Sequence[int] = config.WINDOWS,
    quantiles: Sequence[float] = config.QUANTILES,
) -> DataFrame:
    """All three statistics of the combination-days in one plan."""
    return products_from_summary(monthly_summary(days, windows), windows, quantiles)


def map_statistics(summary: DataFrame, windows: Sequence[int] = config.WINDOWS) -> DataFrame:
    """Per combination, cell and month: the pooled share of suitable days and
    ``ww<w>`` window likelihoods side by side, in one aggregation."""
    return summary.groupBy("combination", *CELL, "month").agg(
        _share(F.sum("n_suitable"), F.sum("n_days")).alias("fraction"),
        *[_share(F.sum(flag_column(w)), F.sum("n_days")).alias(f"ww{w}") for w in windows],
    )


def period_comparison(days: DataFrame, period_a: tuple[int, int], period_b: tuple[int, int]) -> DataFrame:
    """Pooled monthly shares in two year ranges and their change (b - a)."""
    y = F.year("date")
    in_a = y.between(*period_a)
    in_b = y.between(*period_b)
    ok = F.col("suitable")
    out = days.where(in_a | in_b).groupBy("combination", *CELL, F.month("date").cast("int").alias("month")).agg(
        _share(F.count_if(in_a & ok), F.nullif(F.count_if(in_a), F.lit(0))).alias("fraction_a"),
        _share(F.count_if(in_b & ok), F.nullif(F.count_if(in_b), F.lit(0))).alias("fraction_b"),
    )
    return out.withColumn("change", F.col("fraction_b") - F.col("fraction_a"))


def best_month(monthly: DataFrame) -> DataFrame:
    """Per combination and cell, the month with the largest share (ties to
    the smallest month) and the number of months with a share."""
    valid = monthly.where(F.col("fraction").isNotNull())
    best = F.max(F.struct(F.col("fraction"), (-F.col("month")).alias("neg_month")))
    out = valid.groupBy("combination", *CELL).agg(best.alias("b"), F.count(F.lit(1)).cast("int").alias("n_months"))
    return out.select(
        "combination", *CELL, (-F.col("b.neg_month")).cast("int").alias("month"), F.col("b.fraction").alias("fraction"), "n_months"
    )


def criterion_days(exceedance: DataFrame) -> DataFrame:
    """Criterion-days suitable when the count is known and 0."""
    return exceedance.select(
        "criterion", *CELL, "date", F.coalesce(F.col("exceed_count") == 0, F.lit(False)).alias("suitable")
    )


def criterion_monthly_climatology(exceedance: DataFrame) -> DataFrame:
    """Per criterion, cell and month: days, days at 0 and their ratio."""
    d = criterion_days(exceedance)
    return d.groupBy("criterion", *CELL, F.month("date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if("suitable").alias("n_suitable"),
    ).withColumn("fraction", _share("n_suitable", "n_days"))


def annual_exceedance_totals(exceedance: DataFrame) -> DataFrame:
    """Per criterion, cell and year: total hours (or ice days) over the
    limit, days, days with a missing count and the largest daily count."""
    return exceedance.groupBy("criterion", "cell_id", F.year("date").cast("int").alias("year")).agg(
        F.coalesce(F.sum("exceed_count"), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("exceed_count").isNull()).alias("n_null"),
        F.max("exceed_count").alias("max_daily"),
    )

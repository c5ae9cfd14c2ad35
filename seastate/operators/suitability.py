"""Suitable days: single criteria and combinations of criteria.

A criterion-day is suitable when its count of hours over the limit is known
and within the tolerance. A combination holds on a day only when every one of
its criteria has a row that day (the criteria align as an inner join) and
none is exceeded beyond its tolerance. A missing count is unsuitable.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..sources.tables import dealt


def within_tolerance(count: Column, allowed: Column, literal: bool = False) -> Column:
    """Count at most ``allowed``; NULL counts are unsuitable.

    ``literal=True`` applies the literal rule instead, under which a count
    of exactly one hour also fails, whatever the tolerance.
    """
    ok = count <= allowed
    if literal:
        ok = ok & (count != 1)
    return F.coalesce(ok, F.lit(False))


def suitable_days(
    exceedance: DataFrame,
    tolerance: Mapping[str, int] = config.CRITERION_TOLERANCE,
    literal: bool = False,
) -> DataFrame:
    """Per criterion, cell and date: suitable or not, with the tolerance of
    the criterion's variable (0 for variables not listed)."""
    allowed = F.lit(0)
    for variable, hours in tolerance.items():
        allowed = F.when(F.col("variable") == variable, F.lit(hours)).otherwise(allowed)
    return exceedance.select(
        "criterion",
        "cell_id",
        "lat",
        "lon",
        "date",
        within_tolerance(F.col("exceed_count"), allowed, literal).alias("suitable"),
    )


def _rule_rows(exceedance: DataFrame, rules: DataFrame) -> DataFrame:
    # Each criterion-day fans out to the combinations that use it. Rules are a
    # configuration table of a few rows, hence the broadcast.
    r = rules.select("combination", "variable", "threshold", "allowed_hours", "n_criteria")
    return exceedance.join(F.broadcast(r), ["variable", "threshold"])


def by_cell(exceedance: DataFrame, num_partitions: int | None = None, rows: int | None = None) -> DataFrame:
    """Hash-partition by ``cell_id`` once. Every later step (combining per
    day, windows along a cell's days, monthly and yearly groups) keys on a
    superset of ``cell_id``, so none of them shuffles again. A cell holds at
    most one row per criterion and day, so no partition key is skewed. The number
    of partitions follows the number of ``rows``, which are counted if not given."""
    if num_partitions:
        return exceedance.repartition(num_partitions, "cell_id")
    return dealt(exceedance, "cell_id", rows=rows, series=("date", "exceed_count"))


def combine_criteria(exceedance: DataFrame, rules: DataFrame, partitioned: bool = False, n_rows: int | None = None) -> DataFrame:
    """Combination-days: ``combination, cell_id, lat, lon, date, n_criteria,
    suitable``. A row exists only where every criterion of the combination
    has a row for the cell and date. ``n_rows`` is passed to ``by_cell``."""
    src = exceedance if partitioned else by_cell(exceedance, rows=n_rows)
    rows = _rule_rows(src, rules)
    agg = rows.groupBy("combination", "cell_id", "lat", "lon", "date").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.first("n_criteria").alias("n_criteria"),
        F.bool_and(within_tolerance(F.col("exceed_count"), F.col("allowed_hours"))).alias("suitable"),
    )
    return agg.where(F.col("n_present") == F.col("n_criteria")).select(
        "combination", "cell_id", "lat", "lon", "date", F.col("n_criteria").cast("int"), "suitable"
    )


def combination_coverage(exceedance: DataFrame, rules: DataFrame) -> DataFrame:
    """Per combination and cell: dates covered by every criterion
    (complete), by only some (partial), complete dates with a missing count,
    and workable dates."""
    rows = _rule_rows(by_cell(exceedance), rules)
    per_day = rows.groupBy("combination", "cell_id", "date").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.first("n_criteria").alias("n_criteria"),
        F.max(F.col("exceed_count").isNull().cast("int")).alias("has_null"),
        F.bool_and(within_tolerance(F.col("exceed_count"), F.col("allowed_hours"))).alias("suitable"),
    )
    complete = F.col("n_present") == F.col("n_criteria")
    return per_day.groupBy("combination", "cell_id").agg(
        F.first("n_criteria").cast("int").alias("n_criteria"),
        F.count_if(complete).alias("n_complete"),
        F.count_if(~complete).alias("n_partial"),
        F.count_if(complete & (F.col("has_null") == 1)).alias("n_null"),
        F.count_if(complete & F.col("suitable")).alias("n_suitable"),
    )


def limiting_criteria(exceedance: DataFrame, rules: DataFrame) -> DataFrame:
    """What stops the work: per combination, criterion, cell and month, the
    combination-days, those on which the criterion fails and those on which no
    other one does. The last number is what lifting the criterion would gain."""
    names = rules.select("combination", "variable", "threshold", "criterion", "allowed_hours", "n_criteria")
    rows = by_cell(exceedance.drop("criterion")).join(F.broadcast(names), ["variable", "threshold"])
    failed = ~within_tolerance(F.col("exceed_count"), F.col("allowed_hours"))
    # A day's list is as long as the combination has criteria.
    per_day = rows.groupBy("combination", "cell_id", "lat", "lon", "date").agg(
        F.collect_list(F.struct("criterion", failed.alias("failed"))).alias("criteria"),
        F.count_if(failed).alias("n_failing"),
        F.first("n_criteria").alias("n_criteria"),
    )
    complete = per_day.where(F.size("criteria") == F.col("n_criteria"))
    each = complete.select(
        "combination", "cell_id", "lat", "lon", F.month("date").cast("int").alias("month"), "n_failing", F.inline("criteria")
    )
    return each.groupBy("combination", "criterion", "cell_id", "lat", "lon", "month").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if("failed").alias("n_failed"),
        F.count_if(F.col("failed") & (F.col("n_failing") == 1)).alias("n_sole"),
    )

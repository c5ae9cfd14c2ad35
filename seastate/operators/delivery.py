"""The delivered daily exceedance store: file choice, loading and reports.

The store holds one file per variable and month with all thresholds of the
variable; some months have no file and some a second copy. Loading picks one
file per variable-month, maps stored float32 thresholds to configured limits
and names each criterion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.expressions import criterion_name, nan_to_null
from ..sources.tables import literal_rows


def period_filter(col: str, first_year: int, last_year: int):
    """Timestamp range of whole years, both ends included. Written as a range
    on the raw column so Parquet row groups and partitions are pruned."""
    c = F.col(col)
    return (c >= F.lit(f"{first_year}-01-01 00:00:00").cast("timestamp_ntz")) & (
        c < F.lit(f"{last_year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    )


def first_file_per_month(delivery: DataFrame) -> DataFrame:
    """One row per delivered file and variable-month: ``chosen`` marks the
    smallest ``source_file`` of its variable-month (byte order), ``n_rows``
    counts the file's rows in that month."""
    files = delivery.groupBy(
        "variable", F.year("time").alias("year"), F.month("time").alias("month"), "source_file"
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    first = files.groupBy("variable", "year", "month").agg(F.min("source_file").alias("first_file"))
    return (
        files.join(first, ["variable", "year", "month"])
        .withColumn("chosen", F.col("source_file") == F.col("first_file"))
        .select("variable", "year", "month", "source_file", "chosen", "n_rows")
    )


def first_files(rows: DataFrame) -> DataFrame:
    """The smallest ``source_file`` of each ``variable``, ``year`` and ``month``.

    The smallest string takes a sort. Repeated names are dropped and the few left are
    dealt by month before it; else Spark would leave out the first step and sort all rows.
    """
    files = rows.select("variable", "year", "month", "source_file").distinct()
    return files.repartition("variable", "year", "month").groupBy("variable", "year", "month").agg(F.min("source_file").alias("source_file"))


def keep_first_file(delivery: DataFrame) -> DataFrame:
    """Rows of the smallest ``source_file`` of each variable-month.

    The file choice is a small aggregate (one row per variable-month: at
    most variables x months of the period) joined back as a broadcast, so the
    delivery itself is never shuffled for it.
    """
    keyed = delivery.withColumn("year", F.year("time")).withColumn("month", F.month("time"))
    return keyed.join(F.broadcast(first_files(keyed)), ["variable", "year", "month", "source_file"], "left_semi").drop(
        "year", "month"
    )


def load_delivery(
    delivery: DataFrame,
    limits: DataFrame,
    first_year: int = config.FIRST_YEAR,
    last_year: int = config.LAST_YEAR,
) -> DataFrame:
    """Tidy exceedance table of named criteria from the delivered store.

    Keeps the configured years and variables, one file per variable-month,
    and the rows whose stored float32 threshold equals a configured limit
    rounded to float32. ``threshold`` is the decimal limit; NaN counts are
    NULL.
    """
    variables = limits.select("variable").distinct()
    rows = delivery.where(period_filter("time", first_year, last_year))
    rows = rows.join(F.broadcast(variables), "variable", "left_semi")
    return match_limits(keep_first_file(rows), limits)


def match_limits(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Delivered rows whose stored float32 threshold equals a limit rounded
    to float32, as tidy criterion rows (the limits table is configuration,
    hence the broadcast)."""
    lim = limits.select("variable", F.col("threshold32").alias("stored"), "threshold", "criterion")
    matched = rows.withColumnRenamed("threshold", "stored").join(F.broadcast(lim), ["variable", "stored"])
    return matched.select(
        "criterion",
        "variable",
        "threshold",
        "cell_id",
        "lat",
        "lon",
        F.to_date("time").alias("date"),
        nan_to_null("exceed_count").cast("bigint").alias("exceed_count"),
    )


def month_spine(spark: SparkSession, variables: Sequence[str], first_year: int, last_year: int) -> DataFrame:
    """Every (variable, year, month) of the period."""
    months = spark.range(first_year * 12, (last_year + 1) * 12).select(
        (F.col("id") / 12).cast("int").alias("year"), (F.col("id") % 12 + 1).cast("int").alias("month")
    )
    v = literal_rows(spark, [("variable", "string")], [(x,) for x in variables])
    return v.crossJoin(months)


def missing_months(
    spark: SparkSession,
    delivery: DataFrame,
    variables: Sequence[str] = config.VARIABLES,
    first_year: int = config.FIRST_YEAR,
    last_year: int = config.LAST_YEAR,
) -> DataFrame:
    """Variable-months of the period with no delivered row in any file."""
    present = (
        delivery.where(period_filter("time", first_year, last_year))
        .groupBy("variable", F.year("time").alias("year"), F.month("time").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spine = month_spine(spark, variables, first_year, last_year)
    return spine.join(present, ["variable", "year", "month"], "left_anti").select(
        "variable", F.col("year").cast("int"), F.col("month").cast("int")
    )


def select_threshold(delivery: DataFrame, variable: str, limit: str) -> DataFrame:
    """One criterion picked by exact limit (compared in float32), from all
    files, named as a criterion."""
    thr = F.lit(limit).cast("double").cast("float")
    return delivery.where((F.col("variable") == variable) & (F.col("threshold") == thr)).select(
        criterion_name(F.lit(variable), F.lit(limit)).alias("criterion"),
        "cell_id",
        "lat",
        "lon",
        F.to_date("time").alias("date"),
        nan_to_null("exceed_count").cast("bigint").alias("exceed_count"),
        "source_file",
    )


def select_period(delivery: DataFrame, first_year: int, last_year: int, month: int | None = None) -> DataFrame:
    """Rows whose time lies in the year range (both ends included) and, if
    given, in one calendar month; rows are kept unchanged."""
    out = delivery.where(period_filter("time", first_year, last_year))
    if month is not None:
        out = out.where(F.month("time") == month)
    return out

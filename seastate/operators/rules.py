"""Rule tables: limits to count and combinations of criteria.

Rules are configuration, a few rows each, so they join as broadcasts:
adding a rule adds rows, not Spark jobs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.expressions import criterion_name, limit_number, limit_text
from ..sources.tables import literal_rows


def limits_table(spark: SparkSession, limits: Iterable[tuple[str, str]] = config.DEFAULT_LIMITS) -> DataFrame:
    """Limits as rows: ``variable, threshold double, threshold32 float,
    criterion``. ``threshold32`` is the limit rounded to float32, the form in
    which stored thresholds and float32 values are compared."""
    rows = [(v, str(lim)) for v, lim in limits]
    return limits_from_text(literal_rows(spark, [("variable", "string"), ("limit", "string")], rows))


def limits_from_text(df: DataFrame) -> DataFrame:
    """Distinct ``(variable, limit)`` rows as the limits table."""
    return (
        df.select(
            "variable",
            limit_number("limit").alias("threshold"),
            criterion_name(F.col("variable"), limit_text("limit")).alias("criterion"),
        )
        .withColumn("threshold32", F.col("threshold").cast("float"))
        .dropDuplicates(["variable", "threshold"])
    )


def normalize_rules(limit_rules: DataFrame) -> DataFrame:
    """Clean criterion table per combination.

    Limits are trimmed and read as decimal numbers (a limit that is not a
    number is an error). Listings of the same criterion within a combination
    merge into one row with the smallest ``allowed_hours``, NULL counting as 0.
    ``n_criteria`` is the number of distinct criteria of the combination.
    """
    typed = limit_rules.select(
        "combination",
        "variable",
        limit_number("limit").alias("threshold"),
        criterion_name(F.col("variable"), limit_text("limit")).alias("criterion"),
        F.coalesce(F.col("allowed_hours"), F.lit(0)).alias("allowed_hours"),
    )
    merged = typed.groupBy("combination", "variable", "threshold").agg(
        F.min("criterion").alias("criterion"), F.min("allowed_hours").cast("int").alias("allowed_hours")
    )
    return merged.withColumn(
        "n_criteria", F.count(F.lit(1)).over(Window.partitionBy("combination")).cast("int")
    ).select("combination", "variable", "threshold", "criterion", "allowed_hours", "n_criteria")


def rule_limits(rules: DataFrame) -> DataFrame:
    """The distinct limits named by normalised rules, as a limits table."""
    return (
        rules.select("variable", "threshold", "criterion")
        .dropDuplicates(["variable", "threshold"])
        .withColumn("threshold32", F.col("threshold").cast("float"))
    )

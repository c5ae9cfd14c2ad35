"""Model versus reanalysis: criterion statistics on both sources.

Each source keeps its own grid; the comparison happens after area means,
so nothing is regridded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.expressions import nan_to_null
from .areas import area_weighted_mean
from .climatology import criterion_days, monthly_summary

STAT_COLUMNS = ("criterion", "cell_id", "lat", "lon", "month", "quantile", "fraction")


def read_reanalysis(stats: DataFrame, aliases: DataFrame) -> DataFrame:
    """Reanalysis rows under the model's criterion names and labels; rows
    and aliases without a counterpart are dropped, NaN fractions are NULL.
    The alias table is configuration, hence the broadcast."""
    a = aliases.where(F.col("reanalysis_criterion").isNotNull()).select(
        F.col("reanalysis_criterion").alias("rc"), F.col("criterion").alias("model_criterion"), "label"
    )
    joined = stats.join(F.broadcast(a), stats.criterion == a.rc)
    return joined.select(
        F.col("model_criterion").alias("criterion"),
        "label",
        "cell_id",
        "lat",
        "lon",
        "month",
        "quantile",
        nan_to_null(F.col("fraction")).alias("fraction"),
    )


def criterion_summary(exceedance: DataFrame) -> DataFrame:
    """Per criterion, cell, year and month: days, and days at 0."""
    return monthly_summary(criterion_days(exceedance), (), ("criterion",))


def criterion_statistics(summary: DataFrame, quantiles: Sequence[float] = config.QUANTILES) -> DataFrame:
    """Per criterion, cell and month: the pooled share of days at 0 (quantile
    NULL) and quantiles of the yearly shares, both from one ``criterion_summary``."""
    qs = [float(q) for q in quantiles]
    share = F.try_divide("n_suitable", "n_days").cast("double")
    pooled = summary.groupBy("criterion", "cell_id", "lat", "lon", "month").agg(
        F.try_divide(F.sum("n_suitable"), F.sum("n_days")).cast("double").alias("mean"), F.percentile(share, qs).alias("yearly")
    )
    items = [(None, F.col("mean")), *((q, F.element_at("yearly", i + 1)) for i, q in enumerate(qs))]
    stacked = F.array(*[F.struct(F.lit(q).cast("double").alias("quantile"), value.alias("fraction")) for q, value in items])
    return pooled.withColumn("s", F.explode(stacked)).select("criterion", "cell_id", "lat", "lon", "month", "s.quantile", "s.fraction")


def model_criteria(aliases: DataFrame) -> DataFrame:
    """Criteria that have a reanalysis counterpart."""
    return aliases.where(F.col("reanalysis_criterion").isNotNull()).select("criterion", "label")


def stack_sources(model: DataFrame, reanalysis: DataFrame) -> DataFrame:
    """Model and reanalysis statistics per cell under a ``source`` label."""
    m = model.select(F.lit("model").alias("source"), *STAT_COLUMNS)
    r = reanalysis.select(F.lit("reanalysis").alias("source"), *STAT_COLUMNS)
    return m.unionByName(r)


def compare_sources(model: DataFrame, reanalysis: DataFrame, areas: DataFrame, labels: DataFrame,
                    roles: Sequence[str] = ("verification", "both")) -> DataFrame:
    """Area means of both sources on their own grids, full outer joined on
    area, criterion, month and quantile (NULL for the mean), with
    ``difference = model - reanalysis``."""
    keys = ["criterion", "month", "quantile"]
    m = area_weighted_mean(model, areas, keys, roles=roles).withColumnRenamed("fraction", "model")
    r = area_weighted_mean(reanalysis, areas, keys, roles=roles).withColumnRenamed("fraction", "reanalysis")
    # A NULL quantile marks the mean; give it a sentinel key for the join.
    qk = F.coalesce(F.col("quantile"), F.lit(-1.0))
    m = m.withColumn("qk", qk).drop("quantile")
    r = r.withColumn("qk", qk).drop("quantile")
    joined = m.join(r, ["area", "criterion", "month", "qk"], "full")
    joined = joined.join(F.broadcast(labels), "criterion", "left")
    return joined.select(
        "area",
        "criterion",
        "label",
        F.col("month").cast("int"),
        F.when(F.col("qk") >= 0, F.col("qk")).alias("quantile"),
        "model",
        "reanalysis",
        (F.col("model") - F.col("reanalysis")).alias("difference"),
    )


def compare_runs(delivered: DataFrame, new_run: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Monthly shares of two model runs side by side, and whether the new one leaves
    the delivered run's range between a bad and a good year.

    Both are product tables with the statistics ``mean`` and, for the delivered run,
    ``extremes``. Where a run has no share, its columns and the verdict are null.
    """
    keys = ["combination", "cell_id", "month"]

    def of(quantile: float):
        return F.max(F.when(F.col("quantile") == quantile, F.col("fraction")))

    old = delivered.groupBy(*keys, "lat", "lon").agg(
        F.max(F.when(F.col("statistic") == "mean", F.col("fraction"))).alias("delivered"), of(0.05).alias("low"), of(0.95).alias("high")
    )
    new = new_run.where(F.col("statistic") == "mean").select(
        *keys, F.col("lat").alias("new_lat"), F.col("lon").alias("new_lon"), F.col("fraction").alias("new_run")
    )
    outside = (F.col("new_run") < F.col("low") - tolerance) | (F.col("new_run") > F.col("high") + tolerance)
    return old.join(new, keys, "full").select(
        "combination", "cell_id", F.coalesce("lat", "new_lat").alias("lat"), F.coalesce("lon", "new_lon").alias("lon"), "month",
        "delivered", "new_run", (F.col("new_run") - F.col("delivered")).alias("change"), "low", "high", outside.alias("outside"),
    )

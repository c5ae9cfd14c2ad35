"""Wind climate from raw samples: resource figures and design speeds."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import nan_to_null

#: Density of air at sea level, kg/m3.
AIR_DENSITY = 1.225
#: Wind speed at hub height above which turbines stop, m/s.
STOP_SPEED = 25.0
EULER_GAMMA = 0.5772156649


def wind_resource(samples: DataFrame, stop_speed: float = STOP_SPEED) -> DataFrame:
    """Per cell and calendar month: mean wind at 10 m and 100 m, shear exponent,
    power density (W/m2) and the share of time above ``stop_speed``.

    Only sample times with a value at both heights count, each once; of values
    delivered repeatedly the largest holds. The first aggregation pairs the heights
    by sample time, so no join is needed, and its groups are a few rows each, however
    densely a cell is sampled.
    """
    value = nan_to_null(F.col("value")).cast("double")
    pairs = samples.groupBy("cell_id", "lat", "lon", "ts").agg(
        F.max(F.when(F.col("variable") == "10ws", value)).alias("low"),
        F.max(F.when(F.col("variable") == "100ws", value)).alias("high"),
    ).where("low is not null and high is not null")
    stats = pairs.groupBy("cell_id", "lat", "lon", F.month("ts").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("low").alias("mean_10"),
        F.avg("high").alias("mean_100"),
        (0.5 * AIR_DENSITY * F.avg(F.col("high") * F.col("high") * F.col("high"))).alias("power_density"),
        F.avg((F.col("high") > stop_speed).cast("int")).alias("stop_share"),
    )
    both = (F.col("mean_10") > 0) & (F.col("mean_100") > 0)
    shear = F.when(both, F.ln(F.col("mean_100") / F.col("mean_10")) / math.log(10))
    return stats.select("cell_id", "lat", "lon", "month", "n_pairs", "mean_10", "mean_100", shear.alias("shear"), "power_density", "stop_share")


def extreme_wind(samples: DataFrame, return_years: Sequence[int] = (10, 50, 100)) -> DataFrame:
    """Per variable and cell the speed expected to be exceeded once in
    ``return_years``: a Gumbel distribution fitted to the yearly maxima by moments.
    A single year gives no level."""
    value = nan_to_null(F.col("value")).cast("double")
    yearly = samples.groupBy("variable", "cell_id", "lat", "lon", F.year("ts").alias("year")).agg(F.max(value).alias("highest"))
    moments = yearly.where("highest is not null").groupBy("variable", "cell_id", "lat", "lon").agg(
        F.count(F.lit(1)).cast("int").alias("n_years"), F.avg("highest").alias("mean"), F.stddev_samp("highest").alias("spread")
    )
    scale = F.col("spread") * (math.sqrt(6) / math.pi)
    levels = [
        F.struct(
            F.lit(years).cast("int").alias("return_years"),
            (F.col("mean") + scale * (-math.log(-math.log(1 - 1 / years)) - EULER_GAMMA)).alias("level"),
        )
        for years in return_years
    ]
    out = moments.select("variable", "cell_id", "lat", "lon", "n_years", F.inline(F.array(*levels)))
    return out.select(
        "variable", "cell_id", "lat", "lon", "return_years", "n_years", F.when(F.col("n_years") > 1, F.col("level")).alias("level")
    )

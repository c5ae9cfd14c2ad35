"""Named latitude/longitude boxes and area means.

Boxes may come with their bounds in either order and include their bounds;
they do not wrap at the antimeridian. The area table is configuration (a
handful of boxes), so cells meet it in a broadcast range join: every cell
row is tested against every box without moving the cell rows.

Area means have two stages: a plain mean per latitude row over the box's
cells (NULLs skipped), then a cos(latitude)-weighted mean over rows. A row
whose cells are all NULL contributes 0 but keeps its weight, unless
``renormalize=True`` leaves it out of both sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_areas(areas: DataFrame) -> DataFrame:
    """Areas with ordered bounds ``lat_min, lat_max, lon_min, lon_max`` and
    trimmed titles."""
    return areas.select(
        "area",
        F.regexp_replace("title", r"^\s+|\s+$", "").alias("title"),
        "role",
        F.least("lat_a", "lat_b").alias("lat_min"),
        F.greatest("lat_a", "lat_b").alias("lat_max"),
        F.least("lon_a", "lon_b").alias("lon_min"),
        F.greatest("lon_a", "lon_b").alias("lon_max"),
    )


def in_box(lat: Column, lon: Column, lat_a, lat_b, lon_a, lon_b) -> Column:
    """Inside a box whose bounds may be given in either order, bounds included."""
    return lat.between(F.least(lat_a, lat_b), F.greatest(lat_a, lat_b)) & lon.between(
        F.least(lon_a, lon_b), F.greatest(lon_a, lon_b)
    )


def select_bbox(cells: DataFrame, lat_bounds: tuple[float, float], lon_bounds: tuple[float, float]) -> DataFrame:
    """Rows whose cell lies inside the box."""
    return cells.where(
        in_box(F.col("lat"), F.col("lon"), F.lit(lat_bounds[0]), F.lit(lat_bounds[1]), F.lit(lon_bounds[0]), F.lit(lon_bounds[1]))
    )


def with_roles(areas: DataFrame, roles: Sequence[str] | None) -> DataFrame:
    return areas if roles is None else areas.where(F.col("role").isin(list(roles)))


def assign_areas(rows: DataFrame, areas: DataFrame, roles: Sequence[str] | None = None) -> DataFrame:
    """Every row paired with every area containing its cell (a row in two
    overlapping boxes appears twice). Adds ``area``, ``role`` and ``title``."""
    a = ordered_areas(with_roles(areas, roles)).select(
        "area", "role", F.col("title").alias("area_title"), "lat_min", "lat_max", "lon_min", "lon_max"
    )
    joined = rows.join(
        F.broadcast(a),
        F.col("lat").between(F.col("lat_min"), F.col("lat_max")) & F.col("lon").between(F.col("lon_min"), F.col("lon_max")),
    )
    return joined.drop("lat_min", "lat_max", "lon_min", "lon_max")


def zonal_mean(rows: DataFrame, keys: Sequence[str], value: str = "fraction") -> DataFrame:
    """Plain mean per area, key and latitude over the area's cells."""
    return rows.groupBy("area", *keys, "lat").agg(F.avg(value).alias(value))


def weighted_over_latitudes(zonal: DataFrame, keys: Sequence[str], value: str = "fraction", renormalize: bool = False) -> DataFrame:
    """cos(latitude)-weighted mean of zonal means per area and key."""
    w = F.cos(F.radians("lat"))
    if renormalize:
        num = F.sum(F.col(value) * w)
        den = F.sum(F.when(F.col(value).isNotNull(), w))
    else:
        num = F.sum(F.coalesce(F.col(value), F.lit(0.0)) * w)
        den = F.sum(w)
    return zonal.groupBy("area", *keys).agg(F.try_divide(num, den).alias(value))


def area_weighted_mean(
    rows: DataFrame,
    areas: DataFrame,
    keys: Sequence[str],
    value: str = "fraction",
    roles: Sequence[str] | None = None,
    renormalize: bool = False,
) -> DataFrame:
    """Two-stage area mean of ``value`` per area and key; areas without
    cells give no rows."""
    assigned = assign_areas(rows, areas, roles)
    return weighted_over_latitudes(zonal_mean(assigned, keys, value), keys, value, renormalize)


def area_catalog(areas: DataFrame, model_cells: DataFrame, reanalysis_cells: DataFrame) -> DataFrame:
    """One row per area with ordered bounds, trimmed title and how many
    distinct model and reanalysis cells it holds (0 when none)."""
    base = ordered_areas(areas)

    def count_cells(cells: DataFrame, name: str) -> DataFrame:
        c = cells.select("cell_id", "lat", "lon").distinct()
        return assign_areas(c, areas).groupBy("area").agg(F.count_distinct("cell_id").alias(name))

    out = base.join(count_cells(model_cells, "n_model_cells"), "area", "left").join(
        count_cells(reanalysis_cells, "n_reanalysis_cells"), "area", "left"
    )
    return out.select(
        "area",
        "title",
        "role",
        "lat_min",
        "lat_max",
        "lon_min",
        "lon_max",
        F.coalesce("n_model_cells", F.lit(0)).cast("bigint").alias("n_model_cells"),
        F.coalesce("n_reanalysis_cells", F.lit(0)).cast("bigint").alias("n_reanalysis_cells"),
    )


def area_days(days: DataFrame, areas: DataFrame, roles: Sequence[str] | None = None) -> DataFrame:
    """One daily series per area and combination, for work that needs the whole
    area at once: ``combination, area, date, suitable``.

    An area's cells are those in its box with any combination-day. A date counts
    when all of them have a combination-day, and it is suitable when all of them
    are. Each series marks its first day, so the days are read once for both the
    cells of an area and their dates. Days are counted per date before anything is
    shuffled by area, so large areas stay cheap.
    """
    first = F.row_number().over(Window.partitionBy("combination", "cell_id").orderBy("date")) == 1
    inside = assign_areas(days.withColumn("first", first), areas, roles)
    daily = inside.groupBy("combination", "area", "date").agg(
        F.count(F.lit(1)).alias("n_present"), F.bool_and("suitable").alias("suitable"), F.count_if("first").alias("n_first")
    )
    n_cells = F.sum("n_first").over(Window.partitionBy("combination", "area"))
    whole = daily.withColumn("n_cells", n_cells).where(F.col("n_present") == F.col("n_cells"))
    return whole.select("combination", "area", "date", "suitable")


def area_profile(products: DataFrame, areas: DataFrame, roles: Sequence[str] = ("profile", "both")) -> DataFrame:
    """Mean, median and 5-95 % band of each profile area, combination and month, side
    by side, from the saved means and extremes."""
    stats = products.where(F.col("statistic").isin("mean", "extremes"))
    means = area_weighted_mean(stats, areas, ["combination", "month", "statistic", "quantile"], roles=roles)

    def of(chosen: Column) -> Column:
        return F.max(F.when(chosen, F.col("fraction")))

    bands = [of(F.col("quantile") == q).alias(name) for q, name in ((0.05, "q05"), (0.5, "q50"), (0.95, "q95"))]
    wide = means.groupBy("area", "combination", "month").agg(of(F.col("statistic") == "mean").alias("mean"), *bands)
    titled = wide.join(F.broadcast(areas.select("area", "title")), "area")
    return titled.select("area", "title", "combination", F.col("month").cast("int"), "mean", "q05", "q50", "q95")

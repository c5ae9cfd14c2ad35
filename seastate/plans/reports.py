"""Reports and jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input
tables (``wind_samples``, ``ice_daily``, ``exceed_delivery``,
``reanalysis_stats``, ``areas``, ``limit_rules``, ``source_aliases``) and
returns a DataFrame. Jobs that write tables do so in a fresh folder below
the session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import areas as area_ops
from ..operators import campaigns, climatology, delivery, exceedance, grid, quality, seasons, suitability, verification
from ..operators import wind_climate, windows, zones
from ..operators import rules as rules_ops
from ..session import cut_lineage, work_dir
from ..sources import gridfiles, store
from ..sources.tables import read_table, scan_observations as scan_tables
from . import jobs

PERIOD = f"{config.FIRST_YEAR}_{config.LAST_YEAR}"
PROFILE_ROLES = ("profile", "both")
VERIFICATION_ROLES = ("verification", "both")


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _limits(spark: SparkSession, variables=None) -> DataFrame:
    lim = rules_ops.limits_table(spark)
    return lim if variables is None else lim.where(F.col("variable").isin(list(variables)))


def _loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered store loaded for the standard period and limits."""
    return delivery.load_delivery(_t(spark, data_dir, "exceed_delivery"), _limits(spark))


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules_ops.normalize_rules(_t(spark, data_dir, "limit_rules"))


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    # The whole delivery is counted from the files' footers and bounds the rows loaded.
    delivered = _t(spark, data_dir, "exceed_delivery").count()
    return suitability.combine_criteria(_loaded(spark, data_dir), _rules(spark, data_dir), n_rows=delivered)


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return climatology.monthly_summary(_days(spark, data_dir))


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return climatology.products_from_summary(_summary(spark, data_dir))


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return climatology.monthly_climatology(_days(spark, data_dir))


def _model_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "exceed_delivery").select("cell_id", "lat", "lon")


# Sources and preparation -------------------------------------------------


def scan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw wind and ice fields as one long observation table."""
    return scan_tables(_t(spark, data_dir, "wind_samples"), _t(spark, data_dir, "ice_daily"))


def daily_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours over each wind limit per variable, cell and day."""
    wind = _t(spark, data_dir, "wind_samples")
    return exceedance.daily_exceedance(wind, _limits(spark, config.WIND_VARIABLES))


def ice_threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily flags of sea-ice thickness and concentration over each limit."""
    return exceedance.ice_threshold_flags(_t(spark, data_dir, "ice_daily"), _limits(spark, config.ICE_VARIABLES))


def rule_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-typed limit rules as a clean criterion table."""
    return _rules(spark, data_dir)


def first_file_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files per variable-month, the chosen one marked."""
    return delivery.first_file_per_month(_t(spark, data_dir, "exceed_delivery"))


def delivery_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered store as a tidy table of named criteria. The
    variable-months without a file are written beside it, to
    ``missing_months``."""
    table, missing = jobs.delivery_load_job(spark, _t(spark, data_dir, "exceed_delivery"), _limits(spark))
    missing.write.parquet(f"{work_dir(spark, 'delivery')}/missing_months")
    return table


def missing_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variable-months of the period without any delivered row."""
    return delivery.missing_months(spark, _t(spark, data_dir, "exceed_delivery"))


def select_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 m wind over 18 m/s, picked by exact limit from all files."""
    return delivery.select_threshold(_t(spark, data_dir, "exceed_delivery"), "10ws", "18")


def select_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows of February 1991 to 1993."""
    return delivery.select_period(_t(spark, data_dir, "exceed_delivery"), 1991, 1993, month=2)


def select_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct delivered cells inside a box given with reversed bounds."""
    cells = _model_cells(spark, data_dir).distinct()
    return area_ops.select_bbox(cells, (60.5, 60.0), (18.3, 17.4))


# Suitability and statistics ----------------------------------------------


def suitable_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Criterion-days within tolerance (3 hours for wind, none for ice)."""
    return suitability.suitable_days(_loaded(spark, data_dir))


def suitable_days_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Criterion-days under the literal tolerance rule (one hour fails)."""
    return suitability.suitable_days(_loaded(spark, data_dir), literal=True)


def combine_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workable combination-days."""
    return _days(spark, data_dir)


def combination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, partial, missing and workable days per combination and cell."""
    return suitability.combination_coverage(_loaded(spark, data_dir), _rules(spark, data_dir))


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of workable days per combination, cell and month."""
    return _monthly(spark, data_dir)


def year_month_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of workable days per combination, cell, year and month."""
    return climatology.year_month_means(_days(spark, data_dir))


def extreme_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """5, 50 and 95% quantiles across years of the monthly share."""
    return climatology.extreme_climatology(climatology.year_month_means(_days(spark, data_dir)))


def approx_extreme_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same quantiles from approximate percentiles."""
    return climatology.extreme_climatology(climatology.year_month_means(_days(spark, data_dir)), approximate=True)


def weather_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of days centred in 3, 5 and 7 workable days, gaps bridged."""
    return windows.weather_windows(_days(spark, data_dir))


def weather_windows_gap_break(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather-window likelihood where missing dates break windows."""
    return windows.weather_windows(_days(spark, data_dir), gaps="break")


def window_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, whether it is the centre of a fully workable window."""
    return windows.window_flags(_days(spark, data_dir))


def workable_run_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive workable days per combination, cell, start month
    and run length: how often a window of exactly that many days occurs."""
    return windows.run_length_distribution(_days(spark, data_dir))


def waiting_on_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to wait from each day until a 3-, 5- or 7-day workable run
    starts, summarised per combination, cell and month."""
    return windows.waiting_on_weather(_days(spark, data_dir))

def centered_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred 3-day mean of hours above 18 m/s at 10 m per cell."""
    series = _loaded(spark, data_dir).where(F.col("criterion") == "10ws_exceed18")
    out = windows.centered_rolling_mean(series.repartition("cell_id"))
    return out.select("cell_id", "lat", "lon", "date", "exceed_count", "rolling_mean")


def criterion_monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of days within each single limit per criterion, cell and month."""
    return climatology.criterion_monthly_climatology(_loaded(spark, data_dir))


def annual_exceedance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals over each limit per criterion and cell."""
    return climatology.annual_exceedance_totals(_loaded(spark, data_dir))


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the monthly share between 1990-1994 and 1995-1999."""
    return climatology.period_comparison(_days(spark, data_dir), (1990, 1994), (1995, 1999))


def best_month_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most workable calendar month per combination and cell."""
    return climatology.best_month(_monthly(spark, data_dir))


def criterion_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Criteria of the loaded store with labels and counts."""
    loaded = _loaded(spark, data_dir)
    stats = loaded.groupBy("criterion", "variable", "threshold").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("cell_id").alias("n_cells"),
        F.count_if(F.col("exceed_count").isNull()).alias("n_missing"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    aliases = _t(spark, data_dir, "source_aliases")
    out = stats.join(F.broadcast(aliases), "criterion", "left")
    return out.select(
        "criterion", "variable", "threshold", F.coalesce("label", "criterion").alias("label"), "reanalysis_criterion",
        "n_rows", "n_cells", "n_missing", "first_date", "last_date",
    )


def ice_season_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days over each ice limit per cell and winter season (July to June),
    with the first and last such day and the longest run."""
    return seasons.ice_seasons(_loaded(spark, data_dir))


def season_window_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days from which a 5-day weather window is likely (share of
    years at least 0.5) per combination and cell, first and last of them."""
    return seasons.window_season_calendar(_days(spark, data_dir), window_days=5, level=0.5)


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of consecutive days over each limit (storms, high wind, ice)
    per criterion, cell and starting month: count and mean and longest
    length."""
    return seasons.exceedance_episodes(_loaded(spark, data_dir))


# Products -----------------------------------------------------------------


def climatology_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three monthly products of every combination, written and read back."""
    out = work_dir(spark, "climatology")
    paths = jobs.climatology_job(spark, _loaded(spark, data_dir), _rules(spark, data_dir), out, PERIOD)
    products, _ = jobs.read_products(spark, paths, PERIOD)
    return products.drop("period")


def write_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the products written for the period."""
    out = work_dir(spark, "products")
    paths = jobs.climatology_job(spark, _loaded(spark, data_dir), _rules(spark, data_dir), out, PERIOD)
    products, _ = jobs.read_products(spark, paths, PERIOD)
    return jobs.product_manifest(products, PERIOD, config.FIRST_YEAR, config.LAST_YEAR)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved products of the period reopened for reports. Requested products
    that do not exist are written beside them, to ``missing_products``."""
    out = work_dir(spark, "products")
    rules = _rules(spark, data_dir)
    paths = jobs.climatology_job(spark, _loaded(spark, data_dir), rules, out, PERIOD)
    combinations = sorted(r.combination for r in rules.select("combination").distinct().collect())
    products, missing = jobs.read_products(spark, paths, PERIOD, combinations)
    missing.write.parquet(f"{out}/missing_products")
    return products


def siting_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products recomputed, then comparison, map, isoline and area-profile
    tables built from them; returns the manifest of tables written."""
    return jobs.siting_report_job(
        spark,
        _loaded(spark, data_dir),
        _rules(spark, data_dir),
        _t(spark, data_dir, "reanalysis_stats"),
        _t(spark, data_dir, "source_aliases"),
        _t(spark, data_dir, "areas"),
        work_dir(spark, "siting-report"),
        PERIOD,
    )


def select_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5-day window likelihood map for July, selected by value."""
    s = climatology.select_slice(_products(spark, data_dir), "windows", month=7, window_days=5)
    return s.select("combination", "cell_id", "lat", "lon", "fraction")


def exceedance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fields to the daily exceedance store, read back."""
    path = f"{work_dir(spark, 'exceedance')}/store"
    return jobs.exceedance_job(
        spark, _t(spark, data_dir, "wind_samples"), _t(spark, data_dir, "ice_daily"), _limits(spark), path
    )


def raw_to_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fields to the three products of every rule combination."""
    return jobs.raw_to_products_job(
        spark,
        _t(spark, data_dir, "wind_samples"),
        _t(spark, data_dir, "ice_daily"),
        _t(spark, data_dir, "limit_rules"),
        work_dir(spark, "raw-products"),
        PERIOD,
    )


def exceedance_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and reissued wind deliveries merged into the store."""
    path = f"{work_dir(spark, 'upsert')}/store"
    return jobs.exceedance_upsert_job(
        spark, _t(spark, data_dir, "wind_samples"), _limits(spark, config.WIND_VARIABLES), path, "1995-01-01 00:00:00"
    )


def gridded_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense grid files per variable and month, and their manifest."""
    out = work_dir(spark, "gridfiles")
    manifest, _ = gridfiles.export_grid_files(_loaded(spark, data_dir), out)
    return manifest


# Areas and verification ---------------------------------------------------


def assign_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered cells paired with every named box holding them."""
    cells = _model_cells(spark, data_dir).distinct()
    return area_ops.assign_areas(cells, _t(spark, data_dir, "areas")).select("area", "role", "cell_id", "lat", "lon")


def zonal_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly share per area, combination, month and latitude."""
    a = area_ops.assign_areas(_monthly(spark, data_dir), _t(spark, data_dir, "areas"))
    return area_ops.zonal_mean(a, ["combination", "month"]).select("area", "combination", "month", "lat", "fraction")


def area_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """cos(latitude)-weighted area mean of the monthly share."""
    return area_ops.area_weighted_mean(_monthly(spark, data_dir), _t(spark, data_dir, "areas"), ["combination", "month"])


def area_weighted_mean_renormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area mean leaving out latitude rows without values."""
    return area_ops.area_weighted_mean(
        _monthly(spark, data_dir), _t(spark, data_dir, "areas"), ["combination", "month"], renormalize=True
    )


def area_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal profile per profile area and combination."""
    return area_ops.area_profile(_products(spark, data_dir), _t(spark, data_dir, "areas"), PROFILE_ROLES)


def area_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile table written for reports and read back."""
    path = f"{work_dir(spark, 'profiles')}/area_profile"
    table = area_profile_table(spark, data_dir)
    table.hint("rebalance", "area").write.mode("overwrite").partitionBy("area").parquet(path)
    return spark.read.schema(table.schema).parquet(path).select("area", "title", "combination", "month", "mean", "q05", "q50", "q95")


def area_window_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-mean weather-window likelihood per profile area."""
    w = _products(spark, data_dir).where(F.col("statistic") == "windows")
    out = area_ops.area_weighted_mean(
        w, _t(spark, data_dir, "areas"), ["combination", "month", "window_days"], roles=PROFILE_ROLES
    )
    return out.select("area", "combination", "month", "window_days", F.col("fraction").alias("likelihood"))


def area_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named areas with ordered bounds and cell counts."""
    return area_ops.area_catalog(
        _t(spark, data_dir, "areas"), _model_cells(spark, data_dir), _t(spark, data_dir, "reanalysis_stats")
    )


def read_reanalysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reanalysis statistics under the model's criterion names."""
    return verification.read_reanalysis(_t(spark, data_dir, "reanalysis_stats"), _t(spark, data_dir, "source_aliases"))


def _model_side(spark: SparkSession, data_dir: str) -> DataFrame:
    aliases = _t(spark, data_dir, "source_aliases")
    loaded = _loaded(spark, data_dir).join(F.broadcast(verification.model_criteria(aliases)), "criterion", "left_semi")
    return verification.criterion_statistics(verification.criterion_summary(loaded))


def stack_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and reanalysis statistics per cell under a source label."""
    return verification.stack_sources(_model_side(spark, data_dir), read_reanalysis(spark, data_dir))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model against reanalysis per verification area, criterion and month."""
    aliases = _t(spark, data_dir, "source_aliases")
    return verification.compare_sources(
        _model_side(spark, data_dir),
        read_reanalysis(spark, data_dir),
        _t(spark, data_dir, "areas"),
        verification.model_criteria(aliases),
    )


# Map tables -----------------------------------------------------------------


def grid_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid step per axis of the delivered grid."""
    return grid.grid_spacing(_model_cells(spark, data_dir))


def cell_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell edges of the delivered grid."""
    return grid.cell_bounds(_model_cells(spark, data_dir))


def classify_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map classes of the monthly shares."""
    return grid.classify_levels(_monthly(spark, data_dir))


def isoline_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where window likelihood crosses 0.5 between neighbouring cells."""
    cells = _model_cells(spark, data_dir)
    # The statistic is small next to the store and read once for each side of the join.
    w = cut_lineage(_products(spark, data_dir).where(F.col("statistic") == "windows"))
    return grid.isoline_crossings(w, grid.axis_table(cells, "lat"), grid.axis_table(cells, "lon"))


def map_layers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = _model_cells(spark, data_dir)
    stats = climatology.map_statistics(_summary(spark, data_dir))
    return grid.map_layers(stats, grid.axis_table(cells, "lat"), grid.axis_table(cells, "lon"))


def map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map table per combination, written for reports and read back."""
    path = f"{work_dir(spark, 'maps')}/map_layers"
    table = map_layers_table(spark, data_dir)
    table.hint("rebalance", "combination").write.mode("overwrite").partitionBy("combination").parquet(path)
    cols = ["combination", "cell_id", "month", "lat_lo", "lat_hi", "lon_lo", "lon_hi", "fraction", "class", "ww3", "ww5", "ww7"]
    return spark.read.schema(table.schema).parquet(path).select(*cols)


# Data quality ---------------------------------------------------------------


def sample_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, repeated and conflicting wind sample keys. The clean one-row-per-key
    table is written with its counters, and the quarantine beside it from those."""
    folder = work_dir(spark, "quarantine")
    quality.sample_key_summary(_t(spark, data_dir, "wind_samples")).write.parquet(f"{folder}/clean")
    quality.sample_quarantine(spark.read.parquet(f"{folder}/clean")).write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing values, repeats and cells per variable and month."""
    return quality.missing_value_report(scan_observations(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay of wind samples per variable and month."""
    return quality.late_arrival_report(_t(spark, data_dir, "wind_samples"), config.ALLOWED_LATENESS_DAYS)


def latest_delivery_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind samples of the latest delivery per variable, cell and month."""
    return quality.latest_delivery_samples(_t(spark, data_dir, "wind_samples"))


# Planning -------------------------------------------------------------------


def limiting_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which criterion stops the work: days each one fails, and fails alone."""
    return suitability.limiting_criteria(_loaded(spark, data_dir), _rules(spark, data_dir))


def campaign_simulation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long campaigns of ten tasks last, from every start month."""
    return campaigns.simulate_campaigns(_days(spark, data_dir))


def area_operations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statistics of work that needs a whole area at once. The daily
    series of the areas is written as a table and read back."""
    path = f"{work_dir(spark, 'area-operations')}/days"
    area_ops.area_days(_days(spark, data_dir), _t(spark, data_dir, "areas"), PROFILE_ROLES).write.parquet(path)
    summary = climatology.monthly_summary(spark.read.parquet(path), place=("area",))
    products = climatology.products_from_summary(summary, place=("area",))
    return products.select("statistic", "area", "combination", "month", "window_days", "quantile", "fraction")


def wind_rerun_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map table after a new count of the wind samples, with the ice counts
    as delivered."""
    table = jobs.rerun_exceedance(
        spark, _loaded(spark, data_dir), _limits(spark), f"{work_dir(spark, 'wind-rerun')}/store", wind=_t(spark, data_dir, "wind_samples")
    )
    stats = climatology.map_statistics(jobs.summarize(table, _rules(spark, data_dir)))
    mapped = grid.map_table(stats, lat=(50.0, 68.0), lon=(-5.0, 30.0))
    return mapped.select("combination", "cell_id", "lat", "lon", "month", "fraction", "class", "ww3", "ww5", "ww7")


def model_run_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workability in a run counted from the raw fields against the delivered run
    and the range of its years."""
    rules, loaded = _rules(spark, data_dir), _loaded(spark, data_dir)
    table = jobs.rerun_exceedance(
        spark, loaded, _limits(spark), f"{work_dir(spark, 'new-run')}/store",
        wind=_t(spark, data_dir, "wind_samples"), ice=_t(spark, data_dir, "ice_daily"),
    )
    new, old = [
        climatology.products_from_summary(climatology.monthly_summary(suitability.combine_criteria(t, rules), ()), (), statistics=("mean", "extremes"))
        for t in (table, loaded)
    ]
    return verification.compare_runs(old, new)


def workable_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected zones of cells that stay within a limit for a given share of days."""
    return zones.workable_zones(stack_sources(spark, data_dir).where(F.col("quantile").isNull()))


def wind_resource_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean wind, shear, power density and production stops per cell and month."""
    return wind_climate.wind_resource(_t(spark, data_dir, "wind_samples"))


def extreme_wind_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind speeds expected once in 10, 50 and 100 years."""
    return wind_climate.extreme_wind(_t(spark, data_dir, "wind_samples"))

"""End-to-end jobs: raw fields to the exceedance store, the store to monthly
products, late deliveries merged into the store.

Each job writes its results as partitioned tables, so that reports read them
back instead of recomputing, and every write is idempotent: a rerun replaces
exactly the partitions it produces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .. import config
from ..functions.expressions import product_name
from ..operators import climatology, delivery, exceedance, rules as rules_ops, suitability
from ..sources import store
from ..sources.tables import drop_auxiliary, literal_rows

STATISTICS = ("windows", "mean", "extremes")


def delivery_load_job(
    spark: SparkSession,
    delivered: DataFrame,
    limits: DataFrame,
    first_year: int = config.FIRST_YEAR,
    last_year: int = config.LAST_YEAR,
    variables: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The delivered store as one tidy table of named criteria, and the
    variable-months of the period that have no file."""
    table = delivery.load_delivery(delivered, limits, first_year, last_year)
    variables = sorted({v for v, _ in config.DEFAULT_LIMITS}) if variables is None else list(variables)
    missing = delivery.missing_months(spark, delivered, variables, first_year, last_year)
    return table, missing


def exceedance_job(
    spark: SparkSession,
    wind: DataFrame,
    ice: DataFrame,
    limits: DataFrame,
    store_path: str,
) -> DataFrame:
    """Raw wind samples and daily ice fields to the daily exceedance store,
    written by variable, year and month; returns the store as read back."""
    daily = exceedance.raw_exceedance(drop_auxiliary(wind), ice, limits)
    store.write_exceedance(daily, store_path)
    return store.read_exceedance(spark, store_path)


def rerun_exceedance(
    spark: SparkSession,
    stored: DataFrame,
    limits: DataFrame,
    store_path: str,
    wind: DataFrame | None = None,
    ice: DataFrame | None = None,
    first_year: int = config.FIRST_YEAR,
    last_year: int = config.LAST_YEAR,
) -> DataFrame:
    """The exceedance of a period in which only some variables are counted anew.

    The families given as raw rows, ``wind`` or ``ice``, are counted and written to
    the store by variable, year and month. For the others the rows of ``stored``
    hold, which stays as it is.
    """
    in_range = delivery.period_filter("ts", first_year, last_year)
    counted, renewed = [], []
    if wind is not None:
        counted.append(exceedance.daily_exceedance(drop_auxiliary(wind).where(in_range), limits))
        renewed += config.WIND_VARIABLES
    if ice is not None:
        counted.append(exceedance.ice_threshold_flags(ice.where(in_range), limits))
        renewed += config.ICE_VARIABLES
    columns = list(exceedance.OUT)
    out = stored.where(~F.col("variable").isin(renewed)).select(*columns)
    for table in counted:
        store.write_exceedance(table, store_path)
    if counted:
        out = out.unionByName(store.read_exceedance(spark, store_path).select(*columns))
    return out


#: Raw wind rows counted between two writes of the resumable job.
ROWS_AT_ONCE = 500_000_000


def _month_rows(table: DataFrame) -> dict[tuple[int, int], int]:
    """The number of samples in each year and month that has any."""
    months = table.where(F.col("ts").isNotNull()).groupBy(F.year("ts"), F.month("ts")).agg(F.count(F.lit(1)))
    return {(year, month): n for year, month, n in months.collect()}


def resumable_exceedance_job(
    spark: SparkSession, wind: DataFrame, ice: DataFrame, limits: DataFrame, store_path: str, rows_at_once: int = ROWS_AT_ONCE
) -> DataFrame:
    """The exceedance job written some months at a time.

    The store tells which months of a variable were counted, and for which limits.
    A restart after a stop neither reads nor counts those again; a variable with other
    limits than before is counted anew. Months are taken together up to about
    ``rows_at_once`` wind rows, so small tables are read once and a stop loses little of
    large ones. Later deliveries for counted months are ``merge_samples``' work.
    """
    wind, counted_for = drop_auxiliary(wind), store.limit_notes(limits)
    done = store.counted_months(spark, store_path, counted_for)
    n_wind, n_ice = _month_rows(wind), _month_rows(ice)
    todo = {}
    for month in sorted({*n_wind, *n_ice}):
        variables = [v for v in counted_for if month in (n_wind if v in config.WIND_VARIABLES else n_ice) and (v, *month) not in done]
        if variables:
            todo[month] = variables
    at_once = max(1, int(rows_at_once * max(1, len(n_wind)) / max(1, sum(n_wind.values()))))
    for start in range(0, len(todo), at_once):
        batch = list(todo)[start : start + at_once]
        (first, last), keys = (batch[0], batch[-1]), ["variable", "year", "month"]
        wanted = F.broadcast(literal_rows(spark, list(zip(keys, ["string", "int", "int"])), [(v, *m) for m in batch for v in todo[m]]))

        def within(rows: DataFrame, on: list[str]) -> DataFrame:
            after = F.make_date(F.lit(last[0] + last[1] // 12), F.lit(last[1] % 12 + 1), F.lit(1)).cast("timestamp_ntz")
            rows = rows.where((F.col("ts") >= F.make_date(F.lit(first[0]), F.lit(first[1]), F.lit(1)).cast("timestamp_ntz")) & (F.col("ts") < after))
            return rows.withColumns({"year": F.year("ts"), "month": F.month("ts")}).join(wanted, on, "left_semi").drop("year", "month")

        n_rows = [sum(n.get(month, 0) for month in batch) for n in (n_wind, n_ice)]
        daily = exceedance.raw_exceedance(within(wind, keys), within(ice, keys[1:]), limits, *n_rows)
        daily = daily.withColumns({"year": F.year("date"), "month": F.month("date")}).join(wanted, keys, "left_semi").drop("year", "month")
        store.write_exceedance(daily, store_path, counted_for)
    return store.read_exceedance(spark, store_path)


def summarize(exceedance_table: DataFrame, rules: DataFrame, windows: Sequence[int] = config.WINDOWS) -> DataFrame:
    """Combination-days and their per-year-month summary, checkpointed to
    the shared checkpoint folder: the suitability mask is computed once and
    every statistic reads the summary, and the lineage is cut so a lost
    executor recomputes nothing upstream."""
    days = suitability.combine_criteria(exceedance_table, rules)
    return cut_lineage(climatology.monthly_summary(days, windows))


def climatology_job(
    spark: SparkSession,
    exceedance_table: DataFrame,
    rules: DataFrame,
    out_dir: str,
    period: str,
    windows: Sequence[int] = config.WINDOWS,
    quantiles: Sequence[float] = config.QUANTILES,
    statistics: Sequence[str] = STATISTICS,
) -> list[str]:
    """Monthly mean, interannual quantiles and window likelihoods of every
    combination, each written as a table partitioned by period and
    combination. Returns the table paths in the order of ``statistics``, which
    names those to compute."""
    summary = summarize(exceedance_table, rules, windows)
    products = climatology.products_from_summary(summary, windows, quantiles, statistics).withColumn("period", F.lit(period))
    paths = []
    for stat in statistics:
        path = f"{out_dir.rstrip('/')}/{stat}"
        store.write_statistic(products.where(F.col("statistic") == stat), path)
        paths.append(path)
    return paths


def read_products(
    spark: SparkSession,
    paths: Sequence[str],
    period: str,
    combinations: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Saved statistics of a period, read back without recomputation, and
    the requested (statistic, combination) products that do not exist."""
    parts = []
    for path in paths:
        try:
            parts.append(store.read_statistic(spark, path, period, combinations))
        except AnalysisException:
            continue
    cols = [*climatology.PRODUCT_COLUMNS, "period"]
    if parts:
        out = parts[0].select(*cols)
        for p in parts[1:]:
            out = out.unionByName(p.select(*cols))
    else:
        out = literal_rows(spark, list(zip(cols, ["string", "string", "bigint", "double", "double", "int", "int",
                                                  "double", "double", "string"])), [])
    present = out.select("statistic", "combination").distinct()
    if combinations is None:
        wanted = present.select("combination").distinct()
    else:
        wanted = literal_rows(spark, [("combination", "string")], [(c,) for c in combinations])
    stats = literal_rows(spark, [("statistic", "string")], [(s,) for s in STATISTICS])
    missing = stats.crossJoin(wanted).join(present, ["statistic", "combination"], "left_anti")
    return out, missing


def product_manifest(products: DataFrame, period: str, first_year: int, last_year: int) -> DataFrame:
    """One row per combination and statistic with the product's name,
    position (windows, mean, extremes) and row count."""
    position = F.when(F.col("statistic") == "windows", 1).when(F.col("statistic") == "mean", 2).otherwise(3)
    return products.groupBy("combination", "statistic").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "combination",
        "statistic",
        F.lit(period).alias("period"),
        position.cast("int").alias("position"),
        product_name(F.col("combination"), F.col("statistic"), first_year, last_year).alias("product_name"),
        "n_rows",
    )


def raw_to_products_job(
    spark: SparkSession,
    wind: DataFrame,
    ice: DataFrame,
    limit_rules: DataFrame,
    work: str,
    period: str,
    first_year: int = config.FIRST_YEAR,
    last_year: int = config.LAST_YEAR,
) -> DataFrame:
    """Raw samples of all years to the exceedance store (resumable by month), then
    the three products of every rule combination over the years from ``first_year`` to
    ``last_year``; returns the products as read back."""
    rules = rules_ops.normalize_rules(limit_rules)
    limits = rules_ops.rule_limits(rules)
    table = resumable_exceedance_job(spark, wind, ice, limits, f"{work}/exceedance")
    table = table.where(F.year("date").between(first_year, last_year))
    paths = climatology_job(spark, table, rules, f"{work}/products", period)
    out, _ = read_products(spark, paths, period)
    return out.drop("period")


def exceedance_upsert_job(
    spark: SparkSession,
    wind: DataFrame,
    limits: DataFrame,
    store_path: str,
    cutoff: str,
) -> DataFrame:
    """Build the store from rows received before ``cutoff``, then merge the
    later rows as an upsert on (variable, threshold, cell_id, date).

    Every day touched by a later row is recounted from all rows of that day;
    only the months holding touched days are rewritten. Repeating the merge
    changes nothing.
    """
    wind = drop_auxiliary(wind)
    before = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    store.write_exceedance(exceedance.daily_exceedance(wind.where(before), limits), store_path, store.limit_notes(limits))
    return merge_samples(spark, wind, wind.where(~before), limits, store_path)


def merge_samples(spark: SparkSession, all_rows: DataFrame, new_rows: DataFrame, limits: DataFrame, store_path: str) -> DataFrame:
    """Recount the days touched by ``new_rows`` from ``all_rows`` and replace
    them in the store. Only the touched months are read, from the raw rows as
    from the store, and rewritten. If ``all_rows`` has the partition columns ``year``
    and ``month``, only their files are opened."""
    day = ["variable", "cell_id", "date"]
    touched = cut_lineage(new_rows.select("variable", "cell_id", F.to_date("ts").alias("date")).distinct())
    # A calendar-sized list.
    by_month = touched.where(F.col("date").isNotNull()).groupBy(F.year("date"), F.month("date")).agg(F.min("date"), F.max("date")).collect()
    if not by_month:
        return store.read_exceedance(spark, store_path)
    months = [(r[0], r[1]) for r in by_month]
    first, last = min(r[2] for r in by_month), max(r[3] for r in by_month)
    in_range = F.col("ts").between(F.lit(str(first)).cast("timestamp_ntz"), F.lit(f"{last} 23:59:59.999999").cast("timestamp_ntz"))
    year, month = (F.col("year"), F.col("month")) if {"year", "month"} <= set(all_rows.columns) else (F.year("ts"), F.month("ts"))
    near = all_rows.where(in_range & store.in_months(year, month, months))
    rows = near.withColumn("date", F.to_date("ts")).join(touched, day, "left_semi").drop("date")
    recount = exceedance.daily_exceedance(rows, limits, near.count())
    kept = store.read_exceedance(spark, store_path, months).join(touched, day, "left_anti")
    store.write_exceedance(kept.unionByName(recount), store_path, store.limit_notes(limits))
    return store.read_exceedance(spark, store_path)


REPORT_TABLES = ("comparison", "map_layers", "isolines", "area_profile")


def siting_report_job(
    spark: SparkSession,
    exceedance_table: DataFrame,
    rules: DataFrame,
    reanalysis: DataFrame,
    aliases: DataFrame,
    areas: DataFrame,
    out_dir: str,
    period: str,
    recompute: bool = True,
    verify: bool = True,
    visualize: bool = True,
    windows: Sequence[int] = config.WINDOWS,
) -> DataFrame:
    """The report run: optionally recompute the products, then build the
    model-versus-reanalysis comparison, the map table, the window isolines
    and the area profiles from the saved products, each written as a table.

    Returns a manifest ``report, path, n_rows`` of the tables written.
    """
    from ..operators import areas as area_ops
    from ..operators import grid, verification

    out_dir = out_dir.rstrip("/")
    product_dir = f"{out_dir}/products"
    if recompute:
        paths = climatology_job(spark, exceedance_table, rules, product_dir, period, windows)
    else:
        paths = [f"{product_dir}/{s}" for s in STATISTICS]
    products, _ = read_products(spark, paths, period)
    # The days are read once for the comparison and the cells of the maps.
    summary = cut_lineage(verification.criterion_summary(exceedance_table))
    written = []
    if verify:
        labels = verification.model_criteria(aliases)
        criteria = summary.join(F.broadcast(labels.select("criterion")), "criterion", "left_semi")
        comparison = verification.compare_sources(
            verification.criterion_statistics(criteria), verification.read_reanalysis(reanalysis, aliases), areas, labels
        )
        written.append(("comparison", comparison))
    if visualize:
        cells = summary.select("cell_id", "lat", "lon").distinct()
        lat_axis, lon_axis = grid.axis_table(cells, "lat"), grid.axis_table(cells, "lon")
        keys = ["combination", "cell_id", "lat", "lon", "month"]
        mean = products.where(F.col("statistic") == "mean").select(*keys, "fraction")
        ww = (
            products.where(F.col("statistic") == "windows")
            .groupBy(*keys)
            .pivot("window_days", list(windows))
            .agg(F.first("fraction"))
        )
        ww = ww.select(*keys, *[F.col(str(w)).alias(f"ww{w}") for w in windows])
        stats = mean.join(ww, keys, "left")
        written.append(("map_layers", grid.map_layers(stats, lat_axis, lon_axis, windows)))
        written.append(("isolines", grid.isoline_crossings(products.where(F.col("statistic") == "windows"), lat_axis, lon_axis)))
        written.append(("area_profile", area_ops.area_profile(products, areas)))
    manifest = []
    for name, df in written:
        path = f"{out_dir}/reports/{name}"
        df.write.mode("overwrite").parquet(path)
        manifest.append((name, path, spark.read.parquet(path).count()))
    return literal_rows(spark, [("report", "string"), ("path", "string"), ("n_rows", "bigint")], manifest)

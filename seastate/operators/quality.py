"""Data quality of raw samples: missing values, repeats, late arrivals and
reissued deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import nan_to_null
from ..sources.tables import dealt

KEY = ("variable", "cell_id", "ts")


def _missing(col: str = "value"):
    return F.col(col).isNull() | F.isnan(col)


def sample_key_summary(samples: DataFrame) -> DataFrame:
    """The clean table, one row per sample key with its largest non-missing value,
    and how it came about: rows, missing rows and distinct non-missing values
    (exact float32 comparison).

    The rows are dealt by variable, cell and day, which serves every step of the
    count, so they move once. Neighbouring samples stay together and compress well.
    """
    v = nan_to_null(F.col("value"))
    rows = samples.select(*KEY, "lat", "lon", "value", F.to_date("ts").alias("day"))
    return dealt(rows, "variable", "cell_id", "day", rows=samples.count(), series=("ts", "value")).groupBy(*KEY, "day").agg(
        F.first("lat").alias("lat"),
        F.first("lon").alias("lon"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(_missing()).alias("n_missing"),
        F.count_distinct(v).alias("n_values"),
        F.max(v).alias("value"),
    ).drop("day")


def sample_quarantine(summary: DataFrame) -> DataFrame:
    """Reasons a sample key loses rows: ``missing`` (NULL or NaN values),
    ``repeat`` (extra non-missing rows) and ``conflict`` (more than one
    distinct non-missing value)."""
    reasons = F.array(
        F.struct(F.lit("missing").alias("reason"), F.col("n_missing").alias("n")),
        F.struct(F.lit("repeat").alias("reason"), (F.col("n_rows") - F.col("n_missing") - 1).alias("n")),
        F.struct(F.lit("conflict").alias("reason"), F.when(F.col("n_values") > 1, F.col("n_values")).otherwise(0).alias("n")),
    )
    out = summary.select(*KEY, F.explode(reasons).alias("r"))
    return out.where(F.col("r.n") > 0).select(*KEY, "r.reason", F.col("r.n").cast("bigint").alias("n_rows"))


def missing_value_report(observations: DataFrame) -> DataFrame:
    """Per variable and month: rows, missing values, distinct sample keys,
    repeated rows and cells. Counted in stages (per key, per cell, per month),
    each a partial aggregation, so no distinct count crosses a large group."""
    per_key = observations.groupBy(
        "variable", F.year("ts").alias("year"), F.month("ts").alias("month"), "cell_id", "ts"
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("value").isNull() | F.isnan("value")).alias("n_missing"))
    per_cell = per_key.groupBy("variable", "year", "month", "cell_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_missing").alias("n_missing"), F.count(F.lit(1)).alias("n_keys")
    )
    out = per_cell.groupBy("variable", "year", "month").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_missing").alias("n_missing"),
        F.sum("n_keys").alias("n_keys"),
        F.count(F.lit(1)).alias("n_cells"),
    )
    return out.select(
        "variable",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        F.col("n_rows").cast("bigint"),
        F.col("n_missing").cast("bigint"),
        F.col("n_keys").cast("bigint"),
        (F.col("n_rows") - F.col("n_keys")).cast("bigint").alias("n_repeated"),
        F.col("n_cells").cast("bigint"),
        (F.col("n_missing") / F.col("n_rows")).alias("missing_share"),
    )


def late_arrival_report(samples: DataFrame, allowed_days: int) -> DataFrame:
    """Per variable and month of ``ts``: rows, rows arriving more than
    ``allowed_days`` after their time, the largest lateness in seconds and
    distinct delivered files."""
    late_s = F.timestamp_diff("SECOND", F.col("ts"), F.col("received_at"))
    late = F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {int(allowed_days)} DAYS")
    return samples.groupBy("variable", F.year("ts").cast("int").alias("year"), F.month("ts").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.max(late_s).cast("bigint").alias("max_lateness_s"),
        F.count_distinct("source_file").alias("n_files"),
    )


def latest_delivery_samples(samples: DataFrame) -> DataFrame:
    """Per variable, cell and month keep only the latest delivery (a source
    file, arriving at its earliest ``received_at``; ties to the largest
    file), then one row per sample key with its largest non-missing value.

    The file choice is a small aggregate: per file and variable-cell-month
    its first arrival (partially aggregated before it moves), then the
    latest file per variable-cell-month. The rows are dealt by these keys, in
    partitions of a bounded number of rows, and the join with the choice and the
    final grouping both stay on them.
    """
    keyed = samples.withColumn("ym", F.date_trunc("month", F.col("ts")))
    files = keyed.groupBy("variable", "cell_id", "ym", "source_file").agg(F.min("received_at").alias("arrival"))
    pick = files.groupBy("variable", "cell_id", "ym").agg(F.max(F.struct("arrival", "source_file")).alias("pick"))
    chosen = pick.select("variable", "cell_id", "ym", F.col("pick.source_file").alias("source_file"))
    by = ["variable", "cell_id", "ym", "source_file"]
    rows = keyed.select(*by, "lat", "lon", "ts", "value")
    kept = dealt(rows, *by, rows=samples.count(), series=("ts", "value")).join(chosen, by, "left_semi")
    # Every kept row of a variable-cell-month carries the chosen file, so
    # grouping by it as well changes no group and keeps the aggregation
    # buffers fixed-width (a hash aggregate rather than a sort).
    return kept.groupBy("variable", "cell_id", "ym", "source_file", "ts").agg(
        F.first("lat").alias("lat"),
        F.first("lon").alias("lon"),
        F.max(nan_to_null(F.col("value"))).alias("value"),
    ).select("variable", "cell_id", "lat", "lon", "ts", "value", "source_file")

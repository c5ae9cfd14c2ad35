"""Declared schemas of the input tables.

Reading with a declared schema avoids schema inference over many files and
fixes the column types the comparisons depend on (float32 values, zoneless
timestamps).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


WIND_SAMPLES = _schema(
    ("variable", StringType()),
    ("cell_id", LongType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("ts", TimestampNTZType()),
    ("value", FloatType()),
    ("valid_time", TimestampNTZType()),
    ("source_file", StringType()),
    ("received_at", TimestampNTZType()),
)

ICE_DAILY = _schema(
    ("cell_id", LongType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("ts", TimestampNTZType()),
    ("avg_sithick", FloatType()),
    ("avg_siconc", FloatType()),
    ("source_file", StringType()),
)

EXCEED_DELIVERY = _schema(
    ("cell_id", LongType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("variable", StringType()),
    ("threshold", FloatType()),
    ("time", TimestampNTZType()),
    ("exceed_count", FloatType()),
    ("source_file", StringType()),
)

REANALYSIS_STATS = _schema(
    ("criterion", StringType()),
    ("cell_id", LongType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("month", IntegerType()),
    ("quantile", DoubleType()),
    ("fraction", DoubleType()),
)

AREAS = _schema(
    ("area", StringType()),
    ("title", StringType()),
    ("lat_a", DoubleType()),
    ("lat_b", DoubleType()),
    ("lon_a", DoubleType()),
    ("lon_b", DoubleType()),
    ("role", StringType()),
)

LIMIT_RULES = _schema(
    ("combination", StringType()),
    ("variable", StringType()),
    ("limit", StringType()),
    ("allowed_hours", IntegerType()),
)

SOURCE_ALIASES = _schema(
    ("criterion", StringType()),
    ("reanalysis_criterion", StringType()),
    ("label", StringType()),
)

# Daily exceedance store: one row per variable, threshold, cell and day.
EXCEEDANCE = _schema(
    ("variable", StringType()),
    ("threshold", DoubleType()),
    ("cell_id", LongType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("date", DateType()),
    ("exceed_count", LongType()),
)

#: Saved monthly statistics. Names such as ``010`` stay text when read back.
PRODUCTS = _schema(
    ("statistic", StringType()),
    ("combination", StringType()),
    ("cell_id", LongType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("month", IntegerType()),
    ("window_days", IntegerType()),
    ("quantile", DoubleType()),
    ("fraction", DoubleType()),
    ("period", StringType()),
)

TABLES: dict[str, StructType] = {
    "wind_samples": WIND_SAMPLES,
    "ice_daily": ICE_DAILY,
    "exceed_delivery": EXCEED_DELIVERY,
    "reanalysis_stats": REANALYSIS_STATS,
    "areas": AREAS,
    "limit_rules": LIMIT_RULES,
    "source_aliases": SOURCE_ALIASES,
}

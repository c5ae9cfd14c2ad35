"""Column expressions: missing values, float32 comparison, names and classes.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number, so a NaN left in
    place would count as exceeding any limit and poison averages."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def exceeds_float32(value: Column | str, threshold: Column | str) -> Column:
    """Strictly above the threshold, compared in float32.

    A float32 value stored as 0.4 is 0.4000000059604645 as a double, so a
    comparison in double precision would wrongly call it over 0.4. Missing
    values (NULL or NaN) never exceed: the result is false, not NULL.
    """
    v = F.col(value) if isinstance(value, str) else value
    t = F.col(threshold) if isinstance(threshold, str) else threshold
    v32 = nan_to_null(v.cast("float"))
    return F.coalesce(v32 > t.cast("float"), F.lit(False))


def limit_text(limit: Column | str) -> Column:
    """A user-typed limit with surrounding blanks removed; a limit that is not
    a number stops the query with an error naming the value."""
    c = F.trim(F.col(limit) if isinstance(limit, str) else limit)
    return F.when(c.try_cast("decimal(38,12)").isNull(), F.raise_error(F.concat(F.lit("limit is not a number: '"), c, F.lit("'")))).otherwise(c)


def limit_number(limit: Column | str) -> Column:
    """The decimal value of a typed limit, as a double."""
    return limit_text(limit).cast("double")


def _plain_decimal(text: Column) -> Column:
    # Decimal text without trailing zeros or a trailing point: '18.0' -> '18'.
    fixed = text.cast("decimal(38,12)").cast("string")
    return F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", "")


def criterion_name(variable: Column | str, limit: Column | str) -> Column:
    """Criterion name ``<variable>_exceed<limit>``, e.g. ``10ws_exceed18`` or
    ``avg_sithick_exceed0.05``; the limit may be text or a number."""
    v = F.col(variable) if isinstance(variable, str) else variable
    lim = F.col(limit) if isinstance(limit, str) else limit
    return F.concat(v, F.lit("_exceed"), _plain_decimal(lim.cast("string")))


def exceedance_file_name(variable: Column, year: Column, month: Column, timestep: Column) -> Column:
    """``YYYY_MM_DD_to_YYYY_MM_DD_<variable>_timestep_<minutes>_daily_thresh_exceed``
    with the first and last day of the month."""
    first = F.make_date(year, month, F.lit(1))
    return F.concat_ws(
        "_",
        F.date_format(first, "yyyy_MM_dd"),
        F.lit("to"),
        F.date_format(F.last_day(first), "yyyy_MM_dd"),
        variable,
        F.lit("timestep"),
        timestep.cast("string"),
        F.lit("daily_thresh_exceed"),
    )


def product_name(combination: Column, statistic: Column, first_year: int, last_year: int) -> Column:
    """Name of a saved product: combination, kind of statistic and years."""
    kind = (
        F.when(statistic == "windows", F.lit("weather_windows"))
        .when(statistic == "mean", F.lit("climatology"))
        .when(statistic == "extremes", F.lit("extreme_climatology"))
    )
    return F.concat_ws("_", combination, kind, F.lit("years"), F.lit(str(first_year)), F.lit(str(last_year)))


def class_of(fraction: Column, levels: Column) -> Column:
    """Number of levels at or below the fraction: classes are closed on the
    left and open at both ends. NULL stays NULL instead of landing in class 0."""
    return F.when(fraction.isNotNull(), F.size(F.filter(levels, lambda lvl: lvl <= fraction)))


def level_array(levels: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(x)) for x in levels])

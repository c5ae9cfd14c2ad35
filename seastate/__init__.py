"""seastate: offshore wind-farm siting and operations statistics on Spark.

Turns hourly wind and daily sea-ice fields into daily threshold exceedances,
combines them into working conditions and derives per grid cell the monthly
share of workable days, its spread between years and the likelihood of
multi-day weather windows, plus area profiles, model-versus-reanalysis
comparisons and map tables. Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions.
"""

__version__ = "0.1.0"

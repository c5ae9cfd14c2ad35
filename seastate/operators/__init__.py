"""DataFrame operators: exceedance, suitability, statistics, areas and maps."""

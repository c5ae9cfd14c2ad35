"""Default parameters of the analysis.

These values define the standard workload: which limits are counted, which
years are analysed, which window lengths and quantiles are reported and how
map classes are binned. Every function takes them as arguments, so a caller
can pass other values.
"""

from __future__ import annotations

# Limits counted per variable, as typed in the configuration:
# 10 m wind 10 (installation), 18 (high wind), 21 (storm) m/s; 100 m wind
# 25 m/s (production stop); ice thickness 0.05 (no ice), 0.4 (ice class IC),
# 0.6 (ice class IB) m; ice concentration 0.15 (ice edge).
DEFAULT_LIMITS: tuple[tuple[str, str], ...] = (
    ("10ws", "10"),
    ("10ws", "18"),
    ("10ws", "21"),
    ("100ws", "25"),
    ("avg_sithick", "0.05"),
    ("avg_sithick", "0.4"),
    ("avg_sithick", "0.6"),
    ("avg_siconc", "0.15"),
)

WIND_VARIABLES: tuple[str, ...] = ("10ws", "100ws")
ICE_VARIABLES: tuple[str, ...] = ("avg_sithick", "avg_siconc")
VARIABLES: tuple[str, ...] = WIND_VARIABLES + ICE_VARIABLES

# Analysis period, both ends included.
FIRST_YEAR = 1990
LAST_YEAR = 1999

# Weather-window lengths in days and the interannual quantiles
# (bad, typical and good year).
WINDOWS: tuple[int, ...] = (3, 5, 7)
QUANTILES: tuple[float, ...] = (0.05, 0.5, 0.95)

# Hours over a limit tolerated per day when marking single criteria
# suitable: wind criteria tolerate a few hours, daily ice flags none.
CRITERION_TOLERANCE: dict[str, int] = {"10ws": 3, "100ws": 3, "avg_sithick": 0, "avg_siconc": 0}

# Map class levels: 0.1 to 0.9 by 0.1 for installation combinations,
# otherwise 0.5 to 0.95 by 0.05.
INSTALLATION_LEVELS: tuple[float, ...] = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
SERVICE_LEVELS: tuple[float, ...] = (0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95)
INSTALLATION_MARKER = "Installation"

# Sampling interval in minutes written into exceedance file names.
TIMESTEP_MINUTES: dict[str, int] = {"10ws": 60, "100ws": 60, "avg_sithick": 1440, "avg_siconc": 1440}

# Lateness allowed to streaming wind samples before they are dropped.
ALLOWED_LATENESS_DAYS = 62

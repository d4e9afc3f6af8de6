"""PM2.5 air quality index (AQI) band definitions and lookups.

The published bands have gaps, such as 12.0 to 12.1, and the two lookups differ only in those gaps
and below zero. The closed lookup uses closed intervals and falls back to the last band, so 12.05
is Hazardous. The ladder lookup compares upper bounds only, so 12.05 is Moderate.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnan, least, when

from hazeline.functions.sql_text import identifier, literal


class Band(NamedTuple):
    """A linear mapping from concentrations [`c_lo`, `c_hi`] in µg/m³ to AQI [`i_lo`, `i_hi`]."""

    c_lo: float
    c_hi: float
    i_lo: int
    i_hi: int
    aqi_category: str
    health_risk: str


Bands = Sequence[Band]

# The US EPA breakpoints for PM2.5 (2012 edition), with the health risk assigned to each band.
PM25_BANDS: Bands = (
    Band(0.0, 12.0, 0, 50, "Good", "LOW"),
    Band(12.1, 35.4, 51, 100, "Moderate", "LOW"),
    Band(35.5, 55.4, 101, 150, "Unhealthy for Sensitive", "MEDIUM"),
    Band(55.5, 150.4, 151, 200, "Unhealthy", "HIGH"),
    Band(150.5, 250.4, 201, 300, "Very Unhealthy", "HIGH"),
    Band(250.5, 500.4, 301, 500, "Hazardous", "CRITICAL"),
)

Breakpoints = Sequence[tuple[float, float, int, int]]

# The US EPA breakpoints for PM2.5 as revised in 2024: c_lo, c_hi, i_lo and i_hi of each band.
REVISED_BREAKPOINTS: Breakpoints = (
    (0.0, 9.0, 0, 50),
    (9.1, 35.4, 51, 100),
    (35.5, 55.4, 101, 150),
    (55.5, 125.4, 151, 200),
    (125.5, 225.4, 201, 300),
    (225.5, 325.4, 301, 500),
)

# Health risk levels in ascending order, and the severities that trigger an alert.
HEALTH_RISKS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
ALERT_SEVERITIES = ("UNHEALTHY", "VERY UNHEALTHY", "HAZARDOUS")


def build_bands(breakpoints: Breakpoints) -> Bands:
    """Build the six bands from custom breakpoints, keeping the default labels."""
    edges = [edge for c_lo, c_hi, *_ in breakpoints for edge in (c_lo, c_hi)]
    if len(breakpoints) != len(PM25_BANDS) or edges != sorted(edges):
        raise ValueError(f"Give {len(PM25_BANDS)} bands, with rising concentrations.")
    return [
        Band(
            float(c_lo),
            float(c_hi),
            int(i_lo),
            int(i_hi),
            band.aqi_category,
            band.health_risk,
        )
        for (c_lo, c_hi, i_lo, i_hi), band in zip(breakpoints, PM25_BANDS)
    ]


def closed_band(column: str, bands: Bands = PM25_BANDS) -> Column:
    """Return the band whose concentration range contains the value, clamping negatives to zero."""
    value = f"greatest({identifier(column)}, 0D)"
    return _find_first_band(
        column,
        bands,
        lambda band: f"{value} BETWEEN {literal(band.c_lo)} AND {literal(band.c_hi)}",
    )


def ladder_band(column: str, bands: Bands = PM25_BANDS) -> Column:
    """Return the first band whose upper concentration bound is at least the value."""
    return _find_first_band(
        column, bands, lambda band: f"{identifier(column)} <= {literal(band.c_hi)}"
    )


def index_band(column: str, bands: Bands = PM25_BANDS) -> Column:
    """Return the band whose index range contains the AQI. Ranges have gaps, such as 50 to 51."""
    return _find_first_band(
        column,
        bands,
        lambda band: f"{identifier(column)} BETWEEN {band.i_lo} AND {band.i_hi}",
    )


def index_ladder_band(column: str, bands: Bands = PM25_BANDS) -> Column:
    """Return the first band whose upper index bound is at least the AQI, so 50.5 is Moderate."""
    return _find_first_band(
        column, bands, lambda band: f"{identifier(column)} <= {band.i_hi}"
    )


def interpolate(band: Column, concentration: Column) -> Column:
    """Linearly interpolate the unrounded AQI within a band, capped at the band's upper bound."""
    return band.slope * (least(concentration, band.c_hi) - band.c_lo) + band.i_lo


def display_band(aqi: Column, bands: Bands = PM25_BANDS) -> Column:
    """Map an AQI or mean AQI to a colour level: 1 for the lowest band and 0 for null or NaN."""
    level_expr = when(aqi.isNull() | isnan(aqi), 0)
    for level, band in enumerate(bands[:-1], start=1):
        level_expr = level_expr.when(aqi <= band.i_hi, level)
    return level_expr.otherwise(len(bands))


def _find_first_band(
    column: str, bands: Bands, predicate: Callable[[Band], str]
) -> Column:
    """Return the first matching band as a struct, defaulting to the last; null for null or NaN."""
    value = identifier(column)
    cases = " ".join(
        f"WHEN {predicate(band)} THEN {_band_struct_sql(band)}" for band in bands[:-1]
    )
    return expr(
        f"CASE WHEN {value} IS NULL OR isnan({value}) THEN NULL "
        f"{cases} ELSE {_band_struct_sql(bands[-1])} END"
    )


def _band_struct_sql(band: Band) -> str:
    fields = {
        **band._asdict(),
        "severity": band.aqi_category.upper(),
        "slope": (band.i_hi - band.i_lo) / (band.c_hi - band.c_lo),
    }
    return f"struct({', '.join(f'{literal(value)} AS {name}' for name, value in fields.items())})"

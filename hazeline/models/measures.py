"""Range validation and scaling of the six sensor measures for use as model features."""

from pyspark.sql import Column
from pyspark.sql.functions import col, log1p, when

from hazeline.operators.cleaning import SENSOR_RANGES, Ranges, in_range

# Physically plausible ranges for outdoor air. Other values indicate an error code or a broken probe.
PHYSICAL_RANGES: Ranges = {
    **SENSOR_RANGES,
    "pm25": (0, 1000),
    "pm10": (0, 1500),
    "temperature_c": (-50, 60),
    "wind_speed_kmh": (0, 200),
}

_LOG_SCALE_MEASURES = ("pm25", "pm10", "co2_ppm", "wind_speed_kmh")


def measure_features() -> dict[str, Column]:
    """Return each measure, null if out of range and log-scaled if it varies multiplicatively."""
    validated = {
        name: when(in_range(name, PHYSICAL_RANGES), col(name))
        for name in PHYSICAL_RANGES
    }
    return validated | {name: log1p(validated[name]) for name in _LOG_SCALE_MEASURES}

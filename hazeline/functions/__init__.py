"""Column expressions for AQI bands, rounding, UTC timestamps and distances."""

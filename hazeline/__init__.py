"""Air-quality analytics on Spark, from raw readings to daily city aggregates."""

__version__ = "0.1.0"

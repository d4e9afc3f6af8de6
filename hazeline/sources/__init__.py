"""Readers and writers: Parquet inputs, CSV files, landed JSON and catalog tables."""

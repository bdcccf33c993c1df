"""Readers and writers for databases, CSV and Parquet datasets, the raw zone and tables that support upserts."""

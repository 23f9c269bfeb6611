"""Readers and writers for Parquet datasets, incoming CSV files, the warehouse and the model registry."""

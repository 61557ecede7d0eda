"""Readers and writers for CSV, Parquet, landing files, committed batches and shared scratch space."""

"""Readers and writers for Parquet, CSV with headers, JSON reports and versioned tables."""

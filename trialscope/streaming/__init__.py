"""Structured Streaming jobs over export rows arriving as Parquet files."""

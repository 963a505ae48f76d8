"""Spark-native cleaning, profiling and analysis of clinical trial registry exports."""

__version__ = "0.1.0"

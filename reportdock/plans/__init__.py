"""Batch jobs. Each takes a SparkSession, a source folder and settings, and returns a DataFrame."""

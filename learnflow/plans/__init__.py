"""Batch jobs and reports. Each takes a SparkSession and the directory of the input tables."""

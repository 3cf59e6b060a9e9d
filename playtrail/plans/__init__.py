"""Analyses that each take a SparkSession and a data directory and return a DataFrame.

Unless documented otherwise, they use listens with a non-null user id, timestamp and track id, and
do not deduplicate them.
"""

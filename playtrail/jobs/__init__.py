"""Batch jobs that read and validate the exports and write results to output directories."""

"""Structured Streaming jobs that process the live delivery feed.

Each job is a class that defines its tables and builds its stream writers, leaving the trigger to
the caller. The ``stream_*`` functions replay a stored feed through a job and return its final
table. Restarting a job with the same output folder causes no data loss or duplicates.
"""

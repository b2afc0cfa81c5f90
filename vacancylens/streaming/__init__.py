"""Structured Streaming jobs.

Each job owns one location, which holds its tables and its checkpoint. Restarting a job with the same
location resumes from the checkpoint without losing or duplicating data.

Every job has ``start(*streams, interval=None)``, which returns the running query, and ``read()``,
which returns the current result. Without an interval, a job processes all available data and stops.
"""

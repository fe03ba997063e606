"""Predefined queries for every job. Each takes a session and a data folder and returns a DataFrame.

Queries that write output read it back and return it. They accept an unused output ``folder`` and
otherwise create one under ``spark.checkpoint.dir``. Streaming queries replay a table in batches,
restarting the job after each batch. The stored logs and feeds use 12-hour timestamps.
"""

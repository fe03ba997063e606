"""Scheduled and one-off batch jobs that write tables. All are safe to rerun."""

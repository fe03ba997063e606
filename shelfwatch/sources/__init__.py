"""Data sources and sinks: tables, batch logs, topics and scratch storage."""

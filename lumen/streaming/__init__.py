"""Structured Streaming versions of the monitoring, counting and device-table jobs."""

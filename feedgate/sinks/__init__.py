"""Sinks for tables, topics and databases. Writes can be retried after a crash."""

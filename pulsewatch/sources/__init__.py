"""Readers and writers for heartbeat and status logs (tables, folders, brokers)."""

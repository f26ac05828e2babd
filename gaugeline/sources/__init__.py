"""Readers of the given tables and the append-only table store (sources and sinks)."""

"""Data sources and sinks: input tables, scratch storage and persisted results."""

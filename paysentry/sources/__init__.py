"""Data sources and sinks: files, stores, topics and databases."""

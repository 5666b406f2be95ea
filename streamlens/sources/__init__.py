"""Data sources and sinks: stored tables, message topics and output directories."""

"""Monitoring and analysis of download logs, page edits and event sequences on Apache Spark."""

__version__ = "0.2.0"

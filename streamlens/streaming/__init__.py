"""Structured Streaming support: jobs, watermarks, state and historical data replay."""

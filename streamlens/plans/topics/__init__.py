"""Consuming, relaying and auditing message topics."""

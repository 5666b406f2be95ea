"""Package download health monitoring based on access logs."""

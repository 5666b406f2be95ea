"""Pattern matching over event sequences."""

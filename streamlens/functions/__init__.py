"""Column expressions: text, time and output formats."""

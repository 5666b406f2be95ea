"""Command-line entry point for the corpus queries: ``python -m streamlens.llm query NAME ...``."""

from streamlens.cli import main
from streamlens.llm import queries

main(modules=[queries])

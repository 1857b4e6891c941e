"""CLI entry point for the corpus reports: ``python -m shopsignal.llm QUERY SOURCE``."""

from shopsignal.cli import main
from shopsignal.llm import queries

if __name__ == "__main__":
    main(modules=[queries])

"""Command-line entry point for running corpus reports."""

from shelfline.cli import main
from shelfline.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
